"""``pyspark.ml`` pipeline stages for fitted models."""

from pyspark.ml import Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.param.shared import HasPredictionCol
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame

from scorecast.models.score_model import ScoreModel
from scorecast.sources.files import join_path


class ScoreStage(Transformer, HasPredictionCol, MLReadable, MLWritable):
    """A transformer that adds predictions to featurized posts. Saved with the model's vocabulary and components."""

    def __init__(
        self, model: ScoreModel | None = None, predictionCol: str = "prediction"
    ):
        super().__init__()
        self.model = model
        self._set(predictionCol=predictionCol)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.model.predict(dataset, self.getPredictionCol())

    def write(self) -> DefaultParamsWriter:
        """Return a writer for the stage's parameters and model."""
        return _StageWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return a reader for stages saved with :meth:`write`."""
        return _StageReader(cls)


class _StageWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        self.instance.model.save(self.sparkSession, join_path(path, "model"))
        super().saveImpl(path)


class _StageReader(DefaultParamsReader):
    def load(self, path: str) -> ScoreStage:
        stage = super().load(path)
        stage.model = ScoreModel.load(self.sparkSession, join_path(path, "model"))
        return stage


def banding_stage(width: int = 25, band_count: int = 24) -> SQLTransformer:
    """Create a stage that adds ``band_from``, the prediction rounded down to a multiple of ``width``.

    Out-of-range predictions are clamped to the first or last band.
    """
    band_sql = (
        f"floor(least(greatest(prediction / {width}, 0), {band_count - 1})) * {width}"
    )
    return SQLTransformer(
        statement=f"SELECT *, IF(prediction IS NULL, NULL, {band_sql}) AS band_from FROM __THIS__"
    )
