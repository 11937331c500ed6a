"""Model promotion: train a candidate per period and promote it only if it outperforms the serving model."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecast.frames import create_local_dataframe
from scorecast.models.inputs import MEASURED_INPUTS, REQUIRED_FIELDS, filter_valid_posts
from scorecast.models.metrics import evaluate
from scorecast.models.score_model import ScoreModel, predict_with
from scorecast.models.training_set import TrainingSet
from scorecast.models.tuning import LINEAR, Family, fit_model
from scorecast.operators.categories import Vocabulary
from scorecast.operators.features import Featurizer
from scorecast.schema import LABEL
from scorecast.sources.batched import AppendTable
from scorecast.sources.files import join_path
from scorecast.sources.scratch import materialize

DECISION_SCHEMA = """period string, fit_rows bigint, scored_rows bigint, serving_period string,
                     candidate_rmse double, serving_rmse double, promoted boolean"""


class ModelRegistry:
    """Registry of candidate models in ``versions/<n>`` and their promotion decisions in ``decisions``.

    A period's decision is written last, as batch ``n``, and acts as the commit for that version. A run that
    stops before the commit leaves the serving model unchanged, and reruns skip committed periods.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._decisions = AppendTable(
            spark, join_path(path, "decisions"), DECISION_SCHEMA
        )

    def decisions(self) -> DataFrame:
        """Return one promotion decision per processed period, with its candidate's ``version``."""
        return self._decisions.read().withColumnRenamed("batch", "version")

    def serving(self) -> tuple[str, ScoreModel] | tuple[None, None]:
        """Return the period and saved model of the latest promotion, or ``(None, None)`` if there is none."""
        latest = self.decisions().filter("promoted").orderBy(F.desc("version")).first()
        return (
            (latest.period, ScoreModel.load(self.spark, self._folder(latest.version)))
            if latest
            else (None, None)
        )

    def update(
        self,
        posts: DataFrame,
        periods: Sequence[str],
        featurizer: Featurizer,
        family: Family = LINEAR,
    ) -> None:
        """Process each pending period after the first, in order. ``posts`` must have a ``period`` column.

        Each candidate is trained on all earlier periods and compared with the serving model on its own period.
        """

        @cache
        def get_features() -> DataFrame:
            required_columns = dict.fromkeys(
                ["period", "id", "subreddit", LABEL, *REQUIRED_FIELDS, *MEASURED_INPUTS]
            )
            return materialize(
                featurizer.transform(filter_valid_posts(posts)).select(
                    *required_columns
                ),
                "features",
            )

        processed_periods = {
            row.period for row in self.decisions().select("period").collect()
        }
        for index, period in enumerate(periods[1:], 1):
            if period not in processed_periods:
                is_train = F.col("period").isin(*periods[:index])
                training = TrainingSet(
                    get_features().filter(is_train),
                    Vocabulary.fit(posts.filter(is_train)),
                )
                self._decide(
                    period,
                    training,
                    get_features().filter(F.col("period") == period),
                    family,
                )

    def _decide(
        self, period: str, training: TrainingSet, holdout: DataFrame, family: Family
    ) -> None:
        version, (serving_period, serving_model) = (
            self._decisions.next_batch(),
            self.serving(),
        )
        models = {"serving": serving_model} if serving_model else {}
        if training.row_count:
            models["candidate"] = fit_model(family, training)
            models["candidate"].save(self.spark, self._folder(version))
        metrics = (
            evaluate(predict_with(holdout, models), list(models)) if models else {}
        )
        new_rmse, old_rmse = (
            metrics[role].rmse if role in models else None
            for role in ("candidate", "serving")
        )
        promoted = new_rmse is not None and (old_rmse is None or old_rmse > new_rmse)
        decision = (
            period,
            training.row_count,
            holdout.count(),
            serving_period,
            new_rmse,
            old_rmse,
            promoted,
        )
        self._decisions.write(
            create_local_dataframe(self.spark, [decision], DECISION_SCHEMA), version
        )

    def _folder(self, version: int) -> str:
        return join_path(self.path, "versions", str(version))
