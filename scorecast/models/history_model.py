"""A regression model that uses only the history of a post's author and domain.

Unlike the comment count, these features are available as soon as a post is created.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecast.models.linear import LinearModel
from scorecast.models.moments import compute_grouped_moments
from scorecast.operators.history import FoldedHistory, ScoreHistory
from scorecast.schema import LABEL

INPUTS = ("avg_author_score", "domain_avg_score", "commondomain")


@dataclass(frozen=True)
class HistoryModel:
    """The training month's score history and an elastic net fitted on its three features."""

    history: ScoreHistory
    regressor: LinearModel

    @classmethod
    def fit(cls, posts_df: DataFrame) -> "HistoryModel":
        """Train on out-of-fold means, since including a post's own score would cause target leakage."""
        folded_history = FoldedHistory.fit(posts_df)
        encoded_df = folded_history.encode(posts_df).dropna(subset=[LABEL, *INPUTS])
        moments = compute_grouped_moments(
            encoded_df, (*INPUTS, LABEL), F.col("fold")
        ).total()
        return cls(folded_history.whole, LinearModel.fit(moments, INPUTS))

    def predict(self, posts_df: DataFrame) -> DataFrame:
        """Add the three history features and ``prediction`` to posts from after the training month."""
        return self.regressor.predict(self.history.encode(posts_df))
