"""Rank a portfolio by pooled out-of-fold AUC and compare an entry, such as a custom model, with the best one."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from foldwise.functions.columns import aliased
from foldwise.operators.evaluation.ranking import roc_auc
from foldwise.operators.learning.folds import FoldedExamples
from foldwise.operators.learning.validation import CachingCrossValidator
from foldwise.operators.search.portfolio import Portfolio, best_first


@dataclass(frozen=True)
class PortfolioEvaluation:
    """Entry names ranked from best to worst, their out-of-fold predictions, and the leaderboard."""

    ranking: list[str]
    predictions: DataFrame
    leaderboard: DataFrame

    def against_the_winner(self, entry_name: str) -> DataFrame:
        """Return per-row scores from `entry_name` and the best entry, with the 1-based rank of `entry_name`."""
        if entry_name not in self.ranking:
            raise ValueError(
                f"{entry_name} could not be validated; the leaderboard says why."
            )

        def get_score(name: str):
            return F.max(when(col("name") == name, col("score")))

        winner = self.ranking[0]
        columns = aliased(
            own_score=get_score(entry_name),
            own_position=lit(self.ranking.index(entry_name) + 1),
            winner=lit(winner),
            winner_score=get_score(winner),
        )
        return (
            self.predictions.filter(col("name").isin(entry_name, winner))
            .groupBy("row_id", "fold")
            .agg(*columns)
        )


def evaluate_portfolio(
    data: FoldedExamples, portfolio: Portfolio
) -> PortfolioEvaluation:
    """Cross-validate every runnable entry and rank by AUC, breaking ties by name in ascending order."""
    validator = CachingCrossValidator(data)
    predictions = validator.cross_validate(portfolio.runnable)
    auc_by_name = dict(
        roc_auc(predictions, ["name"]).select("name", "auc").dropna().collect()
    )
    scores = {
        config: auc_by_name[config.name]
        for config in portfolio.runnable
        if config.name in auc_by_name
    }
    leaderboard = portfolio.tabulate(
        data.spark, {"auc double": scores}, validator.errors()
    )
    return PortfolioEvaluation(
        [config.name for config in best_first(scores)], predictions, leaderboard
    )
