"""Compare a custom learner against the stored portfolio, using the same preprocessing and folds."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, posexplode, try_divide

from foldwise.functions.numeric import euclidean_distance
from foldwise.operators.learning.examples import Examples
from foldwise.operators.learning.folds import FoldedExamples
from foldwise.operators.search.contest import evaluate_portfolio
from foldwise.operators.tables.sampling import fold_from_key
from foldwise.plans import inputs
from foldwise.sources.outputs import JobOutput


@dataclass(frozen=True)
class CentroidModel:
    """Nearest-centroid classifier. Rows score higher the closer they are to class 1 relative to class 0."""

    negative: list[float]
    positive: list[float]

    def with_score(self, df: DataFrame, output_col: str = "score") -> DataFrame:
        neg_dist = euclidean_distance("features", self.negative)
        pos_dist = euclidean_distance("features", self.positive)
        return df.withColumn(
            output_col, coalesce(try_divide(neg_dist, neg_dist + pos_dist), lit(0.5))
        )


class CentroidLearner:
    """Minimal learner: `fit` takes preprocessed `features` and a binary (0/1) `label` and returns a model."""

    def fit(self, train_df: DataFrame) -> CentroidModel:
        exploded_df = train_df.select("label", posexplode("features"))
        means = sorted(exploded_df.groupBy("label", "pos").avg("col").collect())
        return CentroidModel(
            *(
                [mean for label, _, mean in means if label == class_label]
                for class_label in (0, 1)
            )
        )


def validate_own_learner(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score labelled loans out-of-fold with the centroid learner and the best model, and write the leaderboard."""
    examples = Examples.of_table(
        inputs.load_labelled_loans(spark, data_dir), inputs.NUMERIC_LAYOUT
    )
    portfolio = inputs.portfolio(spark, data_dir).with_learners(
        own_centroid=CentroidLearner()
    )
    evaluation = evaluate_portfolio(
        FoldedExamples(examples, fold_from_key("row_id", 5), "median"), portfolio
    )
    JobOutput(spark, output_dir, "validate_own_learner").table(
        evaluation.leaderboard, "leaderboard", "csv"
    )
    return evaluation.against_the_winner("own_centroid")
