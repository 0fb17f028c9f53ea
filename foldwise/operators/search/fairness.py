"""Model selection for demographic parity between two groups, using sample reweighing to mitigate bias."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from foldwise.functions import metrics
from foldwise.functions.columns import column, map_lookup
from foldwise.operators.evaluation.reports import MIN_FAIR_PARITY, measure
from foldwise.operators.learning.configs import CUSTOM_FAMILY, Config
from foldwise.operators.learning.examples import Examples, fit_layout
from foldwise.operators.learning.fitting import refit
from foldwise.operators.learning.folds import FoldedExamples
from foldwise.operators.learning.mllib import MllibModel, fit_estimator
from foldwise.operators.learning.validation import CachingCrossValidator
from foldwise.operators.search.predictor import Ensemble
from foldwise.operators.tables.cleaning import SchemaAlignment
from foldwise.operators.tables.labels import fit_label_mapping
from foldwise.operators.tables.sampling import DEFAULT_SEED, fold_from_position
from foldwise.runtime import materialize, create_small_df

# Exponent each candidate applies to the sample weights that make label and group independent.
REWEIGHING_STRENGTHS = {
    "plain": 0.0,
    "half_reweighed": 0.5,
    "reweighed": 1.0,
    "over_reweighed": 1.5,
}
BOOSTING_PARAMS = {
    "maxIter": 15,
    "maxDepth": 3,
    "stepSize": 0.25,
    "minInstancesPerNode": 10,
    "checkpointInterval": -1,
}
_OTHER_GROUP = 2


@dataclass(frozen=True)
class ReweighedBoosting:
    """Gradient-boosted trees with Kamiran and Calders (2012) sample weights computed from the training data."""

    strength: float
    seed: int

    def weights(
        self, counts: dict[tuple[int, int], int]
    ) -> dict[tuple[int, int], float]:
        """Return `(P(group) * P(label) / P(group, label)) ** strength` for each group and label."""
        group_counts, label_counts = Counter(), Counter()
        for (group, label), count in counts.items():
            group_counts[group] += count
            label_counts[label] += count
        expected = {
            (group, label): group_counts[group]
            * label_counts[label]
            / group_counts.total()
            for group, label in counts
        }
        return {
            cell: (expected[cell] / count) ** self.strength
            for cell, count in counts.items()
        }

    def fit(self, df: DataFrame) -> MllibModel:
        weights = {
            2 * group + label: weight
            for (group, label), weight in self.weights(
                _count_by_group_and_label(df)
            ).items()
        }
        weighted_df = df.withColumn(
            "_weight",
            map_lookup((2 * col("_group") + col("label")).cast("int"), weights),
        )
        return fit_estimator(
            GBTClassifier(weightCol="_weight", seed=self.seed, **BOOSTING_PARAMS),
            weighted_df,
        )


@dataclass(frozen=True)
class FairModelSelection:
    """The refitted best `model`, with all candidates' out-of-fold `predictions`, `report` and sample `weights`."""

    model: Ensemble
    predictions: DataFrame
    report: DataFrame
    weights: DataFrame


def select_fair_model(
    df: DataFrame,
    target: str,
    numeric_columns: Sequence[str],
    categorical_columns: Sequence[str],
    sensitive_column: str,
    groups: tuple[str, str],
    min_parity: float = MIN_FAIR_PARITY,
    n_folds: int = 3,
    seed: int = DEFAULT_SEED,
) -> FairModelSelection:
    """Select the weighting with the best AUC among those with a `parity_ratio` of at least `min_parity`.

    Falls back to the highest ratio if none qualifies. The ratio is the lower selection rate of the two `groups`
    divided by the higher. All other rows form a third group for weighting.
    """
    spark = df.sparkSession
    labels = fit_label_mapping(df, target).require_binary()
    group_expr = coalesce(
        map_lookup(
            column(sensitive_column),
            {value: group_id for group_id, value in enumerate(groups)},
        ),
        lit(_OTHER_GROUP),
    )
    labeled_df = df.filter(labels.is_known()).withColumn("_group", group_expr)
    layout = fit_layout(
        labeled_df, numeric_columns, categorical_columns, max_indicators=0
    )
    examples = Examples.of_table(
        labeled_df, layout, seed, label=labels.encoded(), keep=["_group"]
    )
    validator = CachingCrossValidator(
        FoldedExamples(examples, fold_from_position(n_folds), "median", seed=seed)
    )
    learners = {
        name: ReweighedBoosting(strength, seed)
        for name, strength in REWEIGHING_STRENGTHS.items()
    }
    configs = {
        name: Config(name, CUSTOM_FAMILY, learner=learner)
        for name, learner in learners.items()
    }
    scored_df = validator.cross_validate(list(configs.values())).withColumnRenamed(
        "name", "candidate"
    )
    predictions = materialize(
        scored_df.join(examples.rows.select("row_id", "_group"), "row_id")
    )

    selection_rates = {
        f"{prefix}_rate": avg(
            when(col("_group") == group_id, metrics.predicted_class())
        )
        for group_id, prefix in enumerate(["first", "second", "rest"])
    }
    parity_ratio = try_divide(
        least("first_rate", "second_rate"), greatest("first_rate", "second_rate")
    )
    report = materialize(
        measure(predictions, ["candidate"], **selection_rates)
        .withColumn(
            "parity_ratio",
            when((col("first_rate") + col("second_rate")).isNotNull(), parity_ratio),
        )
        .withColumn("is_fair", coalesce(col("parity_ratio") >= min_parity, lit(False)))
    )
    ranking_score = when(col("is_fair"), col("auc")).otherwise(col("parity_ratio"))
    best = report.orderBy(
        desc("is_fair"), ranking_score.desc_nulls_last(), "candidate"
    ).first()
    if best is None:
        raise ValueError(
            f"No candidate could be validated on this table: {validator.errors()}"
        )

    counts = _count_by_group_and_label(examples.rows)
    group_names = [*map(str, groups), None]
    weights = [
        (name, group_names[group_id], label, weight)
        for name, learner in learners.items()
        for (group_id, label), weight in learner.weights(counts).items()
    ]
    fitted_models = refit(validator.data, layout, [configs[best.candidate]])
    return FairModelSelection(
        Ensemble(SchemaAlignment.of(df, layout.columns), fitted_models, labels),
        predictions.select("candidate", "row_id", col("score").alias("probability")),
        report.withColumn("chosen", col("candidate") == best.candidate),
        create_small_df(
            spark, weights, "candidate string, group string, label int, weight double"
        ),
    )


def _count_by_group_and_label(df: DataFrame) -> dict[tuple[int, int], int]:
    return {
        (group, int(label)): n
        for group, label, n in sorted(df.groupBy("_group", "label").count().collect())
    }
