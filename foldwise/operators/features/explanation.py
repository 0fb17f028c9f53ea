"""Model-agnostic feature importance and attribution. Inputs need `row_id` and preprocessed `features`."""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    rint,
    sequence,
    xxhash64,
)

from foldwise.functions.columns import double_array, aliased, records
from foldwise.functions.numeric import population_stddev
from foldwise.operators.learning.models import Model
from foldwise.operators.relational.ordering import assign_random_positions
from foldwise.operators.tables.sampling import DEFAULT_SEED
from foldwise.runtime import materialize, get_target_parallelism

# Beyond this many decimal places, a mean depends on floating-point summation order.
_STABLE_DECIMALS = 14


def compute_permutation_importance(
    model: Model,
    df: DataFrame,
    n_features: int,
    metric: Column,
    n_repeats: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute the drop in an aggregate `metric` when each feature is permuted across all rows.

    Returns one row per `feature` index with `n_rows`, the baseline metric (`base`), and the mean
    (`importance`) and population standard deviation of the drop across repeats. Each permutation is
    implemented as a join between two random orderings of the rows.
    """
    df = materialize(df.select("row_id", "label", "features"))
    n_rows, baseline = model.with_score(df).agg(count("*"), metric).collect()[0]

    repeated_df = df.withColumn("repeat", explode(sequence(lit(1), lit(n_repeats))))
    donors_df = assign_random_positions(
        repeated_df, "row_id", col("repeat") + seed, by=["repeat"]
    )
    permuted_features = double_array(
        f"if(feature = {index}, donated[{index}], features[{index}])"
        for index in range(n_features)
    )
    permuted_df = (
        assign_random_positions(df, "row_id", seed)
        .join(
            donors_df.select("position", "repeat", col("features").alias("donated")),
            "position",
        )
        .repartition(get_target_parallelism(df.sparkSession), "position")
        .withColumn("feature", explode(sequence(lit(0), lit(n_features - 1))))
        .withColumn("features", permuted_features)
        .withColumn(
            "row_id",
            (col("position") * n_repeats + col("repeat")) * n_features + col("feature"),
        )
    )
    losses_df = (
        model.with_score(permuted_df)
        .groupBy("feature", "repeat")
        .agg((baseline - metric).alias("loss"))
    )
    return losses_df.groupBy("feature").agg(
        *aliased(
            n_rows=lit(n_rows).cast("bigint"),
            base=lit(baseline),
            importance=F.round(avg("loss"), _STABLE_DECIMALS),
            importance_std=F.round(population_stddev("loss"), _STABLE_DECIMALS),
        )
    )


def shapley_contributions(
    model: Model,
    df: DataFrame,
    background: Sequence[Sequence[float]],
    n_permutations: int = 20,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each row's `score`, `base_value` and estimated Shapley value per feature (`contributions`).

    A coalition's value is the mean score with the remaining features taken from each `background` row.
    Each of the `n_permutations` feature orderings is traversed forwards and backwards, so a row's
    contributions sum exactly to its score minus the base value. All rows share the same permutations,
    which makes every estimate a fixed weighted sum of scores.
    """
    n_features = len(background[0])
    coalition_samples = [
        (
            list(coalition),
            list(map(float, background_row)),
            (weights / len(background)).tolist(),
        )
        for coalition, weights in _coalition_weights(
            n_features, n_permutations, seed
        ).items()
        for background_row in background
    ]
    schema = "members array<boolean>, others array<double>, weights array<double>"
    masked_features = double_array(
        f"if(members[{index}], features[{index}], others[{index}])"
        for index in range(n_features)
    )
    scored_df = model.with_score(
        df.select(col("row_id").alias("explained"), "features")
        .repartition(get_target_parallelism(df.sparkSession), "explained")
        .select("*", inline(records(coalition_samples, schema)))
        .withColumn("features", masked_features)
        .withColumn("row_id", xxhash64("explained", "members", "others"))
    )
    *contributions, base_value, score = (
        expr(f"sum(score * weights[{index}])") for index in range(n_features + 2)
    )
    # Round off the floating-point cancellation error left on features that have no effect.
    rounded = array(
        *(
            rint(value * 10.0**_STABLE_DECIMALS) / 10.0**_STABLE_DECIMALS + 0.0
            for value in contributions
        )
    )
    return scored_df.groupBy(col("explained").alias("row_id")).agg(
        *aliased(score=score, base_value=base_value, contributions=rounded)
    )


def _coalition_weights(
    n_features: int, n_permutations: int, seed: int
) -> dict[tuple[bool, ...], np.ndarray]:
    """Map each coalition to its weights in the per-feature estimates, the base value and the full score."""
    rng = np.random.default_rng(seed)
    permutations = [rng.permutation(n_features) for _ in range(n_permutations)]
    weights = defaultdict(lambda: np.zeros(n_features + 2))
    weights[(False,) * n_features][n_features] = weights[(True,) * n_features][
        n_features + 1
    ] = 1.0
    for permutation in [
        *permutations,
        *(permutation[::-1] for permutation in permutations),
    ]:
        coalition = [False] * n_features
        for feature in permutation:
            weights[tuple(coalition)][feature] -= 1 / (2 * n_permutations)
            coalition[feature] = True
            weights[tuple(coalition)][feature] += 1 / (2 * n_permutations)
    return weights
