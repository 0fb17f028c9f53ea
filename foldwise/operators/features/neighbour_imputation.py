"""K-nearest-neighbour (KNN) imputation that allows missing values in the training rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    bit_count,
    coalesce,
    col,
    explode,
    getbit,
    lit,
    size,
    sqrt,
    transform,
    when,
)

from foldwise.functions.columns import integers, aliased
from foldwise.functions.missing import finite
from foldwise.operators.learning.neighbours import NeighbourIndex, neighbour_sort_order
from foldwise.operators.relational.ordering import top_k
from foldwise.operators.tables.statistics import summarize_numeric_columns
from foldwise.runtime import collect_bounded, together

MAX_COORDINATES = 30
MAX_PATTERNS = 256


def impute_from_neighbours(
    train_df: DataFrame,
    df: DataFrame,
    target_col: str,
    feature_cols: Sequence[str],
    k: int = 3,
) -> DataFrame:
    """Impute `target_col` with the mean of the `k` nearest donors, returning it with `row_id` and `source`.

    Features are scaled by their training standard deviation. Distances use the features present in both
    rows, rescaled to the full feature count. This distance is Euclidean for a fixed set of shared features,
    so each such set gets its own search space. Rows with no donor fall back to the training mean.
    """
    if len(feature_cols) > MAX_COORDINATES:
        raise ValueError(f"At most {MAX_COORDINATES} coordinates can be compared.")
    summaries = summarize_numeric_columns(train_df, [*feature_cols, target_col])
    scaled_cols = [
        finite(name) / (summaries[name].deviation or 1.0) for name in feature_cols
    ]
    pattern = sum(
        value.isNotNull().cast("int") * 2**bit for bit, value in enumerate(scaled_cols)
    )
    search_cols = aliased(
        label=finite(target_col), point=array(*scaled_cols), pattern=pattern
    )
    donors_df = train_df.select("row_id", *search_cols).filter(col("label").isNotNull())
    missing_df = df.select("row_id", *search_cols).filter(col("label").isNull())

    donor_patterns, query_patterns = together(
        train_df.sparkSession,
        lambda: _collect_missingness_patterns(donors_df),
        lambda: _collect_missingness_patterns(missing_df),
    )
    row_pattern = col("pattern")
    points_df = donors_df.withColumn("asker", explode(query_patterns)).withColumn(
        "shared", row_pattern.bitwiseAND(col("asker"))
    )
    shared_masks = array_distinct(
        transform(
            donor_patterns, lambda donor_pattern: donor_pattern.bitwiseAND(row_pattern)
        )
    )
    queries_df = missing_df.withColumn("asker", row_pattern).withColumn(
        "shared", explode(shared_masks)
    )

    candidates_df = NeighbourIndex.build(
        _project_to_shared_coordinates(points_df), k
    ).search(_project_to_shared_coordinates(queries_df))
    nearest_df = top_k(candidates_df, ["row_id"], neighbour_sort_order(), k)
    fill_values_df = nearest_df.groupBy("row_id").agg(avg("label").alias("_fill"))
    value = coalesce(finite(target_col), col("_fill"), lit(summaries[target_col].mean))
    source = when(finite(target_col).isNotNull(), "own").when(
        col("_fill").isNotNull(), "neighbours"
    )
    return df.join(fill_values_df, "row_id", "left").select(
        "row_id", value.alias(target_col), source.otherwise("mean").alias("source")
    )


def _collect_missingness_patterns(df: DataFrame) -> Column:
    pattern_rows = collect_bounded(
        df.select("pattern").distinct(), "patterns of missing coordinates", MAX_PATTERNS
    )
    return integers(pattern for (pattern,) in pattern_rows)


def _project_to_shared_coordinates(df: DataFrame) -> DataFrame:
    """Project rows onto their `shared` coordinates, keying the search space by that mask and the query pattern."""
    shared_mask = col("shared")
    scale_factor = sqrt(size("point") / bit_count(shared_mask))
    features = transform(
        "point",
        lambda value, bit: when(
            getbit(shared_mask, bit) == 1, value * scale_factor
        ).otherwise(0.0),
    )
    space_id = col("asker").cast("bigint") * 2**MAX_COORDINATES + shared_mask
    return df.filter(shared_mask != 0).select(
        "row_id", "label", *aliased(space=space_id, features=features)
    )
