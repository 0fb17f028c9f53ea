"""Compute the area under the ROC curve (AUC) for any number of groups in one job."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    percentile_approx,
    try_divide,
    xxhash64,
)
from pyspark.sql.types import StructType

from foldwise.functions.columns import double_array_literal, aliased
from foldwise.operators.relational.ordering import BLOCK_COLUMN, assign_range_blocks
from foldwise.runtime import collect_bounded, get_target_parallelism

# Number of evenly spaced quantiles that summarise each class. Including the sketch's own error,
# the estimate is within 1 / SKETCH_POINTS + 2 / SKETCH_ACCURACY of the exact AUC.
SKETCH_POINTS = 1_000
SKETCH_ACCURACY = 5_000
# Average number of distinct scores per block in `two_pass_auc`.
SCORES_PER_BLOCK = 50_000
HISTOGRAM_SCHEMA = f"{BLOCK_COLUMN} int, tally binary"

_BATCHES_PER_HISTOGRAM = 50
_HISTOGRAM_DTYPE = np.dtype(
    [("score", "<f8"), ("positives", "<i4"), ("negatives", "<i4")]
)


def roc_auc(predictions: DataFrame, by: Sequence[str], **sums: Column) -> DataFrame:
    """Compute `n_positive`, `n_negative` and the exact `auc` per group. `auc` is null if a class is absent.

    AUC is the fraction of positive-negative pairs in which the positive scores higher; ties count as half.
    `sums` are extra expressions to sum per group, over each `score` and its `positives` and `negatives` counts.
    """
    positives = col("label").cast("bigint")
    return auc_from_counts(
        predictions.withColumns({"positives": positives, "negatives": 1 - positives}),
        by,
        **sums,
    )


def auc_from_counts(counts: DataFrame, by: Sequence[str], **sums: Column) -> DataFrame:
    """Compute `roc_auc` from rows of `positives` and `negatives` counts with a `score` of any orderable type.

    Pairs are counted within each score, then within each block of adjacent scores, then across a
    group's blocks, so no task sorts a whole group.
    """
    per_score = _count_tied_pairs(counts, by).withColumns(sums)
    per_block = _merge_pair_counts(
        assign_range_blocks(per_score, by, ["score"]),
        [*by, BLOCK_COLUMN],
        "score",
        *sums,
    )
    return _merge_pair_counts(per_block, by, BLOCK_COLUMN, *sums).select(
        *by,
        *sums,
        *aliased(
            n_positive=col("positives"),
            n_negative=col("negatives"),
            auc=_concordant_pair_ratio(),
        ),
    )


def two_pass_auc(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the same exact `auc` per group as `roc_auc`, for numeric scores that are cheap to scan twice.

    The first pass samples the boundaries of the score blocks. In the second, tasks count the classes per
    score and shuffle one array per group and block, whereas `roc_auc` shuffles one row per score three times.
    """
    score = coalesce(col("score").cast("double"), lit(-np.inf))
    columns = aliased(
        _group=xxhash64(lit(0), *by), label=col("label").cast("int"), score=score
    )
    rows = predictions.select(*by, *columns)
    boundaries = defaultdict(list)
    sampled_scores = (
        rows.filter(xxhash64("score") % SCORES_PER_BLOCK == 0)
        .select("_group", "score")
        .distinct()
    )
    for group, boundary in collect_bounded(sampled_scores, "blocks of scores"):
        boundaries[group].append(boundary)
    build_histograms = partial(
        _iter_histograms,
        list(by),
        {group: np.sort(values) for group, values in boundaries.items()},
    )
    return auc_from_histograms(
        rows.mapInArrow(build_histograms, _keyed(rows, by, HISTOGRAM_SCHEMA)), by
    )


def build_block_histograms(
    scores: np.ndarray,
    is_positive: np.ndarray,
    is_negative: np.ndarray,
    borders: Sequence[float],
) -> dict[str, pa.Array]:
    """Build `HISTOGRAM_SCHEMA` columns for a task's part of a group. All tasks must use the same sorted `borders`."""
    distinct_scores, score_indices = np.unique(scores, return_inverse=True)
    histogram = np.empty(len(distinct_scores), _HISTOGRAM_DTYPE)
    histogram["score"] = distinct_scores
    histogram["positives"], histogram["negatives"] = np.bincount(
        score_indices, is_positive
    ), np.bincount(score_indices, is_negative)
    blocks, starts = np.unique(
        np.searchsorted(borders, distinct_scores), return_index=True
    )
    serialized = [chunk.tobytes() for chunk in np.split(histogram, starts[1:])]
    return {BLOCK_COLUMN: pa.array(blocks, pa.int32()), "tally": pa.array(serialized)}


def auc_from_histograms(histograms: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's exact `auc` from the `build_block_histograms` output for all its scores."""
    counts_schema = _keyed(
        histograms,
        [*by, BLOCK_COLUMN],
        "positives bigint, negatives bigint, pairs_won double",
    )
    per_block = (
        histograms.repartition(
            get_target_parallelism(histograms.sparkSession), *by, BLOCK_COLUMN
        )
        .groupBy(*by, BLOCK_COLUMN)
        .applyInArrow(_count_pairs_in_block, counts_schema)
    )
    return _merge_pair_counts(per_block, by, BLOCK_COLUMN).select(
        *by, _concordant_pair_ratio().alias("auc")
    )


def approximate_auc(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Approximate `roc_auc` to within 0.0015 from a quantile sketch of each class, with one scan and no sort.

    Quantiles adapt to the scores, so the bound holds even if they cluster at the extremes or have low cardinality.
    """
    probabilities = double_array_literal(
        (index + 0.5) / SKETCH_POINTS for index in range(SKETCH_POINTS)
    )
    sketches = predictions.groupBy(*by, "label").agg(
        *aliased(
            n_rows=count("*"),
            points=percentile_approx("score", probabilities, SKETCH_ACCURACY),
        )
    )
    # Each point represents an equal fraction of its class; weighting by the full class size keeps counts integral.
    points = sketches.select(
        *by,
        *aliased(
            positives=col("n_rows") * col("label"),
            negatives=col("n_rows") * (1 - col("label")),
        ),
        explode("points").alias("score"),
    )
    return _merge_pair_counts(_count_tied_pairs(points, by), by, "score").select(
        *by,
        (col("positives") / SKETCH_POINTS).cast("bigint").alias("n_positive"),
        (col("negatives") / SKETCH_POINTS).cast("bigint").alias("n_negative"),
        _concordant_pair_ratio().alias("auc"),
    )


def _keyed(df: DataFrame, by: Sequence[str], fields: str) -> StructType:
    return StructType([*df.select(*by).schema, *StructType.fromDDL(fields)])


def _iter_histograms(
    by: Sequence[str],
    borders: Mapping[int, np.ndarray],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the class counts of each distinct score, per group and block, for each chunk of batches."""
    for chunk in batched(batches, _BATCHES_PER_HISTOGRAM):
        grouped = pa.Table.from_batches(chunk).group_by(
            [*by, "_group"], use_threads=False
        )
        groups = grouped.aggregate([("score", "list"), ("label", "list")])
        for index, group in enumerate(groups["_group"].to_pylist()):
            scores = groups["score_list"][index].values.to_numpy()
            labels = groups["label_list"][index].values
            class_masks = (
                labels.fill_null(0).to_numpy(),
                1 - labels.fill_null(1).to_numpy(),
            )
            blocks = build_block_histograms(
                scores, *class_masks, borders.get(group, [])
            )
            keys = groups.select([*by, "_group"]).take(
                np.full(len(blocks[BLOCK_COLUMN]), index)
            )
            table = keys.append_column(
                BLOCK_COLUMN, blocks[BLOCK_COLUMN]
            ).append_column("tally", blocks["tally"])
            yield from table.drop_columns("_group").to_batches()


def _count_pairs_in_block(block: pa.Table) -> pa.Table:
    histogram = np.frombuffer(b"".join(block["tally"].to_pylist()), _HISTOGRAM_DTYPE)
    _, score_indices = np.unique(histogram["score"], return_inverse=True)
    positives, negatives = (
        np.bincount(score_indices, histogram[name])
        for name in ("positives", "negatives")
    )
    return (
        block.drop_columns("tally")
        .slice(0, 1)
        .append_column("positives", pa.array([int(positives.sum())]))
        .append_column("negatives", pa.array([int(negatives.sum())]))
        .append_column(
            "pairs_won",
            pa.array([(positives * (negatives.cumsum() - negatives / 2)).sum()]),
        )
    )


def _class_sums() -> list[Column]:
    return aliased(positives=F.sum("positives"), negatives=F.sum("negatives"))


def _count_tied_pairs(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    per_score = counts.groupBy(*by, "score").agg(*_class_sums())
    return per_score.withColumn("pairs_won", col("positives") / 2 * col("negatives"))


def _merge_pair_counts(
    partial_counts: DataFrame, by: Sequence[str], order: str, *sums: str
) -> DataFrame:
    """Merge ordered partial counts: a row's positives also form concordant pairs with all earlier rows' negatives."""
    running_window = (
        Window.partitionBy(*by)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    negatives_below = (F.sum("negatives").over(running_window) - col("negatives")).cast(
        "double"
    )
    merged = partial_counts.withColumn(
        "pairs_won", col("pairs_won") + col("positives") * negatives_below
    )
    return merged.groupBy(*by).agg(
        *_class_sums(), *(F.sum(name).alias(name) for name in ("pairs_won", *sums))
    )


def _concordant_pair_ratio() -> Column:
    return try_divide(
        col("pairs_won"), col("positives").cast("double") * col("negatives")
    )
