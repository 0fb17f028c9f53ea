"""Score distributions: histograms, kernel density estimates, and within-fold variation."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    rint,
    sequence,
    stddev_samp,
)

from foldwise.functions.columns import aliased
from foldwise.functions.numeric import round_for_comparison
from foldwise.operators.experiments.trials import explode_fold_scores
from foldwise.operators.relational.joins import Lookup
from foldwise.runtime import materialize

# Scores in each cell of width bandwidth / CELLS_PER_BANDWIDTH are replaced by their mean, which changes the
# density by less than 0.1% of its peak. A kernel's contribution is negligible beyond KERNEL_RADIUS bandwidths.
CELLS_PER_BANDWIDTH = 12
KERNEL_RADIUS = 9


class ScoreDistribution:
    """The score distribution of each group with at least two distinct scores."""

    def __init__(self, trials: DataFrame, by: Sequence[str]):
        scores = materialize(trials.select(*by, "score"))
        scott_bandwidth = stddev_samp("score") * F.pow(F.count("*"), -1 / 5)
        group_stats = scores.groupBy(*by).agg(
            *aliased(
                n_all=F.count("*"),
                low=F.min("score"),
                high=F.max("score"),
                bandwidth=scott_bandwidth,
            )
        )
        self._by = list(by)
        self._spans = Lookup.of(group_stats.filter(col("low") < col("high")))
        self._scores = self._spans.attach(scores, by, "inner")

    def histogram(self, n_bins: int = 20) -> DataFrame:
        """Return index `point`, left edge `x` and `n_scores` per group and equal-width bin, including empty bins."""
        low = col("low")
        score_range = col("high") - col("low")
        bin_index = least(
            floor(round_for_comparison(n_bins * (col("score") - low) / score_range)),
            lit(n_bins - 1),
        )
        counts = self._scores.groupBy(
            *self._by, bin_index.cast("int").alias("point")
        ).agg(F.count("*").alias("n_scores"))
        edges = self._points(n_bins).select(
            *self._by, "point", (low + col("point") * score_range / n_bins).alias("x")
        )
        return edges.join(counts, [*self._by, "point"], "left").fillna(0, ["n_scores"])

    def density(self, n_points: int = 500, margin: float = 0.05) -> DataFrame:
        """Estimate a Gaussian kernel `density` with Scott's bandwidth, at evenly spaced `x` across each group's range.

        Scores are pre-aggregated into narrow cells, so the cost per point does not grow with the number of scores.
        """
        bandwidth = col("bandwidth")
        centre = col("centre")
        start = col("low") - margin
        spacing = (col("high") + margin - start) / (n_points - 1)
        x = start + col("point") * spacing
        cell_index = rint((col("score") - col("low")) / bandwidth * CELLS_PER_BANDWIDTH)
        cells = self._scores.groupBy(*self._by, cell_index).agg(
            *aliased(n=F.count("*"), centre=avg("score"))
        )

        first_point = greatest(
            floor((centre - KERNEL_RADIUS * bandwidth - start) / spacing), lit(0)
        )
        last_point = least(
            ceil((centre + KERNEL_RADIUS * bandwidth - start) / spacing),
            lit(n_points - 1),
        )
        kernel = exp(-F.pow((x - centre) / bandwidth, 2) / 2) / (
            bandwidth * math.sqrt(math.tau)
        )
        densities = (
            self._spans.attach(cells, self._by)
            .withColumn(
                "point",
                explode(sequence(first_point.cast("int"), last_point.cast("int"))),
            )
            .groupBy(*self._by, "point")
            .agg(F.sum(col("n") / col("n_all") * kernel).alias("density"))
        )
        grid = self._points(n_points).select(*self._by, "point", x.alias("x"))
        return grid.join(densities, [*self._by, "point"], "left").fillna(
            0.0, ["density"]
        )

    def _points(self, count: int) -> DataFrame:
        return self._spans.table.withColumn(
            "point", explode(sequence(lit(0), lit(count - 1)))
        )


def within_fold_sensitivity(trials: DataFrame, by: Sequence[str]) -> DataFrame:
    """Measure how much the score varies across configurations when the fold is held fixed.

    `sensitivity` is the mean per-fold sample standard deviation, over folds with at least two values.
    """
    fold_stats = (
        explode_fold_scores(trials, by)
        .groupBy(*by, "fold")
        .agg(*aliased(n_values=F.count("*"), deviation=stddev_samp("fold_score")))
        .filter(col("n_values") >= 2)
    )
    return fold_stats.groupBy(*by).agg(
        *aliased(
            n_folds=F.count("*").cast("int"),
            n_values=F.sum("n_values"),
            sensitivity=avg("deviation"),
            max_deviation=F.max("deviation"),
        )
    )
