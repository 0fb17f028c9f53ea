"""Scaling, skew correction and binning of numeric columns, fitted on training data.

All transforms return null for missing inputs and for columns that had no finite training values.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    lit,
    log,
    log1p,
    signum,
    struct,
    when,
)

from foldwise.functions.columns import double_array_literal, map_lookup, aliased
from foldwise.functions.missing import finite
from foldwise.functions.numeric import (
    bin_index,
    population_stddev,
    yeo_johnson,
    yeo_johnson_inverse,
)
from foldwise.operators.relational.joins import join_lookup
from foldwise.operators.relational.quantiles import QUARTILES, equally_spaced_levels
from foldwise.operators.relational.reshape import melt
from foldwise.operators.tables.statistics import (
    column_quantiles,
    summarize_numeric_columns,
)

POWER_RANGE = (-2.0, 2.0)
POWER_GRID_STEPS = 16
EDGE_DECIMALS = 6


@dataclass(frozen=True)
class Scaler:
    """Applies `(x - centre) / scale` using each column's `(centre, scale)`. A scale of 0 is treated as 1."""

    parameters: dict[str, Sequence[float | None]]

    def scaled(self, name: str) -> Column:
        centre, scale = self.parameters[name]
        return (finite(name) - lit(centre)) / (scale or 1.0)

    def restored(self, name: str, value: Column) -> Column:
        centre, scale = self.parameters[name]
        return value * (scale or 1.0) + lit(centre)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({name: self.scaled(name) for name in self.parameters})


def fit_standard_scaler(df: DataFrame, columns: Sequence[str]) -> Scaler:
    """Fit a scaler that subtracts the mean and divides by the population standard deviation."""
    return Scaler(
        {
            name: (stats.mean, stats.deviation)
            for name, stats in summarize_numeric_columns(df, columns).items()
        }
    )


def fit_minmax_scaler(df: DataFrame, columns: Sequence[str]) -> Scaler:
    """Fit a scaler that maps the training range to [0, 1]. New data may fall outside that interval."""
    summaries = summarize_numeric_columns(df, columns).items()
    return Scaler(
        {
            name: (stats.minimum, _span(stats.minimum, stats.maximum))
            for name, stats in summaries
        }
    )


def fit_robust_scaler(df: DataFrame, columns: Sequence[str]) -> Scaler:
    """Fit a scaler that subtracts the median and divides by the interquartile range."""
    quartiles = column_quantiles(df, columns, QUARTILES).items()
    return Scaler(
        {name: (median, _span(q1, q3)) for name, (q1, median, q3) in quartiles}
    )


def rescale_within_groups(df: DataFrame, name: str, by: Sequence[str]) -> DataFrame:
    """Min-max scale a column to [0, 1] within each group, making scores comparable across datasets."""
    value = finite(name)
    keyed_df = df.withColumn("_group", struct(*by))
    ranges_df = keyed_df.groupBy("_group").agg(
        *aliased(_low=F.min(value), _span=F.max(value) - F.min(value))
    )
    scaled = (value - col("_low")) / when(col("_span") > 0, col("_span")).otherwise(1.0)
    return (
        join_lookup(keyed_df, ranges_df, ["_group"])
        .withColumn(name, scaled)
        .drop("_group", "_low", "_span")
    )


@dataclass(frozen=True)
class PowerScaler:
    """Applies a Yeo-Johnson transform to each column, followed by standardization."""

    powers: dict[str, float]
    scaler: Scaler

    def transform(self, df: DataFrame) -> DataFrame:
        transformed_columns = {
            name: yeo_johnson(finite(name), lit(power))
            for name, power in self.powers.items()
        }
        return self.scaler.transform(df.withColumns(transformed_columns))

    def restored(self, name: str, value: Column) -> Column:
        """Inverse-transform a value, such as a prediction of a transformed target, to the original scale."""
        return yeo_johnson_inverse(
            self.scaler.restored(name, value), lit(self.powers[name])
        )


def fit_power_scaler(
    df: DataFrame, columns: Sequence[str], tolerance: float = 0.001
) -> PowerScaler:
    """Estimate each column's maximum-likelihood power to within `tolerance`. Constant columns use a power of 1.

    The log-likelihood is concave in the power. Each pass evaluates a grid of powers for all columns, and the
    next pass refines the grid around each column's best point.
    """
    summaries = summarize_numeric_columns(df, columns)
    powers = dict.fromkeys(columns, 1.0)
    moments = {name: (stats.mean, stats.deviation) for name, stats in summaries.items()}
    min_power, max_power = POWER_RANGE
    grid_starts = {
        name: min_power for name, stats in summaries.items() if stats.deviation
    }
    grid_width = max_power - min_power
    while grid_starts and grid_width > 2 * tolerance:
        step = grid_width / POWER_GRID_STEPS
        grid_width = 2 * step
        for name, best in _find_max_likelihood_powers(df, grid_starts, step).collect():
            powers[name], moments[name] = best.power, (best.mean, best.deviation)
            grid_starts[name] = min(
                max(best.power - step, min_power), max_power - grid_width
            )
    return PowerScaler(powers, Scaler(moments))


@dataclass(frozen=True)
class SkewCorrection:
    """Log-transforms skewed columns. Left-skewed columns are first reflected about the training maximum."""

    skews: dict[str, float | None]
    maxima: dict[str, float | None]
    limit: float

    def rule(self, name: str) -> str:
        """Return the correction applied to a column: `log`, `reflect` or `none`."""
        skew = self.skews[name] or 0.0
        if abs(skew) <= self.limit:
            return "none"
        return "log" if skew > 0 else "reflect"

    def corrected(self, name: str) -> Column:
        value, rule = finite(name), self.rule(name)
        if rule == "none":
            return value
        log_input = value if rule == "log" else self.maxima[name] - value
        return log1p(when(log_input < 0, 0.0).otherwise(log_input))

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({name: self.corrected(name) for name in self.skews})


def fit_skew_correction(
    df: DataFrame, columns: Sequence[str], threshold: float = 1.0
) -> SkewCorrection:
    """Fit a correction for columns whose absolute skewness exceeds `threshold`."""
    summaries = summarize_numeric_columns(df, columns).items()
    skews = {name: stats.skew for name, stats in summaries}
    return SkewCorrection(
        skews, {name: stats.maximum for name, stats in summaries}, threshold
    )


@dataclass(frozen=True)
class Binner:
    """Assigns zero-based bin indices from interior bin edges. A value on an edge falls in the upper bin."""

    edges: dict[str, Sequence[float] | None]

    def bin(self, name: str) -> Column:
        edges = self.edges[name]
        if edges is None:
            return lit(None).cast("int")
        return bin_index(finite(name), double_array_literal(edges), len(edges))

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({f"{name}_bin": self.bin(name) for name in self.edges})


def fit_binner(
    df: DataFrame, columns: Sequence[str], n_bins: int = 5, strategy: str = "quantile"
) -> Binner:
    """Fit equal-frequency (`quantile`) or equal-width (`width`) bins, keeping only distinct interior edges."""
    if strategy not in ("quantile", "width"):
        raise ValueError(f"Unknown binning strategy {strategy!r}.")
    levels = equally_spaced_levels(n_bins)
    quantile_edges = (
        column_quantiles(df, columns, levels) if strategy == "quantile" else {}
    )
    edges = dict.fromkeys(columns)
    for name, stats in summarize_numeric_columns(df, columns).items():
        low, high = stats.minimum, stats.maximum
        if low is not None:
            candidate_edges = quantile_edges.get(name) or [
                low + level * (high - low) for level in levels
            ]
            rounded_edges = {round(edge, EDGE_DECIMALS) for edge in candidate_edges}
            edges[name] = sorted(edge for edge in rounded_edges if low < edge < high)
    return Binner(edges)


def _span(low: float | None, high: float | None) -> float | None:
    return None if low is None else high - low


def _find_max_likelihood_powers(
    df: DataFrame, grid_starts: dict[str, float], step: float
) -> DataFrame:
    """Return each column's maximum-likelihood power on the grid, with the moments of the transformed values."""
    value, power = col("value"), col("power")
    stddev = population_stddev("powered")
    log_likelihood = (power - 1) * avg("signed_log") - log(stddev)
    offsets = double_array_literal(
        index * step for index in range(POWER_GRID_STEPS + 1)
    )
    return (
        melt(df, [], list(grid_starts), finite)
        .dropna()
        .withColumn("start", map_lookup("column_name", grid_starts))
        .withColumn("signed_log", signum(value) * log1p(F.abs(value)))
        .withColumn("offset", explode(offsets))
        .withColumn("power", col("start") + col("offset"))
        .withColumn("powered", yeo_johnson(value, power))
        .groupBy("column_name", "power")
        .agg(*aliased(likelihood=log_likelihood, mean=avg("powered"), deviation=stddev))
        .groupBy("column_name")
        .agg(F.max(struct(finite("likelihood"), "power", "mean", "deviation")))
    )
