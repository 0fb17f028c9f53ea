"""Filling and standardizing, learned for every split from its own training rows."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import astuple, dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_prepend, col, count, posexplode, size, var_pop

from foldwise.functions.columns import double_array, double_sql
from foldwise.functions.missing import finite, finite_sql
from foldwise.operators.learning.configs import Split
from foldwise.operators.learning.examples import Examples
from foldwise.operators.relational.leave_out import (
    medians_without_each,
    leave_one_out_modes,
)
from foldwise.operators.tables.sampling import HOLDOUT
from foldwise.runtime import collect_bounded

FILL_STRATEGIES = ("mean", "median", "most_frequent")


@dataclass(frozen=True)
class Preparation:
    """The feature positions that a model sees, each with its fill value, centre and scale."""

    positions: np.ndarray
    fill: np.ndarray
    centre: np.ndarray
    scale: np.ndarray

    def apply(self, features: np.ndarray) -> np.ndarray:
        """Prepare a matrix inside a task."""
        chosen = features.take(self.positions, axis=1).astype(float, copy=False)
        np.copyto(chosen, self.fill, where=~np.isfinite(chosen))
        chosen -= self.centre
        chosen /= self.scale
        return chosen

    def transform(self, df: DataFrame) -> DataFrame:
        """Prepare the `features` column of a table."""
        values = (
            f"(coalesce({finite_sql(f'get(features, {position})')}, {fill}) - {centre}) / {scale}"
            for position, fill, centre, scale in zip(
                self.positions,
                *(
                    map(double_sql, each)
                    for each in (self.fill, self.centre, self.scale)
                ),
            )
        )
        return df.withColumn("features", double_array(values))

    def narrowed(self, wanted: np.ndarray) -> "Preparation":
        """The same for those of its positions at which `wanted` is true."""
        return Preparation(
            *(values[wanted[self.positions]] for values in astuple(self))
        )


@dataclass(frozen=True)
class TrainingSetSummary:
    """What is known about the training rows of one split."""

    n_rows: int
    label_sum: float
    preparation: Preparation

    @property
    def width(self) -> int:
        return len(self.preparation.positions)

    @property
    def has_both_classes(self) -> bool:
        return 0 < self.label_sum < self.n_rows

    def class_weights(self, setting: str | dict | None) -> tuple[float, float]:
        """The row weights of classes 0 and 1 under a `class_weight` setting."""
        if isinstance(setting, str):
            return self.n_rows / (2 * (self.n_rows - self.label_sum)), self.n_rows / (
                2 * self.label_sum
            )
        return float((setting or {}).get("0", 1)), float((setting or {}).get("1", 1))

    def total_weight(self, setting: str | dict | None) -> float:
        """What all rows weigh together under a `class_weight` setting."""
        negative, positive = self.class_weights(setting)
        return negative * (self.n_rows - self.label_sum) + positive * self.label_sum


def describe_training_sets(
    examples: Examples,
    rows: DataFrame,
    fill: str,
    standardize: bool,
    n_means: int = 0,
    only_gaps: bool = False,
) -> dict[Split, TrainingSetSummary]:
    """The training set of every split of `rows`, which are the examples with their `fold` and `n_means` more features.

    Moments are taken once per fold and merged, so the cost does not grow with the number of splits.
    Indicators are not scaled, and a feature without any training value becomes 0. With `only_gaps`, medians and
    modes are found only for the features that some row lacks.
    """
    if fill not in FILL_STRATEGIES:
        raise ValueError(f"Unknown fill strategy {fill!r}.")
    widths = {task: width + n_means for task, width in examples.widths.items()}
    n_indicators = sum(examples.indicators)
    first_mean = max(examples.widths.values(), default=0)
    moments = _compute_fold_moments(
        rows, widths, range(first_mean - n_indicators, first_mean)
    )
    folds = sorted(
        {HOLDOUT, *(fold for by_fold in moments.values() for fold in by_fold)}
    )
    wanted = (
        _find_positions_with_missing_values(examples, moments) if only_gaps else None
    )
    fills = (
        None
        if fill == "mean"
        else _compute_median_or_mode_fills(
            examples, rows, folds, fill, n_indicators + n_means, wanted
        )
    )

    training_sets = {}
    for task, by_fold in moments.items():
        for left_out in sorted({HOLDOUT, *by_fold}):
            parts = [
                part
                for fold, part in sorted(by_fold.items())
                if fold not in (left_out, HOLDOUT)
            ]
            stacked = np.reshape(parts, (len(parts), widths[task] + 1, 5))
            split = Split(task, left_out)
            given = None if fills is None else fills[split]
            training_sets[split] = _merge_moments(
                stacked, given, standardize, n_indicators, n_means
            )
    return training_sets


def _compute_fold_moments(
    rows: DataFrame, widths: dict[str, int], indicators: range
) -> dict[str, dict[int, np.ndarray]]:
    """Per task and fold: count, sum, variance, minimum and maximum of the label and then of each feature.

    The `indicators` are never missing or scaled. Only their sums matter, so their zeros are not aggregated.
    """
    cells = rows.select(
        "task", "fold", posexplode(array_prepend("features", col("label")))
    )
    if indicators:
        cells = cells.filter(
            ~(col("pos") - 1).between(indicators[0], indicators[-1]) | (col("col") != 0)
        )
    measures = (function("value") for function in (count, F.sum, var_pop, F.min, F.max))
    grouped = (
        cells.withColumn("value", finite("col"))
        .dropna()
        .groupBy("task", "fold", "pos")
        .agg(*measures)
    )
    moments = {task: {} for task in widths}
    for task, fold, position, *values in collect_bounded(
        grouped, "features over all tasks and folds"
    ):
        if fold not in moments[task]:
            moments[task][fold] = np.tile(
                [0, 0, 0, np.inf, -np.inf], (widths[task] + 1, 1)
            )
        moments[task][fold][position] = values
    return moments


def _find_positions_with_missing_values(
    examples: Examples, moments: dict[str, dict[int, np.ndarray]]
) -> list[int]:
    positions = set()
    for task, by_fold in moments.items():
        n_known = sum(part[1:, 0] for part in by_fold.values())
        positions.update(np.flatnonzero(n_known < examples.sizes[task]).tolist())
    return sorted(positions)


def _compute_median_or_mode_fills(
    examples: Examples,
    rows: DataFrame,
    folds: Sequence[int],
    fill: str,
    n_derived: int,
    wanted: list[int] | None,
) -> dict[Split, dict[int, float]]:
    """The median or commonest training value per split and numeric position, or per `wanted` one."""
    fills = defaultdict(dict)
    if wanted == []:
        return fills
    numbers = F.slice("features", 1, size("features") - n_derived)
    cells = rows.filter(col("fold") != HOLDOUT).select(
        "task", "fold", posexplode(numbers)
    )
    if wanted:
        cells = cells.filter(col("pos").isin(wanted))
    asked = (
        cells.withColumn("value", finite("col")),
        ["task", "pos"],
        "value",
        "fold",
        folds,
    )
    if fill == "median":
        chosen = medians_without_each(
            *asked, largest_group=max(examples.sizes.values(), default=0)
        )
    else:
        chosen = leave_one_out_modes(*asked)
    for task, position, values in collect_bounded(chosen, "features over all tasks"):
        for left_out, value in zip(folds, values):
            if value is not None:
                fills[Split(task, left_out)][position] = value
    return fills


def _merge_moments(
    parts: np.ndarray,
    fills: dict[int, float] | None,
    standardize: bool,
    n_indicators: int,
    n_means: int,
) -> TrainingSetSummary:
    """Merge the moments of some folds into those of the filled training set."""
    n_rows, label_sum = parts[:, 0, :2].sum(axis=0)
    counts, sums, variances, minima, maxima = np.moveaxis(parts[:, 1:], 2, 0)
    width = counts.shape[1]
    n_missing = n_rows - counts.sum(axis=0)
    total = sums.sum(axis=0)
    if fills is None:
        fill = total / np.maximum(counts.sum(axis=0), 1)
    else:
        fill = np.array([fills.get(position, 0.0) for position in range(width)])

    lowest = minima.min(axis=0, initial=np.inf)
    highest = maxima.max(axis=0, initial=-np.inf)
    fill = np.where(lowest == highest, lowest, fill)
    mean = np.where(lowest < highest, (total + n_missing * fill) / max(n_rows, 1), fill)
    scatter = (counts * (variances + (sums / np.maximum(counts, 1) - mean) ** 2)).sum(
        axis=0
    )
    deviation = np.sqrt((scatter + n_missing * (fill - mean) ** 2) / max(n_rows, 1))

    is_number = np.repeat(
        [True, False, True], [width - n_indicators - n_means, n_indicators, n_means]
    )
    kept = np.flatnonzero(is_number | (total > 0))
    is_scaled = is_number & standardize
    centre = np.where(is_scaled, mean, 0.0)
    scale = np.where(is_scaled & (lowest < highest), deviation, 1.0)
    return TrainingSetSummary(
        int(n_rows),
        float(label_sum),
        Preparation(kept, fill[kept], centre[kept], scale[kept]),
    )
