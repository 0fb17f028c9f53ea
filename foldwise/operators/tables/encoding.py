"""Categorical encoders. Lookup tables are kept as DataFrames to support high-cardinality columns."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, try_divide, when

from foldwise.functions.columns import map_lookup, aliased
from foldwise.functions.missing import present_text
from foldwise.functions.numeric import clip
from foldwise.operators.relational.joins import Lookup
from foldwise.operators.relational.ordering import ordered_scan
from foldwise.operators.relational.reshape import melt
from foldwise.runtime import collect_bounded

UNSEEN_CODE, MISSING_CODE = -1, -2
MAX_INDICATOR_COLUMNS = 10_000


def unpivot_categories(
    df: DataFrame, ids: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot `columns` into `column_name` and `category` rows, with missing categories as null."""
    return melt(df, ids, columns, present_text, value="category")


@dataclass(frozen=True)
class Vocabulary:
    """Each column's training categories, with their `code`, assigned in sorted order, and relative `frequency`."""

    entries: Lookup

    def sizes(self) -> dict[str, int]:
        """Return the cardinality of each column, omitting columns with no categories."""
        return dict(self.entries.table.groupBy("column_name").count().collect())

    def describe(self, unpivoted_df: DataFrame) -> DataFrame:
        """Add `code` and `frequency` to unpivoted categories: -1 and 0 if unseen, -2 and 0 if missing."""
        joined_df = self.entries.attach(unpivoted_df, ["column_name", "category"])
        return joined_df.withColumns(
            _fill_encoding_defaults(col("category"), col("code"), col("frequency"))
        )

    def encode(self, df: DataFrame, name: str, outputs: Mapping[str, str]) -> DataFrame:
        """Encode one column of a wide DataFrame. `outputs` maps output column names to `code` or `frequency`."""
        lookup_cols = aliased(
            _category=col("category"), _code=col("code"), _frequency=col("frequency")
        )
        lookup = self.entries.part(col("column_name") == name, *lookup_cols)
        encodings = _fill_encoding_defaults(
            col("_category"), col("_code"), col("_frequency")
        )
        return (
            lookup.attach(df.withColumn("_category", present_text(name)), ["_category"])
            .withColumns(
                {output: encodings[encoding] for output, encoding in outputs.items()}
            )
            .drop("_category", "_code", "_frequency")
        )


def fit_vocabulary(df: DataFrame, columns: Sequence[str]) -> Vocabulary:
    """Count and index the non-missing categories of all `columns` in one job."""
    counts = (
        unpivot_categories(df, [], columns)
        .dropna()
        .groupBy("column_name", "category")
        .count()
    )
    indexed_df = ordered_scan(
        counts, ["column_name"], ["category"], sums={"seen": col("count")}
    )
    encodings = aliased(
        code=col("position") - 1, frequency=col("count") / col("seen_total")
    )
    return Vocabulary(
        Lookup.of(indexed_df.select("column_name", "category", *encodings))
    )


@dataclass(frozen=True)
class CategoryEncoder:
    """Replaces each column with its ordinal code, and adds `<column>_frequency` for columns in `with_frequency`."""

    vocabulary: Vocabulary
    columns: Sequence[str]
    with_frequency: Sequence[str] = ()

    def transform(self, df: DataFrame) -> DataFrame:
        for name in self.columns:
            frequency_output = (
                {f"{name}_frequency": "frequency"}
                if name in self.with_frequency
                else {}
            )
            df = self.vocabulary.encode(df, name, {name: "code", **frequency_output})
        return df


def fit_ordinal_encoder(df: DataFrame, columns: Sequence[str]) -> CategoryEncoder:
    """Fit an encoder that maps each category to its index among the column's sorted training values."""
    return CategoryEncoder(fit_vocabulary(df, columns), list(columns))


def fit_frequency_encoder(
    df: DataFrame, columns: Sequence[str], min_values: int = 6, max_columns: int = 10
) -> CategoryEncoder:
    """Fit an ordinal encoder that also adds training frequencies for the highest-cardinality columns."""
    vocabulary = fit_vocabulary(df, columns)
    sizes = vocabulary.sizes()
    eligible_cols = sorted(
        (name for name in columns if sizes.get(name, 0) >= min_values),
        key=sizes.get,
        reverse=True,
    )
    return CategoryEncoder(vocabulary, list(columns), eligible_cols[:max_columns])


@dataclass(frozen=True)
class OneHotEncoder:
    """Replaces each column with one 0/1 indicator per category; all are 0 for a missing or unseen value."""

    categories: dict[str, list[str]]
    flag_unknown: bool = False

    def indicators(self) -> dict[str, Column]:
        """Build the indicator columns. Names include an index, since categories may differ only in case or spacing."""
        indicators = {}
        for name, categories in self.categories.items():
            text = present_text(name)
            for index, category in enumerate(categories):
                tokens = re.findall(r"[A-Za-z0-9]+", category)
                indicators["_".join([name, str(index), *tokens])] = text.eqNullSafe(
                    category
                ).cast("int")
            if self.flag_unknown:
                indicators[f"{name}_unknown"] = 1 - self.is_known(name).cast("int")
        return indicators

    def is_known(self, name: str) -> Column:
        """Return whether each row's value in the column is one of the encoded categories."""
        return coalesce(present_text(name).isin(self.categories[name]), lit(False))

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(self.indicators()).drop(*self.categories)


def fit_one_hot_encoder(
    df: DataFrame,
    columns: Sequence[str],
    drop_first: bool = False,
    flag_unknown: bool = False,
) -> OneHotEncoder:
    """Fit a one-hot encoder on the sorted training values. For high cardinality, use the sparse linear view instead."""
    if drop_first and flag_unknown:
        raise ValueError("A dropped category could not be told from an unknown one.")
    if not columns:
        return OneHotEncoder({})
    distinct_df = unpivot_categories(df, [], columns).dropna().distinct()
    rows = sorted(
        collect_bounded(
            distinct_df, "categories for indicator columns", MAX_INDICATOR_COLUMNS
        )
    )
    categories = {
        name: [category for column_name, category in rows if column_name == name]
        for name in columns
    }
    return OneHotEncoder(
        {name: values[int(drop_first) :] for name, values in categories.items()},
        flag_unknown,
    )


@dataclass(frozen=True)
class TargetEncoder:
    """Encodes a category as its mean 0/1 label, smoothed toward the global mean. Missing values form one category.

    `sums` holds row and positive-label counts per category and fold; `fold_sums` holds the same counts per fold.
    """

    name: str
    smoothing: float | None
    sums: Lookup
    fold_sums: dict[int, Sequence[int]]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the `encoded` column to new data, using statistics from the full training set."""
        totals = self.sums.part(
            col("_is_first"), "_category", "_all_rows", "_all_positives"
        )
        joined_df = totals.attach(
            df.withColumn("_category", _null_safe_join_key(self.name)), ["_category"]
        )
        encoded = self._shrunk(
            col("_all_rows"), col("_all_positives"), lit(self._mean_outside(None))
        )
        return joined_df.withColumn("encoded", encoded).drop(*self.sums.table.columns)

    def cross_transform(self, df: DataFrame) -> DataFrame:
        """Add the out-of-fold `encoded` column to the training data, excluding each row's own `fold`."""
        keyed_df = df.withColumns(
            {"_category": _null_safe_join_key(self.name), "_fold": col("fold")}
        )
        prior = map_lookup(
            "fold", {fold: self._mean_outside(fold) for fold in self.fold_sums}
        )
        n_rows, n_pos = (
            col(f"_all{name}") - col(name) for name in ("_rows", "_positives")
        )
        joined_df = self.sums.attach(keyed_df, ["_category", "_fold"])
        return joined_df.withColumn("encoded", self._shrunk(n_rows, n_pos, prior)).drop(
            *self.sums.table.columns
        )

    def _mean_outside(self, excluded_fold: int | None) -> float | None:
        counts = [
            sums for fold, sums in self.fold_sums.items() if fold != excluded_fold
        ]
        return (
            sum(n_pos for _, n_pos in counts) / sum(n_rows for n_rows, _ in counts)
            if counts
            else None
        )

    def _shrunk(self, n_rows: Column, n_pos: Column, prior: Column) -> Column:
        prior = prior.cast("double")
        mean = try_divide(n_pos, n_rows)
        variance_ratio = try_divide(mean * (1 - mean), prior * (1 - prior))
        weight = try_divide(
            n_rows,
            n_rows + (variance_ratio if self.smoothing is None else self.smoothing),
        )
        return clip(coalesce(weight * mean + (1 - weight) * prior, prior), 0.0, 1.0)


def fit_target_encoder(
    df: DataFrame, name: str, smoothing: float | None = None
) -> TargetEncoder:
    """Fit a target encoder on a DataFrame with a 0/1 `label` column and a `fold` column.

    The mean of a category with n rows has weight `n / (n + smoothing)`. If `smoothing` is None, the ratio of
    the category's label variance to the global variance is used, so pure categories are smoothed least.
    """
    category_window = Window.partitionBy("_category")
    sums = Lookup.of(
        df.groupBy(*aliased(_category=_null_safe_join_key(name), _fold=col("fold")))
        .agg(*aliased(_rows=count("*"), _positives=F.sum("label")))
        .withColumns(
            {
                "_all_rows": F.sum("_rows").over(category_window),
                "_all_positives": F.sum("_positives").over(category_window),
                "_is_first": col("_fold") == F.min("_fold").over(category_window),
            }
        )
    )
    fold_totals = collect_bounded(
        sums.table.groupBy("_fold").sum("_rows", "_positives"), "folds"
    )
    return TargetEncoder(
        name, smoothing, sums, {fold: totals for fold, *totals in fold_totals}
    )


def _null_safe_join_key(name: str) -> Column:
    """Wrap the column in a struct so that missing values match each other in a join."""
    return struct(present_text(name).alias("text"))


def _fill_encoding_defaults(
    category: Column, code: Column, frequency: Column
) -> dict[str, Column]:
    return {
        "code": coalesce(
            code, when(category.isNull(), MISSING_CODE).otherwise(UNSEEN_CODE)
        ),
        "frequency": coalesce(frequency, lit(0.0)),
    }
