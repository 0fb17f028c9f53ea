"""Encode and decode target classes, and join labels to features from a separate source."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from foldwise.functions.columns import ColumnOrName, column, map_lookup, aliased
from foldwise.functions.metrics import DEFAULT_THRESHOLD, predicted_class
from foldwise.functions.missing import missing_to_null
from foldwise.runtime import collect_bounded

MAX_CLASSES = 1_000


@dataclass(frozen=True)
class LabelMapping:
    """Maps each class of a target column to a numeric label, its zero-based index in `classes`."""

    target: str
    classes: Sequence

    def require_binary(self) -> "LabelMapping":
        if len(self.classes) != 2:
            raise ValueError(
                f"The target {self.target} must have two classes, not {len(self.classes)}."
            )
        return self

    def encoded(self) -> Column:
        """Return the numeric label, or null if the target is not a known class."""
        return map_lookup(
            self.target, {value: label for label, value in enumerate(self.classes)}
        )

    def decoded(self, label: ColumnOrName) -> Column:
        """Return the original class for a numeric label."""
        return map_lookup(label, dict(enumerate(self.classes)))

    def predicted(
        self, score: ColumnOrName, threshold: float = DEFAULT_THRESHOLD
    ) -> Column:
        """Return the positive (second) class where `score >= threshold`, otherwise the negative (first) class."""
        return self.decoded(predicted_class(score, threshold))

    def is_known(self) -> Column:
        """Return whether each row's target is a known class."""
        return column(self.target).isin(*self.classes)

    def transform(self, df: DataFrame) -> DataFrame:
        """Filter to rows with a known class and add the numeric `label` column."""
        return df.filter(self.is_known()).withColumn("label", self.encoded())


def fit_label_mapping(df: DataFrame, target: str) -> LabelMapping:
    """Index the target's distinct non-missing values in sorted order."""
    classes_df = (
        df.select(missing_to_null(target, df.schema[target].dataType))
        .dropna()
        .distinct()
    )
    return LabelMapping(
        target,
        sorted(
            value for (value,) in collect_bounded(classes_df, "classes", MAX_CLASSES)
        ),
    )


def match_labels(
    features_df: DataFrame, labels_df: DataFrame, join_key: str, mapping: LabelMapping
) -> DataFrame:
    """Full outer join features, one row per key, with any number of label records per key.

    Returns one row per key, with `n_reports` (the count of distinct valid label records), a `status` of
    `no_features`, `no_label`, `conflict` or `ok`, and the `label` when the status is `ok`. Label records are
    aggregated to one row per key first, so duplicates cannot cause join fan-out.
    """
    label = mapping.encoded()
    label_stats = (
        labels_df.distinct()
        .groupBy(join_key)
        .agg(
            *aliased(
                n_reports=count(label), _lowest=F.min(label), _highest=F.max(label)
            )
        )
    )
    status = (
        when(col("_has_features").isNull(), "no_features")
        .when(col("n_reports") == 0, "no_label")
        .when(col("_lowest") != col("_highest"), "conflict")
        .otherwise("ok")
    )
    return (
        features_df.withColumn("_has_features", lit(True))
        .join(label_stats, join_key, "full")
        .fillna(0, ["n_reports"])
        .withColumns({"status": status, "label": when(status == "ok", col("_lowest"))})
        .drop("_has_features", "_lowest", "_highest")
    )
