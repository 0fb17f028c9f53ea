"""Design matrices for different model families, built from a single feature specification."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, when

from foldwise.functions.columns import map_lookup, aliased
from foldwise.functions.missing import finite
from foldwise.operators.relational.reshape import melt, union_all
from foldwise.operators.tables.encoding import (
    Vocabulary,
    unpivot_categories,
    fit_ordinal_encoder,
    fit_vocabulary,
)
from foldwise.operators.tables.imputation import MISSING_TEXT, fit_imputer
from foldwise.operators.tables.scaling import fit_minmax_scaler
from foldwise.operators.tables.stages import Chain, StageRecipe, fit_stage
from foldwise.runtime import create_small_df, together


@dataclass(frozen=True)
class FeatureView:
    """A fitted preprocessing pipeline and the layout of its design matrix.

    Each `dense` column takes one slot (matrix column). Each `one_hot` column takes one slot per category seen
    in training. A row sets only one of these, so the per-row cost is independent of cardinality.
    """

    preparation: Chain
    dense: Sequence[str]
    one_hot: dict[str, int] = field(default_factory=dict)
    vocabulary: Vocabulary | None = None

    def transform(self, df: DataFrame) -> DataFrame:
        """Apply preprocessing, keeping one column per feature."""
        return self.preparation.transform(df)

    def cells(self, df: DataFrame, key: str) -> DataFrame:
        """Return the matrix in coordinate (COO) format, with a `slot` and `value` per row and feature.

        An unseen one-hot category has a null slot and a value of 0.
        """
        preprocessed_df = self.transform(df)
        slot_offset = map_lookup("column_name", self._first_slots()).cast("bigint")
        parts = []
        if self.dense:
            parts.append(
                melt(preprocessed_df, [key], self.dense, finite).withColumn(
                    "slot", slot_offset
                )
            )
        if self.one_hot:
            encoded_df = self.vocabulary.describe(
                unpivot_categories(preprocessed_df, [key], list(self.one_hot))
            )
            is_known = col("code") >= 0
            one_hot_exprs = {
                "slot": when(is_known, slot_offset + col("code")),
                "value": is_known.cast("double"),
            }
            parts.append(encoded_df.withColumns(one_hot_exprs))
        return union_all(parts).select(key, "column_name", "slot", "value")

    def slot_names(self, spark: SparkSession) -> DataFrame:
        """Return the `feature` name for each `slot`."""
        dense_names_df = create_small_df(
            spark, enumerate(self.dense), "slot bigint, feature string"
        )
        if not self.one_hot:
            return dense_names_df
        slot = map_lookup("column_name", self._first_slots()) + col("code")
        feature = concat_ws("=", "column_name", "category")
        return dense_names_df.union(
            self.vocabulary.entries.table.select(*aliased(slot=slot, feature=feature))
        )

    def _first_slots(self) -> dict[str, int]:
        slot_counts = dict.fromkeys(self.dense, 1) | self.one_hot
        return dict(zip(slot_counts, accumulate(slot_counts.values(), initial=0)))


@dataclass(frozen=True)
class ModelViews:
    """Fitted preprocessing for three model families.

    `linear` scales numeric columns and one-hot encodes categories. `tree` leaves numeric columns unscaled and
    ordinal-encodes categories. `native` only imputes missing values and keeps categories as strings.
    """

    linear: FeatureView
    tree: FeatureView
    native: Chain


def fit_model_views(
    df: DataFrame,
    numeric_columns: Sequence[str],
    categories: Sequence[str],
    imputer: StageRecipe = partial(fit_imputer, strategy="median"),
    scaler: StageRecipe = fit_minmax_scaler,
    encoder: StageRecipe | None = None,
) -> ModelViews:
    """Fit all views on the training data.

    A custom `imputer` or `scaler` must replace the numeric columns in place. A custom `encoder` must
    replace each categorical column with a numeric one, and is used for both the linear and tree views.
    """
    numeric_imputer = fit_stage(imputer, df, numeric_columns)
    native_chain = Chain(
        [numeric_imputer, fit_imputer(df, categories, "constant", MISSING_TEXT)]
    )
    features = [*numeric_columns, *categories]

    def fit_linear_view() -> FeatureView:
        imputed_df = native_chain.transform(df)
        scaling_chain = Chain(
            [native_chain, fit_stage(scaler, imputed_df, numeric_columns)]
        )
        if not categories:
            return FeatureView(scaling_chain, features)
        if encoder is not None:
            return FeatureView(
                Chain([scaling_chain, fit_stage(encoder, imputed_df, categories)]),
                features,
            )
        vocabulary = fit_vocabulary(imputed_df, categories)
        cardinalities = vocabulary.sizes()
        return FeatureView(
            scaling_chain,
            list(numeric_columns),
            {name: cardinalities.get(name, 0) for name in categories},
            vocabulary,
        )

    def fit_tree_view() -> FeatureView:
        imputation_chain = Chain([numeric_imputer, fit_imputer(df, categories, "mode")])
        if not categories:
            return FeatureView(imputation_chain, features)
        fitted_encoder = fit_stage(
            encoder or fit_ordinal_encoder, imputation_chain.transform(df), categories
        )
        return FeatureView(Chain([imputation_chain, fitted_encoder]), features)

    return ModelViews(
        *together(df.sparkSession, fit_linear_view, fit_tree_view), native_chain
    )
