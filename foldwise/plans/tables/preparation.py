"""Imputation, encoding and scaling jobs, fitted on the training loans and applied to new loans."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from foldwise.functions.columns import map_lookup
from foldwise.functions.missing import missing_to_null, present_text
from foldwise.operators.features.model_imputation import fit_model_imputer
from foldwise.operators.features.neighbour_imputation import impute_from_neighbours
from foldwise.operators.relational.reshape import melt, union_tagged
from foldwise.operators.tables import encoding, scaling
from foldwise.operators.tables.cleaning import normalize_missing
from foldwise.operators.tables.imputation import fit_group_imputer, fit_imputer
from foldwise.operators.tables.sampling import fold_from_key, with_split
from foldwise.operators.tables.stages import Chain, StageRecipe
from foldwise.operators.tables.treatments import fit_treatments
from foldwise.operators.tables.views import fit_model_views
from foldwise.plans import inputs
from foldwise.plans.inputs import CATEGORY_FEATURES, FEATURES, NUMERIC_FEATURES
from foldwise.runtime import (
    map_concurrently,
    materialize,
    together,
    repartition_if_needed,
)
from foldwise.sources.model_store import save_model
from foldwise.sources.outputs import JobOutput

TARGET_ENCODING_FOLDS = 5
TEST_PERCENT = 25


def impute_simple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute eight columns of new loans with the training median, mean or mode, or with a constant."""
    loans = inputs.load_loans(spark, data_dir)
    cols_by_strategy = {
        "median": ["age", "dependents"],
        "mean": ["income", "debt_ratio", "balance"],
        "mode": ["housing", "employer"],
        "constant": ["purpose"],
    }
    imputers = map_concurrently(
        spark,
        lambda s: fit_imputer(loans, cols_by_strategy[s], s, "(NA)"),
        cols_by_strategy,
    )
    columns = [name for names in cols_by_strategy.values() for name in names]
    new_df = inputs.new_loans(spark, data_dir, columns)
    n_filled = sum(
        missing_to_null(name, new_df.schema[name].dataType).isNull().cast("int")
        for name in columns
    )
    return Chain(imputers).transform(new_df.withColumn("n_filled", n_filled))


def impute_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing bureau scores with the median per employer, falling back to the global median."""
    column = "bureau_score"
    loans, new_df = (
        normalize_missing(df, [column], inputs.MISSING_VALUE_SENTINELS)
        for df in (
            inputs.load_loans(spark, data_dir),
            inputs.new_loans(spark, data_dir, [column, "employer"]),
        )
    )
    imputed_df = fit_group_imputer(loans, column, "employer", round_up=True).transform(
        new_df
    )
    return imputed_df.select("row_id", col(column).cast("int"), "source")


def impute_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing income with the mean of the three nearest neighbours by age, amount and debt ratio."""
    distance_cols = ["age", "amount", "debt_ratio"]
    new_df = materialize(inputs.new_loans(spark, data_dir, ["income", *distance_cols]))
    return impute_from_neighbours(
        inputs.load_loans(spark, data_dir), new_df, "income", distance_cols
    )


def impute_by_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute five loan columns by predicting each from the numeric features, and save the models for new rows."""
    loans = inputs.load_loans(spark, data_dir)
    target_cols = ["age", "income", "amount", "amount_gross", "housing"]
    imputer = fit_model_imputer(loans, target_cols, NUMERIC_FEATURES)
    save_model(
        spark, imputer, JobOutput(spark, output_dir, "impute_by_model").path("imputer")
    )
    return imputer.transform(loans).select("row_id", "n_filled", *target_cols)


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ordinal and frequency encoding to the categorical features of new loans, using the training vocabulary."""
    vocabulary = encoding.fit_vocabulary(
        inputs.load_loans(spark, data_dir), CATEGORY_FEATURES
    )
    long_df = encoding.unpivot_categories(
        inputs.new_loans(spark, data_dir, CATEGORY_FEATURES),
        ["row_id"],
        CATEGORY_FEATURES,
    )
    return vocabulary.describe(long_df).select(
        "row_id", "column_name", "code", "frequency"
    )


def encode_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode the employer by its smoothed default rate, out of fold for training rows to avoid leakage."""
    train_df = inputs.load_labelled_loans(spark, data_dir).withColumn(
        "fold", fold_from_key("row_id", TARGET_ENCODING_FOLDS)
    )
    encoder = encoding.fit_target_encoder(train_df, "employer")
    encoded_by_source = {
        "train": encoder.cross_transform(train_df),
        "new": encoder.transform(inputs.new_loans(spark, data_dir, ["employer"])),
    }
    return union_tagged(encoded_by_source, "source").select(
        "source", "row_id", "encoded"
    )


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply standard, min-max and robust scaling to each numeric feature of new loans."""
    loans = inputs.load_loans(spark, data_dir)
    fit_by_method = {
        "standard": scaling.fit_standard_scaler,
        "minmax": scaling.fit_minmax_scaler,
        "robust": scaling.fit_robust_scaler,
    }
    scalers = map_concurrently(
        spark, lambda fit: fit(loans, NUMERIC_FEATURES), fit_by_method.values()
    )
    measures = {method: scaler.scaled for method, scaler in zip(fit_by_method, scalers)}
    return _unpivot_features(
        inputs.new_loans(spark, data_dir, NUMERIC_FEATURES),
        NUMERIC_FEATURES,
        **measures
    )


def scale_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a fitted Yeo-Johnson transform to make four skewed features of new loans approximately normal."""
    columns = ["age", "income", "amount", "balance"]
    scaler = scaling.fit_power_scaler(
        repartition_if_needed(inputs.load_loans(spark, data_dir), "row_id"), columns
    )
    long_df = melt(
        scaler.transform(inputs.new_loans(spark, data_dir, columns)),
        ["row_id"],
        columns,
    )
    return long_df.select(
        "row_id",
        "column_name",
        map_lookup("column_name", scaler.powers).alias("power"),
        "value",
    )


def correct_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric features of new loans, log-transforming those that are highly skewed in training."""
    correction = scaling.fit_skew_correction(
        inputs.load_loans(spark, data_dir), NUMERIC_FEATURES
    )
    return _unpivot_features(
        inputs.new_loans(spark, data_dir, NUMERIC_FEATURES),
        NUMERIC_FEATURES,
        skew=lambda name: lit(correction.skews[name]).cast("double"),
        rule=lambda name: lit(correction.rule(name)),
        value=correction.corrected,
    )


def bin_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discretize each numeric feature of new loans into five quantile and five equal-width bins fitted in training."""
    loans = inputs.load_loans(spark, data_dir)
    quantile_binner, width_binner = map_concurrently(
        spark,
        lambda strategy: scaling.fit_binner(loans, NUMERIC_FEATURES, strategy=strategy),
        ["quantile", "width"],
    )
    new_df = inputs.new_loans(spark, data_dir, NUMERIC_FEATURES)
    return _unpivot_features(
        new_df,
        NUMERIC_FEATURES,
        quantile_bin=quantile_binner.bin,
        width_bin=width_binner.bin,
    )


def apply_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each feature of new loans numerically, using the treatment selected for it on the labelled loans."""
    treatments = fit_treatments(
        inputs.load_labelled_loans(spark, data_dir), NUMERIC_FEATURES, CATEGORY_FEATURES
    )
    long_df = melt(
        treatments.transform(inputs.new_loans(spark, data_dir, FEATURES)),
        ["row_id"],
        FEATURES,
    )
    return long_df.select(
        "row_id",
        "column_name",
        map_lookup("column_name", treatments.chosen).alias("treatment"),
        "value",
    )


def prepare_model_views(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    **custom_stages: StageRecipe
) -> DataFrame:
    """Build the linear and tree design matrices for new loans, in coordinate (COO) format.

    Writes the feature name of every slot and the view that keeps categories as strings. Pass an `imputer`,
    `scaler` or `encoder` to override the built-in stage.
    """
    views = fit_model_views(
        inputs.load_loans(spark, data_dir),
        NUMERIC_FEATURES,
        CATEGORY_FEATURES,
        **custom_stages
    )
    matrices = {"linear": views.linear, "tree": views.tree}
    new_df = inputs.new_loans(spark, data_dir, FEATURES)
    JobOutput(spark, output_dir, "prepare_model_views").tables(
        slot_names=union_tagged(
            {name: view.slot_names(spark) for name, view in matrices.items()},
            "view_name",
        ),
        native_view=views.native.transform(new_df),
    )
    long_df = union_tagged(
        {name: view.cells(new_df, "row_id") for name, view in matrices.items()},
        "view_name",
    )
    return long_df.select("row_id", "view_name", "column_name", "slot", "value")


def prepare_train_test(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create a stratified train/test split, then scale and one-hot encode both sets, fitting on train only.

    Writes both sets as CSV with the same columns. In the returned long-format table, a category's value
    indicates whether the training set has an indicator column for it.
    """
    category_cols = ["purpose", "housing", "savings", "sex"]
    id_cols = ["row_id", "label", "split"]
    loans = inputs.load_labelled_loans(spark, data_dir).select(
        "row_id", *NUMERIC_FEATURES, *category_cols, "label"
    )
    split_df = materialize(with_split(loans, "row_id", TEST_PERCENT, strata=["label"]))
    train_df = split_df.filter(col("split") == "train")
    scaler, encoder = together(
        spark,
        lambda: scaling.fit_minmax_scaler(train_df, NUMERIC_FEATURES),
        lambda: encoding.fit_one_hot_encoder(train_df, category_cols),
    )
    wide_df = Chain([scaler, encoder]).transform(split_df)
    output_cols = [*(name for name in wide_df.columns if name not in id_cols), "label"]
    splits = {
        split: wide_df.filter(col("split") == split).select(output_cols)
        for split in ("train", "test")
    }
    JobOutput(spark, output_dir, "prepare_train_test").tables("csv", **splits)

    long_df = _unpivot_features(
        split_df,
        [*NUMERIC_FEATURES, *category_cols],
        id_cols,
        category=lambda name: (
            present_text(name) if name in category_cols else lit(None).cast("string")
        ),
        value=lambda name: (
            encoder.is_known(name).cast("double")
            if name in category_cols
            else scaler.scaled(name)
        ),
    )
    return long_df.select(
        "row_id", "column_name", "label", "category", "split", "value"
    )


def _unpivot_features(
    rows: DataFrame,
    columns: Sequence[str],
    id_cols: Sequence[str] = ("row_id",),
    **measures: Callable[[str], Column]
) -> DataFrame:
    """Unpivot `columns` to one row per input row and column, with one output column per measure."""

    def build_measure_struct(name: str) -> Column:
        measure_cols = (
            measure(name).alias(alias) for alias, measure in measures.items()
        )
        return struct(lit(name).alias("column_name"), *measure_cols)

    return rows.select(*id_cols, inline(array(*map(build_measure_struct, columns))))
