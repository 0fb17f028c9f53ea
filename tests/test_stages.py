"""Tests for fitted preprocessing stages on hand-checked data, including constant, empty and unusually named columns."""

import math

import pandas as pd
import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import NumericType
from pytest import approx

from foldwise.operators.tables import cleaning, encoding, sampling, scaling
from foldwise.operators.tables.labels import (
    LabelMapping,
    fit_label_mapping,
    match_labels,
)
from foldwise.operators.tables.views import fit_model_views
from foldwise.runtime import create_small_df
from tests.support.frames import rows

NUMERIC_COLUMNS = ["x.1", "flat", "empty"]
SCHEMA = "row_id int, `x.1` double, flat double, empty double, count int, kind string"


@pytest.fixture(scope="module")
def train(spark):
    values = zip(
        [1.0, 2.0, 3.0, 10.0, math.inf],
        [1, 2, 3, 10, None],
        ["b", "a", "b", "NA", None],
    )
    return create_small_df(
        spark,
        [(n, x, 0.1, math.nan, *rest) for n, (x, *rest) in enumerate(values)],
        SCHEMA,
    ).repartition(3)


@pytest.fixture(scope="module")
def new(spark):
    return create_small_df(
        spark,
        [(1, 19.0, 1.1, 5.0, 7, "c"), (2, math.nan, None, None, None, "null")],
        SCHEMA,
    )


@pytest.mark.parametrize(
    ("fit", "expected"),
    [
        (scaling.fit_standard_scaler, 15 / 3.535534),
        (scaling.fit_minmax_scaler, 2.0),
        (scaling.fit_robust_scaler, 16.5 / 3),
    ],
)
def test_scalers_use_unit_scale_for_constant_columns(train, new, fit, expected):
    scaled = [row[1:4] for row in rows(fit(train, NUMERIC_COLUMNS).transform(new))]
    assert scaled == [(approx(expected), approx(1.0), None), (None, None, None)]


def test_rescaling_within_groups(train):
    rescaled_df = scaling.rescale_within_groups(train, "x.1", ["kind"])
    assert [value for _, value, *_ in rows(rescaled_df)] == [0, 0, 1, 0, None]


def test_power_defaults_to_one_for_constant_and_empty_columns(train, new):
    scaler = scaling.fit_power_scaler(train, NUMERIC_COLUMNS)
    assert (
        scaler.powers["flat"] == scaler.powers["empty"] == 1
        and scaler.powers["x.1"] < 0
    )
    assert rows(scaler.transform(new))[0][2:4] == (approx(1.0), None)
    assert rows(scaler.transform(new).select(scaler.restored("x.1", col("`x.1`")))) == [
        (approx(19.0),),
        (None,),
    ]


def test_binner_clamps_values_outside_training_range(train, new):
    binner = scaling.fit_binner(train, NUMERIC_COLUMNS, strategy="width")
    assert binner.edges == {"x.1": [2.8, 4.6, 6.4, 8.2], "flat": [], "empty": None}
    assert [row[-3:] for row in rows(binner.transform(new))] == [
        (4, 0, None),
        (None, None, None),
    ]


def test_frequency_encoder_handles_seen_unseen_and_missing_values(
    spark, train, as_if_large
):
    input_df = create_small_df(
        spark, enumerate(["a", "b", "c", None]), "row_id int, kind string"
    )
    encoded_df = encoding.fit_frequency_encoder(
        train, ["kind"], min_values=2
    ).transform(input_df)
    assert rows(encoded_df) == [(0, 0, 1 / 3), (1, 1, 2 / 3), (2, -1, 0), (3, -2, 0)]


def test_one_hot_encoder_flags_unknown_categories(train, new):
    encoded_df = encoding.fit_one_hot_encoder(
        train, ["kind"], flag_unknown=True
    ).transform(new)
    assert encoded_df.columns[-3:] == ["kind_0_a", "kind_1_b", "kind_unknown"]
    assert {row[-3:] for row in rows(encoded_df)} == {(0, 0, 1)}


@pytest.mark.parametrize("smoothing", [None, 5.0])
def test_target_encoding_does_not_leak_row_label(spark, smoothing):
    def encode_with_first_label(first_label):
        records = [
            (n, n % 3, "ab"[n % 2], first_label if n == 0 else int(n % 4 == 0))
            for n in range(30)
        ]
        df = create_small_df(
            spark, records, "row_id int, fold int, kind string, label int"
        )
        return dict(
            encoding.fit_target_encoder(df, "kind", smoothing)
            .cross_transform(df)["row_id", "encoded"]
            .collect()
        )

    before = encode_with_first_label(0)
    after = encode_with_first_label(1)
    assert before[0] == after[0] and before[2] < after[2]


def test_linear_view_exposes_feature_names_and_native_view_keeps_strings(
    spark, train, new
):
    views = fit_model_views(train, ["x.1"], ["kind"])
    assert rows(views.linear.slot_names(spark)) == [
        (0, "x.1"),
        (1, "kind=a"),
        (2, "kind=b"),
        (3, "kind=missing"),
    ]
    assert rows(views.native.transform(new).select("kind")) == [("c",), ("missing",)]


def test_column_selection_renaming_and_schema_alignment(spark, train):
    selected_df = cleaning.select_columns(
        train, NumericType, ignore=["row_id", "empty"], passthrough=["kind"]
    )
    assert selected_df.columns == ["kind", "x.1", "flat", "count"]
    assert cleaning.get_columns_by_type(
        selected_df.toDF("a<3", " ", "a", "a")
    ).columns == ["a_3", "col_1", "a", "a_1"]
    mismatched_df = create_small_df(
        spark, [("x", "7"), ("y", "seven")], "extra string, count string"
    )
    assert rows(
        cleaning.SchemaAlignment.of(train, ["x.1", "count"]).transform(mismatched_df)
    ) == [(None, 7), (None, None)]


def test_numeric_string_columns_are_cast_to_double(spark):
    df = create_small_df(
        spark, [("1.5", "1"), ("NA", "x"), ("", None)], "number string, word string"
    )
    assert cleaning.parse_numeric_columns(df).dtypes == [
        ("number", "double"),
        ("word", "string"),
    ]


def test_outlier_bounds_are_inclusive(spark, train):
    bounds = cleaning.fit_outlier_bounds(train, "x.1")
    input_df = create_small_df(
        spark, [(9.25,), (9.26,), (-2.75,), (None,)], "`x.1` double"
    )
    assert rows(bounds.transform(input_df)) == [(-2.75,), (9.25,)]
    assert rows(
        train.select(cleaning.fit_outlier_bounds(train, "empty").verdict()).distinct()
    ) == [("missing",)]


def test_labels_are_indexed_in_sorted_order(train):
    assert fit_label_mapping(train, "kind").require_binary().classes == ["a", "b"]
    with pytest.raises(ValueError, match="two classes"):
        fit_label_mapping(train, "count").require_binary()


def test_match_labels_reports_each_mismatch_type(spark):
    label_records = [
        (1, "yes", 1),
        (1, "yes", 1),
        (1, "yes", 2),
        (2, "yes", 1),
        (2, "no", 2),
        (3, "YES", 1),
        (9, None, 1),
    ]
    matched_df = match_labels(
        spark.range(1, 5),
        create_small_df(spark, label_records, "id long, answer string, day int"),
        "id",
        LabelMapping("answer", ["no", "yes"]),
    )
    assert rows(matched_df) == [
        (1, 2, "ok", 1),
        (2, 2, "conflict", None),
        (3, 0, "no_label", None),
        (4, 0, "no_label", None),
        (9, 0, "no_features", None),
    ]


def test_stratified_sampling_preserves_class_proportions(spark):
    df = spark.range(1_010).selectExpr(
        "id", "id >= 1000 AS small", "id % 10 = 0 AS rare"
    )
    counts_df = (
        sampling.sample_rows(df, "id", 50, by=["small"], strata=["rare"])
        .groupBy("small", "rare")
        .count()
    )
    assert rows(counts_df) == [
        (False, False, 45),
        (False, True, 5),
        (True, False, 9),
        (True, True, 1),
    ]
