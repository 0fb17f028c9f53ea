"""Small, fully synthetic test tables with a known signal, dirty values and edge-case rows."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import made_up_files
from tests.support.brute_force import sigmoid

START_TIMESTAMP = np.datetime64("2024-02-27T00:00:00", "us")


def write_tables(folder: Path) -> Path:
    rng = np.random.default_rng(7)
    new_loans, outcomes = _generate_new_loans(rng)
    tables = {
        "loans": _generate_loans(rng, 1_500, first_id=-20),
        "new_loans": new_loans,
        "loan_outcomes": outcomes,
        "task_rows": _generate_task_rows(rng),
        "portfolio": _generate_portfolio(),
        "oof_scores": _generate_oof_scores(rng),
        "trials": _generate_trials(rng),
        "input_files": made_up_files.input_files(),
        "result_files": made_up_files.result_files(),
        **_generate_benchmark(rng),
    }
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return folder


def _inject_dirty_values(rng, values, *dirty_values, share=0.04) -> list:
    """Replace each value, with probability `share`, by null or one of `dirty_values`."""
    replacements = [None, *dirty_values]
    return [
        replacements[rng.integers(len(replacements))] if rng.random() < share else value
        for value in values.tolist()
    ]


def _with_duplicates(table: pa.Table, n_duplicates: int) -> pa.Table:
    return pa.concat_tables([table, table.slice(0, n_duplicates)])


def _generate_loans(rng, n: int, first_id: int) -> pa.Table:
    amount = rng.lognormal(8.7, 0.6, n).round(-1)
    debt_ratio = rng.beta(2, 4, n).round(3)
    bureau_score = rng.normal(620, 80, n).astype(int)
    housing = rng.choice(["own", "rent", "Rent "], n)
    risk = (
        5 * (debt_ratio - 0.35) - (bureau_score - 620) / 90 + 0.5 * (housing == "rent")
    )
    integer_columns = {
        "age": rng.integers(18, 80, n),
        "term_months": rng.choice([12, 24, 36], n),
        "dependents": np.full(n, 2),
        "bureau_score": np.where(rng.random(n) < 0.03, 0, bureau_score),
    }
    double_columns = {
        "income": rng.lognormal(10.5, 0.5, n).round(-1)
        * np.where(rng.random(n) < 0.02, 80, 1),
        "amount": amount,
        "amount_gross": (amount * rng.uniform(1.02, 1.06, n)).round(),
        "debt_ratio": debt_ratio,
        "on_time_pct": (100 - rng.exponential(6, n)).round(1),
        "balance": rng.normal(900, 1_500, n).round(2),
        "profit": (0.08 * amount - 150 * risk + rng.normal(0, 200, n)).round(),
    }
    string_columns = {
        "purpose": rng.choice(["car", "Car", "żagle", "", "home repair"], n),
        "housing": housing,
        "savings": rng.choice(["<250", "250<=S<1k"], n),
        "employer": np.where(
            rng.random(n) < 1 / 3, "self-employed", rng.integers(0, 300, n).astype(str)
        ),
        "sex": rng.choice(["F", "M"], n),
        "opened_on": (
            START_TIMESTAMP - rng.integers(0, 4_000, n).astype("timedelta64[D]")
        )
        .astype("M8[D]")
        .astype(str),
        "full_name": np.array([f"Name{index}, Ms. Given" for index in range(n)]),
        "defaulted": np.where(rng.random(n) < sigmoid(risk), "yes", "no"),
    }
    table = pa.table(
        {
            **{
                name: pa.array(_inject_dirty_values(rng, values), pa.int32())
                for name, values in integer_columns.items()
            },
            **{
                name: _inject_dirty_values(rng, values, np.nan, np.inf, -np.inf)
                for name, values in double_columns.items()
            },
            **{
                name: _inject_dirty_values(rng, values, "NA", "null")
                for name, values in string_columns.items()
            },
            "has_phone": _inject_dirty_values(rng, rng.random(n) < 0.6),
            "applied_at": START_TIMESTAMP
            + rng.integers(0, 10**13, n).astype("timedelta64[us]"),
            "legacy_code": pa.nulls(n, pa.string()),
        }
    )
    null_row = pa.table({field.name: pa.nulls(1, field.type) for field in table.schema})
    # Append duplicates of the first rows and one all-null row. Each gets a unique row_id.
    table = pa.concat_tables([_with_duplicates(table, 8), null_row])
    return table.add_column(
        0, "row_id", pa.array(np.arange(first_id, first_id + len(table)))
    )


def _generate_new_loans(rng) -> tuple[pa.Table, pa.Table]:
    loans = _generate_loans(rng, 900, first_id=1)
    housing_with_unseen = pa.array(["houseboat", *loans["housing"].to_pylist()[1:]])
    new_loans = loans.drop_columns(
        ["defaulted", "profit", "has_phone", "opened_on", "housing"]
    )
    timestamps = pa.array(
        START_TIMESTAMP + np.arange(len(loans)).astype("timedelta64[h]")
    )
    outcomes = loans.select(["row_id", "defaulted"]).append_column(
        "reported_at", timestamps
    )
    return (
        _with_duplicates(
            new_loans.append_column("housing", housing_with_unseen).append_column(
                "received_at", timestamps
            ),
            12,
        ),
        outcomes,
    )


def _generate_task_rows(rng) -> pa.Table:
    records = []
    for name, n, n_features, intercept in [
        ("long", 2_400, 4, 0.0),
        ("rare/5%", 1_800, 6, -2.5),
        ("tiny", 4, 2, 0.0),
    ]:
        features = rng.normal(size=(n, n_features)).round(2)
        labels = (
            rng.random(n) < sigmoid(3 * features[:, 0] - features[:, 1] + intercept)
        ).astype(int)
        features = np.column_stack([features, np.full(n, 0.1), -2 * features[:, 0]])
        for values, label in zip(
            features, _inject_dirty_values(rng, labels, 7, share=0.01)
        ):
            length = len(values) - 2 * (rng.random() < 0.02)
            dirty_features = _inject_dirty_values(
                rng, values[:length], np.nan, np.inf, share=0.02
            )
            records.append(
                {
                    "row_id": len(records),
                    "dataset": name,
                    "features": dirty_features,
                    "label": label,
                }
            )
    records += [
        {"row_id": -index, "dataset": "flat", "features": [1.0, None], "label": 1}
        for index in (1, 2, 3)
    ]
    schema = {
        "row_id": pa.int64(),
        "dataset": pa.string(),
        "features": pa.list_(pa.float64()),
        "label": pa.int32(),
    }
    return pa.Table.from_pylist(records, pa.schema(schema))


def _generate_portfolio() -> pa.Table:
    entries = [
        ("logit_plain", "logistic", '{"C": 1.0}'),
        ("logit_sparse", "logistic", '{"C": 0.05, "l1_ratio": 1.0, "n_jobs": -1}'),
        ("logit_even", "logistic", '{"class_weight": "balanced"}'),
        ("bayes_plain", "naive_bayes", None),
        ("lda_plain", "discriminant", "{}"),
        ("lda_twin", "discriminant", "{}"),
        ("tree_stump", "tree", '{"max_depth": 1}'),
        ("tree_draft", "tree", '{"max_depth": -4}'),
        ("zanith_net", "zanith", "{}"),
    ]
    limits = {
        "max_samples": pa.nulls(len(entries), pa.int64()),
        "max_features": pa.nulls(len(entries), pa.int32()),
    }
    return pa.table(dict(zip(["name", "family", "params"], zip(*entries))) | limits)


def _generate_oof_scores(rng) -> pa.Table:
    score_tables = []
    for dataset, row_ids in [
        ("large", np.arange(5_000)),
        ("one_class", np.arange(9_000, 9_020)),
    ]:
        signal = rng.normal(size=len(row_ids)) * 2
        labels = (rng.random(len(row_ids)) < sigmoid(signal)) & (dataset == "large")
        noisy_scores = [
            sigmoid(signal + rng.normal(size=len(row_ids)) * noise)
            for noise in (0.5, 1, 1.5, 2)
        ]
        saturated_scores = sigmoid(15 * signal)
        for index, scores in enumerate(
            [
                *noisy_scores,
                noisy_scores[0].round(1),
                saturated_scores,
                np.full(len(row_ids), 0.5),
            ]
        ):
            columns = {
                "row_id": row_ids,
                "dataset": [dataset] * len(row_ids),
                "model": [f"model_{index}"] * len(row_ids),
                "fold": (row_ids % 4 - 1).astype(np.int32),
                "label": labels.astype(np.int32),
                "score": _inject_dirty_values(rng, scores, np.nan, 1.5, share=0.01),
            }
            score_tables.append(_with_duplicates(pa.table(columns), 5))
    return pa.concat_tables(score_tables)


def _generate_trials(rng) -> pa.Table:
    records = []
    for dataset, n, decimals in [
        ("short", 9, 6),
        ("tied", 14, 1),
        ("long", 130, 3),
        ("flat", 4, -1),
    ]:
        for method in ("random", "bayes"):
            scores = _inject_dirty_values(
                rng, rng.uniform(0.6, 0.9, n).round(decimals), np.nan
            )
            for index, score in enumerate(scores):
                param_strings = made_up_files.PARAMETER_TEXTS
                records.append(
                    {
                        "trial_id": len(records),
                        "dataset": dataset,
                        "model": "knn" if dataset == "flat" else "forest",
                        "method": method,
                        "fraction": np.int32(100),
                        "trial_no": np.int32((n - index) // 2),
                        "config_id": index,
                        "params": param_strings[len(records) % len(param_strings)],
                        "state": "FAIL" if index == 5 else "COMPLETE",
                        "score": score,
                        "fit_time": 1.5,
                    }
                )
    return _with_duplicates(pa.Table.from_pylist(records), 10)


def _generate_benchmark(rng) -> dict[str, pa.Table]:
    ratio_columns = [
        "positive_share",
        "missing_share",
        "stump_score",
        "bayes_score",
        "nn_score",
        "mean_mi",
        "pca_ratio",
    ]
    count_columns = [
        "n_samples",
        "n_features",
        "n_cat_features",
        "n_skew_pos",
        "n_skew_neg",
    ]
    datasets = {
        name: _inject_dirty_values(rng, rng.random(6), share=0.1)
        for name in [*ratio_columns, "class_entropy"]
    }
    datasets |= {name: rng.integers(1, 2_000, 6) for name in count_columns} | {
        "dataset_id": np.arange(6)
    }
    param_sets = [
        {"model": "elastic_net", "alpha": 1.0, "reg_lambda": 0.5},
        {"model": "elastic_net", "alpha": 0.3, "reg_lambda": 0.0},
        {"model": "forest", "n_trees": 5, "node_size": 10, "with_replacement": True},
        {"model": "knn", "k": 25, "distance": 1},
        {"model": "unheard_of"},
    ]
    schema = {
        "model": pa.string(),
        "param_index": pa.int64(),
        "with_replacement": pa.bool_(),
        "split_rule": pa.string(),
    }
    schema |= dict.fromkeys(
        ["n_trees", "tree_depth", "node_size", "k", "distance"], pa.int32()
    )
    schema |= dict.fromkeys(
        ["shrinkage", "bag_fraction", "alpha", "reg_lambda", "svm_cost"], pa.float64()
    )
    configs = [
        params | {"param_index": index} for index, params in enumerate(param_sets)
    ]
    results = [
        {
            "dataset_id": dataset_id,
            "model": config["model"],
            "param_index": config["param_index"],
            "acc": accuracy,
        }
        | {
            "auc": round(rng.random(), 1),
            "fit_time": rng.exponential() if dataset_id else None,
        }
        for dataset_id, n_splits in enumerate([2, 2, 3, 40, 2_000])
        for config in [*configs, {"model": "forest", "param_index": 99}]
        for accuracy in _inject_dirty_values(rng, rng.random(n_splits), np.nan)
    ]
    return {
        "bench_datasets": pa.table(datasets),
        "bench_params": _with_duplicates(
            pa.Table.from_pylist(configs, pa.schema(schema)), 1
        ),
        "bench_results": pa.Table.from_pylist(results),
    }
