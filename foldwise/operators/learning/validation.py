"""Cross-validation with cached fits and out-of-fold predictions."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from statistics import fmean

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_zip, broadcast, col, inline

from foldwise.functions.columns import integers
from foldwise.functions.matrices import matrix_to_list_array
from foldwise.operators.evaluation.ranking import two_pass_auc
from foldwise.operators.learning.configs import Config, FitSpec, Split
from foldwise.operators.learning.families import Outcome, try_fit_all
from foldwise.operators.learning.fitting import with_scores
from foldwise.operators.learning.folds import FoldedExamples, SharedPass
from foldwise.operators.learning.models import ArrayModel, Model
from foldwise.operators.relational.reshape import union_all
from foldwise.runtime import (
    materialize,
    create_small_df,
    get_target_parallelism,
    together,
)

FIT_KEY = ["task", "fold", "name"]
# Key predictions by an integer fit ID, which is much cheaper to shuffle and sort than the FIT_KEY columns.
_PREDICTION_SCHEMA = "row_id bigint, label double, fit int, score double"
# A shared pass stores one row of arrays per fit and batch, because per-row overhead dominates read and write cost.
_PACKED_PREDICTION_SCHEMA = (
    "row_id array<bigint>, label array<double>, fit int, score array<double>"
)
_PREDICTIONS_PER_TASK = 5_000_000


def build_fit_specs(
    splits: Iterable[Split], configs: Sequence[Config]
) -> list[FitSpec]:
    """Return a fit spec for every combination of split and configuration."""
    return [FitSpec(split, config) for split in splits for config in configs]


class CachingCrossValidator:
    """Cross-validator that caches models and held-out predictions so each fit runs only once.

    Configurations must have distinct names.
    """

    def __init__(self, data: FoldedExamples):
        self.data = data
        self.outcomes: dict[FitSpec, Outcome] = {}
        self._numbers: dict[FitSpec, int] = {}
        self._stored: list[tuple[set[FitSpec], DataFrame]] = []

    def cross_validate(self, configs: Sequence[Config]) -> DataFrame:
        """Return each configuration's out-of-fold predictions for every task and fold."""
        return self.predict(build_fit_specs(self.data.validation_splits(), configs))

    def predict(self, fits: Sequence[FitSpec]) -> DataFrame:
        """Return one row per fit and held-out example: `task`, `fold`, `name`, `row_id`, `label` and `score`.

        Failed fits produce no rows; their errors are recorded in `outcomes`.
        """
        predictions = self._predictions(fits)
        fit_keys = [
            (self._numbers[fit], *fit.split, fit.config.name)
            for fit in dict.fromkeys(fits)
        ]
        fit_keys_df = create_small_df(
            self.data.spark, fit_keys, "fit int, task string, fold int, name string"
        )
        return predictions.join(broadcast(fit_keys_df), "fit").select(
            *FIT_KEY, "row_id", "label", "score"
        )

    def fold_scores(
        self, fits: Sequence[FitSpec], metric: Column | None = None
    ) -> dict[FitSpec, float]:
        """Compute an aggregate `metric` (AUC by default) over each fit's predictions, omitting undefined scores."""
        predictions = self._predictions(fits)
        if metric is None:
            scores_df = two_pass_auc(predictions, ["fit"]).select("fit", "auc")
        else:
            scores_df = predictions.groupBy("fit").agg(metric)
        scores = {
            fit_id: score for fit_id, score in scores_df.collect() if score is not None
        }
        return {
            fit: scores[self._numbers[fit]]
            for fit in fits
            if self._numbers[fit] in scores
        }

    def model(self, fit: FitSpec) -> Model:
        """Return the model of a fit that has already run, raising if it failed."""
        return self.outcomes[fit].or_fail(fit.config.name)

    def errors(self) -> dict[str, str]:
        """Return one error message per configuration with a failed fit, keyed by configuration name."""
        return {
            fit.config.name: outcome.error
            for fit, outcome in self.outcomes.items()
            if outcome.error
        }

    def report(self) -> DataFrame:
        """Return one row per attempted fit, with its `fit_seconds` or `error`."""
        rows = [
            (*fit.split, fit.config.name, outcome.seconds, outcome.error)
            for fit, outcome in self.outcomes.items()
        ]
        schema = "task string, fold int, name string, fit_seconds double, error string"
        return create_small_df(self.data.spark, rows, schema)

    def run(self, fits: Sequence[FitSpec]) -> None:
        """Run any uncached fits and materialize their predictions."""
        outcomes = try_fit_all(
            self.data, [fit for fit in fits if fit not in self.outcomes]
        )
        self._numbers |= {
            fit: fit_id for fit_id, fit in enumerate(outcomes, start=len(self.outcomes))
        }
        self.outcomes |= outcomes
        by_view = defaultdict(list)
        by_split = defaultdict(list)
        for fit, outcome in outcomes.items():
            if isinstance(outcome.model, ArrayModel):
                by_view[self.data.view_for(fit.config)].append(fit)
            elif outcome.model is not None:
                by_split[self.data.view_for(fit.config), fit.split].append(fit)
        actions = [
            partial(self._score_in_one_pass, view, group)
            for view, group in by_view.items()
        ]
        actions += [
            partial(self._score_split, view, group)
            for (view, _), group in by_split.items()
        ]
        self._stored += together(self.data.spark, *actions)

    def _predictions(self, fits: Sequence[FitSpec]) -> DataFrame:
        self.run(fits)
        spark, requested = self.data.spark, set(fits)
        prediction_dfs = [
            (
                df
                if cached <= requested
                else df.filter(
                    col("fit").isin([self._numbers[fit] for fit in cached & requested])
                )
            )
            for cached, df in self._stored
            if cached & requested
        ]
        n_rows = sum(
            self.data.examples.sizes.get(fit.split.task, 0) for fit in requested
        )
        predictions = union_all(
            prediction_dfs or [create_small_df(spark, [], _PREDICTION_SCHEMA)]
        )
        return predictions.coalesce(
            max(get_target_parallelism(spark), n_rows // _PREDICTIONS_PER_TASK)
        )

    def _score_split(
        self, view: FoldedExamples, fits: Sequence[FitSpec]
    ) -> tuple[set[FitSpec], DataFrame]:
        scored_df = with_scores(
            view.held_out_rows(fits[0].split),
            [self.outcomes[fit].model for fit in fits],
        )
        fit_scores = arrays_zip(integers(self._numbers[fit] for fit in fits), "scores")
        return set(fits), materialize(
            scored_df.select(
                "row_id", "label", inline(fit_scores).alias("fit", "score")
            )
        )

    def _score_in_one_pass(
        self, view: FoldedExamples, fits: Sequence[FitSpec]
    ) -> tuple[set[FitSpec], DataFrame]:
        work = view.shared_pass(
            (fit.split, (self._numbers[fit], self.outcomes[fit].model)) for fit in fits
        )
        packed_df = materialize(
            view.scan(
                work,
                partial(_score_held_out, work),
                _PACKED_PREDICTION_SCHEMA,
                held_out=True,
            )
        )
        exploded_df = packed_df.select(
            "fit", inline(arrays_zip("row_id", "label", "score"))
        )
        return set(fits), exploded_df.select("row_id", "label", "fit", "score")


def group_scores_by_config(
    fold_scores: dict[FitSpec, float],
) -> dict[str, dict[Config, list[float]]]:
    """Group fold scores by task, then by configuration."""
    grouped = defaultdict(lambda: defaultdict(list))
    for (split, config), score in fold_scores.items():
        grouped[split.task][config].append(score)
    return {task: dict(by_config) for task, by_config in grouped.items()}


def mean_scores(fold_scores: dict[FitSpec, float]) -> dict[Config, float]:
    """Return each configuration's mean score across its splits."""
    grouped = defaultdict(list)
    for fit, score in fold_scores.items():
        grouped[fit.config].append(score)
    return {config: fmean(scores) for config, scores in grouped.items()}


def _score_held_out(
    work: SharedPass, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, features, models in work.blocks(batches, held_out=True):
        columns = {
            "row_id": rows["row_id"].cast(pa.int64(), safe=False),
            "label": rows["label"],
        }
        shared_columns = {
            name: pa.ListArray.from_arrays([0, len(rows)], values)
            for name, values in columns.items()
        }
        for fit_id, model in models:
            score_columns = {
                "fit": np.array([fit_id], dtype=np.int32),
                "score": matrix_to_list_array(model.scores(features)[None]),
            }
            yield pa.record_batch(shared_columns | score_columns)
