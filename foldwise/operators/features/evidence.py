"""Compute the held-out AUC of naive Bayes on arbitrary feature subsets from one fit per fold."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from statistics import fmean

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from foldwise.operators.evaluation import ranking
from foldwise.operators.learning.configs import Config
from foldwise.operators.learning.examples import SINGLE_TASK
from foldwise.operators.learning.families import try_fit_all
from foldwise.operators.learning.folds import FoldedExamples, SharedPass
from foldwise.operators.learning.validation import build_fit_specs
from foldwise.runtime import collect_bounded, materialize

# One row per fold and batch. `marks` holds a small random sample of the evidence rows.
_EVIDENCE_SCHEMA = "fold int, labels binary, evidence binary, marks binary"


@dataclass(frozen=True)
class Evidence:
    """Per-feature log-odds contributions for every held-out row, stored as matrices.

    A fold's `marks` are sampled rows whose scores serve as range partition boundaries. They only distribute
    the sort; the AUCs are exact regardless of the sample.
    """

    stored: DataFrame
    width: int
    marks: Mapping[int, Sequence[bytes]]

    @classmethod
    def of(cls, data: FoldedExamples, n_folds: int) -> "Evidence | None":
        """Fit naive Bayes per fold and materialize the held-out evidence; return None if any fold cannot be fitted."""
        outcomes = try_fit_all(
            data,
            build_fit_specs(data.validation_splits(), [Config("bayes", "naive_bayes")]),
        )
        if len(outcomes) < n_folds or any(
            outcome.error for outcome in outcomes.values()
        ):
            return None
        shared_pass = data.shared_pass(
            (spec.split, (spec.split.fold, outcome.model))
            for spec, outcome in outcomes.items()
        )
        compute_evidence = partial(
            _compute_held_out_evidence, shared_pass, 1 / ranking.SCORES_PER_BLOCK
        )
        evidence_df = materialize(
            data.scan(shared_pass, compute_evidence, _EVIDENCE_SCHEMA, held_out=True)
        )
        samples_by_fold = defaultdict(list)
        for fold, sample in collect_bounded(
            evidence_df.select("fold", "marks").filter("length(marks) > 0"),
            "blocks of scores",
        ):
            samples_by_fold[fold].append(sample)
        return cls(
            evidence_df, data.examples.widths[SINGLE_TASK], dict(samples_by_fold)
        )

    def mean_aucs(self, subsets: Sequence[Sequence[int]]) -> list[float]:
        """Compute the mean AUC across folds for each subset of feature positions, in a single job.

        Returns an empty list if any fold has no AUC.
        """
        compute_histograms = partial(
            _compute_score_histograms, self.width, self.marks, subsets
        )
        histograms = self.stored.mapInArrow(
            compute_histograms, f"subset int, fold int, {ranking.HISTOGRAM_SCHEMA}"
        )
        aucs = defaultdict(list)
        for row in ranking.auc_from_histograms(
            histograms, ["subset", "fold"]
        ).collect():
            if row.auc is None:
                return []
            aucs[row.subset].append(row.auc)
        return [fmean(aucs[subset_index]) for subset_index in range(len(subsets))]


def _compute_held_out_evidence(
    work: SharedPass, marked_share: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rng = np.random.default_rng(TaskContext.get().partitionId())
    for rows, features, [(fold, model)] in work.blocks(batches, held_out=True):
        if len(rows):
            evidence = model.evidence(features)
            sample = evidence[rng.random(len(rows)) < marked_share]
            arrays = {
                "labels": rows["label"].to_numpy(),
                "evidence": evidence,
                "marks": sample,
            }
            serialized = {name: [values.tobytes()] for name, values in arrays.items()}
            yield pa.record_batch({"fold": pa.array([fold], pa.int32())} | serialized)


def _compute_score_histograms(
    width: int,
    marks: Mapping[int, Sequence[bytes]],
    subsets: Sequence[Sequence[int]],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        folds = batch["fold"].to_numpy()
        for fold in np.unique(folds):
            fold_data = batch.filter(folds == fold).to_pydict()
            (labels,) = _decode_columns(fold_data["labels"], 1)
            evidence = _decode_columns(fold_data["evidence"], width)
            sample = _decode_columns(marks.get(fold, []), width)
            for subset_index, positions in enumerate(subsets):
                boundaries = np.sort(_sum_log_odds(sample, positions))
                histograms = ranking.build_block_histograms(
                    _sum_log_odds(evidence, positions), labels, 1 - labels, boundaries
                )
                repeat_value = partial(
                    np.full, len(histograms["tally"]), dtype=np.int32
                )
                yield pa.record_batch(
                    {"subset": repeat_value(subset_index), "fold": repeat_value(fold)}
                    | histograms
                )


def _decode_columns(matrices: Sequence[bytes], width: int) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(b"".join(matrices)).reshape(-1, width).T)


def _sum_log_odds(columns: np.ndarray, positions: Sequence[int]) -> np.ndarray:
    """Sum the selected columns using pairwise summation, so rounding errors stay small and equal rows stay tied."""
    if len(positions) <= 1:
        return columns[positions[0]] if positions else np.zeros(columns.shape[1])
    middle = len(positions) // 2
    return _sum_log_odds(columns, positions[:middle]) + _sum_log_odds(
        columns, positions[middle:]
    )
