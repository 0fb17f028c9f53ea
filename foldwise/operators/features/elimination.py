"""Model-based feature selection: backward elimination, with a screening step to reduce the candidates."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from foldwise.functions.numeric import COMPARISON_DECIMALS
from foldwise.operators.features.components import ComponentFeatures, fit_components
from foldwise.operators.features.evidence import Evidence
from foldwise.operators.learning.configs import Config
from foldwise.operators.learning.examples import SINGLE_TASK, Examples, FeatureLayout
from foldwise.operators.learning.families import fit_all_or_raise
from foldwise.operators.learning.fitting import FULL_TABLE_SPLIT
from foldwise.operators.learning.folds import FoldedExamples
from foldwise.operators.learning.validation import build_fit_specs
from foldwise.operators.tables.sampling import DEFAULT_SEED, fold_from_position
from foldwise.operators.tables.stages import Chain, DropColumns, Stage
from foldwise.runtime import together

SPARSE_LINEAR = Config(
    "sparse", "logistic", {"C": 0.5, "l1_ratio": 1.0, "class_weight": "balanced"}
)
RANDOMIZED_TREES = Config(
    "trees",
    "extra_trees",
    {"n_estimators": 100, "min_samples_leaf": 10, "class_weight": "balanced"},
)
# A feature passes screening if it reaches this fraction of either the mean weight or the mean importance.
MIN_WEIGHT_SHARE, MIN_IMPORTANCE_SHARE = 0.1, 0.34
MAX_ELIMINATED_FEATURES = 150


@dataclass(frozen=True)
class EliminationStep:
    """The feature positions remaining after an elimination step, and their mean held-out AUC."""

    removed: int | None
    kept: tuple[int, ...]
    auc: float

    @property
    def merit(self) -> float:
        return round(self.auc, COMPARISON_DECIMALS)


def eliminate_backward(data: FoldedExamples, n_folds: int) -> list[EliminationStep]:
    """Repeatedly drop the feature whose removal gives the highest AUC, until one remains.

    The model is Gaussian naive Bayes, whose log odds are a sum over features. It is therefore fitted
    once per fold, and all candidate subsets of a step are evaluated in one job. Returns no steps if a fold
    is missing a class.
    """
    return _run_backward_elimination(
        Evidence.of(data, n_folds), range(data.examples.widths[SINGLE_TASK])
    )


def best_step(steps: Sequence[EliminationStep]) -> EliminationStep:
    """Return the step with the highest AUC, breaking ties by fewest features."""
    return max(reversed(steps), key=lambda step: step.merit)


@dataclass(frozen=True)
class FeatureScreening:
    """Per-column absolute weights from a sparse linear model and importances from an extra-trees model."""

    columns: Sequence[str]
    weights: np.ndarray
    importances: np.ndarray

    def survivors(self) -> list[str]:
        """Return the columns that meet the screening threshold for either model."""
        passes_linear = self.weights >= MIN_WEIGHT_SHARE * self.weights.mean()
        passes_trees = (
            self.importances >= MIN_IMPORTANCE_SHARE * self.importances.mean()
        )
        return [
            name
            for name, passes in zip(self.columns, passes_linear | passes_trees)
            if passes
        ]


def screen_features(
    df: DataFrame, columns: Sequence[str], seed: int = DEFAULT_SEED
) -> FeatureScreening:
    """Fit both screening models with balanced class weights."""
    data = FoldedExamples(
        Examples.of_table(df, FeatureLayout(columns)),
        fill="median",
        seed=seed,
        own_rows_only=True,
    )
    linear_model, tree_model = fit_all_or_raise(
        data, build_fit_specs([FULL_TABLE_SPLIT], [SPARSE_LINEAR, RANDOMIZED_TREES])
    )
    return FeatureScreening(
        list(columns), np.abs(linear_model.weights), tree_model.importances()
    )


@dataclass(frozen=True)
class HybridSelection:
    """The screening result, the final `selected` columns, and the stage that applies the selection."""

    screen: FeatureScreening
    selected: Sequence[str]
    reduction: Stage

    def transform(self, df: DataFrame) -> DataFrame:
        return self.reduction.transform(df)


def fit_hybrid_selection(
    df: DataFrame,
    columns: Sequence[str],
    n_folds: int = 3,
    max_eliminated: int = MAX_ELIMINATED_FEATURES,
    seed: int = DEFAULT_SEED,
) -> HybridSelection:
    """Screen the columns, then run backward elimination on those that pass.

    Elimination is quadratic in the number of features, so if more than `max_eliminated` columns pass, they
    are replaced with their principal components instead.
    """

    def compute_evidence(names: Sequence[str]) -> Evidence | None:
        examples = Examples.of_table(df, FeatureLayout(names), seed)
        return Evidence.of(
            FoldedExamples(
                examples, fold_from_position(n_folds), "median", own_rows_only=True
            ),
            n_folds,
        )

    # Each column's evidence is independent, so for narrow tables it can be computed concurrently with screening.
    is_narrow = len(columns) <= max_eliminated
    screening, full_evidence = together(
        df.sparkSession,
        lambda: screen_features(df, columns, seed),
        lambda: compute_evidence(columns) if is_narrow else None,
    )
    selected, stages = screening.survivors(), []
    if len(selected) > max_eliminated:
        layout = FeatureLayout(selected)
        data = FoldedExamples(Examples.of_table(df, layout, seed), fill="median")
        stages.append(ComponentFeatures(layout, fit_components(data)[SINGLE_TASK]))
    else:
        names, evidence = (
            (screening.columns, full_evidence)
            if is_narrow
            else (selected, compute_evidence(selected))
        )
        if steps := _run_backward_elimination(evidence, map(names.index, selected)):
            selected = [names[position] for position in best_step(steps).kept]
    drop_stage = DropColumns([name for name in columns if name not in selected])
    return HybridSelection(screening, selected, Chain([*stages, drop_stage]))


def _run_backward_elimination(
    evidence: Evidence | None, positions: Iterable[int]
) -> list[EliminationStep]:
    steps = _evaluate_subsets(evidence, {None: tuple(positions)}) if evidence else []
    while steps and len(remaining := steps[-1].kept) > 1:
        subsets = {
            removed: tuple(position for position in remaining if position != removed)
            for removed in remaining
        }
        steps.append(
            max(_evaluate_subsets(evidence, subsets), key=lambda step: step.merit)
        )
    return steps


def _evaluate_subsets(
    evidence: Evidence, subsets: Mapping[int | None, tuple[int, ...]]
) -> list[EliminationStep]:
    """Return one step per subset, or no steps if any fold has no AUC. `subsets` is keyed by removed feature."""
    aucs = evidence.mean_aucs(list(subsets.values()))
    return [EliminationStep(*subset, auc) for subset, auc in zip(subsets.items(), aucs)]
