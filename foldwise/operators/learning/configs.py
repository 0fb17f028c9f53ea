"""Model configurations, with default hyperparameters per model family and hyperparameter validation."""

import math
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import NamedTuple

MAX_TREE_DEPTH = 30
CUSTOM_FAMILY = "own"

_TREE_DEFAULTS = {
    "max_depth": 6,
    "min_samples_leaf": 1,
    "min_weight_fraction_leaf": 0.0,
    "max_bins": 32,
}
_FOREST_DEFAULTS = _TREE_DEFAULTS | {
    "max_depth": 7,
    "n_estimators": 40,
    "max_features": "sqrt",
    "bootstrap": True,
    "subsample": 1.0,
}
_BOOSTING_DEFAULTS = _TREE_DEFAULTS | {
    "max_depth": 3,
    "n_estimators": 25,
    "max_features": None,
    "learning_rate": 0.2,
    "subsample": 1.0,
}
_EARLY_STOPPING_DEFAULTS = {"validation_percent": None, "validation_tolerance": 0.0}
_CLASS_WEIGHT_DEFAULTS = {"class_weight": None}
# Supported hyperparameters and their defaults per family. Unlisted families have none.
DEFAULT_SETTINGS = {
    "logistic": {"C": 1.0, "l1_ratio": 0.0} | _CLASS_WEIGHT_DEFAULTS,
    "ridge": {"alpha": 1.0, "l1_ratio": 0.0},
    "ridge_classifier": {"alpha": 1.0},
    "adaboost": {"n_estimators": 50},
    "boosting": _BOOSTING_DEFAULTS | _EARLY_STOPPING_DEFAULTS | _CLASS_WEIGHT_DEFAULTS,
    "boosting_regressor": _BOOSTING_DEFAULTS | _EARLY_STOPPING_DEFAULTS,
    "bagging": _FOREST_DEFAULTS | _CLASS_WEIGHT_DEFAULTS | {"max_features": None},
    "extra_trees": _FOREST_DEFAULTS | _CLASS_WEIGHT_DEFAULTS | {"bootstrap": False},
    "forest": _FOREST_DEFAULTS | _CLASS_WEIGHT_DEFAULTS,
    "forest_regressor": _FOREST_DEFAULTS | {"max_features": 0.5},
    "tree": _TREE_DEFAULTS | _CLASS_WEIGHT_DEFAULTS,
    "tree_regressor": _TREE_DEFAULTS,
    "knn": {
        "n_neighbors": 5,
        "metric": "minkowski",
        "p": 2,
        "weights": "uniform",
        "slack": 0.0,
    },
    "svm": {
        "C": 1.0,
        "kernel": "linear",
        "gamma": "scale",
        "degree": 3,
        "coef0": 0.0,
        "max_iter": 50,
    }
    | _CLASS_WEIGHT_DEFAULTS,
    "network": {"hidden_layers": [10], "max_iter": 30},
}
# Trees split better on one ordered feature than on many one-hot features, and rare indicators violate normality assumptions.
COMPACT_VIEW_FAMILIES = frozenset(
    [
        *(
            family
            for family, settings in DEFAULT_SETTINGS.items()
            if "max_depth" in settings
        ),
        "adaboost",
    ]
    + ["naive_bayes", "discriminant", "quadratic_discriminant"]
)


def _is_number(value: object) -> bool:
    return (
        isinstance(value, (int, float))
        and not isinstance(value, bool)
        and math.isfinite(value)
    )


def _is_positive(value: object) -> bool:
    return _is_number(value) and value > 0


def _is_positive_int(value: object) -> bool:
    return _is_positive(value) and value == int(value) and value < 2**31


def _is_fraction(value: object) -> bool:
    return _is_positive(value) and value <= 1


def _is_class_weight(value: object) -> bool:
    if isinstance(value, dict):
        return set(value) <= {"0", "1"} and all(map(_is_positive, value.values()))
    return value in (None, "balanced", "balanced_subsample")


# A validator for every hyperparameter supported by at least one family.
SETTING_VALIDATORS: dict[str, Callable[[object], bool]] = {
    "C": _is_positive,
    "l1_ratio": lambda value: value is None or (_is_number(value) and 0 <= value <= 1),
    "alpha": _is_positive,
    "class_weight": _is_class_weight,
    "max_depth": lambda value: value is None or _is_positive_int(value),
    "min_samples_leaf": lambda value: _is_positive_int(value) or _is_fraction(value),
    "min_weight_fraction_leaf": lambda value: _is_number(value) and 0 <= value < 0.5,
    "max_features": lambda value: value in (None, "sqrt", "log2")
    or _is_positive_int(value)
    or _is_fraction(value),
    "max_bins": lambda value: _is_positive_int(value) and value >= 2,
    "n_estimators": _is_positive_int,
    "learning_rate": _is_positive,
    "subsample": _is_fraction,
    "bootstrap": lambda value: isinstance(value, bool),
    "validation_percent": lambda value: _is_positive_int(value) and value < 100,
    "validation_tolerance": lambda value: _is_number(value) and value >= 0,
    "kernel": lambda value: value in ("linear", "rbf", "poly"),
    "gamma": lambda value: value in ("scale", "auto") or _is_positive(value),
    "degree": _is_positive_int,
    "coef0": lambda value: _is_number(value) and value >= 0,
    "hidden_layers": lambda value: isinstance(value, list)
    and all(map(_is_positive_int, value)),
    "max_iter": _is_positive_int,
    "n_neighbors": _is_positive_int,
    "metric": lambda value: value in ("manhattan", "euclidean", "minkowski"),
    "p": lambda value: _is_number(value) and value >= 1,
    "weights": lambda value: value in ("uniform", "distance"),
    "slack": lambda value: _is_number(value) and value >= 0,
}


@dataclass(frozen=True)
class Config:
    """A named configuration: a model family with hyperparameter overrides, or a custom `learner`."""

    name: str
    family: str
    params: dict = field(default_factory=dict, hash=False)
    learner: object = field(default=None, compare=False)

    def effective(self) -> dict:
        """Return the family's resolved hyperparameters, with depth and learning rate capped at MLlib's limits."""
        settings = {
            name: self.params.get(name, value)
            for name, value in DEFAULT_SETTINGS.get(self.family, {}).items()
        }
        if "max_depth" in settings:
            settings["max_depth"] = min(
                settings["max_depth"] or MAX_TREE_DEPTH, MAX_TREE_DEPTH
            )
        if "learning_rate" in settings:
            settings["learning_rate"] = min(settings["learning_rate"], 1.0)
        return settings

    def not_honoured(self) -> list[str]:
        """Return the names of the supplied hyperparameters that the family ignores or caps."""
        effective = self.effective()
        return [
            name
            for name, value in self.params.items()
            if name not in effective or effective[name] != value
        ]

    def impossible_setting(self) -> str | None:
        """Return an error message for the first invalid hyperparameter, if any. Unknown names are ignored."""
        for name, value in self.params.items():
            if name in SETTING_VALIDATORS and not SETTING_VALIDATORS[name](value):
                return f"impossible setting {name} = {value!r}"
        return None


class Split(NamedTuple):
    """A task and its held-out fold. The holdout set is always excluded from training."""

    task: str
    fold: int


class FitSpec(NamedTuple):
    """A configuration and the split to train it on."""

    split: Split
    config: Config
