"""Random feature maps whose dot products approximate a kernel, letting a linear model approximate a kernel machine."""

import math
from dataclasses import dataclass

import numpy as np

from foldwise.operators.learning.linear import LinearModel
from foldwise.operators.learning.models import ArrayModel

N_RANDOM_FEATURES = 200


@dataclass(frozen=True)
class RandomFourierFeatures:
    """Approximate feature map for the RBF kernel (Rahimi and Recht, 2007)."""

    frequencies: np.ndarray

    def apply(self, features: np.ndarray) -> np.ndarray:
        angles = np.einsum("ij,kj->ik", features, self.frequencies)
        return np.hstack([np.sin(angles), np.cos(angles)]) / math.sqrt(
            len(self.frequencies)
        )


@dataclass(frozen=True)
class RandomMaclaurinFeatures:
    """Polynomial kernel features, each a product of one random projection per degree (Kar and Karnick, 2012)."""

    directions: np.ndarray
    offsets: np.ndarray

    def apply(self, features: np.ndarray) -> np.ndarray:
        projections = np.einsum("ij,kdj->ikd", features, self.directions) + self.offsets
        return projections.prod(axis=2) / math.sqrt(len(self.directions))


@dataclass(frozen=True)
class KernelMachine(ArrayModel):
    """A linear model on random features."""

    lift: RandomFourierFeatures | RandomMaclaurinFeatures
    linear: LinearModel

    def margins(self, features: np.ndarray) -> np.ndarray:
        return self.linear.margins(self.lift.apply(features))


def random_features(
    params: dict, n_features: int, seed: int
) -> RandomFourierFeatures | RandomMaclaurinFeatures:
    """Build a random feature map for the configured `kernel`. A missing or non-numeric `gamma` is `1 / n_features`."""
    rng = np.random.default_rng(seed)
    gamma = (
        params["gamma"]
        if isinstance(params.get("gamma"), (int, float))
        else 1 / n_features
    )
    if params["kernel"] == "rbf":
        return RandomFourierFeatures(
            rng.normal(0, math.sqrt(2 * gamma), (N_RANDOM_FEATURES // 2, n_features))
        )
    signs = rng.choice(
        [-1.0, 1.0], (N_RANDOM_FEATURES, int(params.get("degree", 3)), n_features + 1)
    )
    return RandomMaclaurinFeatures(
        signs[..., 1:] * math.sqrt(gamma),
        signs[..., 0] * math.sqrt(params.get("coef0", 0.0)),
    )
