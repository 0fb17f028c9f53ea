"""Principal component analysis (PCA) of multiple datasets in a single pass."""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from foldwise.functions.matrices import map_matrix
from foldwise.operators.learning.examples import (
    Examples,
    FeatureLayout,
    iter_task_batches,
)
from foldwise.operators.learning.folds import FoldedExamples
from foldwise.operators.learning.preparation import Preparation

RETAINED_VARIANCE = 0.999


@dataclass(frozen=True)
class PrincipalComponents:
    """A fitted PCA projection.

    The rows of `axes` are unit vectors in descending order of variance, each with its largest loading positive.
    """

    preparation: Preparation
    axes: np.ndarray
    variance_shares: np.ndarray

    def project(self, raw_features: np.ndarray) -> np.ndarray:
        return np.einsum("ij,kj->ik", self.preparation.apply(raw_features), self.axes)


@dataclass(frozen=True)
class ComponentFeatures:
    """A stage that replaces a table's numeric columns with their principal components."""

    layout: FeatureLayout
    components: PrincipalComponents

    def transform(self, df: DataFrame) -> DataFrame:
        projection = map_matrix(
            self.components.project, self.layout.features(), "array<double>"
        )
        component_columns = {
            f"component_{index + 1}": col("_all")[index]
            for index in range(len(self.components.axes))
        }
        return (
            df.withColumn("_all", projection)
            .withColumns(component_columns)
            .drop("_all", *self.layout.numeric)
        )


def fit_components(
    data: FoldedExamples, retained_variance: float = RETAINED_VARIANCE
) -> dict[str, PrincipalComponents]:
    """Fit PCA on each task's standardized features, keeping the fewest components that explain `retained_variance`."""
    components = {}
    for split, scatter in data.totals(
        {split: (split, _scatter_matrix) for split in data.final_splits()}
    ).items():
        n_features = data.training_sets[split].width
        eigenvalues, eigenvectors = np.linalg.eigh(
            scatter.reshape(n_features, n_features)
        )
        variance_ratios = np.empty(0)
        axes = np.empty((0, n_features))
        if eigenvalues.sum() > 0:
            variance_ratios = eigenvalues[::-1] / eigenvalues.sum()
            variance_ratios = variance_ratios[
                : np.searchsorted(variance_ratios.cumsum(), retained_variance - 1e-12)
                + 1
            ]
            axes = eigenvectors.T[::-1][: len(variance_ratios)]
            axes = axes * np.sign(
                np.take_along_axis(
                    axes, np.abs(axes).argmax(axis=1, keepdims=True), axis=1
                )
            )
        components[split.task] = PrincipalComponents(
            data.preparation(split), axes, variance_ratios
        )
    return components


def project_examples(
    examples: Examples, components: Mapping[str, PrincipalComponents]
) -> DataFrame:
    """Return one row per example and 1-based `component`, with its `value` and the component's `variance_share`."""
    widths = examples.widths

    def project_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task, batch, raw_features in iter_task_batches(batches, widths):
            values = components[task].project(raw_features)
            row_indices, component_indices = np.indices(
                values.shape, dtype=np.int32
            ).reshape(2, -1)
            ids = batch.select(["task", "row_id"]).take(row_indices)
            columns = [
                *ids.columns,
                component_indices + 1,
                values.ravel(),
                components[task].variance_shares[component_indices],
            ]
            yield pa.record_batch(
                columns,
                names=["task", "row_id", "component", "value", "variance_share"],
            )

    schema = (
        "task string, row_id bigint, component int, value double, variance_share double"
    )
    return examples.rows.select("task", "row_id", "features").mapInArrow(
        project_batches, schema
    )


def _scatter_matrix(features: np.ndarray, _labels: np.ndarray) -> np.ndarray:
    return features.T @ features
