"""Common interfaces for fitted models. Models read the preprocessed `features` column."""

from abc import ABC, abstractmethod
from typing import Protocol

import numpy as np
from pyspark.sql import Column, DataFrame

from foldwise.functions.matrices import map_matrix
from foldwise.functions.numeric import MARGIN_LIMIT, sigmoid


class Model(Protocol):
    def with_score(self, df: DataFrame, output: str = "score") -> DataFrame:
        """Add a column with the probability of class 1, or the predicted value for regression."""


def logistic(margins: np.ndarray) -> np.ndarray:
    """Convert an array of margins to probabilities."""
    return 1 / (1 + np.exp(-np.clip(margins, -MARGIN_LIMIT, MARGIN_LIMIT)))


class ArrayModel(ABC):
    """A lightweight model backed by a few NumPy arrays, so hundreds of models can score their rows in one pass."""

    margin_is_score = False

    @abstractmethod
    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds or decision value for each row."""

    def scores(self, features: np.ndarray) -> np.ndarray:
        margins = self.margins(features)
        return margins if self.margin_is_score else logistic(margins)

    def margin_column(self) -> Column:
        return map_matrix(self.margins, "features", "double")

    def with_score(self, df: DataFrame, output: str = "score") -> DataFrame:
        margins_df = df.withColumn(output, self.margin_column())
        return (
            margins_df
            if self.margin_is_score
            else margins_df.withColumn(output, sigmoid(output))
        )
