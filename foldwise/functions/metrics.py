"""Evaluation metrics as aggregate expressions over `label` and `score` columns.

Any number of metrics can be computed for all models and folds in a single `groupBy`.
For classification, the label is 0 or 1 and the score is the predicted probability of class 1.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    greatest,
    lit,
    log,
    try_divide,
    when,
)

from foldwise.functions.columns import ColumnOrName, column
from foldwise.functions.numeric import (
    mean_ignore_nulls,
    population_stddev,
    ratio_or_zero,
)

DEFAULT_THRESHOLD = 0.5
MIN_PROBABILITY = 1e-15


def predicted_class(
    score: ColumnOrName = "score", threshold: float = DEFAULT_THRESHOLD
) -> Column:
    """Return 1 for rows whose score is at or above the threshold, otherwise 0."""
    return (column(score) >= threshold).cast("int")


def class_balanced_mean(value: Column, weight: ColumnOrName | None = None) -> Column:
    """Compute the mean of `value` per class, then macro-average over the classes present."""
    class_means = []
    for label in (0, 1):
        sample_weight = when(
            col("label") == label, 1.0 if weight is None else column(weight)
        )
        class_means.append(
            try_divide(F.sum(sample_weight * value), F.sum(sample_weight))
        )
    return mean_ignore_nulls(*class_means)


def accuracy(score: ColumnOrName = "score") -> Column:
    """Compute the fraction of correct predictions."""
    return avg(_is_correct(score))


def balanced_accuracy(
    score: ColumnOrName = "score", weight: ColumnOrName | None = None
) -> Column:
    """Compute the mean recall over the classes present, with optional sample weights."""
    return class_balanced_mean(_is_correct(score), weight)


def f1(score: ColumnOrName = "score", pos_label: int = 1) -> Column:
    """Compute the F1 score (harmonic mean of precision and recall) for `pos_label`."""
    actual = col("label") == pos_label
    predicted = predicted_class(score) == pos_label
    return ratio_or_zero(
        2 * count_if(actual & predicted), count_if(actual) + count_if(predicted)
    )


def weighted_f1(score: ColumnOrName = "score") -> Column:
    """Compute the mean F1 score of both classes, weighted by support."""
    return f1(score, 1) * avg("label") + f1(score, 0) * (1 - avg("label"))


def negative_log_prob(probability: Column) -> Column:
    """Compute the per-row negative log probability, clipping the input to keep the result finite."""
    return -log(greatest(probability, lit(MIN_PROBABILITY)))


def log_loss(score: ColumnOrName = "score", balanced: bool = False) -> Column:
    """Compute the mean negative log-likelihood, weighting the classes equally if `balanced`."""
    loss = negative_log_prob(
        when(col("label") == 1, column(score)).otherwise(1 - column(score))
    )
    return class_balanced_mean(loss) if balanced else avg(loss)


def squared_error(score: ColumnOrName = "score") -> Column:
    """Compute the mean squared error (the Brier score when scores are probabilities)."""
    error = column(score) - col("label")
    return avg(error * error)


def r_squared(score: ColumnOrName = "score") -> Column:
    """Compute the coefficient of determination, or null if the label is constant."""
    return 1 - try_divide(squared_error(score), F.pow(population_stddev("label"), 2))


def _is_correct(score: ColumnOrName) -> Column:
    return (predicted_class(score) == col("label")).cast("double")
