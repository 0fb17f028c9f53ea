"""Tail probabilities for statistical tests."""

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    exp,
    floor,
    least,
    lit,
    log,
    sequence,
    sqrt,
    struct,
    when,
)

NEGLIGIBLE_PROBABILITY = 1e-9
# For full precision, the normal tail uses a series for |z| below this cutoff and a continued fraction above it.
_SERIES_BELOW, _N_TERMS = 2.5, 80


def normal_tail(z: Column) -> Column:
    """Compute P(Z >= z) for a standard normal Z."""
    abs_z = F.abs(z)
    indices = sequence(lit(_N_TERMS), lit(1))
    density = exp(-abs_z * abs_z / 2) / math.sqrt(math.tau)
    series = aggregate(
        indices, lit(1.0), lambda acc, k: 1 + acc * abs_z * abs_z / (2 * k + 1)
    )
    fraction = aggregate(indices, abs_z, lambda acc, k: abs_z + k / acc)
    upper_tail = when(abs_z < _SERIES_BELOW, 0.5 - density * abs_z * series).otherwise(
        density / fraction
    )
    return when(z >= 0, upper_tail).otherwise(1 - upper_tail)


def chi_square_tail(statistic: Column, dof: Column) -> Column:
    """Compute P(X >= statistic) for a chi-square X, using the finite series for integer degrees of freedom."""
    half_stat, is_odd = statistic / 2, dof % 2 == 1
    first_order = when(is_odd, 0.5).otherwise(0.0)
    first_log_term = (
        when(is_odd, log(half_stat) / 2 - math.lgamma(1.5)).otherwise(0.0) - half_stat
    )

    def add_term(acc: Column, k: Column) -> Column:
        next_log_term = acc.log_term + log(half_stat / (first_order + k))
        return struct(
            next_log_term.alias("log_term"),
            (acc.total + exp(acc.log_term)).alias("total"),
        )

    n_terms = floor(dof / 2).cast("int")
    initial_sum = when(is_odd, 2 * normal_tail(sqrt(statistic))).otherwise(0.0)
    indices = F.slice(sequence(lit(0), n_terms), 2, n_terms)
    total = aggregate(
        indices,
        struct(first_log_term.alias("log_term"), initial_sum.alias("total")),
        add_term,
    ).total
    return when(statistic <= 0, 1.0).when(statistic > 0, least(total, lit(1.0)))


def binomial_tail(n_successes: int, n_trials: int) -> float:
    """Compute P(X >= n_successes) for X ~ Binomial(n_trials, 0.5)."""
    return (
        sum(math.comb(n_trials, k) for k in range(n_successes, n_trials + 1))
        / 2**n_trials
    )


def signed_rank_tails(max_pairs: int) -> Iterator[tuple[int, list[float]]]:
    """Yield each n up to `max_pairs` with its exact Wilcoxon signed-rank tails P(W >= w), indexed by rank sum w."""
    pmf = np.ones(1)
    for n_pairs in range(1, max_pairs + 1):
        pmf = (np.pad(pmf, (0, n_pairs)) + np.pad(pmf, (n_pairs, 0))) / 2
        yield n_pairs, pmf[::-1].cumsum()[::-1].tolist()


def zero_negligible_p_value(p_value: Column) -> Column:
    """Replace negligible p-values with 0 for reporting, since they are mostly rounding noise."""
    return when(p_value < NEGLIGIBLE_PROBABILITY, 0.0).otherwise(p_value)
