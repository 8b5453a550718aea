"""Ratios, binning and deterministic random numbers."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    rint,
    shiftrightunsigned,
    try_divide,
    xxhash64,
)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 on division by zero or null input."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def count_edges_below(
    value: Column, steps: int, edge: Callable[[Column], Column]
) -> Column:
    """Count the evenly spaced edges ``edge(0) .. edge(steps)`` that are strictly below ``value``.

    The value is compared directly with its nearest edge, because ``ceil(value * steps)`` gives the
    wrong bin for values on an edge that a double cannot represent exactly.
    """
    nearest_index = rint(value * steps)
    return nearest_index.cast("int") + (edge(nearest_index) < value).cast("int")


def equal_width_bin(probability: Column, num_bins: int) -> Column:
    """Return the zero-based index of a probability's ``(low, high]`` bin, or -1 for exactly 0."""
    return (
        count_edges_below(probability, num_bins, lambda step: step * (1.0 / num_bins))
        - 1
    )


def keyed_uniform(key: Column | str, seed: int, salt: str) -> Column:
    """Return a uniform value in [0, 1) determined only by the key, seed and salt.

    Unlike ``rand``, it is stable across repartitioning and task retries. Different salts give
    independent draws, so a noise feature does not leak the train/test assignment.
    """
    key_hash = xxhash64(lit(f"{salt}:{seed}"), key)
    return shiftrightunsigned(key_hash, 11) / float(1 << 53)
