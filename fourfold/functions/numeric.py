"""Numeric validation, logistic functions and deterministic random values."""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    exp,
    forall,
    greatest,
    lit,
    log1p,
    shiftrightunsigned,
    xxhash64,
)

_RANDOM_BITS = 24


def is_finite(value: Column | str) -> Column:
    """Return true for a finite number, and false for null, NaN or infinity."""
    return coalesce(F.abs(value) < math.inf, lit(False))


def all_match(values: Column | str, predicate: Callable[[Column], Column]) -> Column:
    """Return true if all array elements satisfy `predicate`; false if the array or any element is null."""
    return coalesce(forall(values, predicate), lit(False))


def all_finite(values: Column | str) -> Column:
    return all_match(values, lambda value: F.abs(value) < math.inf)


def sigmoid(value: Column) -> Column:
    return 1 / (1 + exp(-value))


def softplus(value: Column) -> Column:
    """Compute ln(1 + exp(value)) in a numerically stable form that does not overflow for finite input."""
    return greatest(value, lit(0.0)) + log1p(exp(-F.abs(value)))


def uniform(seed: int, *coordinates: Column) -> Column:
    """Return a uniform value in [0, 1) determined only by the seed and coordinates.

    `rand(seed)` depends on partitioning, whereas a hash is reproducible on any cluster.
    """
    hashed = xxhash64(*(value.cast("bigint") for value in (lit(seed), *coordinates)))
    return shiftrightunsigned(hashed, 64 - _RANDOM_BITS) * 2.0**-_RANDOM_BITS
