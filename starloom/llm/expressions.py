"""Column expression helpers shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, lit, pmod, transform, xxhash64

_RANDOM_RESOLUTION = 1 << 52


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression inside a lambda for every array element, which makes processing
    a long text quadratic. A lambda argument is the only thing it never inlines.
    """
    return transform(array(value), lambda x: func(x))[0]


def deterministic_rand(*columns: Column | str) -> Column:
    """Return a pseudo-random number in [0, 1) from a hash of ``columns``, so task retries produce the same value."""
    return pmod(xxhash64(*columns), lit(_RANDOM_RESOLUTION)) / _RANDOM_RESOLUTION
