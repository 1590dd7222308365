"""Deterministic pseudorandom numbers derived by hashing a row's key columns.

Unlike `rand()`, they do not depend on row order or partitioning, so task retries and job restarts
produce the same values. Each use passes its own `salt` to keep draws under one seed independent:
for example, batch sampling must not correlate with the train/test split.
"""

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftright, when, xxhash64

_MANTISSA_BITS = 53

# Beyond this count the tail of Poisson(1) is smaller than the spacing of doubles near 1.
_MAX_POISSON_COUNT = 17


def random_key(seed: int, salt: str, *key_cols: str | Column) -> Column:
    """Return a 64-bit hash for sorting rows in pseudorandom order."""
    return xxhash64(lit(f"{seed}:{salt}"), *key_cols)


def to_unit_interval(key: Column) -> Column:
    """Map a random key to [0, 1), preserving order."""
    return shiftright(key, 64 - _MANTISSA_BITS) / float(2**_MANTISSA_BITS) + 0.5


def uniform(seed: int, salt: str, *key_cols: str | Column) -> Column:
    """Return a deterministic uniform draw from [0, 1)."""
    return to_unit_interval(random_key(seed, salt, *key_cols))


def uniform_to_poisson(draw: Column) -> Column:
    """Convert a uniform draw to a Poisson(1) count using the inverse CDF."""
    pmf = (math.exp(-1) / math.factorial(count) for count in range(_MAX_POISSON_COUNT))
    first_bound, *cdf_bounds = accumulate(pmf)
    result = when(draw < first_bound, 0)
    for count, bound in enumerate(cdf_bounds, start=1):
        result = result.when(draw < bound, count)
    return result.otherwise(_MAX_POISSON_COUNT)
