"""Deterministic random sampling based only on a seed, a salt and the row key.

`rand(seed)` depends on partitioning and can change when a task is retried. Hashing the key avoids both problems.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps a uniform draw from [0, 1) to a sample from the distribution.
Distribution = Callable[[Column], Column]


def uniform(key: Column | str, salt: str, seed: int) -> Column:
    """Return a uniform draw from [0, 1). Draws with different salts or seeds are independent."""
    key_hash = F.xxhash64(F.lit(seed).cast("long"), key, F.lit(salt))
    return F.shiftrightunsigned(key_hash, 11) / float(2**53)


def bernoulli(probability: float) -> Distribution:
    """Return a distribution that yields true with the given probability."""
    return lambda draw: draw < probability


def integers(low: int, high: int) -> Distribution:
    """Return a uniform distribution over the integers from `low` to `high`, inclusive."""
    return lambda draw: (F.floor(draw * (high - low + 1)) + low).cast("int")


def uniform_date(start_date: date, end_date: date) -> Distribution:
    """Return a uniform distribution over the dates from `start_date` to `end_date`, inclusive."""
    return lambda draw: F.date_add(
        F.lit(start_date), integers(0, (end_date - start_date).days)(draw)
    )


def weighted_choice(weights: Mapping[str, float]) -> Distribution:
    """Return a distribution that samples each label with probability proportional to its weight."""
    total_weight = sum(weights.values())
    *upper_bounds, (last_label, _) = zip(weights, accumulate(weights.values()))
    return lambda draw: F.coalesce(
        *[F.when(draw * total_weight < bound, label) for label, bound in upper_bounds],
        F.lit(last_label),
    )


def uniform_choice(labels: Sequence[str]) -> Distribution:
    """Return a distribution that samples each label with equal probability."""
    return weighted_choice(dict.fromkeys(labels, 1))
