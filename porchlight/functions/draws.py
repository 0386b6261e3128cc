"""Deterministic pseudorandom values for synthetic data."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, pmod, xxhash64

from porchlight.functions.times import instant, timestamp_minus

_PROBABILITY_RESOLUTION = 1 << 40


class DeterministicRandom:
    """Generates values that depend only on a seed, a row key and a per-draw salt.

    Values are hash-based, so partitioning, cluster size and task retries do not affect them.
    """

    def __init__(self, seed: int, *key: Column | str):
        self._inputs = (lit(seed), *key)

    def integer(self, salt: str, low: int, high: int) -> Column:
        """Return an integer between ``low`` and ``high``, inclusive."""
        return pmod(xxhash64(lit(salt), *self._inputs), lit(high - low + 1)) + low

    def chance(self, salt: str, probability: float) -> Column:
        """Return true with the given probability."""
        return self.integer(salt, 0, _PROBABILITY_RESOLUTION - 1) < int(
            probability * _PROBABILITY_RESOLUTION
        )

    def choice(self, salt: str, options: Sequence[str | None]) -> Column:
        """Return one of ``options``, sampled uniformly."""
        return get(
            lit(list(options)), self.integer(salt, 0, len(options) - 1).cast("int")
        )

    def days_ago(self, salt: str, now: datetime, low: int, high: int) -> Column:
        """Return a timestamp between ``low`` and ``high`` whole days before ``now``."""
        return timestamp_minus(instant(now), days=self.integer(salt, low, high))
