"""Join helpers for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup`` with one row per key.

    Adaptive query execution (AQE) splits a skewed join partition only if both inputs come directly
    from a shuffle and no downstream operator depends on the join's partitioning. A lookup is nearly
    always aggregated on the join key, so Spark would reuse that partitioning and skip the split.
    Adding the key's hash to the join keys forces a new shuffle on both sides. The hash also sorts
    faster than IDs with a common prefix. Spark still decides whether to broadcast based on size.

    The join keys must have the same types on both sides. Null keys never match.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_hash = xxhash64(*join_keys).alias("_key_hash")
    left = df.select("*", key_hash)
    right = lookup.select("*", key_hash)
    return left.join(right, ["_key_hash", *join_keys], how).drop("_key_hash")
