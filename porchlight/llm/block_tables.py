"""Permuted block tables for finding candidate pairs of 64-bit fingerprints within a Hamming radius.

Follows Manku et al., "Detecting Near-Duplicates for Web Crawling" (2007). The bits are split into
``radius + key_blocks`` blocks. Fingerprints within the radius match on at least ``key_blocks`` of
them, so each such combination gets a table sorted with those blocks as its prefix (the ``front``
column). A *bucket* is the set of rows in a table that share a prefix.

Near-duplicates can skew a bucket until it is too large for one task. The remaining bits of such a
bucket are split the same way, into child tables holding only its rows, until no bucket exceeds a
few chunks of rows. Each pair of chunks is a *tile*, the unit of work. No pair of fingerprints
within the radius is missed, and pairs are never materialized as Spark rows.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    from_json,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from porchlight.llm import arrays
from porchlight.llm.documents import settle
from porchlight.session import enable_pickle_by_value

FINGERPRINT_BITS = 64
_MAX_CHUNKS = 8
_TILE_KEYS = ("table", "front", "low_chunk", "high_chunk")


class _Table(NamedTuple):
    """A table's prefix mask, and the masks of earlier tables that take precedence for a pair."""

    mask: int
    prior_masks: tuple[int, ...]

    def finer(self, radius: int, key_blocks: int) -> list["_Table"]:
        """Return child tables that together cover all of a bucket's pairs within the radius."""
        free_bits = [
            1 << bit for bit in range(FINGERPRINT_BITS) if not self.mask >> bit & 1
        ]
        n_blocks = radius + key_blocks
        bounds = [len(free_bits) * block // n_blocks for block in range(n_blocks + 1)]
        block_masks = [sum(free_bits[start:end]) for start, end in pairwise(bounds)]
        masks = [
            self.mask + sum(prefix) for prefix in combinations(block_masks, key_blocks)
        ]
        return [
            _Table(mask, (*self.prior_masks, *masks[:i]))
            for i, mask in enumerate(masks)
        ]


class Tiles(NamedTuple):
    """A batch of complete tiles. Row ``r`` is compared with the rows in ``[low[r], high[r])``."""

    rows: pa.RecordBatch
    fingerprints: np.ndarray
    low: np.ndarray
    high: np.ndarray
    prior_masks: np.ndarray

    def meet_first_here(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs that do not share a bucket in any earlier table.

        This deduplicates pairs that collide in several tables: it is true in exactly one of them.
        """
        diff_bits = self.fingerprints[left] ^ self.fingerprints[right]
        return (diff_bits[:, None] & self.prior_masks[left] != 0).all(axis=1)


@dataclass(frozen=True)
class BlockTables:
    """Block tables for one Hamming radius. The other settings affect performance, not results.

    The defaults give 20 tables with prefixes of about 32 bits, which limits random collisions to
    a few per fingerprint for up to tens of billions of fingerprints.
    """

    radius: int = 3
    key_blocks: int = 3
    chunk_rows: int = 2048

    def __post_init__(self):
        if (
            self.radius < 0
            or self.chunk_rows < 1
            or not 1 <= self.key_blocks <= FINGERPRINT_BITS - self.radius
        ):
            raise ValueError(f"Impossible block tables: {self}")

    def scan(
        self,
        fingerprints: DataFrame,
        compare: Callable[[Tiles], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Apply ``compare`` to all tiles. The input must have one row per ``fingerprint``."""
        enable_pickle_by_value()
        entries_df, tables = self._fill_buckets(fingerprints)
        # Padding with an all-ones mask is safe because distinct fingerprints never match on all bits.
        max_prior_masks = max(len(table.prior_masks) for table in tables)
        prior_masks = np.full(
            (len(tables), max_prior_masks), (1 << FINGERPRINT_BITS) - 1, np.uint64
        )
        for row, table in zip(prior_masks, tables):
            row[: len(table.prior_masks)] = table.prior_masks

        def compare_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                compare(_build_comparison_ranges(batch, prior_masks))
                for batch in _rebatch_by_tile(batches)
            )

        return (
            entries_df.withColumn("chunks", ceil(col("count") / self.chunk_rows))
            .withColumn("chunk", pmod(xxhash64("fingerprint"), "chunks"))
            .withColumn("partner", explode(sequence(lit(0), col("chunks") - 1)))
            .withColumn("low_chunk", least("chunk", "partner"))
            .withColumn("high_chunk", greatest("chunk", "partner"))
            .select(*fingerprints.columns, *_TILE_KEYS, "chunk")
            .repartition(*_TILE_KEYS)
            .sortWithinPartitions(*_TILE_KEYS, "chunk")
            .mapInArrow(compare_partition, schema)
        )

    def _fill_buckets(self, fingerprints: DataFrame) -> tuple[DataFrame, list[_Table]]:
        """Assign rows to buckets, dropping singleton buckets and splitting oversized ones.

        Return the bucketed rows and the tables indexed by ID. Only table IDs are collected to the
        driver, and the 64-bit fingerprint width bounds how many there can be.
        """
        is_oversized = col("count") > max(
            _MAX_CHUNKS * self.chunk_rows, 2.0**self.radius
        )
        tables, bucketed_dfs = [_Table(0, ())], []
        pending_df = fingerprints.withColumn("table", lit(0))
        parent_ids = [0]
        key_blocks = self.key_blocks
        while True:
            children_by_parent = {}
            for parent_id in parent_ids:
                child_tables = tables[parent_id].finer(self.radius, key_blocks)
                masks = np.array(
                    [table.mask for table in child_tables], np.uint64
                ).view(np.int64)
                children_by_parent[parent_id] = list(
                    enumerate(masks.tolist(), len(tables))
                )
                tables += child_tables
            child_lookup = from_json(
                lit(json.dumps(children_by_parent)), "map<string, array<array<long>>>"
            )
            entries_df = pending_df.withColumn(
                "finer", explode(child_lookup[col("table").cast("string")])
            )
            entries_df = entries_df.select(
                *fingerprints.columns,
                col("finer")[0].alias("table"),
                col("fingerprint").bitwiseAND(col("finer")[1]).alias("front"),
            )
            buckets_df = settle(
                entries_df.groupBy("table", "front").count().filter("count > 1")
            )
            bucketed_dfs.append(
                entries_df.join(buckets_df.filter(~is_oversized), ["table", "front"])
            )
            oversized_df = buckets_df.filter(is_oversized)
            parent_ids = [
                table_id
                for (table_id,) in oversized_df.select("table").distinct().collect()
            ]
            if not parent_ids:
                return reduce(DataFrame.union, bucketed_dfs), tables
            pending_df = settle(
                entries_df.join(oversized_df, ["table", "front"], "left_semi")
            )
            key_blocks = 1


def _key_run_bounds(batch: pa.RecordBatch, *key_columns: str) -> np.ndarray:
    return arrays.run_bounds(*(batch[name].to_numpy() for name in key_columns))


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no tile spans two batches."""
    remainder = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*remainder, batch])
        last_tile_start = int(_key_run_bounds(combined, *_TILE_KEYS)[-2])
        if last_tile_start:
            yield combined[:last_tile_start]
        remainder = [combined[last_tile_start:]]
    yield from remainder


def _build_comparison_ranges(batch: pa.RecordBatch, prior_masks: np.ndarray) -> Tiles:
    """Compute the range of rows to compare each row with.

    In a single-chunk tile, these are the subsequent rows. Otherwise, they are the tile's next chunk.
    """
    tile_end, chunk_end = (
        np.repeat(bounds[1:], np.diff(bounds))
        for bounds in (
            _key_run_bounds(batch, *_TILE_KEYS),
            _key_run_bounds(batch, *_TILE_KEYS, "chunk"),
        )
    )
    is_single_chunk = batch["low_chunk"].to_numpy() == batch["high_chunk"].to_numpy()
    low = np.where(is_single_chunk, np.arange(len(batch)) + 1, chunk_end)
    fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
    return Tiles(
        batch, fingerprints, low, tile_end, prior_masks[batch["table"].to_numpy()]
    )
