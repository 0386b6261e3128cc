"""Detect benchmark passages in training documents, allowing for word substitutions.

A spaced seed (Ma et al., "PatternHunter", 2002) hashes the tokens where a mask is 1 and ignores
those where it is 0. Documents and benchmark items are joined on these hashes, and each candidate
match is verified by comparing the surrounding tokens. The masks are validated to be lossless: for
any arrangement of the allowed substitutions in a window, at least one mask avoids them all.
"""

import operator
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    isnotnull,
    least,
    length,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from porchlight.llm import arrays
from porchlight.llm.documents import (
    DOC_KEY_COLUMNS,
    pack_documents,
    settle,
    unpack_documents,
)
from porchlight.llm.texts import Words, iter_slices
from porchlight.session import enable_pickle_by_value

_BLOOM_FILTER_CELLS = 1 << 20
_SEED_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class SpacedSeeds:
    """Spaced seed configuration.

    An overlap is ``window`` aligned tokens with at most ``substitutions`` mismatches.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "111010111", "111000010111")

    def __post_init__(self):
        if not all(
            mask[0] == mask[-1] == "1" and len(mask) <= self.window
            for mask in self.masks
        ):
            raise ValueError("A mask must begin and end with 1, and fit in the window")
        placements = [
            {shift + offset for offset in offsets}
            for offsets in self.offsets()
            for shift in range(self.window - offsets[-1])
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(f"The masks would miss substitutions at {mismatches}")

    def offsets(self) -> list[list[int]]:
        """Return the positions of the 1s in each mask."""
        return [
            [offset for offset, bit in enumerate(mask) if bit == "1"]
            for mask in self.masks
        ]

    @property
    def lead(self) -> int:
        """The maximum number of tokens that can precede a seed within a window."""
        return self.window - min(map(len, self.masks))


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Add ``contaminated``, the sorted ``item_ids`` found in the text, and ``longest_overlap``.

    See :func:`find_overlaps` for the matching rules. Null or empty texts are never flagged, and an
    empty benchmark flags nothing. Duplicate rows and rows with a null ID are checked like any other.
    """
    matches_df = settle(
        find_overlaps(docs, benchmark, seeds)
        .groupBy(struct(*DOC_KEY_COLUMNS).alias("identity"))
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.max(col("end") - col("start")).alias("longest"),
        )
    )
    return unpack_documents(
        pack_documents(docs)
        .withColumn("identity", struct(*DOC_KEY_COLUMNS))
        .join(matches_df, "identity", "left"),
        contaminated=isnotnull("longest"),
        item_ids=coalesce("item_ids", array()),
        longest_overlap=zeroifnull("longest"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows that :func:`flag_contamination` would flag and return the rest unchanged."""
    join_key = struct(*DOC_KEY_COLUMNS).alias("identity")
    matches_df = settle(
        find_overlaps(docs, benchmark, seeds).select(join_key).distinct()
    )
    return unpack_documents(
        pack_documents(docs)
        .select(join_key, "row")
        .join(matches_df, "identity", "left_anti")
    )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return the document token spans ``[start, end)`` that overlap an item, one per alignment.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Tokens are case-folded words with
    punctuation removed. An item too short for a regular overlap must match exactly and in full.
    Items shorter than every mask provide too little evidence and are ignored.

    The benchmark is joined rather than broadcast, so it can be any size. Each task receives only an
    8 MB Bloom filter of its seeds, which drops seeds that cannot match before the shuffle.
    """
    # Deduplicate contexts per item, or a repetitive item would join a repetitive text at every offset.
    item_seeds_df = settle(
        _extract_seeds(benchmark.select("item_id", "text"), seeds, None)
        .groupBy("item_id", "seed", "n_tokens", "context")
        .agg(F.min("position").alias("position"))
    )
    texts_df = pack_documents(docs).select(*DOC_KEY_COLUMNS, "row.text")
    candidates_df = _extract_seeds(
        texts_df, seeds, _build_bloom_filter(item_seeds_df)
    ).join(item_seeds_df.select("seed", struct("*").alias("item")), "seed")

    match_mask = reduce(
        operator.add,
        (
            when(col("context")[i] == col("item.context")[i], 1 << i).otherwise(0)
            for i in range(seeds.lead + seeds.window)
        ),
    )
    min_matches = least(lit(seeds.window - seeds.substitutions), "item.n_tokens")
    window_masks = (
        col("agreeing").bitwiseAND((1 << seeds.window) - 1 << shift)
        for shift in range(seeds.lead + 1)
    )
    verified_mask = reduce(
        lambda acc, mask: acc.bitwiseOR(mask),
        (
            when(bit_count(mask) >= min_matches, mask).otherwise(0)
            for mask in window_masks
        ),
    )
    bits = col("verified")
    context_start = col("position") - seeds.lead
    return (
        candidates_df.withColumn("agreeing", match_mask.cast("long"))
        # explode() blocks predicate pushdown, which would copy the comparisons into the join per window.
        .withColumn("verified", explode(array(verified_mask)))
        .filter(bits != 0)
        .groupBy(
            *DOC_KEY_COLUMNS, "item.item_id", col("position") - col("item.position")
        )
        .agg(
            F.min(context_start + bit_count(bits.bitwiseAND(-bits) - 1)).alias("start"),
            F.max(context_start + length(F.bin(bits))).alias("end"),
        )
        .select(*DOC_KEY_COLUMNS, "item_id", "start", "end")
    )


def _extract_seeds(
    texts: DataFrame, seeds: SpacedSeeds, bloom: np.ndarray | None
) -> DataFrame:
    """Return one row per seed in ``text`` with its token ``context``, filtered by ``bloom`` if given."""
    enable_pickle_by_value()
    passthrough_ddl = texts.drop("text").schema.toDDL()
    return texts.withColumn("text", make_valid_utf8("text")).mapInArrow(
        partial(_emit_seeds, seeds, bloom),
        f"{passthrough_ddl}, seed long, position long, n_tokens long, context array<long>",
    )


def _emit_seeds(
    seeds: SpacedSeeds, bloom: np.ndarray | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    context_offsets = np.arange(-seeds.lead, seeds.window)
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    ):
        words = Words.folded(rows["text"])
        token_hashes = words.hashes()
        token_to_row = arrays.group_indices(words.bounds)
        for mask_idx, offsets in enumerate(seeds.offsets()):
            seed_hashes = arrays.hash_ngrams(token_hashes, offsets) + mask_idx
            starts = (
                np.arange(len(seed_hashes))
                if bloom is None
                else _probe_bloom_filter(bloom, seed_hashes)
            )
            starts = starts[
                starts + offsets[-1] < words.bounds[token_to_row[starts] + 1]
            ]
            for batch_start in range(0, len(starts), _SEED_BATCH_SIZE):
                token_idx = starts[batch_start : batch_start + _SEED_BATCH_SIZE]
                row_idx = token_to_row[token_idx]
                position = token_idx - words.bounds[row_idx]
                n_tokens = words.counts[row_idx]
                context_positions = position[:, None] + context_offsets
                context = pa.array(
                    token_hashes.view(np.int64)
                    .take(token_idx[:, None] + context_offsets, mode="clip")
                    .ravel(),
                    mask=(
                        (context_positions < 0)
                        | (context_positions >= n_tokens[:, None])
                    ).ravel(),
                )
                passthrough = rows.drop_columns("text").take(row_idx)
                yield pa.record_batch(
                    {
                        **dict(zip(passthrough.column_names, passthrough.columns)),
                        "seed": seed_hashes[token_idx].view(np.int64),
                        "position": position,
                        "n_tokens": n_tokens,
                        "context": arrays.to_list_array(
                            context,
                            np.arange(len(token_idx) + 1) * len(context_offsets),
                        ),
                    }
                )


def _build_bloom_filter(item_seeds: DataFrame) -> np.ndarray:
    """Build a fixed-size blocked Bloom filter in which each seed sets two bits of one 64-bit cell."""
    seed_bits = expr(
        "shiftleft(1L, int(seed >>> 58)) | shiftleft(1L, int(seed >>> 52 & 63))"
    )
    nonzero_cells = (
        item_seeds.groupBy(
            col("seed").bitwiseAND(_BLOOM_FILTER_CELLS - 1).alias("cell")
        )
        .agg(bit_or(seed_bits).alias("bits"))
        .toArrow()
    )
    cells = np.zeros(_BLOOM_FILTER_CELLS, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return cells.view(np.uint64)


def _probe_bloom_filter(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    cells = bloom.take(hashes.view(np.int64) & (_BLOOM_FILTER_CELLS - 1))
    return np.flatnonzero(
        (cells >> (hashes >> 58)) & (cells >> (hashes >> 52 & 63)) & 1
    )
