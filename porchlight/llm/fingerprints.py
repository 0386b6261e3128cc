"""Document-level SimHash fingerprints and Hamming-distance neighbour search.

Fingerprints follow Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002).
Each bit is a weighted majority vote: a term's weight is added if its hash has that bit set and
subtracted otherwise.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count, isnotnull, lower, lpad, struct

from porchlight.llm import arrays
from porchlight.llm.block_tables import FINGERPRINT_BITS, BlockTables, Tiles
from porchlight.llm.documents import map_texts, settle, unpack_documents
from porchlight.llm.texts import Words

_TERM_BITS = 48
_WEIGHT_STEPS = 256
_PAIR_BATCH_SIZE = 1 << 19
# Lookup table from each byte value to its eight bit votes: +1 if set, -1 otherwise.
_SIGNS = (np.arange(256)[:, None] >> np.arange(8) & 1) * 2.0 - 1


def simhash(text: Column | str, term_words: int = 2) -> Column:
    """Compute the 64-bit SimHash fingerprint of a whole text, as a long.

    Terms are n-grams of ``term_words`` words, ignoring case and punctuation; a shorter text is one
    term. A term that occurs ``n`` times has weight ``1 + ln(n)``, so repeated terms do not
    dominate. A null text, or one without words, has fingerprint 0.
    """
    return map_texts(partial(_compute_fingerprints, term_words), "value long", text)[
        "value"
    ]


def to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as 16 lower-case hexadecimal digits."""
    return lpad(lower(F.hex(fingerprint)), FINGERPRINT_BITS // 4, "0")


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints; about 0.5 for unrelated texts."""
    return 1 - bit_count(left.bitwiseXOR(right)) / FINGERPRINT_BITS


def bitwise_majority_vote(
    hashes: np.ndarray, bounds: np.ndarray, weights: np.ndarray | None = None
) -> np.ndarray:
    """Return the weighted bitwise majority of each group of hashes, as a long. Tied bits are 0.

    Votes are aggregated by byte value first, which takes eight passes instead of 64.
    """
    n_groups = len(bounds) - 1
    bin_offsets = arrays.group_indices(bounds) * 256
    majority_bits = np.empty((n_groups, 8, 8), bool)
    for byte_index, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        histogram = np.bincount(bin_offsets + values, weights, minlength=n_groups * 256)
        majority_bits[:, byte_index] = histogram.reshape(n_groups, 256) @ _SIGNS > 0
    return np.packbits(majority_bits.ravel(), bitorder="little").view("<i8")


def count_neighbours(docs: DataFrame, tables: BlockTables = BlockTables()) -> DataFrame:
    """Add ``n_neighbours`` and ``first_match_id`` to rows with a ``doc_id`` and ``fingerprint``.

    ``n_neighbours`` counts the other rows within ``tables.radius``, including exact duplicates.
    ``first_match_id`` is the smallest id within that radius, including the row's own. Both are
    exact, and null for a null fingerprint. A row with a null id counts as a neighbour but is never
    a first match. ``docs`` is read twice, so materialize the fingerprints first.
    """
    fingerprint_counts = settle(
        docs.filter(isnotnull("fingerprint"))
        .groupBy("fingerprint")
        .agg(
            count("*").alias("holders"), F.min("doc_id").cast("long").alias("first_id")
        )
    )
    neighbour_counts = tables.scan(
        fingerprint_counts,
        partial(_count_tile_neighbours, tables.radius),
        "fingerprint long, holders long, first_id long",
    )
    totals = settle(
        fingerprint_counts.unionByName(neighbour_counts)
        .groupBy("fingerprint")
        .agg(F.sum("holders").alias("holders"), F.min("first_id").alias("first_id"))
    )
    return unpack_documents(
        docs.select("fingerprint", struct("*").alias("row")).join(
            totals, "fingerprint", "left"
        ),
        n_neighbours=col("holders") - 1,
        first_match_id=col("first_id"),
    )


def _compute_fingerprints(term_words: int, texts: pa.Array) -> tuple[np.ndarray]:
    words = Words.folded(texts)
    # Pad each text so that a short one still forms a term without crossing into the next text.
    padding = term_words - 1
    hashes = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
    term_counts = np.maximum(words.counts - padding, words.counts > 0)
    starts = arrays.concat_ranges(
        words.bounds[:-1] + padding * np.arange(len(texts)), term_counts
    )
    terms = arrays.hash_ngrams(hashes, range(term_words))[starts] >> (
        FINGERPRINT_BITS - _TERM_BITS
    )

    text_keys = np.arange(len(texts) + 1, dtype=np.uint64) << _TERM_BITS
    keys = np.sort(np.repeat(text_keys[:-1], term_counts) | terms)
    run_bounds = arrays.run_bounds(keys)
    keys = keys[run_bounds[:-1]]
    # Integer weights sum exactly, so ties do not depend on summation order.
    weights = np.rint(_WEIGHT_STEPS * (1 + np.log(np.diff(run_bounds))))
    term_hashes = arrays.mix64(keys & ((1 << _TERM_BITS) - 1))
    return (
        bitwise_majority_vote(term_hashes, np.searchsorted(keys, text_keys), weights),
    )


def _count_tile_neighbours(radius: int, tiles: Tiles) -> pa.RecordBatch:
    """Aggregate each row's neighbours, counting a pair only in the first table it collides in."""
    null_id = np.iinfo(np.int64).max
    doc_counts = tiles.rows["holders"].to_numpy()
    first_ids = tiles.rows["first_id"].fill_null(null_id).to_numpy()
    neighbour_counts = np.zeros_like(doc_counts)
    min_ids = np.full_like(first_ids, null_id)
    candidate_counts = tiles.high - tiles.low
    for batch in arrays.split_by_cost(candidate_counts, _PAIR_BATCH_SIZE):
        left = np.repeat(np.arange(batch.start, batch.stop), candidate_counts[batch])
        right = arrays.concat_ranges(tiles.low[batch], candidate_counts[batch])
        differing_bits = tiles.fingerprints[left] ^ tiles.fingerprints[right]
        matches = np.flatnonzero(np.bitwise_count(differing_bits) <= radius)
        matches = matches[tiles.meet_first_here(left[matches], right[matches])]
        for rows, neighbours in (
            (left[matches], right[matches]),
            (right[matches], left[matches]),
        ):
            np.add.at(neighbour_counts, rows, doc_counts[neighbours])
            np.minimum.at(min_ids, rows, first_ids[neighbours])
    columns = {
        "fingerprint": tiles.rows["fingerprint"],
        "holders": neighbour_counts,
        "first_id": pa.array(min_ids, mask=min_ids == null_id),
    }
    return pa.record_batch(columns).filter(neighbour_counts > 0)
