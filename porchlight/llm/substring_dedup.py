"""Remove word sequences that occur in an earlier document, using one FM-index per shard.

Searching every shard for every document would be quadratic in corpus size, so the data is sharded
by content. A window's *anchor* (minimizer) is the minimum hash of its short word n-grams, so equal
windows have equal anchors. Consecutive windows with the same anchor form a *passage*, which is
routed to that anchor's shard. Every duplicate therefore lands in the same shard as its source, and
passages with a unique anchor need not be shuffled. Anchors are only used for routing; the index
determines matches from the actual words.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_list,
    explode,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    split,
    struct,
    when,
    xxhash64,
)

from porchlight.llm import arrays
from porchlight.llm.documents import (
    DOC_KEY_COLUMNS,
    select_keyed_texts,
    pack_documents,
    prepare_document_join,
    map_texts,
    settle,
    unpack_documents,
)
from porchlight.llm.fm_index import FMIndex
from porchlight.llm.texts import Words, distinct, from_bytes, iter_slices
from porchlight.session import enable_pickle_by_value

_MAX_PASSAGE_WINDOWS = 16
_TEXT_BYTES_PER_BUCKET = 16 << 20
_PATTERN_BATCH_SIZE = 1 << 14
# One anchor occurrence, keyed by 32 bits within its bucket. A collision only shuffles an extra passage.
_OCCURRENCE_DTYPE = np.dtype([("key", "<u4"), ("start", "<i4"), ("doc_id", "<i8")])
_KNOWN_SHARED = 0


def remove_repeated_substrings(
    docs: DataFrame, min_words: int = 13, shard_words: int = 500_000
) -> DataFrame:
    """Add ``kept_text``, ``n_words``, ``n_removed`` and ``removed_spans`` to each document.

    Text is split into words on ASCII whitespace. A word is removed if it is part of ``min_words``
    consecutive words that also occur in the input text of a document with a smaller ``doc_id``.
    ``kept_text`` is the remaining words joined by single spaces, and ``removed_spans`` lists the
    maximal ``[start, end)`` word intervals removed. ``shard_words`` is the target size of each
    index and does not affect the results.

    Null text has no words. Duplicates within a document, or between rows with the same id, are
    kept. Rows with a null id have no words removed and cause no removals from other rows.
    """
    intervals = (
        find_repeated_intervals(docs, min_words, shard_words)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(collect_list(struct("start", "end")).alias("intervals"))
    )
    result_schema = (
        "kept_text string, n_words long, n_removed long, "
        "removed_spans array<struct<start: long, end: long>>"
    )
    deduped = (
        pack_documents(docs)
        .join(prepare_document_join(intervals), list(DOC_KEY_COLUMNS), "left")
        .select(
            "row",
            map_texts(_remove_intervals, result_schema, "row.text", "intervals").alias(
                "cut"
            ),
        )
    )
    return unpack_documents(
        deduped, **{name: col("cut")[name] for name in deduped.select("cut.*").columns}
    )


def find_repeated_intervals(
    docs: DataFrame, min_words: int = 13, shard_words: int = 500_000
) -> DataFrame:
    """Return the ``[start, end)`` word intervals found in an earlier document. They may overlap."""
    if min_words < 1 or shard_words < 1:
        raise ValueError("min_words and shard_words must be positive")
    enable_pickle_by_value()
    texts = select_keyed_texts(docs)
    passages = settle(
        texts.join(
            prepare_document_join(_find_shared_passage_starts(texts, min_words)),
            "doc_id",
        ).mapInArrow(
            partial(_extract_passages, min_words),
            "doc_id long, text_hash int, start long, n_words long, anchor int, passage string",
        )
    )
    sharded = _assign_shards(passages, min_words, shard_words)

    def search(shard: pa.Table) -> pa.Table:
        return _search_shard(shard, min_words)

    # Deduplicate passages so each is indexed once per shard, however many documents contain it.
    matches = (
        sharded.groupBy("shard", "passage")
        .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .withColumn("passage_hash", xxhash64("passage"))
        .groupBy("shard")
        .applyInArrow(
            search,
            "shard long, passage_hash long, first_id long, later boolean, head long, tail long",
        )
    )
    return (
        sharded.withColumn("passage_hash", xxhash64("passage"))
        .join(settle(matches), ["shard", "passage_hash"])
        .filter((col("doc_id") > col("first_id")) == col("later"))
        .select(
            *DOC_KEY_COLUMNS,
            (col("start") + col("head")).alias("start"),
            (col("start") + col("tail")).alias("end"),
        )
    )


class _Passages(NamedTuple):
    text: np.ndarray
    start: np.ndarray
    n_words: np.ndarray
    anchor: np.ndarray


def _build_passages(words: Words, window: int) -> _Passages:
    """Group each text's consecutive windows with the same anchor into passages."""
    ngram_size = max(1, window * 2 // 5)
    min_hashes = arrays.hash_ngrams(words.hashes(), range(ngram_size))
    covered = 1
    ngrams_per_window = window - ngram_size + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered += step
    window_starts, counts = words.windows(window)
    anchors = min_hashes[window_starts]
    text_indices = np.repeat(np.arange(len(counts)), counts)
    runs = arrays.run_bounds(anchors, text_indices)
    chunks = arrays.sizes_to_bounds(-(-np.diff(runs) // _MAX_PASSAGE_WINDOWS))
    first_windows = (
        runs[arrays.group_indices(chunks)]
        + arrays.positions_in_group(chunks) * _MAX_PASSAGE_WINDOWS
    )
    return _Passages(
        text=text_indices[first_windows],
        start=window_starts[first_windows] - words.bounds[text_indices[first_windows]],
        n_words=np.diff(first_windows, append=len(anchors)) + window - 1,
        anchor=arrays.mix64(anchors[first_windows]),
    )


def _find_shared_passage_starts(texts: DataFrame, window: int) -> DataFrame:
    """Return, per document, the ``starts`` of passages whose anchor occurs more than once."""
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    buckets = total_bytes // _TEXT_BYTES_PER_BUCKET + 1
    return (
        texts.select("doc_id", "text")
        .mapInArrow(
            partial(_pack_anchor_occurrences, window, buckets),
            "bucket long, uses binary",
        )
        .groupBy("bucket")
        .applyInArrow(_filter_shared_anchors, "doc_id long, start int")
        .groupBy("doc_id")
        .agg(collect_list("start").alias("starts"))
    )


def _pack_anchor_occurrences(
    window: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack each batch's anchor occurrences into one row per bucket.

    Two occurrences are enough to show that an anchor is shared. Any others in the batch are marked
    as shared and salted across buckets, so an anchor found in every document does not cause skew.
    """
    for batch in filter(len, batches):
        results = []
        for rows in iter_slices(batch["text"]):
            passages = _build_passages(Words.exact(batch["text"][rows]), window)
            doc_ids = batch["doc_id"][rows].to_numpy()[passages.text]
            results.append((passages.anchor, passages.start, doc_ids))
        anchors, starts, doc_ids = map(np.concatenate, zip(*results))
        order = np.argsort(anchors)
        anchors = anchors[order]
        known_shared = arrays.positions_in_group(arrays.run_bounds(anchors)) >= 2
        occurrences = np.empty(len(order), _OCCURRENCE_DTYPE)
        occurrences["key"] = np.where(known_shared, _KNOWN_SHARED, anchors >> 32)
        occurrences["start"], occurrences["doc_id"] = starts[order], doc_ids[order]
        bucket = (
            np.where(known_shared, anchors + order.view(np.uint64), anchors) % buckets
        )
        order = np.argsort(bucket)
        bucket = bucket[order].astype(np.int64)
        occurrences = occurrences.take(order)
        bounds = arrays.run_bounds(bucket)
        packed = from_bytes(
            occurrences.view(np.uint8), bounds * _OCCURRENCE_DTYPE.itemsize
        ).cast(pa.binary())
        yield pa.record_batch({"bucket": bucket[bounds[:-1]], "uses": packed})


def _filter_shared_anchors(bucket: pa.Table) -> pa.Table:
    occurrences = np.frombuffer(b"".join(bucket["uses"].to_pylist()), _OCCURRENCE_DTYPE)
    _, anchor_indices, counts = np.unique(
        occurrences["key"], return_inverse=True, return_counts=True
    )
    shared = occurrences.compress(
        (counts[anchor_indices] > 1) | (occurrences["key"] == _KNOWN_SHARED)
    )
    return pa.table({name: shared[name].copy() for name in ("doc_id", "start")})


def _extract_passages(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the passages that begin at each document's ``starts``."""
    for docs in (
        batch[rows] for batch in batches for rows in iter_slices(batch["text"])
    ):
        words = Words.exact(docs["text"])
        starts, bounds = arrays.from_list_array(docs["starts"])
        is_start = np.zeros(len(words.offsets), bool)
        is_start.put(
            words.bounds[arrays.group_indices(bounds)] + starts.to_numpy(),
            True,
            mode="clip",
        )
        passages = _build_passages(words, window)
        first_words = words.bounds[passages.text] + passages.start
        selected = is_start[first_words]
        text_indices, start, n_words, anchor = (column[selected] for column in passages)
        byte_starts = words.offsets[first_words[selected]]
        sizes = words.offsets[first_words[selected] + n_words] - 1 - byte_starts
        passage_texts = from_bytes(
            words.data[arrays.concat_ranges(byte_starts, sizes)],
            arrays.sizes_to_bounds(sizes),
        )
        yield pa.record_batch(
            {
                **{name: docs[name].take(text_indices) for name in DOC_KEY_COLUMNS},
                "start": start,
                "n_words": n_words,
                "anchor": anchor.astype(np.int32),
                "passage": passage_texts.cast(pa.string()),
            }
        )


def _assign_shards(passages: DataFrame, window: int, shard_words: int) -> DataFrame:
    """Assign each passage a ``shard``, co-locating equal windows while limiting shard size.

    A common phrase can anchor any number of distinct passages. If this skew makes a shard too
    large, its passages are split into single windows and redistributed by the full window's hash.
    """
    total_words = passages.agg(F.sum("n_words")).first()[0] or 0
    bucketed = passages.withColumn(
        "home", pmod("anchor", lit(total_words // shard_words + 1))
    )
    skewed_shards = settle(
        bucketed.groupBy("home")
        .agg(
            F.sum("n_words").alias("words"),
            F.sum(col("n_words") - window + 1).alias("windows"),
        )
        .filter(col("words") > 3 * shard_words)
        .select("home", ceil(col("windows") * window / shard_words).alias("parts"))
    )
    is_unsplit = isnull("parts")
    last_shift = when(is_unsplit, 0).otherwise(col("n_words") - window).cast("int")
    window_text = array_join(
        F.slice(split("passage", " "), col("shift") + 1, window), " "
    )
    return (
        bucketed.join(skewed_shards, "home", "left")
        .withColumn("shift", explode(sequence(lit(0), last_shift)))
        .withColumn("passage", when(is_unsplit, col("passage")).otherwise(window_text))
        .select(
            *DOC_KEY_COLUMNS,
            (col("start") + col("shift")).alias("start"),
            "passage",
            xxhash64("home", pmod(xxhash64("passage"), "parts")).alias("shard"),
        )
    )


def _search_shard(shard: pa.Table, window: int) -> pa.Table:
    """Build an FM-index over a shard's passages and query it for matches in earlier documents.

    Each passage is searched once for the first document that contains it, which can only match
    passages from still earlier documents, and once for all ``later`` documents that contain it.
    """
    words = Words.exact(shard["passage"].combine_chunks())
    symbols = distinct(words.strings())[1] + 1
    first_ids = shard["first_id"].to_numpy()
    doc_ranks = np.unique(first_ids, return_inverse=True)[1]
    index = FMIndex(symbols, words.bounds, doc_ranks)

    repeated_rows = np.flatnonzero(shard["last_id"].to_numpy() > first_ids)
    query_rows = np.concatenate([np.arange(len(shard)), repeated_rows])
    is_later = np.arange(len(query_rows)) >= len(shard)
    matches = []
    for batch in arrays.split_by_cost(
        np.ones(len(query_rows), np.int64), _PATTERN_BATCH_SIZE
    ):
        passages = query_rows[batch]
        starts = words.bounds[passages]
        ends = words.bounds[passages + 1]
        hits, match_starts, match_ends = index.long_matches(
            symbols, starts, ends, doc_ranks[passages] + is_later[batch], window
        )
        matches.append(
            (hits + batch.start, match_starts - starts[hits], match_ends - starts[hits])
        )
    hits, match_starts, match_ends = map(np.concatenate, zip(*matches))
    keys = {
        name: shard[name].take(query_rows[hits])
        for name in ("shard", "passage_hash", "first_id")
    }
    return pa.table(
        {**keys, "later": is_later[hits], "head": match_starts, "tail": match_ends}
    )


def _remove_intervals(texts: pa.Array, intervals: pa.Array) -> tuple:
    words = Words.exact(texts)
    flat_intervals, bounds = arrays.from_list_array(intervals)
    first_words = words.bounds[arrays.group_indices(bounds)]
    start_counts, end_counts = (
        np.bincount(
            first_words + flat_intervals.field(endpoint).to_numpy(),
            minlength=len(words.offsets),
        )
        for endpoint in ("start", "end")
    )
    removed = np.cumsum(start_counts - end_counts)[:-1] > 0

    sizes = np.diff(words.offsets)
    kept_bounds = arrays.sizes_to_bounds(sizes * ~removed)[words.bounds]
    kept_texts = from_bytes(words.data[np.repeat(~removed, sizes)], kept_bounds)

    text_indices = arrays.group_indices(words.bounds)
    runs = arrays.run_bounds(removed, text_indices)
    removed_runs = np.flatnonzero(removed[runs[:-1]])
    text_starts = words.bounds[text_indices[runs[removed_runs]]]
    spans = pa.StructArray.from_arrays(
        [runs[removed_runs] - text_starts, runs[removed_runs + 1] - text_starts],
        ["start", "end"],
    )
    return (
        pc.ascii_rtrim(kept_texts, " "),
        words.counts,
        np.diff(arrays.sizes_to_bounds(removed)[words.bounds]),
        arrays.to_list_array(spans, np.searchsorted(runs[removed_runs], words.bounds)),
    )
