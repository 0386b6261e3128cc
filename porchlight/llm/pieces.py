"""Encode documents as sampled SentencePiece segmentations, and decode them back to text."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    isnotnull,
    lit,
    make_valid_utf8,
    when,
    xxhash64,
)

from porchlight.llm import arrays
from porchlight.llm.piece_lattice import PieceVocabulary
from porchlight.llm.piece_search import gumbel_top_k
from porchlight.llm.texts import iter_slices
from porchlight.session import enable_pickle_by_value

_PIECE_BATCH_SIZE = 1 << 20
_SCHEMA = (
    "doc_id long, sample_no int, piece_ids array<int>, n_pieces int, "
    "log_probability double, log_inclusion double, round_trips boolean"
)


def sample_segmentations(
    docs: DataFrame,
    vocabulary: PieceVocabulary,
    k: int = 3,
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Sample ``k`` distinct segmentations of each full text, or all of them if there are fewer.

    Returns one row per sample with ``doc_id``, a zero-based ``sample_no``, ``piece_ids``,
    ``n_pieces`` and ``log_probability``. ``log_inclusion`` is the log inclusion probability:
    weighting samples by probability / inclusion probability gives unbiased estimates.
    ``round_trips`` is true if the ids decode to the original text. A smaller ``alpha`` gives more
    varied segmentations.

    Sampling is deterministic given the text, ``doc_id`` and ``seed``, so task retries and duplicate
    rows produce the same samples; a null id is a valid key. Requires no shuffle. Texts are not
    normalised, and a null or empty text has a single, empty segmentation.
    """
    if k < 1 or alpha < 0:
        raise ValueError("k must be positive and alpha must not be negative")
    enable_pickle_by_value()
    doc_id = col("doc_id").cast("long")
    seeded_docs = docs.select(doc_id, xxhash64(doc_id, lit(seed)).alias("seed"), "text")
    return seeded_docs.mapInArrow(
        partial(_sample_partition, vocabulary, k, alpha), _SCHEMA
    )


def decode_pieces(piece_ids: Column | str, vocabulary: PieceVocabulary) -> Column:
    """Decode an array of piece ids to text, returning null for a null array.

    Control pieces are skipped. Null ids, unknown ids and invalid UTF-8 bytes decode to U+FFFD.
    """
    enable_pickle_by_value()

    def decode(id_lists: pa.Array) -> pa.Array:
        slices = arrays.split_by_cost(
            np.diff(arrays.from_list_array(id_lists)[1]), _PIECE_BATCH_SIZE
        )
        decoded = [vocabulary.decode(id_lists[rows]) for rows in (slice(0), *slices)]
        return pa.concat_arrays(decoded).cast(pa.binary())

    text = make_valid_utf8(arrow_udf(decode, "binary")(piece_ids).cast("string"))
    return when(isnotnull(piece_ids), text)


def _sample_partition(
    vocabulary: PieceVocabulary, k: int, alpha: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[rows] for batch in batches for rows in iter_slices(batch["text"])
    ):
        texts = docs["text"].cast(pa.large_binary()).fill_null(b"")
        seeds = docs["seed"].to_numpy().view(np.uint64)
        for sample_no, samples in enumerate(
            gumbel_top_k(vocabulary, texts, seeds, k, alpha)
        ):
            decoded = vocabulary.decode(samples.piece_ids)
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"].take(samples.text),
                    "sample_no": np.full(len(samples.text), sample_no, np.int32),
                    "piece_ids": samples.piece_ids,
                    "n_pieces": samples.piece_ids.value_lengths(),
                    "log_probability": samples.log_probability,
                    "log_inclusion": samples.log_inclusion,
                    "round_trips": pc.equal(decoded, texts.take(samples.text)),
                }
            )
