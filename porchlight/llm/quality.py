"""Score document quality with a conditional random field (CRF) that labels lines good or bad.

Each line's features include those of the previous and next lines. A document's raw score is the
length-weighted mean of its lines' forward-backward marginals: the expected fraction of good text.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from porchlight.llm import arrays
from porchlight.llm.chain_crf import ChainCRF
from porchlight.llm.documents import map_texts, with_struct_fields
from porchlight.llm.texts import Words, iter_slices, translate
from porchlight.llm.training import Calibration, TrainingSample, collect_balanced_sample

_PROSE_PUNCTUATION = ".,;:!?'\"()-"
_SYMBOLS = "".join(
    char for char in string.punctuation if char not in _PROSE_PUNCTUATION
)
# Character classes whose ratios are used as line features. All other bytes map to class 0.
_CHAR_CLASSES = (
    "",
    string.ascii_uppercase,
    string.digits,
    _PROSE_PUNCTUATION,
    _SYMBOLS,
)
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHAR_CLASSES)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)
_SPLICE_INTERVAL = 4


@dataclass(frozen=True)
class QualityModel:
    """A line-level CRF and a calibration from the fraction of good text to a probability."""

    crf: ChainCRF
    calibration: Calibration

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return each text's calibrated probability, fraction of good text and line marginals."""
        features, lengths, bounds = _extract_features(texts)
        marginals = self.crf.marginals(features, bounds)
        raw_scores = _good_fractions(marginals, lengths, bounds)
        return (
            self.calibration(raw_scores[:, None]),
            raw_scores,
            arrays.to_list_array(marginals, bounds),
        )


def train_quality(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, max_bytes: int = 8 << 20
) -> QualityModel:
    """Train on the documents that have a ``quality`` of 1 (good) or 0 (bad) in ``labels``.

    Uses a class-balanced sample capped at ``max_rows`` texts and ``max_bytes``. With no labels the
    model scores every text 0.5, and with a single class it always predicts that class.
    """
    quality_labels = labels.select("doc_id", col("quality").cast("int").alias("label"))
    return fit_quality(
        collect_balanced_sample(docs, quality_labels, max_rows, max_bytes)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add the columns ``quality`` and ``good_share``, both in [0, 1], and ``line_quality``.

    ``line_quality`` holds each non-blank line's probability of being good. Requires no shuffle, and
    identical texts get the same score. A null or blank text has no lines and a ``good_share`` of 0.
    """
    schema = "quality double, good_share double, line_quality array<double>"
    return with_struct_fields(docs, map_texts(model.score, schema, "text"))


def keep_good_documents(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose :func:`score_quality` is at least ``threshold``, unchanged."""
    scored = score_quality(docs.select("text", struct("*").alias("row")), model)
    return scored.filter(col("quality") >= threshold).select("row.*")


def fit_quality(sample: TrainingSample) -> QualityModel:
    """Fit the CRF on lines that inherit their document's label, then calibrate it.

    Labels are constant within a document, so some documents are concatenated with the next one.
    This exposes the CRF to label transitions and stops it from giving a whole sequence one label.
    """
    batches = [
        _extract_features(sample.texts[rows])
        for rows in (slice(0), *iter_slices(sample.texts))
    ]
    features = np.vstack([batch[0] for batch in batches])
    lengths = np.concatenate([batch[1] for batch in batches])
    bounds = arrays.sizes_to_bounds(
        np.concatenate([np.diff(batch[2]) for batch in batches])
    )

    chain_bounds = np.delete(bounds, slice(1, len(bounds) - 1, _SPLICE_INTERVAL))
    line_features = features[:, : features.shape[1] // 3]
    labels = np.repeat(sample.labels == 1, np.diff(bounds))
    crf = ChainCRF.fit(
        _add_neighbour_features(line_features, chain_bounds).astype(float),
        chain_bounds,
        labels,
    )
    raw_scores = _good_fractions(crf.marginals(features, bounds), lengths, bounds)
    return QualityModel(
        crf, Calibration.fit(raw_scores[:, None], sample.labels, sample.weights)
    )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features and lengths of non-blank lines, and each text's line offsets."""
    lines, bounds = arrays.from_list_array(pc.split_pattern(texts, "\n"))
    lengths = pc.utf8_length(pc.ascii_trim_whitespace(lines)).to_numpy()
    non_blank = lengths > 0
    bounds = arrays.sizes_to_bounds(non_blank)[bounds]
    line_features = _line_features(Words.exact(lines.filter(non_blank)))
    return (
        _add_neighbour_features(line_features, bounds),
        lengths[non_blank].astype(float),
        bounds,
    )


def _line_features(words: Words) -> np.ndarray:
    line_bounds = words.offsets[words.bounds]
    sizes = np.diff(line_bounds)
    word_counts = words.counts
    class_ids = translate(words.data, _BYTE_TO_CHAR_CLASS)
    positions = np.flatnonzero(class_ids != 0)
    bins = (
        arrays.group_indices(np.searchsorted(positions, line_bounds))
        * len(_CHAR_CLASSES)
        + class_ids[positions]
    )
    class_counts = np.bincount(bins, minlength=len(sizes) * len(_CHAR_CLASSES)).reshape(
        -1, len(_CHAR_CLASSES)
    )

    line_idx = arrays.group_indices(words.bounds)
    hashes = words.hashes()
    adjacent_repeat_lines = line_idx[1:][
        (hashes[1:] == hashes[:-1]) & (line_idx[1:] == line_idx[:-1])
    ]
    keys = np.sort(line_idx << 32 | (hashes >> 32).astype(np.int64))
    repeat_lines = line_idx[1:][keys[1:] == keys[:-1]]
    ratios = np.column_stack(
        [
            class_counts[:, 1:] / sizes[:, None],
            np.bincount(adjacent_repeat_lines, minlength=len(word_counts))
            / word_counts,
            np.bincount(repeat_lines, minlength=len(word_counts)) / word_counts,
            word_counts / sizes,
        ]
    )
    # Ratios are more informative for longer lines.
    weight = np.minimum(np.log1p(word_counts) / 4, 1.5)
    ends_sentence = np.isin(words.data[line_bounds[1:] - 2], list(b".!?"))
    return np.column_stack(
        [
            np.ones(len(sizes)),
            weight,
            ends_sentence,
            np.sqrt(ratios),
            ratios * weight[:, None],
        ]
    ).astype(np.float32)


def _add_neighbour_features(
    line_features: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Append the previous and next lines' features, zero-padded at sequence boundaries."""
    is_first = arrays.positions_in_group(bounds)[:, None] == 0
    prev_features = np.roll(line_features, 1, axis=0) * ~is_first
    next_features = np.roll(line_features * ~is_first, -1, axis=0)
    return np.hstack([line_features, prev_features, next_features])


def _good_fractions(
    marginals: np.ndarray, lengths: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    good_lengths = arrays.reduce_groups(np.add, marginals * lengths, bounds)
    return good_lengths / np.maximum(arrays.reduce_groups(np.add, lengths, bounds), 1)
