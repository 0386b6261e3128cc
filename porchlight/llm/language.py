"""Language identification from averaged subword embeddings and a linear softmax.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016), using
hashed byte n-grams of words. A holdout set is used to calibrate the softmax temperature and the
confidence threshold below which a prediction is rejected.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from porchlight.llm import arrays
from porchlight.llm.documents import map_texts, with_struct_fields
from porchlight.llm.texts import Words, distinct, iter_slices, to_bytes
from porchlight.llm.training import TrainingSample, collect_balanced_sample

UNDETERMINED = "und"
_BUCKET_BITS = 17
_NGRAM_SIZES = (2, 3, 4)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SLICE_BYTES = 4 << 20
_ROW_BATCH_SIZE = 1 << 15
_TRAIN_BATCH_SIZE = 32
_MAX_EXCERPT_WORDS = 16
_HOLDOUT_INTERVAL = 5


@dataclass(frozen=True)
class LanguageModel:
    """A classifier with one embedding per hash bucket and one output column per language."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.5

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Apply the output layer to the mean subword embedding of each text."""
        words = Words.folded(texts)
        vocabulary, word_ids = distinct(words.strings())
        return self._logits(vocabulary, word_ids, words.bounds)

    def _logits(
        self, vocabulary: pa.Array, word_ids: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Score each distinct word once; the output layer is linear, so it can precede the mean."""
        buckets, word_bounds = _hash_subwords(vocabulary)
        word_logits = _sum_rows(self.embeddings, buckets, word_bounds) @ self.output
        subword_counts = arrays.reduce_groups(
            np.add, np.diff(word_bounds)[word_ids], bounds
        )
        return (
            _sum_rows(word_logits, word_ids, bounds)
            / np.maximum(subword_counts, 1)[:, None]
        )

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return each text's most likely language, its probability, and a low-confidence flag."""
        names = pa.array([UNDETERMINED, *self.languages])
        predictions = np.zeros(len(texts), np.int64)
        confidence = np.zeros(len(texts))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
            has_letter = has_letter.to_numpy(zero_copy_only=False)
            probs = _softmax(self.logits(texts) / self.temperature)
            predictions = (probs.argmax(axis=1) + 1) * has_letter
            confidence = probs.max(axis=1).round(6) * has_letter
        return names.take(predictions), confidence, confidence < self.threshold


def train_language_id(
    docs: DataFrame,
    precision: float = 0.99,
    max_rows: int = 50_000,
    max_bytes: int = 8 << 20,
) -> LanguageModel:
    """Train a language classifier on the ``text`` of documents with a non-null ``lang``.

    Training uses a language-balanced sample of at most ``max_rows`` texts and ``max_bytes``. The
    rejection threshold is calibrated so that accepted predictions on holdout texts and short
    excerpts reach the given ``precision``. The threshold is never below 0.5.
    """
    labels = docs.select("doc_id", col("lang").alias("label"))
    return fit_language_id(
        collect_balanced_sample(docs, labels, max_rows, max_bytes), precision
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Classify whole texts, adding ``lang_pred``, ``lang_score`` and ``lang_rejected``.

    The score is the predicted language's probability. No shuffle is required. A text that is null
    or has no letters is labelled ``und`` with score 0 and rejected, as is every text if the model
    has no languages. Ties are broken alphabetically.
    """
    fields = "lang_pred string, lang_score double, lang_rejected boolean"
    return with_struct_fields(
        docs, map_texts(model.predict, fields, "text", slice_bytes=_SLICE_BYTES)
    )


def fit_language_id(
    sample: TrainingSample,
    precision: float = 0.99,
    dimensions: int = 16,
    lr: float = 0.5,
) -> LanguageModel:
    """Run stochastic gradient descent on random excerpts, then calibrate on a holdout set."""
    languages, labels = np.unique(sample.labels, return_inverse=True)
    rng = np.random.default_rng(0)
    # Initialize embeddings to zero so that unseen subwords do not favour any language.
    model = LanguageModel(
        tuple(languages.tolist()),
        np.zeros((1 << _BUCKET_BITS, dimensions), np.float32),
        rng.normal(0, 1, (dimensions, len(languages))).astype(np.float32),
    )
    words = Words.folded(sample.texts)
    vocabulary, word_ids = distinct(words.strings())
    usable = np.flatnonzero(words.counts)
    if not len(usable):
        return model
    usable = usable[np.argsort(labels[usable], kind="stable")]
    is_holdout = (
        arrays.positions_in_group(arrays.run_bounds(labels[usable])) + 1
    ) % _HOLDOUT_INTERVAL == 0
    train = usable[~is_holdout]
    holdout = usable[is_holdout]

    def sample_excerpts(text_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        word_counts = words.bounds[text_indices + 1] - words.bounds[text_indices]
        sizes = np.minimum(
            rng.integers(1, _MAX_EXCERPT_WORDS + 1, len(text_indices)), word_counts
        )
        starts = words.bounds[text_indices] + rng.integers(word_counts - sizes + 1)
        return word_ids[arrays.concat_ranges(starts, sizes)], arrays.sizes_to_bounds(
            sizes
        )

    buckets, word_bounds = _hash_subwords(vocabulary)
    subword_counts = np.diff(word_bounds)
    n_steps = 400 + 100 * len(languages)
    for step in range(n_steps):
        batch = rng.choice(train, _TRAIN_BATCH_SIZE)
        tokens, bounds = sample_excerpts(batch)
        subwords = buckets[
            arrays.concat_ranges(word_bounds[tokens], subword_counts[tokens])
        ]
        bounds = arrays.sizes_to_bounds(subword_counts[tokens])[bounds]
        _sgd_step(model, subwords, bounds, labels[batch], lr * (1 - step / n_steps))
    if not len(holdout):
        return model

    text_logits = model._logits(vocabulary, word_ids, words.bounds)[holdout]
    excerpt_logits = model._logits(vocabulary, *sample_excerpts(holdout))
    return _calibrate(
        model,
        np.vstack([text_logits, excerpt_logits]),
        np.tile(labels[holdout], 2),
        precision,
    )


def _sgd_step(
    model: LanguageModel,
    subwords: np.ndarray,
    bounds: np.ndarray,
    labels: np.ndarray,
    lr: float,
) -> None:
    """Update the model in place with one gradient step on a batch's cross-entropy loss."""
    sizes = np.diff(bounds)
    hidden = _sum_rows(model.embeddings, subwords, bounds) / sizes[:, None]
    errors = _softmax(hidden @ model.output)
    errors[np.arange(len(labels)), labels] -= 1
    embedding_updates = (lr * errors @ model.output.T / sizes[:, None]).astype(
        np.float32
    )
    model.output[:] -= lr * hidden.T @ errors / len(labels)
    for column, update in zip(model.embeddings.T, embedding_updates.T):
        np.subtract.at(column, subwords, np.repeat(update, sizes))


def _calibrate(
    model: LanguageModel, logits: np.ndarray, labels: np.ndarray, precision: float
) -> LanguageModel:
    def negative_log_likelihood(temperature: float) -> float:
        label_probs = _softmax(logits / temperature)[np.arange(len(labels)), labels]
        return -np.log(label_probs + 1e-12).sum()

    temperature = float(min(np.geomspace(0.25, 4, 33), key=negative_log_likelihood))
    confidence = _softmax(logits / temperature).max(axis=1)
    order = np.argsort(-confidence)
    cumulative_correct = np.cumsum((logits.argmax(axis=1) == labels)[order])
    valid_cutoffs = np.flatnonzero(
        cumulative_correct >= precision * np.arange(1, len(order) + 1)
    )
    n_accepted = valid_cutoffs.max(initial=-1) + 1
    cutoff_confidence = confidence[order[n_accepted]] if n_accepted < len(order) else 0
    return replace(
        model, temperature=temperature, threshold=max(0.5, float(cutoff_confidence))
    )


def _hash_subwords(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hash buckets for the n-grams starting in each space-padded word, and word bounds."""
    buckets = [np.zeros(0, np.uint32)]
    sizes = [np.zeros(0, np.int64)]
    for row_slice in iter_slices(vocabulary):
        data, bounds = to_bytes(vocabulary[row_slice], b" ", bytes(2))
        byte_windows = np.ndarray(len(data) - 3, "<u4", data, strides=(1,))
        counts = np.diff(bounds) - 3
        ngrams = byte_windows[arrays.concat_ranges(bounds[:-1], counts)]
        masks = np.array([(1 << 8 * size) - 1 for size in _NGRAM_SIZES], np.uint32)
        hashes = (ngrams[:, None] & masks).ravel() * _HASH_MULTIPLIER
        buckets.append(
            (hashes ^ hashes >> 16) * _HASH_MULTIPLIER >> (32 - _BUCKET_BITS)
        )
        sizes.append(counts * len(masks))
    return np.concatenate(buckets), arrays.sizes_to_bounds(np.concatenate(sizes))


def _sum_rows(
    table: np.ndarray, row_indices: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Sum the selected table rows for each group, gathering in batches to limit memory use."""
    sums = np.zeros((len(bounds) - 1, table.shape[1]))
    for start in range(0, len(row_indices), _ROW_BATCH_SIZE):
        batch = table.take(row_indices[start : start + _ROW_BATCH_SIZE], axis=0)
        first = np.searchsorted(bounds, start, "right") - 1
        last = np.searchsorted(bounds, start + len(batch))
        offsets = np.clip(bounds[first : last + 1] - start, 0, len(batch))
        sums[first:last] += arrays.reduce_groups(
            np.add, batch.astype(float, copy=False), offsets
        )
    return sums


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
