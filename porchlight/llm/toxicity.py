"""Toxicity scoring using a support vector machine (SVM) with a subsequence kernel.

The model is a multiple-instance SVM (Andrews et al., 2002) trained on labelled sentences. A
sentence takes the score of its most toxic word, so each toxic sentence must have a word beyond the
margin and a clean sentence must have none. Words are compared by their gapped subsequences, so an
obfuscated insult still resembles the original. Nystroem landmarks (Williams and Seeger, 2001) make
the model linear. After training they are combined into a single weight vector, so scoring cost is
independent of the number of landmarks.
"""

import re
import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from porchlight.llm import arrays
from porchlight.llm.documents import map_texts, with_struct_fields
from porchlight.llm.subsequence_kernel import NUM_HASH_BUCKETS, SubsequenceKernel
from porchlight.llm.texts import Words, distinct, from_bytes, to_bytes
from porchlight.llm.training import (
    Calibration,
    TrainingSample,
    collect_balanced_sample,
    minimise,
)

_SLICE_BYTES = 8 << 20
_SENTENCE_END_PATTERN = r"[.!?]\s+|\n"
_REPEATED_CHARS_PATTERN = re.compile(r"([^ ])\1\1++")
_TOXIC_SENTENCES_PER_TEXT = 3
_TOXIC_INDICATOR_RATIO = 10
_TOXIC_INDICATOR_SIGNIFICANCE = 0.05
_TRAINING_PASSES = 3
_HARD_EXAMPLES_PER_PASS = 1200
_MAX_WITNESSES = 1500
_SVM_ERROR_PENALTY = 10.0


@dataclass(frozen=True)
class ToxicityModel:
    """A trained SVM. A word's margin is its features' dot product with ``vector``, plus ``bias``."""

    kernel: SubsequenceKernel
    vector: np.ndarray
    bias: float
    calibration: Calibration

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's toxicity probability and its count of insulting words."""
        tokens = _Tokens.of(texts)
        margins = (self.kernel.project(tokens.vocabulary, self.vector) + self.bias)[
            tokens.codes
        ]
        insult_counts = np.diff(arrays.sizes_to_bounds(margins > 0)[tokens.bounds])
        return (
            self.calibration(_aggregate_margin_features(margins, tokens.bounds)),
            insult_counts,
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    kernel: SubsequenceKernel = SubsequenceKernel(),
    landmarks: int = 768,
    max_rows: int = 20_000,
    max_bytes: int = 8 << 20,
) -> ToxicityModel:
    """Train on the documents or single sentences whose ``toxic`` value in ``labels`` is 1 or 0.

    Training uses a balanced sample limited to ``max_rows`` texts and ``max_bytes``. If either
    class has no examples, the model gives every text the same score.
    """
    toxicity_labels = labels.select("doc_id", col("toxic").cast("int").alias("label"))
    return fit_toxicity(
        collect_balanced_sample(docs, toxicity_labels, max_rows, max_bytes),
        kernel,
        landmarks,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``n_insults``, computed over every word of the text.

    Requires no shuffle. Null text is scored as empty, and identical texts get identical scores.
    """
    result_schema = "toxicity double, n_insults long"
    return with_struct_fields(
        docs, map_texts(model.score, result_schema, "text", slice_bytes=_SLICE_BYTES)
    )


def fit_toxicity(
    sample: TrainingSample, kernel: SubsequenceKernel, landmarks: int
) -> ToxicityModel:
    """Label the sample's sentences, train the SVM on them, and calibrate it on whole texts."""
    sentences, text_bounds = arrays.from_list_array(
        pc.split_pattern_regex(sample.texts, _SENTENCE_END_PATTERN)
    )
    tokens = _Tokens.of(sentences)
    in_toxic_text = np.repeat(sample.labels == 1, np.diff(text_bounds))
    toxic_counts = tokens.uses(in_toxic_text)
    clean_counts = tokens.uses(~in_toxic_text)

    vector = np.zeros(NUM_HASH_BUCKETS, np.float32)
    bias = -1.0
    margins = np.full(len(tokens.vocabulary), bias)
    if toxic_counts.any() and clean_counts.any():
        margins = _initial_word_scores(
            kernel, tokens.vocabulary, toxic_counts, clean_counts
        )
        is_toxic = in_toxic_text & _flag_most_toxic_sentences(
            tokens, margins, text_bounds
        )
        indicator_counts = _toxic_indicator_counts(toxic_counts, clean_counts)
        rng = np.random.default_rng(0)
        clean_ids = np.flatnonzero(clean_counts)
        negatives = np.union1d(
            _top_k(clean_ids, clean_counts, 500), rng.permutation(clean_ids)[:1000]
        )
        for _ in range(_TRAINING_PASSES):
            # Mine hard negatives: only clean words near the boundary can be support vectors.
            negatives = np.union1d(
                negatives, _top_k(clean_ids, margins, _HARD_EXAMPLES_PER_PASS)
            )
            witness_counts = np.bincount(
                tokens.worst_words(margins)[is_toxic], minlength=len(margins)
            )
            witness_counts = np.maximum(witness_counts, indicator_counts)
            positives = _top_k(
                np.flatnonzero(witness_counts), witness_counts, _MAX_WITNESSES
            )
            landmark_ids = positives[: landmarks // 2]
            landmark_ids = np.union1d(
                landmark_ids, _top_k(negatives, margins, landmarks - len(landmark_ids))
            )
            insults = tokens.vocabulary.take(positives)
            vector, bias = _fit_svm(
                kernel,
                tokens.vocabulary.take(landmark_ids),
                (insults, witness_counts[positives]),
                (
                    _augment_with_insertions(insults, rng),
                    witness_counts[positives] / 10,
                ),
                (tokens.vocabulary.take(negatives), -np.sqrt(clean_counts[negatives])),
            )
            margins = kernel.project(tokens.vocabulary, vector) + bias

    features = _aggregate_margin_features(
        margins[tokens.codes], tokens.bounds[text_bounds]
    )
    calibration = Calibration.fit(features, sample.labels, sample.weights)
    return ToxicityModel(kernel, vector, bias, calibration)


class _Tokens(NamedTuple):
    """A batch of tokenized texts, dictionary-encoded as ``codes`` into a ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Tokens":
        """Tokenize into lowercase alphanumeric words, merging spaced letters like "w o r d"."""
        words = Words.exact(texts)
        is_single_char = np.diff(words.offsets) == 2
        is_continuation = np.zeros(len(words.offsets), bool)
        is_continuation[1:-1] = is_single_char[1:] & is_single_char[:-1]
        is_continuation[words.bounds] = False
        token_starts = np.flatnonzero(~is_continuation)
        raw_tokens, codes = distinct(
            from_bytes(words.data, words.offsets[token_starts])
        )
        normalised = pc.replace_substring_regex(
            pc.utf8_lower(pc.ascii_rtrim(raw_tokens, " .,")), r"[^\pL\pM\pN]+", ""
        )
        vocabulary, code_map = distinct(_collapse_repeated_chars(normalised))
        return cls(
            vocabulary, code_map[codes], np.searchsorted(token_starts, words.bounds)
        )

    def uses(self, text_mask: np.ndarray) -> np.ndarray:
        """Count each word's distinct contexts in the selected texts; duplicates count once."""
        contexts = arrays.hash_ngrams(
            np.roll(self.codes, 1).astype(np.uint64), range(3)
        )
        token_mask = np.repeat(text_mask, np.diff(self.bounds))
        first_indices = np.unique(contexts[token_mask], return_index=True)[1]
        return np.bincount(
            self.codes[token_mask][first_indices], minlength=len(self.vocabulary)
        )

    def worst_words(self, margins: np.ndarray) -> np.ndarray:
        """Return the code of each text's highest-margin word (arbitrary if it has no words)."""
        order = np.argsort(margins, kind="stable")
        return order[
            arrays.reduce_groups(np.maximum, np.argsort(order)[self.codes], self.bounds)
        ]


def _collapse_repeated_chars(words: pa.Array) -> pa.Array:
    """Collapse each run of three or more identical characters to one, e.g. "nooooo" to "no"."""
    joined = to_bytes(words, b"", b" ")[0].tobytes().decode()
    return pa.array(
        _REPEATED_CHARS_PATTERN.sub(r"\1", joined).split(" ")[:-1], words.type
    )


def _initial_word_scores(
    kernel: SubsequenceKernel,
    vocabulary: pa.Array,
    toxic_counts: np.ndarray,
    clean_counts: np.ndarray,
) -> np.ndarray:
    """Compute initial word scores from subsequences that are overrepresented in toxic texts."""
    toxic_features, clean_features = (
        kernel.combine(vocabulary.filter(counts > 0), counts[counts > 0])
        for counts in (toxic_counts, clean_counts)
    )
    expected = clean_features * float(toxic_counts.sum() / clean_counts.sum())
    return kernel.project(
        vocabulary, np.maximum(np.log((toxic_features + 0.3) / (expected + 0.3)) - 1, 0)
    )


def _toxic_indicator_counts(
    toxic_counts: np.ndarray, clean_counts: np.ndarray
) -> np.ndarray:
    """Return the toxic counts of words found almost exclusively in toxic texts, and 0 for others.

    These words also count as witnesses (positive instances). Otherwise an insult that always
    co-occurs with a stronger one would never be learned. In a large vocabulary some harmless words
    skew toxic by chance, so the skew must also be significant under a Chernoff bound with a
    Bonferroni correction for vocabulary size.
    """
    totals = toxic_counts + clean_counts
    log_likelihood_ratio = sum(
        observed
        * np.log(
            np.maximum(observed, 1)
            / (np.maximum(totals, 1) * observed.sum() / totals.sum())
        )
        for observed in (toxic_counts, clean_counts)
    )
    expected = (clean_counts + 1) * (toxic_counts.sum() / clean_counts.sum())
    skews_toxic = toxic_counts >= _TOXIC_INDICATOR_RATIO * expected
    return toxic_counts * (
        skews_toxic
        & (log_likelihood_ratio >= np.log(len(totals) / _TOXIC_INDICATOR_SIGNIFICANCE))
    )


def _flag_most_toxic_sentences(
    tokens: _Tokens, word_scores: np.ndarray, text_bounds: np.ndarray
) -> np.ndarray:
    """Flag each text's top-ranked sentences that score at least half of the text's maximum."""
    sentence_scores = arrays.reduce_groups(
        np.maximum, word_scores[tokens.codes], tokens.bounds, empty=-1
    )
    text_indices = arrays.group_indices(text_bounds)
    rank = np.empty(len(sentence_scores), np.int64)
    rank[np.lexsort((-sentence_scores, text_indices))] = arrays.positions_in_group(
        text_bounds
    )
    text_max_scores = arrays.reduce_groups(np.maximum, sentence_scores, text_bounds)[
        text_indices
    ]
    return (rank < _TOXIC_SENTENCES_PER_TEXT) & (sentence_scores >= text_max_scores / 2)


def _top_k(indices: np.ndarray, values: np.ndarray, k: int) -> np.ndarray:
    return indices[np.argsort(-values[indices], kind="stable")[:k]]


def _augment_with_insertions(words: pa.Array, rng: np.random.Generator) -> pa.Array:
    """Insert a random letter into each word, to make the model robust to such insertions."""
    augmented = []
    for word in words.to_pylist():
        position = rng.integers(len(word) + 1)
        letter = rng.choice(list(string.ascii_lowercase))
        augmented.append(word[:position] + letter + word[position:])
    return pa.array(augmented, words.type)


def _fit_svm(
    kernel: SubsequenceKernel,
    landmarks: pa.Array,
    *examples: tuple[pa.Array, np.ndarray],
) -> tuple[np.ndarray, float]:
    """Minimise the squared hinge loss over weighted words. Negative weights mark clean words."""
    words = pa.concat_arrays([words for words, _ in examples])
    weights = np.concatenate([weights for _, weights in examples]).astype(np.float32)
    signs = np.sign(weights)
    costs = _SVM_ERROR_PENALTY * np.abs(weights)
    eigenvalues, eigenvectors = np.linalg.eigh(kernel.gram(landmarks, landmarks))
    whitening = eigenvectors[:, eigenvalues > 1e-3] / np.sqrt(
        eigenvalues[eigenvalues > 1e-3]
    )
    features = kernel.gram(words, landmarks) @ whitening

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        coef = params[:-1].astype(np.float32)
        slack = np.maximum(1 - signs * (features @ coef + float(params[-1])), 0)
        margin_grad = -2 * costs * slack * signs
        loss = costs @ slack**2 + coef @ coef / 2
        return float(loss), np.append(
            margin_grad @ features + coef, margin_grad.sum()
        ).astype(float)

    fitted = minimise(objective, whitening.shape[1] + 1, max_steps=200)
    return kernel.combine(landmarks, whitening @ fitted[:-1]), float(fitted[-1])


def _aggregate_margin_features(margins: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute per-text features: maximum word margin, insult count and insult density."""
    max_margins = arrays.reduce_groups(np.maximum, margins, bounds, empty=-1)
    insult_counts = arrays.reduce_groups(np.add, np.clip(margins + 0.5, 0, 1), bounds)
    insult_density = 100 * insult_counts / (np.diff(bounds) + 100)
    return np.column_stack(
        [np.clip(max_margins, -1, 1), np.log1p(insult_counts), np.log1p(insult_density)]
    )
