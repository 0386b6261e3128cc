import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from porchlight.llm import arrays
from porchlight.llm.piece_lattice import DEFAULT_MODEL, PieceVocabulary
from porchlight.llm.piece_search import gumbel_top_k
from porchlight.llm.pieces import decode_pieces, sample_segmentations
from tests.llm.made_up import make_edge_case_texts, add_conflicting_columns

ALPHA = 0.2


@pytest.fixture(scope="module")
def vocabulary():
    return PieceVocabulary.load()


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    return sentencepiece.SentencePieceProcessor(model_file=path)


def enumerate_segmentations(processor, vocabulary, text):
    """Return every segmentation of the text, mapped to its probability."""

    def segment(suffix):
        if not suffix:
            yield ()
        for end in range(1, len(suffix) + 1):
            if (piece_id := processor.piece_to_id(suffix[:end])) != processor.unk_id():
                yield from ((piece_id, *tail_ids) for tail_ids in segment(suffix[end:]))

    segmentations = segment("▁" + text.replace(" ", "▁"))
    weights = {
        ids: math.exp(ALPHA * vocabulary.scores[list(ids)].sum())
        for ids in segmentations
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def draw(vocabulary, text, k, n_trials):
    seeds = arrays.mix64(np.arange(1, n_trials + 1, dtype=np.uint64))
    return gumbel_top_k(vocabulary, pa.array([text] * n_trials), seeds, k, ALPHA)


def test_returns_each_segmentation_once_when_k_exceeds_total(library, vocabulary):
    expected = enumerate_segmentations(library, vocabulary, "to  the")
    samples = [
        sample
        for sample in draw(vocabulary, "to  the", len(expected) + 2, 1)
        if len(sample.text)
    ]
    actual = {
        tuple(sample.piece_ids[0].as_py()): math.exp(sample.log_probability[0])
        for sample in samples
    }
    assert len(samples) == len(expected) > 20 and actual == pytest.approx(expected)
    assert all(sample.log_inclusion[0] == 0 for sample in samples)


def test_distribution_matches_sampling_without_replacement(library, vocabulary):
    probs = enumerate_segmentations(library, vocabulary, "in the")
    n_trials = 40_000
    samples = draw(vocabulary, "in the", 3, n_trials)
    first_counts, second_counts = (
        Counter(map(tuple, sample.piece_ids.to_pylist())) for sample in samples[:2]
    )
    for ids, prob in probs.items():
        second_draw_prob = sum(
            p * prob / (1 - p) for other_ids, p in probs.items() if other_ids != ids
        )
        assert first_counts[ids] / n_trials == pytest.approx(prob, abs=0.008)
        assert second_counts[ids] / n_trials == pytest.approx(
            second_draw_prob, abs=0.008
        )

    # Weighting by inverse inclusion probability gives an unbiased estimate of the mean piece count.
    estimate = sum(
        np.exp(sample.log_probability - sample.log_inclusion)
        @ sample.piece_ids.value_lengths().to_numpy()
        for sample in samples
    )
    mean_pieces = sum(prob * len(ids) for ids, prob in probs.items())
    assert estimate / n_trials == pytest.approx(mean_pieces, rel=0.02)


def test_unigram_distribution_matches_sentencepiece(tmp_path):
    # The pieces and their log probabilities are synthetic test data.
    scores = {
        "▁": -2.5,
        "a": -3.25,
        "b": -3.5,
        "▁a": -2.75,
        "ab": -4.5,
        "ba": -4.25,
        "▁ab": -5.5,
    }
    piece_types = ModelProto.SentencePiece
    model = ModelProto()
    model.trainer_spec.byte_fallback = True
    model.pieces.add(piece="<unk>", type=piece_types.UNKNOWN)
    for byte in range(256):
        model.pieces.add(piece=f"<0x{byte:02X}>", type=piece_types.BYTE)
    for piece, score in scores.items():
        model.pieces.add(piece=piece, score=score)
    path = tmp_path / "unigram.model"
    path.write_bytes(model.SerializeToString())
    processor = sentencepiece.SentencePieceProcessor(model_file=str(path))
    text = "abab aba"

    samples = [
        sample
        for sample in draw(PieceVocabulary.load(str(path)), text, 99, 1)
        if len(sample.text)
    ]
    log_probs = {
        tuple(sample.piece_ids[0].as_py()): sample.log_probability[0]
        for sample in samples
    }
    assert set(log_probs) == set(map(tuple, processor.nbest_encode_as_ids(text, 99)))
    assert max(log_probs, key=log_probs.get) == tuple(processor.encode(text))
    reference_samples = processor.encode(
        [text] * 40_000, enable_sampling=True, alpha=ALPHA, nbest_size=-1
    )
    frequencies = {
        ids: count / len(reference_samples)
        for ids, count in Counter(map(tuple, reference_samples)).items()
    }
    assert {
        ids: math.exp(log_prob) for ids, log_prob in log_probs.items()
    } == pytest.approx(frequencies, abs=0.008)


def test_edge_case_texts_round_trip_exactly(documents, library, vocabulary):
    texts = [
        *make_edge_case_texts(),
        "  two  spaces  ",
        " ",
        "<s> <0x41>",
        "word" + "没有空格的文字" * 9000,
    ]
    docs = add_conflicting_columns(documents(enumerate(texts)), "seed", "piece_ids")
    actual = (
        sample_segmentations(docs, vocabulary)
        .withColumn("decoded", decode_pieces("piece_ids", vocabulary))
        .collect()
    )
    assert len({(row.doc_id, *row.piece_ids) for row in actual}) == len(actual)
    # Whitespace-only texts here have two segmentations: only the prefix and first space can merge.
    assert Counter(row.doc_id for row in actual) == {
        n: 1 if not text else 2 if text.isspace() else 3 for n, text in enumerate(texts)
    }
    for row in actual:
        assert row.round_trips and row.n_pieces == len(row.piece_ids)
        assert row.decoded == library.decode(row.piece_ids) == (texts[row.doc_id] or "")
        assert (
            -math.inf < row.log_probability <= 0 and -math.inf < row.log_inclusion <= 0
        )


def test_sampling_is_deterministic_per_row_key_and_seed(documents, vocabulary):
    docs = documents(
        (n, "the same sentence, over and over again") for n in [*range(30), 3, None]
    )

    def collect_samples(df, seed=0):
        rows = sample_segmentations(df, vocabulary, seed=seed).collect()
        return {
            (row.doc_id, row.sample_no, row.log_inclusion, *row.piece_ids)
            for row in rows
        }

    baseline = collect_samples(docs.coalesce(1))
    assert len(baseline) == 31 * 3 and len({sample[3:] for sample in baseline}) > 10
    assert (
        baseline
        == collect_samples(docs.repartition(7))
        != collect_samples(docs, seed=1)
    )
    assert collect_samples(documents([])) == set()


def test_decode_handles_null_special_and_invalid_ids(spark, library, vocabulary):
    lone_lead_byte = library.piece_to_id("<0xC3>")
    id_lists = [
        None,
        [],
        [1, *library.encode("Hi there"), 2],
        [None, -4, 10**6, 0],
        [lone_lead_byte],
    ]
    ids_df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>")
    decoded = [
        row[0] for row in ids_df.select(decode_pieces("ids", vocabulary)).collect()
    ]
    assert decoded == [None, "", "Hi there", "�" * 4, "�"]
