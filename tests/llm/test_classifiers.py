import itertools
import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, format_string, when

from porchlight.llm import plans
from porchlight.llm.chain_crf import ChainCRF
from porchlight.llm.language import identify_language, train_language_id
from porchlight.llm.quality import keep_good_documents, score_quality, train_quality
from porchlight.llm.subsequence_kernel import SubsequenceKernel
from porchlight.llm.tables import read_table
from porchlight.llm.toxicity import fit_toxicity, score_toxicity, train_toxicity
from porchlight.llm.training import TrainingSample, collect_balanced_sample
from tests.llm.made_up import make_edge_case_texts, add_conflicting_columns


def held_out(rows, fold, folds):
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % folds == fold) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    return [row for row in rows if row.held_out]


def compute_subsequence_weights(word, kernel):
    weights, sum_of_squares, word = Counter(), 0, f"<{word}>"
    for length in kernel.lengths:
        for indices in itertools.combinations(range(len(word)), length):
            gaps = indices[-1] - indices[0] + 1 - length
            if gaps <= kernel.max_gaps:
                weights["".join(word[i] for i in indices)] += kernel.decay**gaps
                sum_of_squares += kernel.decay ** (2 * gaps)
    return {key: weight / math.sqrt(sum_of_squares) for key, weight in weights.items()}


def test_kernel_matches_brute_force_subsequence_enumeration():
    kernel = SubsequenceKernel()
    words = ["numpty", "nuxmpty", "empty", "", "a", "öööööö", "naïve"]
    vectors = [compute_subsequence_weights(word, kernel) for word in words]
    expected = [
        [sum(w * b.get(key, 0) for key, w in a.items()) for b in vectors]
        for a in vectors
    ]
    strings = pa.array(words)
    coefficients = np.linspace(-1, 1, len(words))
    assert kernel.gram(strings, strings) == pytest.approx(np.array(expected), abs=1e-4)
    projected = kernel.project(strings, kernel.combine(strings, coefficients))
    assert projected == pytest.approx(expected @ coefficients, abs=1e-4)


def test_toxicity_model_trained_on_plain_text_detects_obfuscated_insults(
    spark, documents
):
    # The sentences and their insults are synthetic test data.
    rng = random.Random(0)
    insults = ["nincompoop", "blockhead", "dunderpate"]
    vocab = [
        "".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(2, 9)))
        for _ in range(600)
    ]

    def make_sentence(*extra_words):
        words = [*rng.choices(vocab, k=9), *extra_words]
        return " ".join(rng.sample(words, len(words))) + "."

    rows = [
        (n, make_sentence(*[rng.choice(insults)] * (n % 3 == 0))) for n in range(600)
    ]
    labels = spark.range(600).selectExpr("id AS doc_id", "int(id % 3 = 0) AS toxic")
    model = train_toxicity(documents(rows), labels, landmarks=128)
    obfuscated = ["BLOCKHEAD!", "blockxhead", "nincoompoop", "bloooooockheeeead"]
    obfuscated += ["d.u.n.d.e.r.p.a.t.e", "b l o c k h e a d"]
    texts = [*map(make_sentence, obfuscated), *(make_sentence() for _ in range(50))]
    scores, counts = model.score(pa.array(texts))
    assert list(scores >= 0.5) == list(counts > 0) == [True] * 6 + [False] * 50


def test_toxicity_model_learns_cooccurring_insult_but_ignores_chance_cooccurrence():
    # The texts and their insults are synthetic test data.
    rng = random.Random(0)
    letters = "abcdefghiklmnoprstu"
    vocab = ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(3000)]

    def make_sentence(*extra_words):
        words = [*rng.choices(vocab, k=9), *extra_words]
        return " ".join(rng.sample(words, len(words))) + "."

    cooccurring_words = [["zwyvex"]] * 40 + [["quijjy"]] * 14 + [[]] * 446
    texts = [
        make_sentence("blockhead", *other_words) for other_words in cooccurring_words
    ]
    texts += [make_sentence("a") for _ in cooccurring_words]
    sample = TrainingSample(
        pa.array(texts), np.repeat([1, 0], len(cooccurring_words)), np.ones(len(texts))
    )
    model = fit_toxicity(sample, SubsequenceKernel(), landmarks=128)
    _, insult_counts = model.score(pa.array(["blockhead", "zwyvex", "quijjy"]))
    assert list(insult_counts) == [1, 1, 0]


def test_crf_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    crf = ChainCRF(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(10, 3))
    bounds = np.array([0, 1, 1, 7, 10])
    expected = []
    for start, end in itertools.pairwise(bounds):
        labellings = np.array([*itertools.product([0, 1], repeat=end - start)], int)
        scores = labellings @ (features[start:end] @ crf.weights)
        scores = scores + crf.transitions[labellings[:, :-1], labellings[:, 1:]].sum(
            axis=1
        )
        expected.extend(np.exp(scores) @ labellings / np.exp(scores).sum())
    assert crf.marginals(features, bounds) == pytest.approx(expected)


def test_crf_learns_label_transitions_to_improve_accuracy():
    rng = np.random.default_rng(0)
    labels = np.cumsum(rng.random(4000) < 0.05) % 2
    features = np.column_stack(
        [2 * labels - 1 + rng.normal(0, 1.5, 4000), np.ones(4000)]
    )
    bounds = np.arange(0, 2001, 40)
    crf = ChainCRF.fit(features[:2000], bounds, labels[:2000])
    assert np.mean((features[2000:, 0] > 0) == labels[2000:]) < 0.8
    assert (
        np.mean((crf.marginals(features[2000:], bounds) > 0.5) == labels[2000:]) > 0.88
    )


def test_samples_are_bounded_balanced_and_independent_of_partitioning(spark):
    df = spark.range(1000).select(
        col("id").alias("doc_id"),
        format_string("text %05d", "id").alias("text"),
        (col("id") < 200).cast("int").alias("label"),
    )
    sample = collect_balanced_sample(df, df, max_rows=200, max_bytes=10**6)
    assert len(sample.texts) == 200 and 70 < sample.labels.sum() < 130
    assert np.average(sample.labels, weights=sample.weights) == pytest.approx(0.2)
    byte_limited = collect_balanced_sample(
        df.repartition(5), df, max_rows=999, max_bytes=2000
    )
    assert byte_limited.texts == sample.texts


@pytest.mark.parametrize(
    "plan, label, fold, folds",
    [(plans.toxicity_scores, "toxic", 0, 5), (plans.quality_scores, "quality", 1, 3)],
)
def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, corpus_dir, corpus, tmp_path, plan, label, fold, folds
):
    rows = plan(spark, corpus_dir).collect()
    assert len(rows) == len(corpus) and all(
        row.predicted == (row.score >= 0.5) for row in rows
    )
    held_out_rows = held_out(rows, fold, folds)
    for expected in (0, 1):
        preds = [
            row.predicted
            for row in held_out_rows
            if corpus[row.doc_id][label] == expected
        ]
        assert preds.count(expected) >= 0.8 * len(preds) > 0

    is_held_out = col("doc_id").isin([row.doc_id for row in held_out_rows])
    flipped = when(is_held_out, 1 - col(label)).otherwise(col(label))
    labels = read_table(spark, corpus_dir, "labels").withColumn(label, flipped)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, corpus_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert sorted(plan(spark, str(tmp_path)).collect()) == sorted(rows)


def test_language_id_is_accurate_on_held_out_documents(spark, corpus_dir, corpus):
    held_out_rows = held_out(
        plans.language_predictions(spark, corpus_dir).collect(), 1, 3
    )
    assert (
        np.mean([row.lang_pred == corpus[row.doc_id].lang for row in held_out_rows])
        > 0.98
    )
    assert np.mean([row.rejected for row in held_out_rows]) < 0.05


def test_unknown_scripts_and_texts_without_letters_are_rejected(
    spark, corpus_dir, documents
):
    model = train_language_id(read_table(spark, corpus_dir, "documents"))
    texts = ["12 + 34 …", "Сегодня очень хорошая погода", *make_edge_case_texts()]
    docs = add_conflicting_columns(documents(enumerate(texts)), "lang_pred")
    results = identify_language(docs, model).orderBy("doc_id").collect()
    assert [row.lang_pred == "und" for row in results] == [True, False] + [True] * 3 + [
        False
    ] * 5
    assert all(row.lang_rejected and row.lang_score < 0.5 for row in results[:5])


def test_quality_is_scored_per_line_and_weighted_by_length(
    spark, corpus_dir, corpus, documents
):
    docs, labels = (
        read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    model = train_quality(docs, labels)
    lines = (
        line for row in corpus.values() if row.quality for line in row.text.split("\n")
    )
    good_lines = [*itertools.islice((line for line in lines if len(line) > 600), 4)]
    # Synthetic spam for this test.
    spam_lines = ["buy### now$$$ buy%%% now&&& " * 6] * 3
    rows = [
        (1, "\n".join(good_lines + spam_lines)),
        (2, "\n\n".join(good_lines[:1] + spam_lines * 9)),
    ]
    mixed = score_quality(documents(rows), model).orderBy("doc_id").first()
    assert mixed.line_quality[0] > 0.9 > 0.1 > mixed.line_quality[-1]
    lengths = [len(line.strip()) for line in good_lines + spam_lines]
    assert mixed.good_share == pytest.approx(
        np.average(mixed.line_quality, weights=lengths)
    )
    filtered_df = keep_good_documents(
        add_conflicting_columns(documents(rows), "quality"), model
    )
    assert filtered_df.select("doc_id", "quality").collect() == [(1, "mine")]


@pytest.mark.parametrize("marks", [[], [1], [0, None, 1]])
def test_training_and_scoring_handle_edge_case_rows(spark, marks):
    texts = [*make_edge_case_texts(), "one", "one"]
    ids = [*range(len(texts) - 1), None]
    labelled = zip(ids, texts, itertools.cycle(marks))
    rows = [
        (n, text, label, label, "xx" if label else None) for n, text, label in labelled
    ] * 2
    schema = "doc_id long, text string, toxic int, quality int, lang string"
    train_df = spark.createDataFrame(rows, schema)
    docs = spark.createDataFrame([(text,) for text in texts], "text string")
    scored = score_toxicity(
        add_conflicting_columns(docs, "toxicity"), train_toxicity(train_df, train_df)
    )
    quality_model = train_quality(train_df, train_df)
    scored = score_quality(scored, quality_model)
    scored = identify_language(scored, train_language_id(train_df))
    results = scored.select("text", "toxicity", "quality", "lang_score").collect()
    assert len(results) == len(texts) and len(set(results)) == len(set(texts))
    assert all(0 <= score <= 1 for row in results for score in row[1:])
    assert score_quality(docs.limit(0), quality_model).collect() == []
