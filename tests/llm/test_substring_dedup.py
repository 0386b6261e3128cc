import hashlib
import random
from itertools import groupby

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from porchlight.llm import arrays, plans
from porchlight.llm.fm_index import FMIndex, WaveletTree
from porchlight.llm.substring_dedup import remove_repeated_substrings
from tests.llm.made_up import (
    make_edge_case_texts,
    generate_text,
    add_conflicting_columns,
    split_words,
)

symbol_lists = st.lists(st.integers(1, 3), min_size=1, max_size=12)


def brute_force_dedup(rows, window):
    """Return each row's words and a boolean mask of the words to remove."""

    def get_ngrams(words):
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    first_doc_ids = {}
    for doc_id, text in sorted(row for row in rows if None not in row):
        for ngram in get_ngrams(split_words(text)):
            first_doc_ids.setdefault(ngram, doc_id)
    results = {}
    for doc_id, text in rows:
        words = split_words(text)
        removal_mask = [False] * len(words)
        for i, ngram in enumerate(get_ngrams(words)):
            if doc_id is not None and first_doc_ids[ngram] < doc_id:
                removal_mask[i : i + window] = [True] * window
        results[doc_id, text] = words, removal_mask
    return results


def assert_matches_brute_force(docs, rows, window, **kwargs):
    expected = brute_force_dedup(rows, window)
    actual = remove_repeated_substrings(docs, window, **kwargs).collect()
    assert len(actual) == len(rows)
    for row in actual:
        words, removal_mask = expected[row.doc_id, row.text]
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(removal_mask)), removal_mask.__getitem__
            )
            if is_removed
        ]
        assert (row.n_words, row.n_removed) == (len(words), sum(removal_mask))
        assert row.kept_text == " ".join(
            word for word, is_removed in zip(words, removal_mask) if not is_removed
        )
        assert row.removed_spans == [(run[0], run[-1] + 1) for run in runs]
    return actual


@given(st.lists(st.integers(0, 40), max_size=100))
@settings(deadline=None)
def test_wavelet_tree_ranks_match_brute_force(values):
    tree = WaveletTree(np.array(values, np.int64))
    for symbol in set(values):
        n_smaller = sum(value < symbol for value in values)
        ranks = tree.sorted_rank(np.array([symbol]), np.arange(len(values) + 1))
        assert list(ranks) == [
            n_smaller + values[:i].count(symbol) for i in range(len(ranks))
        ]


@given(st.lists(st.tuples(symbol_lists, st.integers(0, 3)), min_size=1, max_size=6))
@settings(deadline=None)
def test_matching_statistics_count_only_earlier_passages(passages):
    stream = np.concatenate([passage for passage, _ in passages])
    bounds = arrays.sizes_to_bounds([len(passage) for passage, _ in passages])
    order_keys = np.array([order_key for _, order_key in passages])
    passage_indices = arrays.group_indices(bounds)
    actual = FMIndex(stream, bounds, order_keys).matching_statistics(
        stream,
        bounds[passage_indices],
        np.arange(len(stream)) + 1,
        order_keys[passage_indices],
    )
    expected = []
    for passage, order_key in passages:
        earlier_passages = b"\0".join(
            bytes(other) for other, other_key in passages if other_key < order_key
        )
        for end in range(1, len(passage) + 1):
            suffixes = (bytes(passage[start:end]) for start in range(end + 1))
            expected.append(
                max(len(suffix) for suffix in suffixes if suffix in earlier_passages)
            )
    assert list(actual) == expected


@pytest.mark.parametrize(
    "window, vocabulary, shard_words", [(13, 2, 300), (4, 6, 10**6)]
)
def test_matches_brute_force_on_repetitive_text(
    documents, window, vocabulary, shard_words
):
    rng = random.Random(window)
    rows = [
        (n * 7 % 41, generate_text(n, rng.randrange(120), vocabulary))
        for n in range(41)
    ]
    actual = assert_matches_brute_force(
        documents(rows), rows, window, shard_words=shard_words
    )
    assert 0 < sum(row.n_removed for row in actual) < sum(row.n_words for row in actual)


def test_deduplicates_common_passage_despite_shard_skew(documents):
    common_passage = generate_text("common", 20)
    rows = [
        (
            n,
            f"{generate_text(n, 15)} {common_passage} {generate_text(f'after {n}', 15)}",
        )
        for n in range(300)
    ]
    actual = assert_matches_brute_force(documents(rows), rows, 13, shard_words=400)
    assert sum(row.n_removed >= 20 for row in actual) == 299


def test_handles_edge_case_rows(documents):
    twelve_words = generate_text("a", 12)
    thirteen_words = generate_text("b", 13)
    rows = [
        *enumerate(make_edge_case_texts() * 2),
        (-5, f"{twelve_words} | {thirteen_words} | {thirteen_words}"),
        (50, f"{twelve_words} / " + thirteen_words.replace(" ", " \n\t")),
        (50, f"{twelve_words} / " + thirteen_words.replace(" ", " \n\t")),
        (50, thirteen_words.upper()),
        (None, thirteen_words),
    ]
    actual = assert_matches_brute_force(
        add_conflicting_columns(documents(rows), "n_words", "start"), rows, 13
    )
    assert sorted(row.n_removed for row in actual if row.doc_id in (-5, 50)) == [
        0,
        0,
        13,
        13,
    ]
    assert {(row.start, row.row, row["odd.name"]) for row in actual} == {("mine",) * 3}


def test_handles_empty_table(documents):
    assert remove_repeated_substrings(documents([])).collect() == []


def test_plan_matches_reference_sql(spark, corpus_dir):
    conn = duckdb.connect()
    conn.read_parquet(f"{corpus_dir}/documents.parquet").create_view("documents")
    expected = conn.sql(plans.REPEATED_WORDS_SQL).fetchall()
    actual = plans.substring_dedup(spark, corpus_dir).collect()
    assert sorted(
        tuple(row.asDict(recursive=True).values()) for row in actual
    ) == sorted(expected)
    assert hashlib.sha256(b"").hexdigest() in {row.kept_sha256 for row in actual}
