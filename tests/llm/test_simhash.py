import random

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, shiftleft, upper

from porchlight.llm import plans
from porchlight.llm.bit_planes import BitPlanes
from porchlight.llm.block_tables import BlockTables
from porchlight.llm.fingerprints import (
    count_neighbours,
    hamming_similarity,
    simhash,
    bitwise_majority_vote,
)
from porchlight.llm.near_dedup import (
    drop_near_duplicates,
    find_fingerprint_components,
    find_near_duplicate_groups,
    shingle_simhash,
)
from tests.llm.made_up import (
    make_edge_case_texts,
    generate_text,
    add_conflicting_columns,
    split_words,
)

UINT64_MASK = (1 << 64) - 1


def hamming_distance(left, right):
    return ((left ^ right) & UINT64_MASK).bit_count()


def generate_clustered_fingerprints(count, seed=0):
    """Generate signed 64-bit fingerprints, most within a few bits of an earlier one."""
    rng, fingerprints = random.Random(seed), [0]
    while len(fingerprints) < count:
        value = rng.choice(fingerprints) if rng.random() < 0.95 else rng.getrandbits(64)
        for bit in rng.sample(range(64), rng.randrange(6)):
            value ^= 1 << bit
        fingerprints.append(value)
    return np.array(fingerprints, np.uint64).view(np.int64).tolist()


def reference_shingle_simhash(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(fingerprints, radius):
    component_ids = {}
    for start in sorted(fingerprints):
        frontier = [] if start in component_ids else [start]
        component_ids.setdefault(start, start)
        while frontier:
            value = fingerprints[frontier.pop()]
            neighbours = [
                n
                for n in fingerprints
                if n not in component_ids
                and hamming_distance(fingerprints[n], value) <= radius
            ]
            component_ids |= dict.fromkeys(neighbours, start)
            frontier += neighbours
    return component_ids


def test_majority_vote_is_weighted_and_ties_clear_the_bit():
    hashes = np.array([0b0011, 0b0101, 0b1001, 0b01, 0b11, 1 << 63], np.uint64)
    weights = np.array([1.0, 1, 3, 2, 2, 1])
    assert list(bitwise_majority_vote(hashes, np.array([0, 3, 3, 5, 6]), weights)) == [
        0b1001,
        0,
        0b01,
        -(1 << 63),
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 12])
def test_bit_planes_match_brute_force_hamming_search(radius):
    fingerprints = generate_clustered_fingerprints(200)
    rng = np.random.default_rng(radius)
    values = np.array(fingerprints).view(np.uint64)
    starts = rng.integers(0, 100, 200)
    ends = rng.integers(50, 201, 200)
    actual = zip(*BitPlanes(values).within(values, starts, ends, radius))
    assert sorted(actual) == [
        (probe, row)
        for probe in range(200)
        for row in range(starts[probe], ends[probe])
        if hamming_distance(fingerprints[probe], fingerprints[row]) <= radius
    ]


@pytest.mark.parametrize(
    "tables", [BlockTables(), BlockTables(5, key_blocks=1, chunk_rows=5)]
)
def test_neighbours_and_components_match_brute_force(spark, configure, tables):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "97"})
    fingerprints = dict(enumerate(generate_clustered_fingerprints(400)))
    df = spark.createDataFrame(
        list(fingerprints.items()), "doc_id long, fingerprint long"
    )
    for row in count_neighbours(df, tables).collect():
        match_ids = [
            n
            for n in fingerprints
            if hamming_distance(fingerprints[n], row.fingerprint) <= tables.radius
        ]
        assert (row.n_neighbours, row.first_match_id) == (
            len(match_ids) - 1,
            min(match_ids),
        )
    expected = {
        fingerprints[n]: component_id
        for n, component_id in reference_connected_components(
            fingerprints, tables.radius
        ).items()
    }
    assert dict(find_fingerprint_components(df, tables).collect()) == expected


def test_chunked_dense_cluster_counts_each_pair_exactly_once(spark):
    # All 2,048 values of 11 spaced bits: each has 11 + 55 + 165 neighbours within Hamming distance 3.
    fingerprint_col = sum(
        shiftleft(col("id").bitwiseAND(1 << bit), 5 * bit) for bit in range(11)
    )
    hypercube_df = spark.range(2048).select(
        col("id").alias("doc_id"), fingerprint_col.alias("fingerprint")
    )
    result_df = count_neighbours(hypercube_df, BlockTables(key_blocks=1, chunk_rows=8))
    assert sorted(
        result_df.select("doc_id", "n_neighbours", "first_match_id").collect()
    ) == [(n, 231, int(f"{n:b}".replace("1", "0", 3), 2)) for n in range(2048)]


def test_count_neighbours_handles_edge_case_rows(spark):
    rows = [(1, None), (2, 8), (2, 8), (None, 9), (None, -1)]
    df = add_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, fingerprint long"), "holders"
    )
    result_df = (
        count_neighbours(df)
        .orderBy("fingerprint")
        .select("n_neighbours", "first_match_id")
    )
    assert result_df.collect() == [(None, None), (0, None), (2, 2), (2, 2), (2, 2)]
    assert count_neighbours(df.limit(0)).collect() == []


def test_edge_case_fingerprints_are_independent_of_adjacent_rows(documents):
    texts = [*make_edge_case_texts(), "Two WORDS", "É A b"]
    docs = documents(enumerate(texts + texts[::-1])).orderBy("doc_id").coalesce(1)
    weighted, shingled = zip(
        *docs.select(simhash("text"), shingle_simhash("text")).collect()
    )
    assert (
        weighted == weighted[::-1] and weighted[:3] == (0, 0, 0) and all(weighted[3:-3])
    )
    expected = [reference_shingle_simhash(text) for text in texts]
    assert [value & UINT64_MASK for value in shingled] == expected + expected[::-1]


def test_hamming_similarity_increases_with_text_overlap(spark):
    def make_pair(seed, n_shared):
        prefix = generate_text(seed, n_shared)
        return n_shared, *(
            f"{prefix} {generate_text(f'{side}{seed}', 400 - n_shared)}"
            for side in "ab"
        )

    pairs = [
        make_pair(seed, n_shared) for seed in range(20) for n_shared in (0, 200, 390)
    ]
    similarity = hamming_similarity(simhash("one"), simhash(upper("other")))
    means = dict(
        spark.createDataFrame(pairs, "shared int, one string, other string")
        .select("shared", similarity.alias("alike"))
        .groupBy("shared")
        .avg("alike")
        .collect()
    )
    assert means == pytest.approx({0: 0.5, 200: 0.667, 390: 0.93}, abs=0.04)


def test_plan_matches_brute_force(spark, corpus_dir, corpus):
    fingerprints = {
        doc_id: reference_shingle_simhash(row.text) for doc_id, row in corpus.items()
    }
    component_ids = reference_connected_components(fingerprints, 3)
    actual = plans.simhash_groups(spark, corpus_dir).collect()
    assert sorted(actual) == [
        (n, f"{fingerprints[n]:016x}", component_ids[n]) for n in sorted(fingerprints)
    ]


def test_drop_near_duplicates_keeps_one_doc_id_per_group(documents):
    text = generate_text("original", 3000)
    rows = [
        (9, text),
        (4, text + " more"),
        (4, text + " more"),
        (None, text),
        (6, None),
        (7, ""),
    ]
    deduped_df = drop_near_duplicates(
        add_conflicting_columns(documents(rows), "fingerprint")
    ).orderBy("doc_id")
    assert deduped_df.select("doc_id", "fingerprint").collect() == [
        (n, "mine") for n in (None, 4, 4, 6)
    ]
    assert find_near_duplicate_groups(documents([])).collect() == []
