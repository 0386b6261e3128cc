import random
from itertools import combinations

import pytest

from porchlight.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_overlaps,
    flag_contamination,
)
from tests.llm.made_up import (
    make_edge_case_texts,
    generate_text,
    add_conflicting_columns,
)


@pytest.fixture
def benchmark_of(spark):
    return lambda rows: spark.createDataFrame(list(rows), "item_id long, text string")


def has_overlap(text, item):
    """Return whether any alignment has at least 11 matching tokens in a 13-token window."""
    doc_tokens = text.split()
    item_tokens = dict(enumerate(item.split()))
    for shift in range(-len(doc_tokens), len(item_tokens)):
        matches = [
            token == item_tokens.get(i + shift) for i, token in enumerate(doc_tokens)
        ]
        if any(sum(matches[i : i + 13]) >= 11 for i in range(len(doc_tokens))):
            return True
    return False


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        SpacedSeeds(masks=("1111111",))
    assert SpacedSeeds(window=8, substitutions=0, masks=("11111111",)).lead == 0


def test_tolerates_two_substitutions_at_any_position_but_not_three(
    documents, benchmark_of
):
    item = generate_text("item", 13).split()
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    edited = (
        ["x" if i in positions else w for i, w in enumerate(item)]
        for positions in substitutions
    )
    rows = enumerate(f"before {' '.join(words)} after" for words in edited)
    actual = flag_contamination(
        documents(rows), benchmark_of([(7, " ".join(item))])
    ).collect()
    assert {row.doc_id: row.item_ids for row in actual} == {
        n: [7] if len(positions) == 2 else []
        for n, positions in enumerate(substitutions)
    }


def test_matches_brute_force_on_small_vocabulary(documents, benchmark_of):
    rng = random.Random(0)
    items = [
        (n, generate_text(f"item {n}", rng.randrange(11, 25), 3)) for n in range(8)
    ]
    rows = [(n, generate_text(n, rng.randrange(60), 3)) for n in range(60)]
    actual = flag_contamination(documents(rows), benchmark_of(items)).collect()
    expected = {
        n: [i for i, item in items if has_overlap(text, item)] for n, text in rows
    }
    assert {row.doc_id: row.item_ids for row in actual} == expected
    assert 5 < sum(row.contaminated for row in actual) < 55


def test_find_overlaps_ignores_case_and_punctuation(documents, benchmark_of):
    long_item = generate_text("long item", 30)
    short_item = generate_text("short", 8)
    tiny_item = generate_text("tiny", 4)
    rows = [
        (1, f"{generate_text(1, 40_000)} “{long_item.upper().replace(' ', ',\n')}”"),
        (2, f"so {short_item}! {tiny_item}"),
        (3, short_item.rsplit(" ", 1)[0]),
    ]
    overlaps_df = find_overlaps(
        documents(rows), benchmark_of(enumerate([long_item, short_item, tiny_item]))
    )
    assert sorted(overlaps_df.drop("text_hash").collect()) == [
        (1, 0, 40_000, 40_030),
        (2, 1, 1, 9),
    ]


def test_handles_edge_case_rows_and_empty_tables(documents, benchmark_of):
    item = generate_text("item", 20)
    rows = [
        *enumerate(make_edge_case_texts()),
        (50, item),
        (50, item),
        (50, "clean"),
        (None, item),
    ]
    docs = add_conflicting_columns(documents(rows), "contaminated", "item_id", "seed")
    benchmark = benchmark_of([(1, item), (1, item), (None, item), (2, None), (3, "")])
    flagged_df = (
        flag_contamination(docs, benchmark).filter("contaminated").orderBy("doc_id")
    )
    assert flagged_df.select(
        "doc_id", "item_ids", "longest_overlap", "seed"
    ).collect() == [(doc_id, [1], 20, "mine") for doc_id in (None, 50, 50)]
    clean_df = drop_contaminated(docs, benchmark)
    assert (clean_df.columns, clean_df.count()) == (docs.columns, len(rows) - 3)
    assert drop_contaminated(docs, benchmark_of([])).count() == len(rows)
    assert flag_contamination(documents([]), benchmark).collect() == []
