import random

import pytest

from porchlight.llm import documents as shared
from porchlight.llm import line_dedup
from porchlight.llm.documents import settle
from porchlight.llm.line_dedup import remove_repeated_lines
from tests.llm.made_up import generate_text, add_conflicting_columns


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def brute_force_dedup(rows, max_edits):
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        retained_lines = []
        for line in text.split("\n"):
            candidates = (
                seen_line
                for seen_line in seen
                if abs(len(seen_line) - len(line)) <= max_edits
            )
            if not line.strip() or all(
                edit_distance(line, candidate) > max_edits for candidate in candidates
            ):
                retained_lines.append(line)
            if line.strip():
                seen.add(line)
        results[doc_id] = "\n".join(retained_lines)
    return results


def get_deduplicated_texts(docs, max_edits=1):
    return {
        row.doc_id: row.text for row in remove_repeated_lines(docs, max_edits).collect()
    }


@pytest.mark.parametrize("max_edits", [0, 1])
def test_matches_brute_force_on_short_lines(documents, max_edits):
    rng = random.Random(1)
    lines = ["".join(rng.choices("abé🙂 ", k=rng.randrange(7))) for _ in range(300)]
    rows = [(n * 7 % 60, "\n".join(lines[5 * n : 5 * n + 5])) for n in range(60)]
    assert get_deduplicated_texts(documents(rows), max_edits) == brute_force_dedup(
        rows, max_edits
    )


def test_tolerates_one_edit_at_any_position_but_not_two(documents):
    rng, rows, expected = random.Random(2), [], {}
    for size in (63, 64, 65):
        for pos in range(size):
            for edit in ("insert", "delete", "replace", "swap"):
                line = "".join(map(chr, rng.sample(range(0x100, 0x900), size + 1)))
                replacement = {
                    "insert": line[pos] + "!" + line[pos + 1],
                    "delete": line[pos + 1],
                    "replace": line[pos] + "!",
                    "swap": line[pos + 1] + line[pos],
                }[edit]
                edited = line[:pos] + replacement + line[pos + 2 :]
                expected[len(rows)] = f"{line}\n{edited}" if edit == "swap" else line
                rows.append((len(rows), f"{line}\n{edited}"))
    assert get_deduplicated_texts(documents(rows)) == expected


def test_keeps_only_first_line_of_large_near_duplicate_cluster(documents):
    rows = [
        (n, f"Page {chr(0x4E00 + n % 900)} of the same old footer") for n in range(3000)
    ]
    assert {
        n for n, text in get_deduplicated_texts(documents(rows)).items() if text
    } == {0}


def test_handles_edge_case_rows(documents):
    long_line = generate_text("long", 12_000)
    rows = [
        (1, None),
        (2, ""),
        (3, f"{long_line}\n\n \nfirst words"),
        (4, f"\n{long_line[:40_000]}!{long_line[40_000:]}\n \nother text\nother text"),
        (5, "said twice\nfirst word"),
        (5, "said twice\nfirst word"),
        (None, "first words"),
    ]
    docs = add_conflicting_columns(documents(rows), "lines", "n_lines", "doomed")
    actual = remove_repeated_lines(docs).orderBy("doc_id").collect()
    assert [(row.text, row.n_lines, row.n_lines_removed) for row in actual] == [
        ("first words", 1, 0),
        (None, 0, 0),
        ("", 1, 0),
        (rows[2][1], 4, 0),
        ("\n \nother text", 5, 2),
        ("said twice", 2, 1),
        ("said twice", 2, 1),
    ]
    assert {(row.lines, row.doomed, row["odd.name"]) for row in actual} == {
        ("mine",) * 3
    }


def test_handles_empty_table_and_uses_no_python_udfs(documents, monkeypatch, capsys):
    def explain_and_materialize(df):
        df.explain()
        return settle(df)

    for module in (line_dedup, shared):
        monkeypatch.setattr(module, "settle", explain_and_materialize)
    assert (
        explain_and_materialize(remove_repeated_lines(settle(documents([])))).collect()
        == []
    )
    plans = capsys.readouterr().out
    assert "levenshtein" in plans
    assert not any(name in plans for name in ("Python", "Arrow", "Pandas", "Cartesian"))
