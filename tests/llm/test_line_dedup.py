import random

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from monthline.llm.edit_distance import within_edits
from monthline.llm.line_dedup import deduplicate_lines
from tests.llm.corpus import (
    colliding_columns_preserved,
    documents,
    label_connected_components,
    records,
    with_colliding_columns,
)

LINE = "All rights reserved by the publisher."


def levenshtein(source, target):
    row = range(len(target) + 1)
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def apply_random_edits(rng, line, n_edits, alphabet):
    for _ in range(n_edits):
        pos = rng.choice(
            [0, len(line), rng.randint(0, len(line)), rng.randint(0, len(line))]
        )
        line = (
            line[:pos]
            + rng.choice(["", rng.choice(alphabet)])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


@settings(max_examples=1_000, deadline=None)
@given(st.text("abé", max_size=25), st.integers(0, 7), st.integers(0, 5), st.integers())
def test_banded_edit_distance_matches_full_levenshtein(
    source, n_edits, max_edits, seed
):
    target = apply_random_edits(random.Random(seed), source, n_edits, "abé")
    assert within_edits(source, target, max_edits) == (
        levenshtein(source, target) <= max_edits
    )


@pytest.mark.parametrize("max_edits, slice_rows", [(1, 1_000), (2, 4), (3, 1_000)])
def test_duplicate_groups_match_brute_force(spark, max_edits, slice_rows):
    rng = random.Random(max_edits)
    base_lines = [
        "".join(rng.choices("abcd", k=n)) for n in [*range(5, 72), 96, 108, 128]
    ]
    lines = [
        apply_random_edits(rng, base, rng.randint(0, 5), "abcd")
        for base in base_lines
        for _ in range(8)
    ]
    lines += [
        apply_random_edits(rng, base_lines[30], rng.randint(1, 4), "abcd")
        for _ in range(280)
    ]
    rng.shuffle(lines)
    similar_pairs = duckdb.execute(
        "WITH long AS (SELECT DISTINCT line FROM unnest(?) AS lines(line) WHERE len(line) >= 8) "
        "SELECT a.line, b.line FROM long AS a, long AS b "
        "WHERE abs(len(a.line) - len(b.line)) < 5 AND levenshtein(a.line, b.line) <= ?",
        [lines, max_edits],
    )
    similar_pairs = set(similar_pairs.fetchall())
    first_index = label_connected_components(
        lines, lambda a, b: a == b or (a, b) in similar_pairs
    )

    multibyte_lines = [line.replace("c", "é").replace("d", "😀") for line in lines]
    docs = documents(
        spark, ["\n".join(multibyte_lines[n : n + 4]) for n in range(0, len(lines), 4)]
    )
    for row in records(deduplicate_lines(docs, max_edits, 8, slice_rows)):
        line_indices = range(4 * row["doc_id"], 4 * row["doc_id"] + 4)
        assert row["text"] == "\n".join(
            multibyte_lines[n] for n in line_indices if first_index[n] == n
        )
        assert [tuple(removal.values()) for removal in row["removed"]] == [
            (n % 4, *divmod(first_index[n], 4), lines[n] == lines[first_index[n]])
            for n in line_indices
            if first_index[n] != n
        ]


def test_edge_case_rows(spark):
    long_line = "".join(random.Random(1).choices("abcdefgh", k=200_000))
    cases = [
        (None, f"{LINE}\nYes", f"{LINE}\nYes"),
        (1, None, None),
        (2, "", ""),
        (3, f"\n  {LINE}\r\n \n\nYet\nYes\n{LINE.lower()}", "\n \n\nYet"),
        (4, LINE, ""),
        (5, f"own\nown\n{LINE}", "own"),
        (5, f"own\nown\n{LINE}", "own"),
        (6, long_line, long_line),
        (7, f"x{long_line[:-1]}\nend", "end"),
        (8, "again\n" * 20_000, "again\n"),
    ]
    docs = with_colliding_columns(documents(spark, [case[:2] for case in cases]))
    result = records(deduplicate_lines(docs))
    assert [row["text"] for row in result] == [case[2] for case in cases]
    assert colliding_columns_preserved(result)


def test_empty_table(spark):
    assert records(deduplicate_lines(documents(spark, []))) == []
