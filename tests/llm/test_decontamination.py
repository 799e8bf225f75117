import random
import re

import pytest

from monthline.llm.decontamination import (
    find_overlaps,
    remove_contaminated_documents,
    remove_contaminated_spans,
)
from tests.llm.corpus import (
    colliding_columns_preserved,
    documents,
    records,
    table,
    with_colliding_columns,
)

TEN_WORDS = "one two three four five six seven eight nine ten"


def make_benchmark(spark, items):
    return table(spark, items, "item_id long, text string")


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_overlap(text, items, ngram_size):
    words = split_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = split_words(item)
        for start in range(max(len(item) - ngram_size, 0) + bool(item)):
            ngram = item[start : start + ngram_size]
            for pos in range(len(words)):
                if words[pos : pos + len(ngram)] == ngram:
                    matched_positions.update(range(pos, pos + len(ngram)))
                    matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(matched_ids - {None})


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 1_500])
def test_overlaps_match_brute_force_with_single_or_multiple_broadcasts(
    spark, broadcast_bytes
):
    rng = random.Random(1)

    def make_text(n_words):
        words = rng.choices(["a", "A", "b", "é", "É", "7", "😀"], k=n_words)
        return "".join(word + rng.choice([" ", ", ", "_", "\n"]) for word in words)

    items = [(n, make_text(n)) for n in range(2, 10)] + [
        (20, None),
        (21, "..."),
        (None, "lone"),
    ]
    texts = [make_text(rng.randint(0, 60)) for _ in range(80)] + [
        None,
        "",
        "?!",
        "a LONE word",
    ]
    overlaps = find_overlaps(
        documents(spark, texts), make_benchmark(spark, items), 4, broadcast_bytes
    )
    assert [
        (row["n_words"], row["n_hit"], row["item_ids"]) for row in records(overlaps)
    ] == [brute_force_overlap(text, items, 4) for text in texts]


def test_finds_overlap_at_end_of_long_document(spark):
    docs = documents(
        spark, ["filler " * 200_000 + TEN_WORDS.upper(), TEN_WORDS.removesuffix(" ten")]
    )
    long_row, short_row = records(
        find_overlaps(
            docs,
            make_benchmark(spark, [(1, TEN_WORDS), (1, TEN_WORDS), (2, TEN_WORDS)]),
        )
    )
    assert (long_row["spans"], long_row["item_ids"]) == (
        [{"start": 200_000, "end": 200_010}],
        [1, 2],
    )
    assert short_row["n_hit"] == 0


def test_span_removal_preserves_surrounding_text(spark):
    texts = [
        f"«Keep» THIS: {TEN_WORDS.title()}!\nAnd this ({TEN_WORDS} {TEN_WORDS}) too.",
        TEN_WORDS,
        "Clean.",
        None,
        "",
    ]
    docs = with_colliding_columns(documents(spark, texts))
    cleaned = records(
        remove_contaminated_spans(docs, make_benchmark(spark, [(1, TEN_WORDS)]))
    )
    assert [row["text"] for row in cleaned] == [
        "«Keep» THIS: !\nAnd this () too.",
        "",
        *texts[2:],
    ]
    assert colliding_columns_preserved(cleaned)


def test_filters_documents_by_text_with_null_or_duplicate_ids(spark):
    rows = [
        (None, TEN_WORDS),
        (None, "a"),
        (1, TEN_WORDS),
        (1, "b"),
        (2, None),
        (2, None),
        (3, TEN_WORDS),
        (3, TEN_WORDS),
    ]
    clean_docs = remove_contaminated_documents(
        documents(spark, rows), make_benchmark(spark, [(1, TEN_WORDS)])
    )
    assert [tuple(row.values()) for row in records(clean_docs)] == [
        r for r in rows if r[1] != TEN_WORDS
    ]


def test_reports_every_row_with_null_or_duplicate_ids(spark):
    rows = [
        (None, TEN_WORDS),
        (1, "b c"),
        (1, "b c"),
        (2, None),
        (2, None),
        (3, TEN_WORDS),
        (3, TEN_WORDS),
    ]
    overlaps = find_overlaps(
        documents(spark, rows), make_benchmark(spark, [(1, TEN_WORDS), (2, "c")])
    )
    counts = [(row["n_words"], row["n_hit"]) for row in records(overlaps)]
    assert counts == [(10, 10), (2, 1), (2, 1), (0, 0), (0, 0), (10, 10), (10, 10)]


def test_empty_tables(spark):
    assert (
        records(
            find_overlaps(documents(spark, []), make_benchmark(spark, [(1, TEN_WORDS)]))
        )
        == []
    )
    assert (
        remove_contaminated_documents(
            documents(spark, [TEN_WORDS]), make_benchmark(spark, [])
        ).count()
        == 1
    )
