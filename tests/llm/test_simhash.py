import random
import re

import pytest
import xxhash

from monthline.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    colliding_columns_preserved,
    documents,
    label_connected_components,
    random_text,
    records,
    table,
    with_colliding_columns,
)
from tests.support import collect_sorted_rows


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [words[n : n + 4] for n in range(max(len(words) - 3, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def make_nodes(spark, fingerprints):
    rows = [
        (n, int.from_bytes(value.to_bytes(8), signed=True))
        for n, value in enumerate(fingerprints)
    ]
    return table(spark, rows, "node long, fingerprint long")


def test_fingerprints_and_groups_match_brute_force(spark):
    rng = random.Random(1)
    texts = [None, "", " \t", "One", "É é\xa0x", "a b c", "A\x0bb\nc d e", "a " * 9]
    texts.append(random_text(rng, 70_000))
    for _ in range(8):
        words = random_text(rng, 300).split()
        for _ in range(10):
            words[rng.randrange(300)] = "changed"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    fingerprints = [reference_fingerprint(text) for text in texts]
    expected = label_connected_components(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= 4
    )

    result = records(near_duplicate_groups(documents(spark, texts)))
    assert [row["fingerprint"] % 2**64 for row in result] == fingerprints
    assert [row["component_id"] for row in result] == expected
    assert len(set(expected)) < len(set(fingerprints))


@pytest.mark.parametrize(
    "max_distance, list_length, slice_rows",
    [(4, 99, 999), (4, 1, 8), (4, 0, 999), (7, 1, 999)],
)
def test_connectivity_is_preserved_with_longer_keys_or_split_buckets(
    spark, configure, max_distance, list_length, slice_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rng = random.Random(2)
    fingerprints = [rng.getrandbits(64) for _ in range(20)]
    while len(fingerprints) < 500:
        byte_indices = rng.sample(
            range(8), rng.randint(max_distance - 1, max_distance + 1)
        )
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << 8 * n + rng.randrange(8) for n in byte_indices)
        )
    nodes = make_nodes(spark, fingerprints)
    edges = set(
        collect_sorted_rows(
            link_fingerprints(nodes, max_distance, list_length, slice_rows)
        )
    )
    assert label_connected_components(
        range(500), lambda a, b: (b, a) in edges
    ) == label_connected_components(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= max_distance
    )


def test_dense_cluster_does_not_emit_all_pairs(spark):
    fingerprints = [1 << a | 1 << b for a in range(64) for b in range(a)]
    edges = collect_sorted_rows(link_fingerprints(make_nodes(spark, fingerprints)))
    assert (
        len({node for edge in edges for node in edge})
        == len(fingerprints)
        > len(edges) / 10
    )


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    rows = [
        (None, "a"),
        (5, "A"),
        (6, "a"),
        (None, "b"),
        (1, None),
        (2, ""),
        (3, "c"),
        (3, "c"),
    ]
    docs = with_colliding_columns(documents(spark, [*rows, (6, "d")]))
    deduplicated = records(drop_near_duplicates(docs))
    expected = [(None, "b"), (1, None), (3, "c"), (5, "A"), (6, "d")]
    assert [
        (row["doc_id"], row["text"]) for row in deduplicated
    ] == expected and colliding_columns_preserved(deduplicated)
    groups = collect_sorted_rows(near_duplicate_groups(docs), "doc_id", "component_id")
    assert groups[:2] == [(None, None), (None, 5)]
    assert groups[2:] == [(1, 1), (2, 1), (3, 3), (3, 3), (5, 5), (6, 5), (6, 6)]


def test_empty_table(spark):
    assert records(drop_near_duplicates(documents(spark, []))) == []
