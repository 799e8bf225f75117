"""Test the predefined corpus queries against the sample data."""

import hashlib
import re

import duckdb
import pyarrow.parquet as pq
import pytest

from monthline.llm import queries, sql
from tests.llm.corpus import label_connected_components, records
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def docs(sample_dir):
    return (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )


@pytest.mark.parametrize("query", [queries.benchmark_overlap, queries.nearest_vectors])
def test_query_matches_reference_sql(spark, sample_dir, query):
    conn = duckdb.connect()
    for name in ("documents", "benchmark", "embeddings"):
        conn.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
    expected = conn.sql(sql.get_query_sql(query.__name__))
    result = query(spark, sample_dir)
    assert result.columns == expected.columns
    assert collect_sorted_rows(result) == sorted(expected.fetchall())


def test_secret_spans_match_reference_regex_scan(spark, sample_dir, docs):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = [("assign", assignment_pattern, 2, 6), ("access", "AKIA[A-Z0-9]+", 0, 20)]
    rules.append(("hex", "[0-9a-f]+", 0, 24))
    result = records(queries.secret_spans(spark, sample_dir))
    for doc, row in zip(docs, result, strict=True):
        spans = sorted(
            (match.start(), n, f"{kind}:{match.start()}:{match.end()}")
            for n, (kind, pattern, group, min_length) in enumerate(rules)
            for match in re.finditer(pattern, doc["text"])
            if len(match[group]) >= min_length
        )
        serialized_spans = ",".join(span[2] for span in spans)
        assert (
            row["base_sha256"] == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == serialized_spans.count(kind) for kind, *_ in rules
        )
    assert any(row["spans"] for row in result)


def test_predicts_language_of_held_out_documents(spark, sample_dir, docs):
    result = records(queries.document_languages(spark, sample_dir))
    is_correct = [
        row["lang_pred"] == doc["lang"]
        for doc, row in zip(docs, result)
        if row["held_out"]
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0
    assert sum(row["rejected"] for row in result) < 0.02 * len(docs)


def test_replaces_pii_and_leaves_clean_texts_unchanged(spark, sample_dir, docs):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\d{16}|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+"
    )
    result = records(queries.pseudonymised_documents(spark, sample_dir))
    for doc, row in zip(docs, result, strict=True):
        pii_values = pii_pattern.findall(doc["text"])
        assert not any(value in row["text"] for value in pii_values)
        assert (row["text"] != doc["text"]) == bool(pii_values)


def test_page_texts_contain_no_markup(spark, sample_dir):
    for row in records(queries.page_texts(spark, sample_dir), "page_id"):
        assert (
            row["title"]
            and row["text"]
            and not re.search(r"</?\w+>|&amp;|track\(", row["text"])
        )


def test_simhash_groups_match_fingerprint_connected_components(spark, sample_dir):
    result = records(queries.simhash_groups(spark, sample_dir))
    assert all(re.fullmatch("[0-9a-f]{16}", row["fingerprint"]) for row in result)
    fingerprints = [int(row["fingerprint"], 16) for row in result]
    labels = label_connected_components(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= 4
    )
    assert [row["component_id"] for row in result] == [
        result[n]["doc_id"] for n in labels
    ]


def test_every_line_is_retained_once_or_counted_as_removed(spark, sample_dir, docs):
    def get_nonblank_lines(rows):
        return [
            line.strip()
            for row in rows
            for line in row["text"].split("\n")
            if line.strip()
        ]

    result = records(queries.documents_without_repeated_lines(spark, sample_dir))
    retained_lines = get_nonblank_lines(result)
    n_removed = sum(row["n_removed"] for row in result)
    assert (
        len(retained_lines)
        == len(set(retained_lines))
        == len(get_nonblank_lines(docs)) - n_removed
    )


def test_mixture_expected_token_count_is_half_of_corpus(spark, sample_dir, docs):
    result = records(queries.mixture_decisions(spark, sample_dir))
    expected_tokens = sum(row["n_tokens"] * row["probability"] for row in result)
    assert expected_tokens == pytest.approx(
        sum(len(doc["text"].split()) for doc in docs) / 2
    )
