import random

import pytest

import corpus_pipeline
from monthline.llm.tables import read_table
from monthline.storage import materialize
from tests.llm.corpus import random_text, records, table, with_colliding_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    """Write clean documents (IDs 0-59) in two synthetic languages, plus cases for each stage."""
    rng = random.Random(1)
    vocabularies = {lang: random_text(rng, 200).split() for lang in ("aa", "bb")}

    def make_text(lang="aa", n_words=200):
        return " ".join(rng.choices(vocabularies[lang], k=n_words))

    passage = make_text(n_words=12)
    rows = [
        (n, make_text(lang), lang, f"source {n % 3}")
        for n, lang in enumerate(["aa", "bb"] * 30)
    ]
    rows += [
        (100, None, "aa", None),
        (101, "", None, None),
        (102, "zzz yyy", None, "junk"),
        (110, rows[0][1], "aa", "copies"),
        (111, f"{make_text()}\n{rows[2][1]}!", "aa", "copies"),
        (120, rows[4][1].upper(), "aa", "copies"),
        (130, f"{make_text(n_words=50_000)} {passage}", "aa", "leaks"),
        (None, make_text("bb"), None, None),
        rows[1],
    ]
    tmp_dir = tmp_path_factory.mktemp("corpus")
    docs = table(spark, [(*row, None) for row in rows], DOCUMENTS_SCHEMA)
    with_colliding_columns(docs).write.parquet(f"{tmp_dir}/documents.parquet")
    benchmark = table(spark, [(1, passage)], "item_id long, text string")
    benchmark.write.parquet(f"{tmp_dir}/benchmark.parquet")
    return str(tmp_dir)


def test_each_stage_drops_only_expected_documents(spark, corpus_dir):
    docs = read_table(spark, corpus_dir, "documents")
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    expected_ids = [row["doc_id"] for row in records(docs)]
    for (_, stage), dropped_ids in zip(
        filter_stages, [[100, 101, 102], [110], [1, 120], [130]], strict=True
    ):
        filtered_docs = materialize(
            stage(spark, with_colliding_columns(docs), corpus_dir)
        )
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert [
            row["doc_id"] for row in records(filtered_docs)
        ] == expected_ids and filtered_docs.dtypes == docs.dtypes
        docs = filtered_docs

    by_id = {row["doc_id"]: row for row in records(docs)}
    assert by_id[None]["lang"] == "bb"
    assert "\n" not in by_id[111]["text"] and by_id[111]["n_chars"] == len(
        by_id[111]["text"]
    )
    sample = records(mix_stage(spark, with_colliding_columns(docs), corpus_dir))
    assert 0.3 * len(expected_ids) < len(sample) < 0.7 * len(expected_ids)
    assert all(by_id[row["doc_id"]].items() <= row.items() for row in sample)
    assert records(corpus_pipeline.run(spark, corpus_dir)) == sample


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_returns_no_rows_for_empty_table(spark, corpus_dir, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    assert records(stage(spark, table(spark, [], DOCUMENTS_SCHEMA), corpus_dir)) == []
