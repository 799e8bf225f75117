"""Spark does not validate stored text as UTF-8, so an invalid byte must not fail a job."""

import pytest
from pyspark.sql import functions as F

from monthline.llm.html_text import extract_text
from monthline.llm.language import identify_languages
from monthline.llm.line_dedup import deduplicate_lines
from monthline.llm.secret_scan import find_secrets
from tests.support import collect_sorted_rows


@pytest.fixture
def docs(spark):
    # The invalid byte and the password are synthetic test data.
    text_expr = "concat(string(x'80'), ' some words and password=made-up-', id) AS text"
    return spark.range(2).selectExpr("id AS doc_id", text_expr)


def test_invalid_byte_decodes_to_replacement_character(docs):
    pages = extract_text(docs.filter("doc_id = 0").selectExpr("text AS html"))
    expected = "\N{REPLACEMENT CHARACTER} some words and password=made-up-0"
    assert collect_sorted_rows(pages, "text") == [(expected,)]


def test_text_after_invalid_byte_is_still_processed(docs):
    assert (
        collect_sorted_rows(
            identify_languages(docs, {"en": b" some words and more "}), "lang_pred"
        )
        == [("en",)] * 2
    )
    assert (
        collect_sorted_rows(find_secrets(docs).select("spans.start")) == [([17],)] * 2
    )
    assert collect_sorted_rows(deduplicate_lines(docs).select(F.size("removed"))) == [
        (0,),
        (1,),
    ]
