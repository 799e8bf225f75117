"""Skew tests: a third of the rows share one key, with broadcast joins and AQE disabled."""

import pytest
from pyspark.sql import functions as F

from monthline.llm.decontamination import find_overlaps, remove_contaminated_spans
from monthline.llm.line_dedup import deduplicate_lines
from monthline.llm.personal_data import replace_personal_data
from monthline.llm.simhash import near_duplicate_groups
from monthline.llm.skew import HOT_KEY_ROWS, salted_join
from monthline.llm.url_filter import classify_urls
from tests.llm.corpus import documents, table

N_HOT = 4 * HOT_KEY_ROWS
N_ROWS = 3 * N_HOT
LINE = "All rights reserved by the publisher"


@pytest.fixture(autouse=True)
def unaided(configure):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "13",
            "spark.sql.files.minPartitionNum": "8",
        }
    )


def make_skewed_corpus(spark, hot_text: str):
    """Build a corpus where every third row is document 0 with `hot_text`; the rest are unique filler."""
    doc_id = F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0)
    text = F.when(doc_id > 0, F.concat(F.lit("w"), "id")).otherwise(hot_text)
    return spark.range(0, N_ROWS, 1, 8).select(
        doc_id.alias("doc_id"), text.alias("text")
    )


def assert_hot_rows_distributed(df, hot_predicate: str):
    partition_counts = df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.count_if(F.expr(hot_predicate))
    )
    _, row_counts, hot_counts = zip(*partition_counts.collect())
    assert (sum(row_counts), sum(hot_counts)) == (N_ROWS, N_HOT)
    assert max(hot_counts) < N_HOT


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("count", [None, 1, 10**9])
def test_salted_join_matches_plain_join_regardless_of_key_counts(spark, how, count):
    left_df = spark.range(0, 100, 1, 8).selectExpr("id", "nullif(id % 4, 3) AS key")
    right_df = table(
        spark, [(0, "a"), (0, "b"), (1, "c"), (None, "d")], "key long, value string"
    )
    key_counts = right_df.select("key", F.lit(count).cast("long").alias("count"))
    salted = salted_join(left_df, right_df, ["key"], key_counts, how)
    plain = left_df.join(right_df, "key", how)
    assert salted.sort("id", "value").collect() == plain.sort("id", "value").collect()


def test_simhash_distributes_hot_fingerprint(spark):
    assert_hot_rows_distributed(
        near_duplicate_groups(make_skewed_corpus(spark, LINE)), "component_id = 0"
    )


def test_decontamination_distributes_hot_document(spark):
    docs = make_skewed_corpus(spark, LINE)
    benchmark = table(spark, [(1, LINE)], "item_id long, text string")
    assert_hot_rows_distributed(find_overlaps(docs, benchmark), "n_hit = 6")
    assert_hot_rows_distributed(remove_contaminated_spans(docs, benchmark), "text = ''")


def test_line_dedup_distributes_hot_line_with_near_duplicate(spark):
    docs = (
        make_skewed_corpus(spark, LINE)
        .filter("doc_id != 1")
        .union(documents(spark, [(-1, f"{LINE}s")]))
    )
    assert_hot_rows_distributed(deduplicate_lines(docs), "text = ''")


def test_personal_data_replacement_distributes_hot_email(spark):
    # The email address and key are synthetic test data.
    replaced = replace_personal_data(
        make_skewed_corpus(spark, "Write to desk@example.com"), b"test key"
    )
    assert_hot_rows_distributed(
        replaced, "text LIKE 'Write to %@%.com' AND text NOT LIKE '%desk@example%'"
    )


def test_url_filter_distributes_hot_url(spark):
    pages = make_skewed_corpus(spark, "spam").select(
        F.concat(F.lit("http://a.example/"), "text").alias("url")
    )
    blocklist = table(spark, [("https://a.example/spam",)], "url string")
    assert_hot_rows_distributed(classify_urls(pages, blocklist), "verdict = 'block'")
