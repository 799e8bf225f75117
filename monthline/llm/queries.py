"""Predefined corpus queries over a data directory. Each takes ``(spark, data_dir)``."""

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthline.llm import mixing
from monthline.llm.decontamination import find_overlaps
from monthline.llm.html_text import extract_text
from monthline.llm.language import identify_languages, train_dictionaries
from monthline.llm.line_dedup import deduplicate_lines
from monthline.llm.personal_data import replace_personal_data
from monthline.llm.secret_scan import GENERIC_RULES, find_secrets
from monthline.llm.simhash import near_duplicate_groups
from monthline.llm.tables import read_table
from monthline.llm.vector_search import quantize, top_k
from monthline.storage import materialize

SURROGATE_KEY_ENV_VAR = "MONTHLINE_SURROGATE_KEY"


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and the items it matches."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return find_overlaps(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size(F.col("item_ids")).alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def mixture_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability and selection flag for a tempered 50% token sample."""
    annotated = mixing.with_tokens_and_topic(read_table(spark, data_dir, "documents"))
    metadata = materialize(annotated.select("doc_id", *mixing.DIMENSIONS, "n_tokens"))
    return mixing.calibrate(metadata, mixing.tempered_targets(metadata)).decide(
        metadata
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th embedding by inner product, quantizing to 1/64."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), 64).alias("vector")
    )
    return top_k(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and rendered visible text of each page."""
    pages = extract_text(read_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "title", "text")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest for the generic kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(_array_size(filter_spans(kind)).alias(f"n_{kind}") for kind in generic_kinds),
        F.sha2(format_spans(filter_spans(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with personal data replaced by surrogates.

    The secret key is read from ``MONTHLINE_SURROGATE_KEY``. If it is unset, each run generates a
    random, ephemeral key.
    """
    secret_key = os.environ.get(
        SURROGATE_KEY_ENV_VAR, ""
    ).encode() or secrets.token_bytes(32)
    pseudonymised = replace_personal_data(
        read_table(spark, data_dir, "documents"), secret_key
    )
    kinds = F.array_join(F.sort_array(F.array_distinct("replacements.kind")), ",")
    return pseudonymised.select(
        "doc_id",
        "text",
        _array_size(F.col("replacements")).alias("n_replaced"),
        kinds.alias("kinds"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter from training for evaluation."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    predictions = identify_languages(
        docs, train_dictionaries(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after line deduplication, with details of the removed lines."""
    deduplicated = deduplicate_lines(read_table(spark, data_dir, "documents"))
    near_duplicates = F.filter("removed", lambda line: ~line["exact"])
    counts = _array_size(F.col("removed")).alias("n_removed"), _array_size(
        near_duplicates
    ).alias("n_near")
    return deduplicated.select("doc_id", "text", *counts, "removed")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def _array_size(array: Column) -> Column:
    return F.size(array).cast("long")
