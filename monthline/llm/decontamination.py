"""Detect and remove benchmark contamination in training documents by n-gram overlap.

Texts are tokenised into words: A-Z is lower-cased, and every non-alphanumeric ASCII character is a
delimiter. An n-gram (the ``window`` column) is ``ngram_size`` consecutive words of a benchmark
item, or the whole item if it is shorter. The n-gram hashes are broadcast and probed at every
position of every document, and each hash match is verified against the actual words. Matching uses
only Spark expressions and does not shuffle any text.

A null or empty text has no words, so it never matches. An item with a null id matches like any
other but is omitted from ``item_ids``, and duplicate item ids are listed once.
"""

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthline.llm.bloom import bloom_filter_join
from monthline.llm.rows import document_key, evaluate_once, pack_rows, unpack_rows
from monthline.storage import materialize

NGRAM_SIZE = 10
BROADCAST_THRESHOLD_BYTES = 128 << 20

_WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = NGRAM_SIZE,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Compute each document's overlap with a benchmark of ``item_id`` and ``text``.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (the number of words in matched n-grams),
    ``item_ids`` and ``spans`` (zero-based, end-exclusive ranges of matched words). Each input row
    produces one result based on its own text, even if its id is null or duplicated. If the n-grams
    exceed ``broadcast_bytes``, they are broadcast in chunks of that size, with one scan of the
    documents per chunk.
    """
    word_counts_df, overlaps_df = _scan_overlaps(
        docs, benchmark, ngram_size, broadcast_bytes
    )
    return bloom_filter_join(
        word_counts_df, overlaps_df, "key", "left", copies=F.col("copies")
    ).select(
        "key.doc_id",
        "n_words",
        F.zeroifnull("n_hit").alias("n_hit"),
        *(F.coalesce(name, F.array()).alias(name) for name in ("item_ids", "spans")),
    )


def remove_contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = NGRAM_SIZE
) -> DataFrame:
    """Return rows with no benchmark n-gram unchanged, including duplicates and null texts."""
    return unpack_rows(_with_spans(docs, benchmark, ngram_size).filter("spans IS NULL"))


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = NGRAM_SIZE
) -> DataFrame:
    """Remove matched spans from each text, keeping every row and the remaining text verbatim."""
    text = F.col("row.text")
    words = F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
    delimiters_and_words = F.flatten(
        F.zip_with(F.split(text, _WORD_PATTERN), words, lambda d, w: F.array(d, w))
    )
    annotated_df = _with_spans(docs, benchmark, ngram_size).select(
        "*",
        evaluate_once(pieces=F.when(F.col("spans").isNotNull(), delimiters_and_words)),
    )
    clean_segments = F.zip_with(
        F.array_prepend("spans.end", 0),
        F.array_append("spans.start", F.size("pieces")),
        lambda start, end: F.slice("pieces", 2 * start + 1, 2 * (end - start) + 1),
    )
    return unpack_rows(
        annotated_df, text=F.coalesce(F.array_join(F.flatten(clean_segments), ""), text)
    )


def _with_spans(docs: DataFrame, benchmark: DataFrame, ngram_size: int) -> DataFrame:
    _, overlaps_df = _scan_overlaps(
        docs, benchmark, ngram_size, BROADCAST_THRESHOLD_BYTES
    )
    keyed_df = pack_rows(docs, key=document_key())
    spans_df = overlaps_df.select("key", "spans", "copies")
    return bloom_filter_join(keyed_df, spans_df, "key", "left", copies=F.col("copies"))


def _tokenize(text: Column) -> Column:
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(
        F.coalesce(lowercased, F.lit("")), F.lit(_WORD_PATTERN), 0
    )


def _benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return each distinct n-gram with its hash and the ids of the items that contain it."""
    start_positions = F.sequence(
        F.lit(1), F.greatest(F.size("words") - ngram_size + 1, F.lit(1))
    )
    return (
        benchmark.select("item_id", evaluate_once(words=_tokenize(F.col("text"))))
        .filter("size(words) > 0")
        .withColumn("start", F.explode(start_positions))
        .groupBy(F.slice("words", "start", ngram_size).alias("window"))
        .agg(F.collect_set("item_id").alias("item_ids"))
        .withColumn("code", F.xxhash64("window"))
    )


def _match_ngrams(
    docs: DataFrame, ngrams_df: DataFrame, ngram_sizes: list[int]
) -> DataFrame:
    """Return one row per verified match, plus a sentinel row so every document is reported."""
    doc_ngram = F.slice("words", F.col("start") + 1, "width")
    is_match = F.col("window") == doc_ngram
    is_sentinel = (F.col("start") == F.size("words")) & (
        F.col("width") == ngram_sizes[0]
    )
    return (
        docs.select(evaluate_once(key=document_key(), words=_tokenize(F.col("text"))))
        .withColumn("start", F.expr("explode(sequence(0, size(words)))"))
        .withColumn("width", F.explode(F.lit(ngram_sizes)))
        .join(F.broadcast(ngrams_df), F.xxhash64(doc_ngram) == F.col("code"), "left")
        .filter(is_sentinel | is_match)
        .select(
            "key",
            F.size("words").cast("long").alias("n_words"),
            F.when(is_match, F.expr("sequence(start, start + size(window) - 1)")).alias(
                "hit"
            ),
            F.when(is_match, F.col("item_ids")).alias("item_ids"),
        )
    )


def _scan_overlaps(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int, broadcast_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the ``key`` and ``n_words`` of every row, and the overlap for each matched key."""
    ngrams_df = materialize(_benchmark_ngrams(benchmark, ngram_size))
    n_bytes, ngram_sizes = ngrams_df.selectExpr(
        "sum(64 + 16 * (size(window) + size(item_ids))"
        " + octet_length(concat(string(window), string(item_ids))))",
        "collect_set(size(window))",
    ).first()
    n_chunks = math.ceil((n_bytes or 1) / broadcast_bytes)
    chunks = (ngrams_df.filter(F.pmod("code", n_chunks) == i) for i in range(n_chunks))
    match_dfs = [
        materialize(_match_ngrams(docs, chunk, ngram_sizes or [ngram_size]))
        for chunk in chunks
    ]

    def union_arrays(array_col: str) -> Column:
        return F.sort_array(
            F.array_distinct(F.flatten(F.collect_set(array_col)))
        ).alias(array_col)

    docs_per_key = F.count("*") / F.size(F.collect_set("hit"))
    overlaps_df = (
        reduce(DataFrame.unionByName, match_dfs)
        .filter("hit IS NOT NULL")
        .groupBy("key")
        .agg(
            union_arrays("hit"), union_arrays("item_ids"), docs_per_key.alias("copies")
        )
        .withColumns(
            {
                "n_hit": F.size("hit").cast("long"),
                "spans": _consecutive_ranges(F.col("hit")),
            }
        )
    )
    return match_dfs[0].filter("hit IS NULL").select(
        "key", "n_words"
    ), overlaps_df.drop("hit")


def _consecutive_ranges(positions: Column) -> Column:
    """Collapse consecutive integers in a sorted array into end-exclusive ranges."""
    starts = F.filter(
        positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
    )
    ends = F.filter(
        positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return F.zip_with(
        starts, ends, lambda a, b: F.struct(a.alias("start"), (b + 1).alias("end"))
    )
