"""Remove exact and near-duplicate lines across a corpus.

Exact duplicates are collapsed first, then the distinct lines are self-joined on edit distance. Each
line is split into ``max_edits`` + 1 segments, so at least one is unchanged after ``max_edits``
edits, and is indexed by each segment's width, position and text. A line probes the indexes for its
own and slightly shorter lengths with the few substrings that could match an unchanged segment. Text
is shuffled only for lines with a candidate match, which is then verified with a banded bit-parallel
edit distance. See Li, Deng, Wang and Feng, "Pass-Join: A Partition-based Method for Similarity
Joins" (2011).
"""

from functools import partial, reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthline.functions.workers import shipped
from monthline.llm.bloom import BloomFilter, bloom_filter_join
from monthline.llm.edit_distance import within_edits
from monthline.llm.rows import document_key, evaluate_once, pack_rows, unpack_rows
from monthline.llm.tiles import SLICE_ROWS, link_bucket_members
from monthline.operators.components import connected_components
from monthline.storage import materialize

MAX_EDITS = 2
MIN_CHARS = 20

_WHITESPACE = " \t\r"


def deduplicate_lines(
    docs: DataFrame,
    max_edits: int = MAX_EDITS,
    min_chars: int = MIN_CHARS,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Remove duplicate lines from each row's text and list them in a ``removed`` column.

    Lines are split on line feeds and compared after trimming spaces, tabs and carriage returns. Two
    lines match if they are equal, or if both have at least ``min_chars`` characters and are at most
    ``max_edits`` edits apart. In each connected component of matches, the first line by ``doc_id``
    and line number is kept. For every other line, ``removed`` holds its zero-based ``line_no``, the
    kept line's ``kept_doc_id`` and ``kept_line_no``, and whether it is an ``exact`` copy of that line.

    Blank lines are always kept, so null and empty texts are unchanged; a text with every line
    removed becomes empty. Null ids sort first, and different texts with the same id are ordered by
    hash. Rows with the same id and text count as one document and all get the same result.
    """
    if not 0 <= max_edits < min_chars:
        raise ValueError("max_edits must be at least 0 and less than min_chars")
    lines = _explode_lines(docs)
    # Group by a numeric key first, so the aggregation's sort rarely has to compare whole rows.
    distinct_lines = materialize(
        _with_index_keys(lines, max_edits, min_chars)
        .groupBy("digest.high", "digest", "keys")
        .agg(F.min("place").alias("node"), F.count("*").alias("copies"))
        .drop("high")
    )
    members = _bucket_members(distinct_lines, lines, max_edits)
    edges = link_bucket_members(
        members,
        partial(_make_edit_distance_matcher, max_edits),
        slice_rows,
        early_slices=8,
    )
    components = connected_components(materialize(edges))
    duplicate_groups = (
        bloom_filter_join(
            distinct_lines.drop("keys"), components, "node", "left", copies=F.lit(1)
        )
        .filter("copies > 1 OR leader IS NOT NULL")
        .selectExpr(
            "digest",
            "copies",
            "coalesce(leader, node) AS kept",
            "leader IS NULL AS exact",
        )
    )
    removal = F.expr(
        "struct(place.line_no, kept.key.doc_id AS kept_doc_id, kept.line_no AS kept_line_no, exact)"
    )
    removals = (
        bloom_filter_join(
            lines.select("digest", "place"),
            duplicate_groups,
            "digest",
            copies=F.col("copies"),
        )
        .filter("place != kept")
        .groupBy("place.key")
        .agg(
            F.sort_array(F.collect_set(removal)).alias("removed"),
            F.count("*").alias("n_lines"),
        )
    )
    keyed_docs = pack_rows(docs, key=document_key())
    rows_per_key = F.col("n_lines") / F.size("removed")
    return _remove_marked_lines(
        bloom_filter_join(keyed_docs, removals, "key", "left", copies=rows_per_key)
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank ``line``, with its position (``place``) and 128-bit ``digest``."""
    line = F.col("line")
    # Trimming scans the whole line, so skip it when there is nothing to trim.
    needs_trim = reduce(
        or_, (line.startswith(char) | line.endswith(char) for char in _WHITESPACE)
    )
    trimmed = F.when(needs_trim, F.btrim(line, F.lit(_WHITESPACE))).otherwise(line)
    digest_fields = F.xxhash64(line).alias("high"), F.xxhash64(F.lit(1), line).alias(
        "low"
    )
    return (
        docs.select(evaluate_once(key=document_key(), lines=F.split("text", "\n")))
        .select("key", F.posexplode("lines").alias("line_no", "line"))
        .select(F.struct("key", "line_no").alias("place"), evaluate_once(line=trimmed))
        .filter("line != ''")
        .withColumn("digest", F.struct(*digest_fields))
    )


def _with_index_keys(lines: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """Add ``keys``: the line's own segment keys, followed by its probe-only keys."""
    derived_cols = evaluate_once(
        length=F.length("line"), utf8=F.col("line").cast("binary")
    )
    lines_with_widths = lines.select("*", derived_cols).withColumns(
        {
            "width": _segment_width(F.col("length"), max_edits),
            "narrower": _segment_width(F.col("length") - max_edits, max_edits),
        }
    )
    # Some unchanged segment, at index n, has at most n edits before it and at most
    # max_edits - n after it. This bounds how far it can have shifted.
    own_segments = [(n, 0) for n in range(max_edits + 1)]
    shifted_segments = [
        (n, shift)
        for n in range(max_edits)
        for shift in range(-min(n, max_edits - n), n + 1)
        if shift
    ]

    def build_keys(width: Column) -> Column:
        return F.array(
            *(
                _segment_key(width, n, shift, max_edits)
                for n, shift in own_segments + shifted_segments
            )
        )

    width = F.col("width")
    min_width = F.col("narrower")
    keys = F.concat(
        build_keys(width),
        F.when(min_width < width, build_keys(min_width)).otherwise(F.array()),
    )
    return lines_with_widths.withColumn(
        "keys", F.when(F.col("length") >= min_chars, keys)
    )


def _segment_width(length: Column, max_edits: int) -> Column:
    """Divide the length by the number of segments, rounding down to four significant bits.

    The rounding lets lines of similar length share an index, so each line probes at most two.
    """
    base_width = (length / (max_edits + 1)).cast("int")
    step = F.pow(2, F.greatest(F.length(F.bin(base_width)) - 4, F.lit(0))).cast("int")
    return base_width - base_width % step


def _segment_key(
    width: Column, segment_index: int, shift: int, max_edits: int
) -> Column:
    """Hash a segment. The last one absorbs the rounding remainder and is keyed by its suffix."""
    start = -width if segment_index == max_edits else segment_index * width + shift + 1
    byte_key, char_key = (
        F.xxhash64(width, F.lit(segment_index), F.substring(column, start, width))
        for column in ("utf8", "line")
    )
    # The two keys are equal for ASCII, and slicing by byte avoids scanning the line.
    return F.when(F.length("utf8") == F.col("length"), byte_key).otherwise(char_key)


def _bucket_members(
    distinct_lines: DataFrame, lines: DataFrame, max_edits: int
) -> DataFrame:
    """Return the entries, with their ``line``, of buckets where a segment matches another line."""
    entries = distinct_lines.select(
        "node", F.posexplode("keys").alias("n", "bucket")
    ).select("node", "bucket", (F.col("n") <= max_edits).alias("is_segment"))
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("n_entries"), F.bool_or("is_segment").alias("is_indexed")
    )
    candidate_buckets = buckets.filter("n_entries > 1 AND is_indexed").drop(
        "is_indexed"
    )
    candidates = materialize(
        bloom_filter_join(
            entries, candidate_buckets, "bucket", copies=F.col("n_entries")
        )
        .groupBy("node")
        .agg(F.collect_set(F.struct("bucket", "is_segment")).alias("entries"))
    )
    probed = BloomFilter.of(candidates, "node").probe(
        lines.selectExpr("place AS node", "line"), "node"
    )
    # Duplicate rows share line positions, so their lines would all land in one bucket slice and skew it.
    deduplicated = (
        probed.filter("possible").groupBy("node").agg(F.any_value("line").alias("line"))
    )
    candidate_lines = materialize(deduplicated.join(candidates, "node"))
    return candidate_lines.select(
        "node", F.make_valid_utf8("line").alias("line"), F.inline("entries")
    )


@shipped
def _make_edit_distance_matcher(max_edits: int, members: pa.Table):
    lines = members["line"].to_pylist()
    is_segment = members["is_segment"].to_numpy()
    lengths = np.fromiter(map(len, lines), np.int64)
    char_parity, bigram_parity = np.array(
        [_parity_signatures(line) for line in lines], np.uint64
    ).T

    def match_pairs(
        left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_candidate = (
            np.bitwise_count(char_parity[left] ^ char_parity[right]) <= 2 * max_edits
        )
        left, right = left[is_candidate], right[is_candidate]
        is_candidate = (
            (is_segment[left] | is_segment[right])
            & (np.abs(lengths[left] - lengths[right]) <= max_edits)
            & (
                np.bitwise_count(bigram_parity[left] ^ bigram_parity[right])
                <= 4 * max_edits
            )
        )
        left, right = left[is_candidate], right[is_candidate]
        distance_checks = (
            within_edits(lines[a], lines[b], max_edits) for a, b in zip(left, right)
        )
        is_match = np.fromiter(distance_checks, bool)
        return left[is_match], right[is_match]

    return match_pairs


def _parity_signatures(line: str) -> list[np.uint64]:
    """Hash characters and bigrams into 64 buckets each and return bitmasks of the odd counts.

    One edit flips at most two bits of the character mask and four of the bigram mask. This prunes
    most pairs of lines that only share a template, without comparing their text.
    """
    code_points = np.frombuffer(line.encode("utf-32-le"), np.uint32)
    bucket_ids = code_points & 63, (code_points[:-1] * 11 + code_points[1:]) & 63
    return [np.bitwise_xor.reduce(np.uint64(1) << ids) for ids in bucket_ids]


def _remove_marked_lines(marked_docs: DataFrame) -> DataFrame:
    text = F.col("row.text")
    removed = F.col("removed")
    split_docs = marked_docs.select(
        "*", evaluate_once(lines=F.when(removed.isNotNull(), F.split(text, "\n")))
    )
    kept_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), removed["line_no"]
    )
    cleaned_text = F.array_join(
        F.transform(kept_line_nos, lambda n: F.col("lines")[n]), "\n"
    )
    return unpack_rows(
        split_docs,
        text=F.coalesce(cleaned_text, text),
        removed=F.coalesce(removed, F.array()),
    )
