"""Build a trigram index over documents and compile regexes to Boolean trigram queries.

A trigram is three consecutive UTF-8 bytes with A-Z lowercased, encoded as an integer. The index is
partitioned by document, as in search engines: each row is a *segment* holding a batch of documents
and their posting lists, so neither indexing nor searching requires a shuffle. See Cox, "Regular
Expression Matching with a Trigram Index" (2012).
"""

import re
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from re import _parser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthline.functions.workers import shipped

SEGMENT_BYTES = 1 << 20
# A regex with more alternatives is not fully expanded, which only makes its query less selective.
MAX_EXACT_STRINGS = 32
MAX_CHAR_CLASS_SIZE = 8


@dataclass(frozen=True)
class Query:
    """A Boolean query over trigrams and subqueries: AND if ``needs_all``, otherwise OR."""

    needs_all: bool
    parts: tuple["Query | int", ...]

    def trigrams(self) -> set[int]:
        return set().union(
            *({p} if isinstance(p, int) else p.trigrams() for p in self.parts)
        )

    def candidates(self) -> Column:
        """Return the positions of the documents in an index segment that satisfy the query."""
        if self == MATCH_ALL:
            return F.sequence(F.lit(0), F.size("texts") - 1)
        posting_lists = (
            (
                F.coalesce(F.col("postings")[p], F.array())
                if isinstance(p, int)
                else p.candidates()
            )
            for p in self.parts
        )
        return reduce(
            F.array_intersect if self.needs_all else F.array_union, posting_lists
        )


MATCH_ALL = Query(True, ())


def build_trigram_query(pattern: str) -> Query:
    """Build a query satisfied by every text containing a match of ``pattern`` under ``re.ASCII``.

    Returns ``MATCH_ALL`` if the pattern has no required trigram.
    """
    return _as_query(_analyze_sequence(_parser.parse(pattern, re.ASCII)))


def build_index(docs: DataFrame, trigrams: Collection[int] | None = None) -> DataFrame:
    """Build index segments of about ``SEGMENT_BYTES`` with ``doc_ids``, ``texts`` and ``postings``.

    ``postings`` maps each trigram to the positions of the texts that contain it. An index saved for
    later searches needs every trigram (the default); if the queries are known, pass their
    ``trigrams`` to index only those. Null text is indexed as an empty string.
    """
    texts = docs.select("doc_id", F.coalesce(F.make_valid_utf8("text"), F.lit("")))
    id_type = texts.schema[0].dataType.simpleString()
    schema = (
        f"doc_ids array<{id_type}>, texts array<string>, postings map<int, array<int>>"
    )
    return texts.mapInArrow(
        partial(_build_segments, None if trigrams is None else sorted(trigrams)), schema
    )


@shipped
def _build_segments(trigrams: list[int] | None, batches: Iterator[pa.RecordBatch]):
    trigram_mask = np.zeros(1 << 24, bool)
    trigram_mask[slice(None) if trigrams is None else trigrams] = True
    for batch in batches:
        segment_ids = pc.binary_length(batch[1]).to_numpy().cumsum() // SEGMENT_BYTES
        starts = np.flatnonzero(np.diff(segment_ids, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            ids, texts = batch[start:end].columns
            stored_fields = [
                pa.ListArray.from_arrays([0, len(ids)], column)
                for column in (ids, texts)
            ]
            postings = _build_postings(
                texts.cast(pa.large_binary()).to_pylist(), trigram_mask
            )
            yield pa.record_batch(
                [*stored_fields, postings], ["doc_ids", "texts", "postings"]
            )


def _build_postings(texts: list[bytes], trigram_mask: np.ndarray) -> pa.MapArray:
    doc_ends = np.cumsum([len(text) for text in texts])
    buffer = b"".join(texts).lower() + bytes(3)
    codes = np.ndarray(doc_ends[-1], ">u4", buffer, strides=(1,)) >> 8
    offsets = np.flatnonzero(trigram_mask.take(codes))
    doc_indices = np.searchsorted(doc_ends, offsets, side="right")
    within_doc = offsets + 3 <= doc_ends[doc_indices]
    entries = np.unique(
        (codes[offsets].astype(np.int64) << 32 | doc_indices)[within_doc]
    )
    trigrams, starts = np.unique(entries >> 32, return_index=True)
    posting_lists = pa.ListArray.from_arrays(
        np.r_[starts, len(entries)], entries.astype(np.int32)
    )
    return pa.MapArray.from_arrays(
        [0, len(trigrams)], trigrams.astype(np.int32), posting_lists
    )


def _analyze_sequence(items: Iterable[tuple]) -> set[str] | Query:
    """Return the exact strings a regex sequence matches if few, else a query its matches satisfy."""
    required, exact_strings = [], {""}
    for opcode, argument in items:
        part = _analyze_item(opcode.name, argument)
        if isinstance(part, Query):
            required, exact_strings = [*required, exact_strings, part], {""}
        elif len(exact_strings) * len(part) > MAX_EXACT_STRINGS:
            required, exact_strings = [*required, exact_strings], part
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in part
            }
    return (
        _combine_queries(True, map(_as_query, [*required, exact_strings]))
        if required
        else exact_strings
    )


def _analyze_item(opcode: str, argument) -> set[str] | Query:
    match opcode, argument:
        case "LITERAL", code_point:
            return {chr(code_point)}
        case "AT" | "ASSERT" | "ASSERT_NOT", _:
            return {""}
        case "RANGE", (low, high) if high - low < MAX_CHAR_CLASS_SIZE:
            return set(map(chr, range(low, high + 1)))
        case "IN", members:
            return _merge_alternatives(
                [_analyze_item(kind.name, value) for kind, value in members]
            )
        case "BRANCH", (_, branches):
            return _merge_alternatives(
                [_analyze_sequence(branch) for branch in branches]
            )
        case "SUBPATTERN", (_, flags, _, items) if not flags & re.UNICODE:
            return _analyze_sequence(items)
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (
            min_count,
            max_count,
            items,
        ):
            if (min_count, max_count) == (0, 1):
                return _merge_alternatives([{""}, _analyze_sequence(items)])
            required = _analyze_sequence(list(items) * min(min_count, 3))
            return required if min_count == max_count <= 3 else _as_query(required)
    return MATCH_ALL


def _merge_alternatives(parts: list[set[str] | Query]) -> set[str] | Query:
    if all(isinstance(part, set) for part in parts):
        return set().union(*parts)
    return _combine_queries(False, map(_as_query, parts))


def _as_query(part: set[str] | Query) -> Query:
    if isinstance(part, Query):
        return part
    literals = sorted(text.encode(errors="surrogatepass").lower() for text in part)
    trigrams = (
        [int.from_bytes(s[i : i + 3]) for i in range(len(s) - 2)] for s in literals
    )
    return _combine_queries(
        False, (_combine_queries(True, codes) for codes in trigrams)
    )


def _combine_queries(needs_all: bool, parts: Iterable[Query | int]) -> Query:
    unique_parts = dict.fromkeys(parts)
    if not needs_all and MATCH_ALL in unique_parts:
        return MATCH_ALL
    return Query(needs_all, tuple(part for part in unique_parts if part != MATCH_ALL))
