"""Detect passwords, keys and tokens in documents using a trigram index.

Each rule's regex is compiled to a Boolean trigram query, Spark intersects the posting lists, and
the regex itself runs only on the candidate documents. A rule with no required trigram, such as a
run of hex digits, falls back to scanning every document.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthline.functions.workers import shipped
from monthline.llm.trigrams import build_index, build_trigram_query

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of secret, defined by a Python regex in ASCII mode.

    Matches are leftmost and non-overlapping. A match is dropped if its capture ``group`` has fewer
    than ``min_length`` characters.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=20),
    Rule("hex", r"[0-9a-f][0-9a-f]{23,}"),
)

# Credentials with a fixed format documented by their issuer.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*"),
    Rule("github", r"\bgh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("google", r"\bAIza[\w-]{35}"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_login", r"://[^\s/:@]{1,128}:[^\s/@]{3,128}@"),
)

RULES = GENERIC_RULES + FORMAT_RULES


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` of the secrets in its text.

    A span has a kind, a start and an exclusive end in code points. Spans are sorted by start, then
    by rule order; spans of different kinds may overlap. Null or empty text has no spans. Null and
    duplicate ids are preserved, and other columns are ignored.
    """
    query_trigrams = set().union(
        *(build_trigram_query(rule.pattern).trigrams() for rule in rules)
    )
    return search_index(build_index(docs, query_trigrams), rules)


def search_index(index: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Run the ``find_secrets`` scan on an existing index created by ``build_index``."""
    candidates = F.array(
        *(build_trigram_query(rule.pattern).candidates() for rule in rules)
    )
    id_type = index.schema["doc_ids"].dataType.elementType.simpleString()
    return index.select(
        "doc_ids", "texts", candidates.cast("array<array<int>>")
    ).mapInArrow(
        partial(_verify_candidates, tuple(rules)),
        f"doc_id {id_type}, spans array<struct<kind: string, start: int, end: int>>",
    )


@shipped
def _verify_candidates(
    rules: Sequence[Rule], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, segment_texts, candidates in zip(*batch.columns):
            texts = segment_texts.as_py()
            spans = [[] for _ in texts]
            for rule, positions in zip(rules, candidates.as_py()):
                for position in positions:
                    spans[position] += _find_matches(rule, texts[position])
            sorted_spans = [
                sorted(doc_spans, key=lambda span: span[1]) for doc_spans in spans
            ]
            yield pa.record_batch(
                [ids.values, pa.array(sorted_spans, _SPANS_TYPE)], ["doc_id", "spans"]
            )


def _find_matches(rule: Rule, text: str) -> Iterator[tuple[str, int, int]]:
    for match in re.finditer(rule.pattern, text, re.ASCII):
        if match.end(rule.group) - match.start(rule.group) >= rule.min_length:
            yield rule.kind, *match.span()
