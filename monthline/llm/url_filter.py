"""Allow or block pages by URL, applying host and path rules first and then a blocklist.

The blocklist may be too large to broadcast. A blocked Bloom filter of its canonical URLs is
broadcast instead, and only pages that pass it are shuffled for an exact hash join with the list.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthline.llm.bloom import MAX_BLOCKS, bloom_filter_join
from monthline.llm.rows import evaluate_once, pack_rows, unpack_rows

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters used only to track the traffic source.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|fbclid|gclid|msclkid|ref)(=|\z)"
_UNRESERVED_ESCAPE_PATTERN = r"(?i)^%(2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a ``path`` prefix on a lowercase host and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    listed: DataFrame,
    rules: Sequence[Rule] = (),
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``canonical_url`` and ``listed`` to each row.

    Both inputs need a ``url`` column. The longest matching rule applies, with ties broken by rule
    order. If no rule matches, a page is blocked when its canonical URL is in the ``listed``
    blocklist. A URL that is null or lacks ``://`` has an empty host and path and no canonical form:
    such pages are allowed, and such blocklist entries are ignored. Duplicate pages are preserved;
    blocklist entries are deduplicated.
    """
    blocklist = (
        _parse_urls(pack_rows(listed.select("url")))
        .select("canonical")
        .dropna()
        .distinct()
    )
    blocklist = blocklist.withColumn("listed", F.lit(True))
    joined = bloom_filter_join(
        _parse_urls(pack_rows(pages)), blocklist, "canonical", "left", max_blocks
    )
    joined = joined.withColumn("rule", _longest_matching_rule(rules))
    is_listed = F.col("listed").isNotNull()
    return unpack_rows(
        joined,
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("rule.name"),
        verdict=F.coalesce("rule.verdict", F.when(is_listed, BLOCK).otherwise(ALLOW)),
        canonical_url=F.col("canonical"),
        listed=is_listed,
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    rule_matches = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def _parse_urls(packed_df: DataFrame) -> DataFrame:
    """Add ``host``, ``path`` and the ``canonical`` form shared by equivalent URLs.

    Canonicalization removes the scheme, credentials, ``www.``, default port, dot segments, repeated
    or trailing slashes, unnecessary percent-encoding, tracking parameters and fragment, and sorts
    the remaining query parameters.
    """
    url = F.coalesce("row.url", F.lit(""))
    host, path, query = (
        F.regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    host = F.translate(host, ascii_uppercase, ascii_lowercase)
    parsed_df = packed_df.select(
        "row", evaluate_once(host=host, path=path, query=query)
    )

    canonical_host = F.regexp_replace("host", r"^(.*@)?(www\.)?|\.?(:(80|443)?)?\z", "")
    segments = F.filter(
        F.split(_normalise_percent_encoding("path"), "/"),
        lambda segment: ~segment.isin("", "."),
    )
    query_params = F.filter(
        F.split(_normalise_percent_encoding("query"), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    canonical = F.concat_ws(
        "?",
        F.concat(
            canonical_host, F.aggregate(segments, F.lit(""), _resolve_path_segment)
        ),
        F.nullif(F.array_join(F.sort_array(query_params), "&"), F.lit("")),
    )
    return parsed_df.select(
        "*", evaluate_once(canonical=F.when(url.contains("://"), canonical))
    )


def _resolve_path_segment(path: Column, segment: Column) -> Column:
    parent = F.regexp_replace(path, r"/[^/]*\z", "")
    return F.when(segment == "..", parent).otherwise(
        F.concat(path, F.lit("/"), segment)
    )


def _normalise_percent_encoding(column: str) -> Column:
    """Decode percent-encoded letters, digits and ``-._~``, and uppercase all other escapes."""

    def normalise_escape(token: Column) -> Column:
        hex_digits = token.substr(2, 2)
        rest = F.substr(token, F.lit(4))
        decoded = F.concat(F.unhex(hex_digits).cast("string"), rest)
        return (
            F.when(token.rlike(_UNRESERVED_ESCAPE_PATTERN), decoded)
            .when(
                token.rlike(r"^%\p{XDigit}{2}"),
                F.concat(F.lit("%"), F.upper(hex_digits), rest),
            )
            .otherwise(token)
        )

    normalised = F.array_join(
        F.transform(F.split(column, "(?=%)"), normalise_escape), ""
    )
    return F.when(F.col(column).contains("%"), normalised).otherwise(F.col(column))
