"""Pseudonymise text by replacing personal data (PII) with realistic surrogates.

Email addresses, IPv4 addresses, and phone, card and social security numbers are detected by pattern
only, since a number with an invalid check digit is still personal data. Person names are detected
by a title or a known given name before a surname, then replaced throughout that document, including
standalone occurrences. Names with neither cue are not detected.

Entities map one-to-one to surrogates across the corpus, regardless of formatting. A surrogate
preserves the entity's kind, gender and script, and each mention's separators, country code and
capitalisation. The implementation uses only native Spark expressions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthline.llm.bloom import bloom_filter_join
from monthline.llm.names import SCRIPTS, Script
from monthline.llm.rows import document_key, evaluate_once, pack_rows, unpack_rows
from monthline.llm.skew import salted_join
from monthline.llm.surrogates import assign_surrogates
from monthline.storage import materialize

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_NUMBER_PATTERNS = {
    "ip": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "card": r"\d{4}(?:\d{10,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
    "phone": r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    r"|\+[1-9](?:[ .()-]{0,2}\d){8,14}(?!\.\d)",
}
_ANY_NUMBER_PATTERN = (
    rf"(?<![A-Za-z0-9])(?:{'|'.join(_NUMBER_PATTERNS.values())})(?![A-Za-z0-9])"
)
_WORD_START = r"(?<![\p{L}\p{N}])"
_WORD_END = r"(?![\p{L}\p{M}\p{N}])"
_EMAIL_PATTERN = (
    r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,127}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}"
)
_NAME_PATTERN = (
    r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}[\p{L}\p{M}]{0,40}+(?:-\p{Lu}[\p{L}\p{M}]{1,40}+){0,2}"
)
# Calling codes are prefix-free, so the leading digits determine the length. A trunk 0 may follow.
_CALLING_CODE_PATTERN = r"^(?:\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})|1(?=\d{10}))?0?"


def replace_personal_data(
    docs: DataFrame, secret_key: bytes, scripts: Sequence[Script] = SCRIPTS
) -> DataFrame:
    """Replace personal data in each row's text and list the ``replacements`` in order.

    Each replacement has a ``kind`` and the formatted ``surrogate``. The result is deterministic for
    a given secret key and corpus. Texts that are null, empty or free of personal data are unchanged,
    and duplicate rows get the same result regardless of id. Only texts with personal data are shuffled.

    The secret key is visible in Spark's query plans, and the original values in the intermediate
    tables under ``spark.checkpoint.dir``. Treat both as being as sensitive as the input.
    """
    mention = F.col("mention")
    join_keys = ["kind", "value"]
    mentions = materialize(
        _find_mentions(docs, scripts)
        .select("key", F.posexplode("mentions").alias("n", "mention"))
        .select("*", evaluate_once(kind=_classify_mention(mention, scripts)))
        .withColumn("value", _canonicalize_mention(mention))
    )
    surrogates = assign_surrogates(mentions, secret_key, scripts)
    change = F.struct(
        "n", "mention", "kind", _format_surrogate(mention).alias("surrogate")
    )
    changes = (
        salted_join(
            mentions, surrogates, join_keys, sizes=mentions.groupBy(join_keys).count()
        )
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set(change)).alias("changes"),
            F.count("*").alias("n_mentions"),
        )
    )
    keyed_docs = pack_rows(docs, key=document_key())
    rows_per_key = F.col("n_mentions") / F.size("changes")
    return _apply_surrogates(
        bloom_filter_join(keyed_docs, changes, "key", "left", copies=rows_per_key)
    )


def _alternation_pattern(words: Sequence[str]) -> str:
    return f"(?:{'|'.join(word.capitalize() for word in ' '.join(words).split())})"


def _given_name_pattern(scripts: Sequence[Script]) -> str:
    return _alternation_pattern(
        [f"{script.female} {script.male}" for script in scripts]
    )


def _mention_pattern(names: Column) -> Column:
    """Build a per-document regex matching emails, numeric identifiers and any of ``names``."""
    names_pattern = F.concat(
        F.lit(rf"|(?=\p{{Lu}}){_WORD_START}(?iu:"),
        F.array_join(F.sort_array(F.array_distinct(names), asc=False), "|"),
        F.lit(f"){_WORD_END}"),
    )
    base_pattern = F.lit(f"{_WORD_START}{_EMAIL_PATTERN}|{_ANY_NUMBER_PATTERN}")
    return F.concat(
        base_pattern, F.when(F.size(names) > 0, names_pattern).otherwise("")
    )


def _find_mentions(docs: DataFrame, scripts: Sequence[Script]) -> DataFrame:
    """Return the ``key`` and ``mentions`` of each document that may contain personal data."""
    title = _alternation_pattern([script.titles for script in scripts])
    given_name = _given_name_pattern(scripts)
    full_name = rf"(?:{given_name}[ -]){{1,3}}{_NAME_PATTERN}"
    person = rf"{_WORD_START}(?:{title}\.? (?:{full_name}|{_NAME_PATTERN}(?: {_NAME_PATTERN})?)|{full_name})"
    text = F.col("text")
    person_matches = F.array_join(F.regexp_extract_all(text, F.lit(person), 0), " ")
    names = F.regexp_replace(person_matches, rf"(?<![^ ]){title}\.? ", "")
    is_candidate = text.contains("@") | text.rlike(
        rf"(?=[\p{{Lu}}\d+(])(?:{_ANY_NUMBER_PATTERN}|{person})"
    )
    mentions = F.regexp_extract_all(text, _mention_pattern(F.col("names")), 0)
    return (
        docs.filter(is_candidate)
        .select(
            "doc_id",
            "text",
            evaluate_once(names=F.regexp_extract_all(names, F.lit("[^ -]+"), 0)),
        )
        .select(evaluate_once(key=document_key(), mentions=mentions))
    )


def _classify_mention(mention: Column, scripts: Sequence[Script]) -> Column:
    patterns = {
        "email": _EMAIL_PATTERN,
        **_NUMBER_PATTERNS,
        "given_name": f"(?iu){_given_name_pattern(scripts)}",
    }
    kinds = (
        F.when(mention.rlike(f"^(?:{pattern})$"), kind)
        for kind, pattern in patterns.items()
    )
    return F.coalesce(*kinds, F.lit("surname"))


def _extract_digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _canonicalize_mention(mention: Column) -> Column:
    """Return the canonical value shared by differently formatted mentions of an entity."""
    national_number = F.regexp_replace(
        F.regexp_replace(mention, r"[^+\d]", ""), _CALLING_CODE_PATTERN, ""
    )
    return (
        F.when(F.col("kind") == "phone", national_number)
        .when(F.col("kind").isin("card", "ssn"), _extract_digits(mention))
        .otherwise(F.lower(mention))
    )


def _format_surrogate(mention: Column) -> Column:
    """Format the surrogate like the mention, filling digits from the right to preserve prefixes."""
    kind = F.col("kind")
    surrogate = F.col("surrogate")

    def replace_digit(char: Column, index: Column) -> Column:
        digits_left = F.length(_extract_digits(F.substr(mention, index + 1)))
        should_replace = char.rlike(r"\d") & (digits_left <= F.length(surrogate))
        return F.when(
            should_replace, F.substring(surrogate, -digits_left, 1)
        ).otherwise(char)

    def match_case(char: Column, index: Column) -> Column:
        is_upper = F.substring(mention, index + 1, 1).rlike(r"\p{Lu}")
        return F.when(is_upper, F.upper(char)).otherwise(char)

    formatted_number = F.array_join(
        F.transform(F.split(mention, ""), replace_digit), ""
    )
    return (
        F.when(kind.isin("phone", "card", "ssn"), formatted_number)
        .when(mention == F.upper(mention), F.upper(surrogate))
        .when(
            kind == "email",
            F.array_join(F.transform(F.split(surrogate, ""), match_case), ""),
        )
        .otherwise(F.initcap(surrogate))
    )


def _apply_surrogates(marked_docs: DataFrame) -> DataFrame:
    """Split each affected text on its mentions and rejoin it with the surrogates in their place."""
    text = F.col("row.text")
    changes = F.col("changes")
    name_changes = F.filter(
        changes, lambda change: change["kind"].isin("given_name", "surname")
    )
    segments = F.split(text, _mention_pattern(name_changes["mention"]))
    parts = F.zip_with(
        segments,
        changes["surrogate"],
        lambda segment, surrogate: F.concat_ws("", segment, surrogate),
    )
    replacements = F.transform(
        changes, lambda change: change.dropFields("n", "mention")
    )
    return unpack_rows(
        marked_docs,
        text=F.when(changes.isNotNull(), F.array_join(parts, "")).otherwise(text),
        replacements=F.coalesce(replacements, F.array()),
    )
