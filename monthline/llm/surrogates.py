"""Keyed, format-preserving, collision-free surrogates for pseudonymizing personal data.

An *entity* is a ``kind`` and a canonical ``value``. Its candidate surrogates are seeded by an HMAC
of the entity, so they cannot be traced back without the secret key. A candidate that collides with
a real corpus value or another entity's surrogate is rejected, and unassigned entities are retried
in the next round.
"""

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthline.llm.names import SCRIPTS, Script
from monthline.llm.rows import evaluate_once
from monthline.storage import materialize

MAX_ROUNDS = 12
MAX_PROPOSALS = 16


def assign_surrogates(
    entities: DataFrame, secret_key: bytes, scripts: Sequence[Script] = SCRIPTS
) -> DataFrame:
    """Assign each distinct (``kind``, ``value``) a ``surrogate`` that is unique within its kind.

    From the third round on, the value space expands: names and email addresses get longer and IP
    addresses may change their digit count. Raises ``RuntimeError`` if a kind still has too few
    unused values.
    """
    unassigned = entities.selectExpr("kind", "value", "string(NULL) AS surrogate")
    mapping = materialize(unassigned.distinct())
    candidate_col = _propose_surrogate(scripts)
    for round_no in range(MAX_ROUNDS):
        first_attempt = round_no * MAX_PROPOSALS
        attempts = F.sequence(
            F.lit(first_attempt),
            F.lit(first_attempt + min(4**round_no, MAX_PROPOSALS) - 1),
        )
        candidates = (
            mapping.filter("surrogate IS NULL")
            .withColumn("attempt", F.explode(attempts))
            .withColumn("growth", F.lit(max(0, round_no - 1)))
            .select(
                "*",
                evaluate_once(
                    seed=hmac(secret_key, F.concat_ws(":", "kind", "attempt", "value"))
                ),
            )
            .select(
                "kind", "value", "attempt", "seed", candidate_col.alias("surrogate")
            )
        )
        mapping = materialize(_resolve_collisions(mapping, candidates))
        if mapping.filter("surrogate IS NULL").isEmpty():
            return mapping
    raise RuntimeError(
        "the corpus leaves too few unused values to draw surrogates from"
    )


def hmac(key: bytes, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA256 of ``message``."""
    padded_key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(
        64, b"\0"
    )
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    inner_hash = F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
    return F.sha2(F.concat(outer_key, inner_hash), 256)


def _resolve_collisions(mapping: DataFrame, candidates: DataFrame) -> DataFrame:
    """Merge candidates into the mapping, assigning each unused surrogate to at most one entity.

    Values already in use have a null ``attempt``, so they sort first and take precedence.
    """
    used_values = mapping.selectExpr(
        "kind", "explode(array(value, surrogate)) AS surrogate"
    ).dropna()
    accepted = (
        candidates.unionByName(used_values, allowMissingColumns=True)
        .groupBy("kind", "surrogate")
        .agg(F.min(F.struct("attempt", "seed", "value")).alias("claim"))
        .select("kind", "claim.value", "surrogate", "claim.attempt")
        .filter("attempt IS NOT NULL")
    )
    return (
        accepted.unionByName(mapping, allowMissingColumns=True)
        .groupBy("kind", "value")
        .agg(
            F.coalesce(F.min_by("surrogate", "attempt"), F.min("surrogate")).alias(
                "surrogate"
            )
        )
    )


def _propose_surrogate(scripts: Sequence[Script]) -> Column:
    kind, value = F.col("kind"), F.col("value")
    return (
        F.when(kind == "email", _generate_email(value, scripts))
        .when(kind == "ip", _generate_ip_address(value))
        .when(kind == "card", _generate_card_number(value))
        .when(
            kind == "given_name",
            _dispatch_by_script(value, scripts, _generate_given_name),
        )
        .when(kind == "surname", _dispatch_by_script(value, scripts, _generate_surname))
        .otherwise(_generate_number(F.length(value)))
    )


def _random_index(n_choices: Column | int, position: Column | int) -> Column:
    return F.pmod(F.xxhash64("seed", F.lit(position)), n_choices).cast("int")


def _random_choice(choices: Sequence[str], position: Column | int) -> Column:
    return F.get(
        F.split(F.lit(" ".join(choices)), " "),
        _random_index(max(len(choices), 1), position),
    )


def _random_string(choices: Sequence[str], count: Column) -> Column:
    return F.array_join(
        F.transform(F.sequence(F.lit(1), count), lambda i: _random_choice(choices, i)),
        "",
    )


def _dispatch_by_script(
    text: Column,
    scripts: Sequence[Script],
    generate: Callable[[Column, Script], Column],
) -> Column:
    """Apply ``generate`` with the text's Unicode script, defaulting to the first if unknown."""
    default_script, *other_scripts = scripts
    cases = (
        F.when(text.rlike(rf"^\p{{Is{script.name}}}"), generate(text, script))
        for script in other_scripts
    )
    return F.coalesce(*cases, generate(text, default_script))


def _generate_given_name(name: Column, script: Script) -> Column:
    female, male = (
        _random_string(names.split(), F.col("growth") + 1)
        for names in (script.female, script.male)
    )
    return F.when(
        name.rlike(f"^({'|'.join(script.female.split())})$"), female
    ).otherwise(male)


def _generate_surname(name: Column, script: Script) -> Column:
    feminine, default = (
        _random_choice(endings.split(), 0)
        for endings in (script.feminine_endings, script.endings)
    )
    ending = F.when(name.rlike(script.feminine), feminine).otherwise(default)
    return F.concat(_random_string(script.stems.split(), F.col("growth") + 1), ending)


def _generate_number(n_digits: Column) -> Column:
    """Generate a plausible phone or social security number: no digit group starts with 0 or 1."""

    def generate_digit(position: Column) -> Column:
        leading_digit = _random_choice("234578", position)
        any_digit = _random_choice("0123456789", position)
        return F.when(position.isin(1, 4, 6), leading_digit).otherwise(any_digit)

    return F.array_join(F.transform(F.sequence(F.lit(1), n_digits), generate_digit), "")


def _generate_card_number(number: Column) -> Column:
    """Generate a Luhn-valid card number with the same length and first (card network) digit."""
    payload = F.concat(
        number.substr(1, 1), _random_string("0123456789", F.length(number) - 2)
    )
    luhn_terms = F.transform(
        F.split(F.reverse(payload), ""),
        lambda d, i: F.when(
            i % 2 == 0, F.translate(d, "0123456789", "0246813579")
        ).otherwise(d),
    )
    luhn_sum = F.aggregate(
        luhn_terms, F.lit(0), lambda acc, term: acc + term.cast("int")
    )
    return F.concat(payload, F.pmod(-luhn_sum, 10).cast("string"))


def _generate_ip_address(address: Column) -> Column:
    def generate_octet(octet: Column, position: Column) -> Column:
        n_digits = F.when(F.col("growth") == 0, F.length(octet)).otherwise(0)
        low = F.lit([1, 1, 10, 100])[n_digits]
        high = F.lit([254, 9, 99, 254])[n_digits]
        return (low + _random_index(high - low + 1, position)).cast("string")

    return F.array_join(F.transform(F.split(address, r"\."), generate_octet), ".")


def _generate_email(address: Column, scripts: Sequence[Script]) -> Column:
    """Randomize an address, preserving its vowel/consonant/digit pattern and top-level domain."""

    def replace_char(char: Column, position: Column) -> Column:
        def generate_letter(_: Column, script: Script) -> Column:
            vowel = _random_choice(script.vowels, position)
            consonant = _random_choice(script.consonants, position)
            return F.when(F.lit(script.vowels).contains(char), vowel).otherwise(
                consonant
            )

        return (
            F.when(char.rlike(r"\p{N}"), _random_choice("0123456789", position))
            .when(
                char.rlike(r"\p{L}"),
                _dispatch_by_script(char, scripts, generate_letter),
            )
            .otherwise(char)
        )

    padded = F.replace(
        address, F.lit("@"), F.concat(F.repeat(F.lit("0"), "growth"), F.lit("@"))
    )
    template_chars = F.split(F.regexp_extract(padded, r".*\.", 0), "")
    tld = F.substring_index(address, ".", -1)
    return F.concat(F.array_join(F.transform(template_chars, replace_char), ""), tld)
