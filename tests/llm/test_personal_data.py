"""All names, addresses and numbers in this file are synthetic test data."""

import hmac
import ipaddress
import re

import pytest
from pyspark.sql import functions as F

from monthline.llm import surrogates
from monthline.llm.names import CYRILLIC, GREEK, LATIN
from monthline.llm.personal_data import replace_personal_data
from tests.llm.corpus import (
    colliding_columns_preserved,
    documents,
    records,
    with_colliding_columns,
)

KEY = b"made-up key"
TEXTS = {
    "phones": "Call +1 (988) 555-2485, 988.555.2485 or +44 20 7946 0958.",
    "cards": "4111 1111 1111 1111 is 4111111111111111",
    "others": "From 192.0.2.17: 078-05-1120",
    "mails": "Ann.Lee7@mail.example.com, ANN.LEE7@MAIL.EXAMPLE.COM, иван@пример.рф",
    "people": "Maria Lopez met Dr. John Lopez. LOPEZ and Maria left Lopezville with Mr. O'Neill.",
    "again": "Maria Lopez has 988-555-2485",
    "scripts": "Ольга Иванова, Иван Петров, Ελένη Παππά, Νίκος Παππάς",
    "long": "filler " * 100_000 + "a@example.org " * 2_000,
    "clean": "Version 1.2.3.4.5 of 2024-01-15 costs 1234567 @ The Old Mill. Maria agreed.",
    "empty": "",
    "null": None,
}


@pytest.fixture(scope="module")
def replaced(spark):
    rows = records(
        replace_personal_data(
            with_colliding_columns(documents(spark, TEXTS.values())), KEY
        )
    )
    assert colliding_columns_preserved(rows)
    return dict(zip(TEXTS, rows, strict=True))


def get_surrogates(row):
    return [replacement["surrogate"] for replacement in row["replacements"]]


def shape(text):
    for char_range in ("a-z", "A-Z", "0-9", "а-я"):
        text = re.sub(f"[{char_range}]", char_range[0], text)
    return text


@pytest.mark.parametrize("name", ["phones", "cards", "others", "mails", "long"])
def test_replaces_values_and_preserves_format(replaced, name):
    assert shape(replaced[name]["text"]) == shape(TEXTS[name])
    generated = set(get_surrogates(replaced[name]))
    assert generated and all(
        value in replaced[name]["text"] and value not in TEXTS[name]
        for value in generated
    )


@pytest.mark.parametrize("name", ["clean", "empty", "null"])
def test_clean_texts_are_unchanged(replaced, name):
    assert (replaced[name]["text"], replaced[name]["replacements"]) == (TEXTS[name], [])


def test_surrogates_are_consistent_across_formats_and_documents(replaced):
    full, dotted, uk_phone = (
        re.sub(r"\D", "", value) for value in get_surrogates(replaced["phones"])
    )
    *name_parts, phone = get_surrogates(replaced["again"])
    assert full == "1" + dotted == "1" + phone.replace("-", "") and uk_phone.startswith(
        "44"
    )
    assert name_parts == get_surrogates(replaced["people"])[:2]
    mixed_case, uppercase, _ = get_surrogates(replaced["mails"])
    assert mixed_case.upper() == uppercase and mixed_case.endswith(".com")


def test_numeric_surrogates_are_valid_for_their_type(replaced):
    spaced_card, card = get_surrogates(replaced["cards"])
    luhn_digits = (
        sum(divmod(int(digit) * (1 + n % 2), 10))
        for n, digit in enumerate(reversed(card))
    )
    assert (
        spaced_card.replace(" ", "") == card
        and card[0] == "4"
        and sum(luhn_digits) % 10 == 0
    )
    assert [entry["kind"] for entry in replaced["others"]["replacements"]] == [
        "ip",
        "ssn",
    ]
    assert ipaddress.ip_address(get_surrogates(replaced["others"])[0])


def test_standalone_names_preserve_coreference(replaced):
    maria, lopez, john, *_, oneill = get_surrogates(replaced["people"])
    assert replaced["people"]["text"] == (
        f"{maria} {lopez} met Dr. {john} {lopez}. "
        f"{lopez.upper()} and {maria} left Lopezville with Mr. {oneill}."
    )
    assert maria.lower() in LATIN.female.split() and john.lower() in LATIN.male.split()
    assert len({maria, lopez, john, oneill, "Maria", "Lopez", "John", "O'Neill"}) == 8


def test_name_surrogates_preserve_script_and_gender(replaced):
    names = [name.lower() for name in get_surrogates(replaced["scripts"])]
    for script, name_parts in [(CYRILLIC, names[:4]), (GREEK, names[4:])]:
        female_name, female_surname, male_name, male_surname = name_parts
        assert female_name in script.female.split() and male_name in script.male.split()
        assert female_surname.endswith(tuple(script.feminine_endings.split()))
        assert male_surname.endswith(tuple(script.endings.split()))


def test_surrogates_are_unique_and_disjoint_from_inputs_in_small_domains(spark):
    addresses = [
        f"{a}.{b}.{c}.1"
        for a in range(1, 10)
        for b in range(1, 10)
        for c in range(1, 10)
    ]
    female_names = [f"{name.title()} Lopez" for name in LATIN.female.split()]
    result = records(
        replace_personal_data(documents(spark, addresses + female_names), KEY)
    )
    generated = {get_surrogates(row)[0] for row in result}
    assert len(generated) == len(result) and not generated & {
        text.split()[0] for text in addresses + female_names
    }


def test_surrogates_depend_on_key_not_doc_id(spark, replaced):
    text = TEXTS["cards"]
    docs = documents(spark, [(None, text), (1, text), (1, text), (1, "clean")])
    same_key_rows, other_key_rows = (
        records(replace_personal_data(docs, key), "text") for key in (KEY, b"another")
    )
    assert [row["text"] for row in same_key_rows] == [replaced["cards"]["text"]] * 3 + [
        "clean"
    ]
    assert other_key_rows[0]["text"] not in (text, same_key_rows[0]["text"])


@pytest.mark.parametrize("key", [KEY, KEY * 10])
def test_hmac_matches_standard_library(spark, key):
    digest = spark.range(1).select(surrogates.hmac(key, F.lit("é"))).first()[0]
    assert digest == hmac.new(key, "é".encode(), "sha256").hexdigest()


def test_empty_table(spark):
    assert records(replace_personal_data(documents(spark, []), KEY)) == []
