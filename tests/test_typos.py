from monthline import schemas
from monthline.operators import typos
from monthline.queries import audits
from monthline.sources.dataset import Dataset
from tests.support import (
    MONTH_NUMBERS,
    make_facts,
    frame,
    collect_sorted_rows,
    make_staged_rows,
)


def test_suggests_repairs_for_invalid_month_labels(spark):
    # Synthetic malformed labels, mapped to the expected suggestion and status.
    cases = {
        "ene.2021": ("Ene.2021", "taken"),
        "2021-02": ("Feb.2021", "contested"),
        "M2.2021": ("Feb.2021", "contested"),
        " MAR2021p\n": ("Mar.2021", "free"),
        "15.Apr.２０２１": ("Abr.2021", "free"),
        "Set.2021": ("Sep.2021", "free"),
    }
    unparseable_labels = ["", "May.21", "2021-13", "Xxx.2021", "Jun.20211", "Jun.0999"]
    cases |= dict.fromkeys(unparseable_labels, (None, "unreadable"))
    rows = [(n, "a", month) for n, month in enumerate([*cases, "Ene.2021"])]
    repairs = typos.suggest_label_repairs(
        frame(spark, schemas.FACTS, [*rows, (99, "b", "Sep.2021")])
    )
    assert {row[2]: row[3:] for row in collect_sorted_rows(repairs)} == cases


def test_every_invalid_label_is_listed_and_every_suggestion_is_valid(spark, data_dir):
    fact_rows = collect_sorted_rows(
        Dataset(spark, data_dir).facts, "id", "indicador", "periodo"
    )
    existing_keys = {row[1:] for row in fact_rows}
    repairs = collect_sorted_rows(audits.label_repairs(spark, data_dir))
    assert [row[:3] for row in repairs] == [
        row for row in fact_rows if row[2] not in MONTH_NUMBERS
    ]
    for _, name, _, suggested_label, status in repairs:
        assert suggested_label is None or suggested_label in MONTH_NUMBERS
        assert (status == "taken") == ((name, suggested_label) in existing_keys)


def test_decimal_shift_requires_deviation_from_both_adjacent_values(spark):
    facts = make_facts(
        spark,
        slipped=[4.0, 400.0, 4.2, 4.1, 0.5, 4.3],
        rebased=[4.0, 4.0, 40.0, 40.0],
        near_zero=[0.1, 1.0, 0.1, -0.2],
    )
    shift_errors = collect_sorted_rows(
        typos.find_decimal_shift_errors(facts), "indicador", "places", "valor_suggested"
    )
    assert shift_errors == [("slipped", -1, 5.0), ("slipped", 2, 4.0)]


def test_isolated_zero_or_negative_value_does_not_mask_decimal_shift(spark):
    facts = make_facts(
        spark, a=[40.0, 0.0, 39.0, 4.0, 41.0, 42.0, 43.0] + [44.0] * 9 + [-44.0]
    )
    assert collect_sorted_rows(
        typos.find_decimal_shift_errors(facts), "periodo", "valor_suggested"
    ) == [("Abr.2020", 40.0)]


def test_name_variants_differ_only_by_case_accents_or_whitespace(spark):
    variants = [
        "INFLACION",
        "inflacion ",
        "inflacio\N{COMBINING ACUTE ACCENT}n",
        "inflación",
    ]
    names = [*variants, "inflacion", "inflation", None]
    staged = make_staged_rows(spark, [(name, "Ene.2020", 1.0) for name in names])
    variants_df = typos.find_name_variants(
        staged, frame(spark, schemas.SERIES_CATALOG, [("inflacion", "C")])
    )
    assert dict(
        collect_sorted_rows(variants_df, "indicador", "catalog_name")
    ) == dict.fromkeys(variants, "inflacion")
