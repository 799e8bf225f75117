import contextlib
import json
import math
import random
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from monthline.functions import periods, values
from monthline.operators.payloads import parse_responses
from monthline.operators.series import parse_labels
from tests.support import make_document, frame, label, collect_sorted_rows

TEXT_SCHEMA = {"text": "string"}


def evaluate_column(spark, texts, column) -> dict:
    df = frame(spark, TEXT_SCHEMA, [(text,) for text in texts])
    return dict(collect_sorted_rows(df.withColumn("result", column)))


def test_parse_number_accepts_dot_or_comma_decimal_separator(spark):
    cases = {
        "123.45": 123.45,
        "123,45": 123.45,
        "-1.5": -1.5,
        "1,234": 1.234,
        "1e3": 1000.0,
    }
    cases |= {"+.5": 0.5, "7.": 7.0, "\t8\r\n": 8.0}
    assert evaluate_column(spark, cases, values.parse_number("text")) == cases


def test_parse_number_returns_null_unless_finite_ascii_decimal(spark):
    texts = [
        None,
        "",
        "  ",
        "n.d.",
        "abc",
        "1,234.5",
        "1d",
        "0x1p3",
        "1_000",
        "NaN",
        "inf",
    ]
    texts += ["1e999", "٣", "−1", "1\x00", "."]
    assert evaluate_column(spark, texts, values.parse_number("text")) == dict.fromkeys(
        texts
    )


@settings(
    max_examples=10,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.sets(st.text("0123456789.,+-eE \t\n", max_size=6), min_size=100))
def test_parse_number_matches_python_reference(spark, texts):
    def parse(text):
        normalized = text.replace(",", ".").strip()
        well_formed = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", normalized)
        return (
            float(normalized)
            if well_formed and math.isfinite(float(normalized))
            else None
        )

    assert evaluate_column(spark, texts, values.parse_number("text")) == {
        t: parse(t) for t in texts
    }


def test_number_status_reports_parse_failure_reason(spark):
    cases = {
        "1": "ok",
        None: "empty",
        " \t": "empty",
        " n.d.\n": "not_available",
        "N.D.": "junk",
    }
    df = frame(spark, TEXT_SCHEMA, [(text,) for text in cases])
    df = df.withColumn("number", values.parse_number("text"))
    assert (
        dict(
            collect_sorted_rows(
                df.select("text", values.number_status("text", "number"))
            )
        )
        == cases
    )


def test_parse_labels_returns_month_or_rejection_reason(spark):
    cases = {
        "Ene.2020": (2020, 1, None),
        "Abr.2024": (2024, 4, None),
        "Dic.9999": (9999, 12, None),
        None: (None, None, "null"),
        "invalido": (None, None, "format"),
        "Ene..2020": (None, None, "format"),
        "Ene.0999": (None, None, "year"),
        "Ene.2020\n": (None, None, "year"),
        "Xxx.2024": (2024, None, "month"),
        "ene.2024": (2024, None, "month"),
    }
    parsed = parse_labels(
        frame(spark, {"periodo": "string"}, [(text,) for text in cases])
    )
    assert {
        row[0]: row[1:] for row in collect_sorted_rows(parsed.drop("fecha"))
    } == cases


def test_months_round_trip_through_label_request_and_date_formats(spark):
    months = spark.range(1000 * 12, 10_000 * 12).select(
        F.col("id").cast("int").alias("month_no")
    )
    formatted = months.withColumns(
        {
            "periodo": periods.month_label(),
            "asked": periods.format_request_month(F.col("month_no")),
            "fecha": periods.first_day(),
        }
    )
    parsed_months = [
        periods.label_month(),
        periods.parse_request_month("asked"),
        periods.date_to_month_number("fecha"),
    ]
    assert formatted.filter(
        F.array(parsed_months) != F.array_repeat("month_no", 3)
    ).isEmpty()


def test_series_resumes_from_month_after_watermark(spark):
    cases = {
        "Abr.2025": "2025-5",
        "Dic.2025": "2026-1",
        label(2023): "2023-2",
        None: "2020-1",
    }
    watermarks = frame(spark, TEXT_SCHEMA, [(text,) for text in cases])
    watermarks = watermarks.withColumn("mark", periods.label_month("text"))
    start_months = watermarks.select(
        "text", periods.format_request_month(periods.month_after_watermark("mark"))
    )
    assert dict(collect_sorted_rows(start_months)) == cases


@pytest.mark.parametrize(
    "text", ["2025-13", "2025-0", "25-1", "2025-1\n", "2025-001", "２０２５-1"]
)
def test_parse_month_option_rejects_invalid_input(text):
    with pytest.raises(ValueError):
        periods.parse_month_option(text)


def test_parse_responses_requires_single_json_object_with_periods(spark):
    # The malformed bodies are synthetic test data.
    valid = '{"periods": []}'
    cases = {
        valid: "ok",
        f"\n {valid}\r\n": "ok",
        '{"config": 5, "seal": [1], "periods": [null]}': "ok",
        "{}": "no_periods",
        '{"periods": null}': "no_periods",
        '{"periods": {"name": "Ene.2020"}}': "no_periods",
    }
    malformed = [
        None,
        "",
        "null",
        "5",
        "<html>",
        valid[:-1],
        f"[{valid}]",
        f"{valid} x",
        valid * 2,
    ]
    malformed += [
        f"{valid},{valid}",
        valid + "]}",
        "{'periods': []}",
        '{"periods": [], "x": NaN}',
    ]
    malformed += ['{"periods": [{"values": [abc]}]}', '{"periods": [],}']
    malformed += [
        valid + '],"x":[',
        valid + '],"x":[{"a":1}',
        '{}],"items":[{},' + valid,
    ]
    cases |= dict.fromkeys(malformed, "bad_json")
    responses = frame(spark, TEXT_SCHEMA, [(text,) for text in cases])
    responses = responses.withColumns(
        {"body": F.col("text"), "http_status": F.lit(200)}
    )
    assert (
        dict(collect_sorted_rows(parse_responses(responses), "text", "outcome"))
        == cases
    )


def test_parse_responses_matches_strict_parser_on_fuzzed_json(spark):
    # The corruption is synthetic, generated for this test.
    rng = random.Random(1)
    document = make_document({"Ene.2020": "1", "Feb.2020": "n.d."})
    splice_offsets = [
        n for n, character in enumerate(document + "]") if character in "{}[],"
    ]
    fragments = [
        "",
        "",
        "",
        "]",
        "}",
        ",",
        " ",
        '],"x":[',
        '],"items":[',
        '{"seal":"0"},',
        "{}",
    ]
    bodies = {
        document[: rng.choice(splice_offsets)]
        + "".join(rng.choices(fragments, k=2))
        + document[start:]
        for start in rng.choices(splice_offsets, k=8_000)
    }

    valid_objects, ambiguous = set(), set()
    for body in bodies:
        object_pairs = []
        with contextlib.suppress(ValueError):
            if json.loads(body, object_pairs_hook=object_pairs.append) is None:
                # The JSON spec does not define how duplicate keys are handled.
                has_duplicate_keys = any(
                    len(dict(pairs)) < len(pairs) for pairs in object_pairs
                )
                (ambiguous if has_duplicate_keys else valid_objects).add(body)

    responses = frame(spark, TEXT_SCHEMA, [(body,) for body in bodies - ambiguous])
    parsed = parse_responses(
        responses.selectExpr("text", "text AS body", "200 AS http_status")
    )
    accepted = {
        body
        for (body,) in collect_sorted_rows(
            parsed.filter("outcome != 'bad_json'"), "text"
        )
    }
    assert accepted == valid_objects and len(accepted) > 20
