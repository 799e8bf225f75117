"""Generate a small dataset covering the edge cases that each table's schema allows.

All names, values and malformed documents are synthetic test data.
"""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from monthline import schemas
from tests.support import arrow_table, label

TABLES = {
    "series_catalog": schemas.SERIES_CATALOG,
    "range_rules": schemas.RANGE_RULES,
    "load_runs": schemas.LOAD_RUNS,
    "api_responses": schemas.API_RESPONSES,
    "staged_rows": schemas.STAGED_ROWS,
    "stored_facts": schemas.PLAIN_FACTS,
    "dated_readings": schemas.DATED_READINGS,
}
CONCEPTS = ["tipo_cambio", "inflacion", "reservas", "tasa_referencia"]
EDGE_CASE_NAMES = [
    "",
    " ",
    "a/b:c%20",
    "reservas_0 ",
    "RESERVAS_0",
    "ñandú",
    "～",
    "😀" * 100,
]
INVALID_LABELS = [
    "",
    ".",
    "ene.2024",
    "Ene.2024 ",
    "Ene.2024\n",
    "Ene.0999",
    "Ene.24",
    "Ene..2024",
]
INVALID_LABELS += [
    "Xxx.2023",
    ".2022",
    "Sep.２０２３",
    "2024-01",
    "Ene.+024",
    "Zzz",
    "Ene,Feb.2021",
]
EDGE_CASE_NUMBERS = [
    "n.d.",
    " n.d.\t",
    "n,d,",
    "",
    " \r\n",
    "1,234",
    "1,234.5",
    "+.5",
    "7.",
    "1E3",
    "-0",
]
EDGE_CASE_NUMBERS += [
    "1e999",
    "NaN",
    "inf",
    "1_000",
    "1d",
    "0x1p3",
    "٣",
    " 1",
    "1 2",
    ".",
    "0",
    None,
]
MISSING_VALUES = [None, math.nan, math.inf, -math.inf]
NEW_YEAR = datetime(2026, 1, 1)


def write_empty_tables(output_dir: Path) -> str:
    return _write(output_dir, dict.fromkeys(TABLES, []))


def write_tables(output_dir: Path, seed: int) -> str:
    rng = random.Random(seed)
    catalog = _generate_catalog(rng)
    names = [row[0] for row in catalog[:-1]] + ["uncatalogued"]
    tables = {
        "series_catalog": catalog,
        "range_rules": [
            (name, rng.choice([0.0, 80.0, 130.0]), 120.0) for name in names[2:]
        ],
        "load_runs": _generate_runs(names),
        "api_responses": _generate_responses(rng, names),
        "staged_rows": _generate_staged_rows(rng, names),
        "stored_facts": _generate_facts(rng, names),
        "dated_readings": _generate_readings(rng, names),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return _write(output_dir, tables)


def _write(output_dir: Path, tables: dict[str, list]) -> str:
    for name, rows in tables.items():
        pq.write_table(arrow_table(TABLES[name], rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def _generate_catalog(rng) -> list[tuple]:
    rows = [
        (f"{c}_{n}", f"C{n}", f"economy {n}", c) for n in range(4) for c in CONCEPTS
    ]
    for name in EDGE_CASE_NAMES:
        economy = rng.choice(["economy 0", "", None])
        rows.append((name, "C0", economy, rng.choice([*CONCEPTS, None])))
    rows.append(("reservas_nowhere", "C8", None, "reservas"))
    return [*rows, ("never seen", "C9", "economy 9", "inflacion")]


def _generate_runs(names) -> list[tuple]:
    run_configs = [
        ("incremental", None, None, None),
        ("full", "", "", []),
        ("FULL", None, "2026-03", [names[0], names[0], None, "unknown", names[-3]]),
        (None, "2024-07", "2024-7", None),
        ("full", "2025-13", None, None),
        ("full", "2025-1", "2024-12", None),
        ("incremental", None, "2025-12\n", None),
        ("incremental", " 2025-1", None, [None]),
    ]
    durations = [None, 0.999999, -1.5, 86400 * 70.5, 1, 2, 3, 4]
    rows = []
    for run_id, (run_config, seconds) in enumerate(zip(run_configs, durations), 1):
        start = NEW_YEAR + timedelta(hours=run_id * 5 % 7, microseconds=1)
        end = None if seconds is None else start + timedelta(seconds=seconds)
        rows.append((run_id, start, end, *run_config))
    return rows


def _random_value(rng) -> float:
    return (
        rng.choice([0.0, -0.0, -5.0, 95.0, 100.0, 120.0])
        if rng.random() < 0.3
        else _random_typical_value(rng)
    )


def _random_typical_value(rng) -> float:
    return round(rng.uniform(85, 125), 2)


def _generate_facts(rng, names) -> list[tuple]:
    base_series = {label(2021, n): _random_typical_value(rng) for n in range(50)}
    series = {}
    for name in names[1:]:
        start = rng.randrange(30)
        months = range(start, rng.choice([start + 1, start + 3, 70, 80, 82, 88]))
        series[name] = {
            label(2019, n): _random_value(rng) for n in months if rng.random() < 0.97
        }
        series[name] |= {label(2019, rng.choice(months)): None}
        series[name] |= {
            invalid: _random_value(rng)
            for invalid in rng.sample(INVALID_LABELS, rng.randrange(3))
        }
    series[names[3]] = {label(2020, n): 2.5 for n in range(60)}
    series[names[4]] = base_series | {"Ene.2020": 0.0}
    series[names[5]] = base_series | {"Ene.2020": -0.0, "Feb.2020": None, "junk": 1.0}
    series[names[6]] = {
        month: 3 * value + rng.random() for month, value in base_series.items()
    }
    series["only bad labels"] = dict.fromkeys(INVALID_LABELS, 1.0)
    series["at the start of time"] = {"Ene.1000": 1.0, "Abr.1000": 2.0}
    series["at the end of time"] = {"Nov.9999": 1.0, "Dic.9999": 2.0}

    rows = []
    for name, values in series.items():
        age = timedelta(days=rng.choice([-1, 1, 2, 7, 8, 30, 31]), minutes=-1439)
        timestamps = rng.choice(
            [[None], [None, datetime(2025, 11, 20) - age]] + [[NEW_YEAR - age]]
        )
        for month, value in values.items():
            title = rng.choice([None, "title", "title ", "😀" * 300])
            rows.append(
                (3 * len(rows) + 7, name, month, value, title, rng.choice(timestamps))
            )
    return rows


def _generate_staged_rows(rng, names) -> list[tuple]:
    error_rate_by_run = {1: 0, 2: 0, 3: 0.06, 4: 0.3, 6: 0, 99: 0}
    rows = []
    for run_id, error_rate in error_rate_by_run.items():
        for _ in range(250):
            name = rng.choice([names[0], rng.choice(names), rng.choice(names)])
            month = (
                label(2024, rng.randrange(28))
                if rng.random() < 0.9
                else rng.choice(INVALID_LABELS)
            )
            value = (
                rng.choice(MISSING_VALUES)
                if rng.random() < 0.04
                else _random_value(rng)
            )
            title = rng.choice([None, "", "staged title", "😀" * 300])
            if rng.random() < error_rate:
                name = rng.choice([None, None, "x" * 100 + " "])
            if rng.random() < error_rate:
                month, title = rng.choice(
                    [(None, title), ("x" * 21, title), (month, "x" * 301)]
                )
            timestamp = NEW_YEAR + timedelta(minutes=15 * rng.randrange(-4, 32))
            timestamp += timedelta(microseconds=rng.choice([-1, 0, 1]))
            rows.append((run_id, name, month, value, title, timestamp))
    positions = rng.sample(range(-1000, 10**12), len(rows))
    return [(pos, *row) for pos, row in zip(positions, rows)]


def _generate_response_body(rng, titles) -> str | None:
    periods = []
    for _ in range(rng.choice([0, 4, 90])):
        text = (
            rng.choice(EDGE_CASE_NUMBERS)
            if rng.random() < 0.25
            else str(_random_value(rng))
        )
        month = (
            label(2019, rng.randrange(88))
            if rng.random() < 0.9
            else rng.choice(INVALID_LABELS)
        )
        entry = {"name": month, "values": [text, "1"]}
        incomplete = [
            None,
            {},
            {"name": month},
            {"values": [text]},
            {"name": month, "values": []},
        ]
        periods.append(rng.choice(incomplete) if rng.random() < 0.05 else entry)
    valid_config = {"series": [{"name": rng.choice(titles)}, {"name": "second"}]}
    config = rng.choice(
        [
            valid_config,
            valid_config,
            valid_config,
            None,
            {},
            {"series": []},
            {"series": [None]},
        ]
    )
    payload = {"extra": {"periods": [1]}, "periods": periods, "config": config}
    text = json.dumps(
        payload, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )
    malformed = [
        None,
        "",
        "null",
        "{}",
        '{"periods":null}',
        "<html></html>",
        f"[{text}]",
    ]
    malformed += [
        text[:-1],
        text[: len(text) // 2],
        text + " x",
        text + text,
        f"{text},{text}",
    ]
    return rng.choice(malformed) if rng.random() < 0.25 else text


def _generate_responses(rng, names) -> list[tuple]:
    titles = ['a "quoted"\ntítulo', "", "😀" * 300]
    earlier_fetches = [
        (rng.choice([names[0], *names[:8]]), [*titles, "x" * 301]) for _ in range(80)
    ]
    rows = []
    for name, title_choices in earlier_fetches + [(name, titles) for name in names]:
        status = rng.choice([200] * 12 + [304, 399, 400, 503, None])
        fetched_at = NEW_YEAR + timedelta(seconds=rng.randrange(10**6))
        request = (name, "C", "2020-1", "2025-12")
        rows.append(
            (
                11 * len(rows),
                *request,
                fetched_at,
                status,
                _generate_response_body(rng, title_choices),
            )
        )
    return rows


def _generate_readings(rng, names) -> list[tuple]:
    rows = []
    for reading_id in rng.sample(range(10**11), 900):
        name = rng.choice([names[0], rng.choice([*names, None]), rng.choice(names)])
        timestamp = datetime(2025, 8, 31) + timedelta(days=rng.randrange(40))
        timestamp = rng.choice(
            [timestamp] * 8 + [timestamp - timedelta(microseconds=1), None]
        )
        value = rng.choice(MISSING_VALUES) if rng.random() < 0.1 else _random_value(rng)
        rows += [(reading_id, name, timestamp, value)] * rng.choice([1, 1, 1, 3])
    return rows
