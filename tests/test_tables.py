import math
from datetime import datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from monthline import schemas, storage
from monthline.operators.enrich import series_tails
from monthline.operators.merge import merge_rows
from monthline.plans.maintenance import backfill_derived
from monthline.plans.recovery import LoadInterrupted, InterruptingFactTable
from monthline.sources import facts as fact_tables
from monthline.sources.facts import ConstraintError, FactTable
from monthline.sources.tables import SeriesTable
from tests.support import LOAD_TIMESTAMP, make_facts, frame, collect_sorted_rows

LATER = datetime(2026, 2, 1)
MONTH_ORDER = ["Sep.2001", "Dic.2019", "Ene.2020", "Abr.2020", "Feb.2023"]


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "fact table")


@pytest.fixture
def table(spark, path):
    """Return a fact table with one series: 1.0 in December 2020 and 2.0 in January 2021."""
    return FactTable(spark, path).copy_from(
        make_facts(spark, a=[...] * 11 + [1.0, 2.0])
    )


def make_batch(spark, *rows):
    return frame(
        spark, schemas.BATCH, [(*row, "new title")[:4] + (LATER,) for row in rows]
    )


def test_missing_table_reads_as_empty_and_create_is_idempotent(spark, path):
    table = FactTable(spark, path)
    assert not table.exists and table.read().isEmpty()
    assert dict(table.read().dtypes) == schemas.FACTS
    table.create()
    table.upsert(make_batch(spark, ("a", "Ene.2020", 1.0)))
    reopened = FactTable(spark, path)
    reopened.create()
    assert collect_sorted_rows(reopened.read(), "id", "valor") == [(1, 1.0)]


def test_upsert_preserves_id_and_title_and_overwrites_other_columns_even_with_nulls(
    spark, table
):
    backfill_derived(table)
    updated_ids = table.upsert(make_batch(spark, ("a", "Ene.2021", math.nan)))
    assert collect_sorted_rows(updated_ids) == [(2,)]
    assert collect_sorted_rows(table.read()) == [
        (1, "a", "Dic.2020", 1.0, "stored title", None, 1.0, LOAD_TIMESTAMP),
        (2, "a", "Ene.2021", None, "stored title", None, None, LATER),
    ]


@pytest.mark.parametrize(
    "order, months",
    [("calendar", ["Feb.2021", "Abr.2021"]), ("label", ["Abr.2021", "Feb.2021"])],
)
def test_new_rows_get_consecutive_ids_by_series_then_month(spark, table, order, months):
    rows = [("b", "Ene.2020", 1.0), ("a", "Abr.2021", 1.0), ("a", "Feb.2021", 1.0)]
    table.upsert(make_batch(spark, *rows, ("a", "Ene.2021", 5.0)), id_order=order)
    expected = [(3, "a", months[0]), (4, "a", months[1]), (5, "b", "Ene.2020")]
    assert (
        collect_sorted_rows(table.read(), "id", "indicador", "periodo")[2:] == expected
    )


def test_upsert_is_idempotent(spark, table):
    batch = make_batch(
        spark, ("a", "Ene.2021", 5.0), ("a", "junk", 6.0), ("a ", "Ene.2021", 7.0)
    )
    table.upsert(batch)
    first_result = collect_sorted_rows(table.read())
    table.upsert(batch)
    assert collect_sorted_rows(table.read()) == first_result and len(first_result) == 4


KEYS = st.tuples(
    st.sampled_from(["a", "a ", "b"]), st.sampled_from([*MONTH_ORDER, "junk"])
)
BATCHES = st.dictionaries(KEYS, st.sampled_from([None, 0.0, 2.0, -8.0]), min_size=4)


@settings(
    max_examples=4,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(BATCHES, min_size=3, max_size=3))
def test_upsert_sequence_matches_dict_model(spark, tmp_path_factory, batches):
    table = FactTable(spark, str(tmp_path_factory.mktemp("facts")))
    expected = {}
    for batch_id, batch in enumerate(batches):
        rows = [(*key, value, f"title {batch_id}") for key, value in batch.items()]
        table.upsert(make_batch(spark, *rows), derive=True, id_order="label")
        for key, value in sorted(batch.items()):
            row = expected.setdefault(
                key, {"id": len(expected) + 1, "nombre_api": f"title {batch_id}"}
            )
            row |= {"valor": value, "media_movil_3m": None}
        for name, month in batch:
            if month != "junk" and batch[name, month] is not None:
                months_to_date = MONTH_ORDER[: MONTH_ORDER.index(month) + 1]
                values = [
                    expected.get((name, period), {}).get("valor")
                    for period in months_to_date
                ]
                window_values = [value for value in values if value is not None][-3:]
                expected[name, month]["media_movil_3m"] = sum(window_values) / len(
                    window_values
                )
    columns = [*schemas.FACT_KEY, "id", "nombre_api", "valor", "media_movil_3m"]
    actual = collect_sorted_rows(table.read(), *columns)
    assert actual == [(*key, *expected[key].values()) for key in sorted(expected)]


def test_derived_columns_skip_null_values_and_invalid_months(spark, table):
    rows = [("a", "Feb.2021", None), ("a", "Mar.2021", 6.0), ("a", "junk", 9.0)]
    table.upsert(make_batch(spark, *rows), derive=True)
    inserted_df = table.read().filter("id > 2")
    assert collect_sorted_rows(
        inserted_df, "periodo", "variacion_pct", "media_movil_3m"
    ) == [
        ("Feb.2021", None, None),
        ("Mar.2021", 200.0, 3.0),
        ("junk", None, None),
    ]


def test_extend_matches_upsert_for_later_months(spark, tmp_path):
    history = make_facts(spark, a=[1.0, 2.0, *[...] * 20, 4.0, None], b=[8.0])
    new_rows = [
        (name, month, 5.0) for name in "abc" for month in ("Dic.2022", "Abr.2023")
    ]
    extended, upserted = (
        FactTable(spark, str(tmp_path / n)).copy_from(history) for n in "xy"
    )
    extended.extend(make_batch(spark, *new_rows), len(new_rows))
    upserted.upsert(make_batch(spark, *new_rows), derive=True)
    assert collect_sorted_rows(extended.read()) == collect_sorted_rows(upserted.read())


def test_upsert_merges_only_affected_series_and_rewrites_one_partition(
    spark, path, monkeypatch
):
    history = make_facts(spark, **{f"s{n}": [1.0] * 12 for n in range(4_000)})
    table = FactTable(spark, path).copy_from(history)
    merged_series = []

    def spy_upsert_rows(batch, new_ids, stored, counters, history):
        merged_series.extend(collect_sorted_rows(stored.union(history), "indicador"))
        return merge_rows(batch, new_ids, stored, counters, history)

    # The patch target must match the name under which sources.facts imports merge_rows.
    monkeypatch.setattr(fact_tables, "merge_rows", spy_upsert_rows)
    table.upsert(make_batch(spark, ("s7", "Mar.2020", 4.0)), derive=True)
    removed_df, added_df = table.rewritten_since(1)
    assert merged_series == [("s7",)] * 12 and len(table.unused_folders()) == 1
    assert removed_df.count() == added_df.count() < 48_000 / 6
    assert table.read().selectExpr("count(*)", "sum(valor)").first() == (48_000, 48_003)

    table.upsert(make_batch(spark, ("s8", "Ene.2021", 4.0)), derive=True)
    assert [df.count() for df in table.rewritten_since(2)] == [0, 1]


def test_replace_finds_series_across_partition_granularities(spark, path):
    table = SeriesTable(spark, path, {"indicador": "string", "turn": "int"})

    def make_rows(batch_id, step=1):
        return spark.range(0, 200, step).selectExpr(
            "string(id) AS indicador", f"{batch_id} AS turn"
        )

    for batch_id, n_added in enumerate([0, 5_000, 300_000]):
        table.commit(make_rows(batch_id), n_added=n_added)
    assert len({partition.bit_length() for partition in table.partitions}) == 3
    table.replace(make_rows(9, step=70), ["indicador"])
    batch_ids = {n: range(3) if n % 70 else [9] for n in range(200)}
    assert collect_sorted_rows(table.read()) == sorted(
        (str(n), batch_id) for n in batch_ids for batch_id in batch_ids[n]
    )


def test_persisted_tails_stay_in_sync_without_reading_facts(
    spark, table, path, monkeypatch
):
    table.tails()
    for write in (
        lambda: table.extend(
            make_batch(spark, ("a", "Feb.2021", 3.0), ("b", "Ene.2020", 4.0)), 2
        ),
        lambda: table.upsert(
            make_batch(spark, ("a", "Feb.2021", None), ("c", "Ene.2020", 5.0))
        ),
        lambda: backfill_derived(table),
    ):
        write()
        reopened = FactTable(spark, path)
        monkeypatch.setattr(reopened, "read", None)
        assert collect_sorted_rows(reopened.tails()) == collect_sorted_rows(
            series_tails(table.read())
        )


def test_upsert_scans_batch_once_each_for_names_keys_and_rows(spark, table):
    n_reads = spark.sparkContext.accumulator(0)

    def count_read(row):
        n_reads.add(1)
        return row

    batch = make_batch(spark, ("a", "Ene.2021", 5.0))
    table.tails()
    table.upsert(
        spark.createDataFrame(batch.rdd.map(count_read), batch.schema), derive=True
    )
    assert n_reads.value == 3
    assert collect_sorted_rows(table.tails(), "valor") == [(1.0,), (5.0,)]


def test_tails_are_rebuilt_after_interrupted_load(spark, table, path):
    original_tails = collect_sorted_rows(table.tails())
    with pytest.raises(LoadInterrupted):
        InterruptingFactTable(spark, path).extend(
            make_batch(spark, ("a", "Feb.2021", 3.0)), 1
        )
    assert collect_sorted_rows(FactTable(spark, path).tails()) == original_tails


def test_restart_after_interrupted_append_does_not_read_facts(
    spark, table, path, monkeypatch
):
    batch = make_batch(spark, ("a", "Feb.2021", 3.0))
    with pytest.raises(LoadInterrupted):
        InterruptingFactTable(spark, path).extend(batch, 1)
    restarted = FactTable(spark, path)
    monkeypatch.setattr(restarted, "read", None)
    restarted.extend(batch, 1)
    assert collect_sorted_rows(restarted.tails(), "valor") == [(2.0,), (3.0,)]
    assert collect_sorted_rows(FactTable(spark, path).read(), "id", "media_movil_3m")[
        -1
    ] == (3, 2.0)


def test_rows_are_committed_when_tail_write_fails(
    spark, table, path, monkeypatch, caplog
):
    def failing_write(df):
        raise OSError("a failure made up for the test")

    table.tails()
    tail_table = table._tail_table()
    monkeypatch.setattr(tail_table, "_write", failing_write)
    monkeypatch.setattr(table, "_tail_table", lambda: tail_table)
    table.extend(make_batch(spark, ("a", "Feb.2021", 3.0)), 1)
    assert "will be rebuilt" in caplog.text
    assert collect_sorted_rows(FactTable(spark, path).tails(), "valor") == [
        (2.0,),
        (3.0,),
    ]


@pytest.mark.parametrize(
    "bad",
    [
        (None, "Feb.2021", 1.0),
        ("a", None, 1.0),
        ("a", "Mar.2021", 2.0),
        ("x" * 101, "Feb.2021", 1.0),
        ("a", "x" * 21, 1.0),
        ("a", "Feb.2021", 1.0, "x" * 301),
    ],
)
def test_constraint_violation_leaves_table_unchanged(spark, table, path, bad):
    with pytest.raises(ConstraintError):
        table.upsert(make_batch(spark, ("a", "Mar.2021", 1.0), bad))
    assert FactTable(spark, path).version.number == 1


def test_interrupted_write_is_not_visible_and_can_be_retried(spark, table, path):
    batch = make_batch(spark, ("a", "Ene.2021", 5.0), ("b", "Ene.2021", 6.0))
    snapshot_df = table.read()
    with pytest.raises(LoadInterrupted):
        InterruptingFactTable(spark, path).upsert(batch)
    reopened = FactTable(spark, path)
    assert (
        collect_sorted_rows(reopened.read())
        == collect_sorted_rows(spark.table(reopened.as_view()))
        == collect_sorted_rows(snapshot_df)
    )
    reopened.upsert(batch)
    assert collect_sorted_rows(reopened.read(), "id", "valor") == [
        (1, 1.0),
        (2, 5.0),
        (3, 6.0),
    ]
    assert collect_sorted_rows(snapshot_df, "valor") == [(1.0,), (2.0,)]


def test_task_failure_aborts_commit(spark, table, path):
    failing_df = table.read().withColumn(
        "valor", F.raise_error("a failure made up for the test")
    )
    with pytest.raises(PySparkException):
        table.commit(failing_df, replacing=table.partitions)
    assert FactTable(spark, path).read().count() == 2


def test_compaction_preserves_rows_and_id_sequence(spark, table):
    for month in ("Feb.2021", "Mar.2021"):
        table.upsert(make_batch(spark, ("a", month, 3.0)))
    original_rows = collect_sorted_rows(table.read())
    table.compact(table.partitions)
    assert (
        collect_sorted_rows(table.read()),
        len(table.version.folders),
        table.last_id(),
    ) == (original_rows, 1, 4)


def test_stale_writer_fails_on_commit_conflict(spark, table, path):
    FactTable(spark, path).upsert(make_batch(spark, ("first", "Ene.2020", 1.0)))
    with pytest.raises(FileExistsError):
        table.upsert(make_batch(spark, ("second", "Ene.2020", 1.0)))
    assert collect_sorted_rows(
        FactTable(spark, path).read().filter("id = 3"), "indicador"
    ) == [("first",)]


def test_columns_missing_from_legacy_schema_are_null_until_backfilled(spark, path):
    legacy_facts = make_facts(spark, a=[100.0, 110.0, None, 120.0], b=[500.0, 600.0])
    table = FactTable(spark, path).copy_from(legacy_facts.select(*schemas.PLAIN_FACTS))
    assert set(
        collect_sorted_rows(table.read(), "variacion_pct", "media_movil_3m")
    ) == {(None, None)}
    for _ in range(2):
        backfill_derived(table)
        _, changes, means = zip(
            *collect_sorted_rows(table.read(), "id", "variacion_pct", "media_movil_3m")
        )
        assert changes == pytest.approx((None, 10, None, 100 / 11, None, 20))
        assert means == (100, 105, None, 110, 500, 550)


def test_schema_evolution_allows_adding_but_not_dropping_columns(spark, path):
    FactTable(spark, path, schemas.PLAIN_FACTS).copy_from(make_facts(spark, a=[1.0]))
    evolved_table = FactTable(spark, path)
    evolved_table.upsert(make_batch(spark, ("a", "Feb.2020", 2.0)), derive=True)
    for df in (evolved_table.read(), spark.table(evolved_table.as_view())):
        assert collect_sorted_rows(df, "id", "variacion_pct") == [(1, None), (2, 100.0)]
    with pytest.raises(ValueError, match="variacion_pct"):
        FactTable(spark, path, schemas.PLAIN_FACTS).upsert(
            make_batch(spark, ("a", "Ene.2020", 3.0))
        )


def test_folder_listing_skips_hidden_files(spark, tmp_path):
    folder = storage.Location(spark, str(tmp_path))
    assert folder.names() == (folder / "absent").names() == []
    for name in ("b, c", "a", "_draft", ".a.crc"):
        (tmp_path / name).touch()
    assert folder.names() == ["a", "b, c"]


def test_last_match_uses_lexicographic_order(spark, tmp_path):
    folder = storage.Location(spark, str(tmp_path))
    assert folder.last_match("*") is (folder / "absent").last_match("*") is None
    for n in range(101):
        (tmp_path / f"{n * 37 % 101:03d}.json").touch()
    assert folder.last_match("*.json") == folder / "100.json"


def test_work_folder_is_under_checkpoint_dir(spark):
    assert storage.new_work_folder(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_work_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.new_work_folder(spark, "x")
