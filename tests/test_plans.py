"""Test the physical plan properties that determine how queries scale."""

import contextlib
import io
import re

import pytest

from monthline import queries, schemas
from monthline.operators.enrich import series_tails
from monthline.operators.lookup import filter_by_series, split_by_series
from monthline.operators.quality import flag_outliers
from monthline.sources.dataset import Dataset
from monthline.storage import materialize
from tests.support import frame, collect_sorted_rows


def get_query_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def test_series_tails_applies_window_group_limit_before_shuffle(spark, awkward_dir):
    tails = series_tails(Dataset(spark, awkward_dir).facts)
    assert re.search(r"WindowGroupLimit .* 2, Partial", get_query_plan(tails))


@pytest.fixture
def lopsided(spark, configure):
    """Disable auto-broadcast joins and return a skewed DataFrame with a third of its rows in one series."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    return spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 5000)) AS indicador", "rand(1) AS valor"
    )


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_filter_by_series_returns_same_rows_with_and_without_broadcast(
    lopsided, configure, threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    filtered = filter_by_series(lopsided, lopsided.filter("indicador IN ('hot', '1')"))
    assert filtered.toArrow().num_rows == 30_012
    assert (
        "skew=true" if threshold == "-1" else "BroadcastHashJoin"
    ) in get_query_plan(filtered)


def test_split_by_series_reuses_shuffle_exchange(lopsided):
    matched, unmatched = split_by_series(
        materialize(lopsided), lopsided.filter("indicador = 'hot'")
    )
    combined = matched.union(unmatched)
    assert combined.toArrow().num_rows == 90_000
    assert re.search(
        r"ReusedExchange \[indicador#\d+, valor#", get_query_plan(combined)
    )
    assert get_query_plan(combined).count("skew=true") == 2


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_split_by_series_preserves_duplicates_and_never_matches_null_keys(
    spark, configure, threshold
):
    def make_series(*names):
        return frame(spark, {"indicador": "string"}, [(name,) for name in names])

    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    df = make_series("a", "a", "b", "", None)
    matched, unmatched = split_by_series(df, make_series("a", "a", "", None))
    assert (collect_sorted_rows(matched), collect_sorted_rows(unmatched)) == (
        [("",), ("a",), ("a",)],
        [(None,), ("b",)],
    )
    assert [split.count() for split in split_by_series(df, make_series())] == [0, 5]


def test_flag_outliers_uses_skew_join_when_rules_are_not_broadcast(spark, lopsided):
    flagged = flag_outliers(
        lopsided, frame(spark, schemas.RANGE_RULES, [("hot", 2.0, 3.0)])
    )
    assert sum(flagged.toArrow()["is_outlier"].to_pylist()) == 30_000
    assert "skew=true" in get_query_plan(flagged)
