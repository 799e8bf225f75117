"""Plan requests to the publisher's API: which series to fetch, and over which month ranges."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthline.functions.periods import (
    DEFAULT_END,
    DEFAULT_START,
    SortOrder,
    first_day,
    label_month,
    month_after_watermark,
    month_label,
    parse_month_option,
    order_column,
    format_request_month,
    parse_request_month,
)
from monthline.operators.series import select_monthly_values
from monthline.operators.small import cross_join_runs

SeriesNames = Collection[str] | DataFrame | None


def select_series(catalog: DataFrame, names: SeriesNames) -> DataFrame:
    """Filter the catalog by exact series name; unknown names are ignored.

    None or an empty list means all series. A long list is better passed as a DataFrame with an
    ``indicador`` column, which selects just the series in it.
    """
    if isinstance(names, DataFrame):
        return catalog.join(names.select("indicador"), "indicador", "left_semi")
    names = [names] if isinstance(names, str) else names
    return catalog.filter(F.col("indicador").isin(*names)) if names else catalog


def get_stored_high_water_marks(
    facts: DataFrame, order: SortOrder = "calendar"
) -> DataFrame:
    """Return each stored series' last label, ``ultimo_periodo``, and its month number, ``mark``.

    Calendar order ignores invalid labels. Label order uses the lexicographic maximum, and ``mark``
    is null if that is not a valid label.
    """
    by_series = facts.groupBy("indicador")
    if order_column(order) == "periodo":
        latest = by_series.agg(F.max("periodo").alias("ultimo_periodo"))
        return latest.withColumn("mark", label_month("ultimo_periodo"))
    latest = by_series.agg(F.max(label_month()).alias("mark"))
    return latest.withColumn("ultimo_periodo", month_label("mark"))


def resume_month() -> Column:
    """Return the month after the high-water mark; the default start if missing, null if invalid."""
    return F.when(
        F.isnotnull("mark") | F.isnull("ultimo_periodo"), month_after_watermark("mark")
    )


def compute_high_water_marks(
    facts: DataFrame, catalog: DataFrame, order: SortOrder = "calendar"
) -> DataFrame:
    """Return the high-water mark and next start month of every stored or catalog series."""
    catalog_series = catalog.select("indicador", F.lit(True).alias("listed"))
    return catalog_series.join(
        get_stored_high_water_marks(facts, order), "indicador", "full"
    ).select(
        "indicador",
        F.isnotnull("listed").alias("in_catalog"),
        "ultimo_periodo",
        first_day("mark").alias("fecha"),
        format_request_month(resume_month()).alias("next_start"),
    )


def with_request_columns(ranges: DataFrame) -> DataFrame:
    """Format ``first_month`` and ``last_month`` for the publisher's API and add the request path."""
    months = {
        "inicio": format_request_month(F.col("first_month")),
        "fin": format_request_month(F.col("last_month")),
    }
    path = F.concat_ws("/", "codigo", F.lit("json"), "inicio", "fin")
    return ranges.withColumns(months).withColumn("request_path", path)


def plan_ranges(series: DataFrame, high_water_marks: DataFrame) -> DataFrame:
    """Add ``first_month`` to each series. Requires ``forced_start`` and ``last_month`` columns.

    ``decision`` is 'fetch', 'up_to_date' if the range is empty, or 'invalid_mark'.
    """
    decision = (
        F.when(F.isnull("first_month"), "invalid_mark")
        .when(F.col("first_month") > F.col("last_month"), "up_to_date")
        .otherwise("fetch")
    )
    return (
        series.join(high_water_marks, "indicador", "left")
        .withColumn("first_month", F.coalesce("forced_start", resume_month()))
        .withColumn("decision", decision)
        .drop("forced_start", "mark")
    )


def plan_runs(runs: DataFrame, catalog: DataFrame, facts: DataFrame) -> DataFrame:
    """Plan each run's requests from its options, skipping runs with an unparseable month."""

    def parse_month_or_default(name: str, default: Column) -> Column:
        return F.when(F.length(name) > 0, parse_request_month(name)).otherwise(default)

    full_load_start = F.when(F.col("modo") == "full", parse_month_option(DEFAULT_START))
    options = (
        runs.filter(parse_month_or_default("inicio", F.lit(0)).isNotNull())
        .select(
            "run_id",
            "indicadores",
            parse_month_or_default("inicio", full_load_start).alias("forced_start"),
            parse_month_or_default("fin", F.lit(parse_month_option(DEFAULT_END))).alias(
                "last_month"
            ),
        )
        .filter(F.isnotnull("last_month"))
    )
    series = catalog.select("indicador", "codigo")
    has_series_filter = F.coalesce(F.array_size("indicadores"), F.lit(0)) > 0
    selected_series = (
        options.withColumn("indicador", F.explode(F.array_distinct("indicadores")))
        .drop("indicadores")
        .join(series, "indicador")
    )
    all_series = cross_join_runs(
        series, options.filter(~has_series_filter).drop("indicadores")
    )
    ranges = plan_ranges(
        all_series.unionByName(selected_series), get_stored_high_water_marks(facts)
    )
    return with_request_columns(ranges.filter("decision = 'fetch'")).select(
        "run_id", "indicador", "codigo", "inicio", "fin", "request_path"
    )


def plan_gap_refetch(
    catalog: DataFrame,
    facts: DataFrame,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
) -> DataFrame:
    """Plan one backfill request per contiguous range of months missing from a catalog series.

    Incremental loads only move forward, so they never revisit a gap before the high-water mark.
    """
    first_month = parse_month_option(start)
    last_month = parse_month_option(end)
    stored_months = (
        select_monthly_values(facts)
        .filter(F.col("month_no").between(first_month, last_month))
        .groupBy("indicador")
        .agg(F.sort_array(F.collect_list("month_no")).alias("months"))
    )
    # With a sentinel just outside each end of the range, every gap lies between adjacent elements.
    months = F.coalesce("months", F.array().cast("array<int>"))
    adjacent_pairs = F.arrays_zip(
        F.array_prepend(months, first_month - 1).alias("before"),
        F.array_append(months, last_month + 1).alias("after"),
    )
    at_start = F.col("before") < first_month
    at_end = F.col("after") > last_month
    gap_kind = (
        F.when(at_start & at_end, "whole").when(at_start, "head").when(at_end, "tail")
    )
    return (
        catalog.join(stored_months, "indicador", "left")
        .select("indicador", "codigo", F.inline(adjacent_pairs))
        .filter("after - before > 1")
        .select(
            "indicador",
            "codigo",
            format_request_month(F.col("before") + 1).alias("inicio"),
            format_request_month(F.col("after") - 1).alias("fin"),
            F.expr("after - before - 1").alias("n_months"),
            gap_kind.otherwise("hole").alias("kind"),
        )
    )
