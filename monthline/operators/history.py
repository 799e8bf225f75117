"""History that upserts overwrite: past values, point-in-time snapshots and revision impact."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthline.functions.periods import (
    DEFAULT_END,
    first_day,
    month_label,
    parse_month_option,
    parse_request_month,
)
from monthline.operators.dedup import keep_first, get_latest_staged_skewed
from monthline.operators.enrich import DERIVED_COLUMNS, MOVING_MEAN_ROWS, enrich
from monthline.operators.lookup import is_hot_key
from monthline.operators.ordered import running_aggregate
from monthline.operators.requests import get_stored_high_water_marks
from monthline.operators.series import (
    MONTH_KEY,
    series_month_window,
    select_monthly_values,
    filter_usable_rows,
)
from monthline.operators.small import (
    MAX_INLINE_ROWS,
    inline_if_small,
    materialize_for_join,
)
from monthline.sizing import repartition_by_columns, estimate_task_count


def staged_values(staged: DataFrame) -> DataFrame:
    """Return the usable staged rows, with only the columns needed for deduplication."""
    return filter_usable_rows(staged).select(*MONTH_KEY, "valor", "run_id", "pos")


def overlay_staged(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the latest row per series and month, with that month's ``stored`` value, if any.

    ``incoming`` comes from :func:`staged_values`. ``existing`` has one row per month, treated as
    stored unless it has a ``run_id``. The first row of the latest run is kept, and any staged row
    overrides a stored row. Hot series are deduplicated first. One shuffle and one sort by series
    then serve both the deduplication and any later window over the months.
    """
    is_hot = is_hot_key(incoming, "indicador")
    incoming = incoming.filter(~is_hot).unionByName(
        get_latest_staged_skewed(incoming.filter(is_hot), MONTH_KEY)
    )
    combined = existing.unionByName(incoming, allowMissingColumns=True)

    # A month's stored row sorts first, directly followed by the staged row that overrides it.
    order = ["month_no", F.desc_nulls_first("run_id"), "pos", "valor"]
    window = Window.partitionBy("indicador").orderBy(*order)
    is_first_in_month = ~F.lag("month_no").over(window).eqNullSafe(F.col("month_no"))
    is_last_in_month = ~F.lead("month_no").over(window).eqNullSafe(F.col("month_no"))
    is_stored = F.isnull("run_id")
    stored_value = F.when(is_stored, F.col("valor"))
    replaced_value = F.when(~is_first_in_month, F.lag(stored_value).over(window))
    is_latest = F.when(is_stored, is_last_in_month).otherwise(
        is_first_in_month | replaced_value.isNotNull()
    )
    return (
        repartition_by_columns(combined, estimate_task_count(combined), "indicador")
        .withColumns(
            {"stored": F.coalesce(stored_value, replaced_value), "_wins": is_latest}
        )
        .filter("_wins")
        .drop("_wins")
    )


def revision_history(facts: DataFrame, staged: DataFrame) -> DataFrame:
    """Return every version of each series and month, with the range of runs it was valid for.

    Rows are deduplicated by key and run, so each window partition has at most one row per run.
    """
    observations = keep_first(
        staged_values(staged), [*MONTH_KEY, "run_id"], "pos"
    ).unionByName(select_monthly_values(facts), allowMissingColumns=True)
    window = Window.partitionBy(*MONTH_KEY).orderBy(F.asc_nulls_first("run_id"))
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    versions = observations.withColumns(
        {
            "valor_previous": F.lag("valor").over(window),
            "turn": F.row_number().over(window),
            "n_turns": F.count("*").over(unbounded_window),
        }
    ).filter("valor_previous IS NULL OR valor_previous != valor")
    next_version_start = F.coalesce(F.lead("turn").over(window), F.col("n_turns") + 1)
    return versions.select(
        "indicador",
        month_label().alias("periodo"),
        F.row_number().over(window).alias("version"),
        "valor",
        "valor_previous",
        F.col("run_id").alias("from_run_id"),
        F.lead("run_id").over(window).alias("to_run_id"),
        (next_version_start - F.col("turn")).alias("n_seen"),
    )


def revision_profile(facts: DataFrame, staged: DataFrame) -> DataFrame:
    """Summarize each series: month and revision counts, and the change from first to last value."""
    months = (
        revision_history(facts, staged)
        .groupBy("indicador", "periodo")
        .agg(
            (F.count("*") - 1).alias("n_revisions"),
            F.min_by("valor", "version").alias("first"),
            F.max_by("valor", "version").alias("last"),
        )
    )
    revision_pct = F.expr(
        "if(n_revisions > 0, try_divide(last - first, abs(first)) * 100, NULL)"
    )
    return months.groupBy("indicador").agg(
        F.count("*").alias("n_months"),
        F.count_if(F.col("n_revisions") > 0).alias("n_revised_months"),
        F.sum("n_revisions").alias("n_revisions"),
        F.avg(revision_pct).alias("mean_revision_pct"),
        F.max(F.abs(revision_pct)).alias("max_revision_pct"),
    )


def publication_lag(facts: DataFrame, staged: DataFrame, runs: DataFrame) -> DataFrame:
    """Summarize, per staged series, the days from month end until the month was first observed.

    A month counts only if an earlier run requested it but staged only earlier months of the series,
    and it is past the fact table's high-water mark. Catch-up loads and backfills are thus excluded,
    as they say nothing about the publisher, and a series with only those has a null lag. A negative
    lag means that a provisional figure arrived before the month ended.
    """
    end_month = F.coalesce(
        parse_request_month("fin"), F.lit(parse_month_option(DEFAULT_END))
    )
    run_window = Window.partitionBy("indicador").orderBy("run_id")
    prior_runs = run_window.rangeBetween(Window.unboundedPreceding, -1)
    prior_maxima = {
        "reached": F.max("month_no").over(prior_runs),
        "asked": F.max(end_month).over(prior_runs),
    }
    is_newly_published = F.expr(
        "month_no > greatest(reached, mark) AND month_no <= asked"
    )
    lag_days = F.when(
        is_newly_published,
        F.datediff(F.col("first_seen").cast("date"), F.last_day(first_day())),
    )
    return (
        filter_usable_rows(staged)
        .groupBy(*MONTH_KEY, "run_id")
        .agg(F.min("fecha_carga").alias("first_seen"))
        .join(runs.select("run_id", "fin"), "run_id", "left")
        .withColumns(prior_maxima)
        .join(get_stored_high_water_marks(facts), "indicador", "left")
        .groupBy("indicador")
        .agg(
            F.count(lag_days).alias("n_months"),
            F.min(lag_days).alias("min_lag_days"),
            F.avg(lag_days).alias("mean_lag_days"),
            F.max(lag_days).alias("max_lag_days"),
        )
    )


def revision_impact(facts: DataFrame, staged: DataFrame) -> DataFrame:
    """Return rows whose derived columns the staged backlog changes, with the cause and new values."""
    change_type = F.when(F.isnull("stored"), "new").when(
        F.col("valor") != F.col("stored"), "revised"
    )
    merged = overlay_staged(select_monthly_values(facts), staged_values(staged))
    is_affected = (
        F.count("change").over(
            series_month_window().rowsBetween(1 - MOVING_MEAN_ROWS, 0)
        )
        > 0
    )
    return (
        enrich(merged.select(*MONTH_KEY, "valor", change_type.alias("change")))
        .withColumn("cause", F.coalesce("change", F.when(is_affected, "follows")))
        .filter(F.isnotnull("cause"))
        .select(
            "indicador",
            month_label().alias("periodo"),
            "cause",
            "valor",
            *DERIVED_COLUMNS
        )
    )


def facts_as_of(
    runs: DataFrame,
    facts: DataFrame,
    staged: DataFrame,
    max_inline_runs: int = MAX_INLINE_ROWS,
) -> DataFrame:
    """Return each series' month count, latest month and latest value as of each run's start.

    Run start times divide the timeline into epochs. Rows are aggregated per series and epoch, each
    series' state is accumulated over its epochs, and each state is forward-filled until the next.
    """
    columns = [*MONTH_KEY, "valor", "fecha_carga"]
    df = filter_usable_rows(staged).select(*columns, "pos")
    df = df.unionByName(
        filter_usable_rows(facts).select(*columns), allowMissingColumns=True
    )
    run_starts = runs.select("run_id", F.col("started_at").alias("fecha_carga"))
    df, run_starts, n_runs = _with_epochs(df, run_starts, max_inline_runs)

    epoch_window = Window.partitionBy("indicador").orderBy("epoch")
    epoch_summaries = _summarize_by_epoch(df).filter(F.col("epoch") < n_runs)
    states = epoch_summaries.withColumns(
        {
            "n_months": F.sum("n_new").over(epoch_window),
            "newest": F.max("newest").over(epoch_window),
            "last_served": F.lead("epoch", default=n_runs).over(epoch_window),
        }
    )
    effective_epochs = F.explode(F.sequence(F.col("epoch") + 1, "last_served"))
    return (
        states.withColumn("epoch", effective_epochs)
        .join(run_starts, "epoch")
        .select(
            "run_id",
            "indicador",
            "n_months",
            month_label("newest.month_no").alias("periodo"),
            "newest.valor",
        )
    )


def _summarize_by_epoch(df: DataFrame) -> DataFrame:
    """Return the ``newest`` row and the count of new months, ``n_new``, per series and epoch."""
    # Nulls sort first: a row without a timestamp is the oldest, and ties favor staged over stored.
    latest_row = F.max(F.struct("month_no", "fecha_carga", "pos", "valor"))
    # Track observed months in 64-bit bitmaps, so that one row covers up to 64 months.
    bitmaps = df.groupBy(
        "indicador", "epoch", F.expr("month_no div 64").alias("word")
    ).agg(
        latest_row.alias("newest"),
        F.expr("bit_or(shiftleft(1L, month_no % 64))").alias("months"),
    )
    epoch_window = Window.partitionBy("indicador", "word").orderBy("epoch")
    seen_before = F.bit_or("months").over(
        epoch_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bitmaps.repartition("indicador")
        .withColumn("seen_before", F.coalesce(seen_before, F.lit(0)))
        .groupBy("indicador", "epoch")
        .agg(
            F.expr("sum(bit_count(months & ~seen_before))").alias("n_new"),
            F.max("newest").alias("newest"),
        )
    )


def _with_epochs(
    df: DataFrame, run_starts: DataFrame, max_inline_runs: int
) -> tuple[DataFrame, DataFrame, int]:
    """Add ``epoch`` to rows and run starts: the number of runs started at or before their timestamp.

    A row is visible to a run if and only if its epoch is less than the run's.
    """
    timestamp = F.col("fecha_carga")
    inlined = inline_if_small(run_starts, max_inline_runs)
    if inlined is not None:
        epoch = F.array_size(
            F.filter(inlined.array["fecha_carga"], lambda start: start <= timestamp)
        )
        # Materialize the epochs. With the expression as a join key, Spark may infer a filter from
        # it for the other side of the join, which lacks the column that it references.
        run_starts = materialize_for_join(
            run_starts.select("run_id", epoch.alias("epoch")), max_inline_runs
        )
        return df.withColumn("epoch", epoch), run_starts, inlined.n_rows

    start_counts = run_starts.groupBy("fecha_carga").agg(F.count("*").alias("epoch"))
    events = df.unionByName(run_starts, allowMissingColumns=True).withColumn(
        "epoch", F.lit(0)
    )
    timeline = events.unionByName(start_counts, allowMissingColumns=True)
    timeline = timeline.withColumn("is_event", F.col("epoch") == 0)
    with_epochs = running_aggregate(
        timeline, "epoch", F.sum, [], ["fecha_carga", "is_event"]
    ).filter("is_event")
    return (
        with_epochs.filter(F.isnull("run_id")).select(*df.columns, "epoch"),
        with_epochs.filter(F.isnotnull("run_id")).select("run_id", "epoch"),
        run_starts.count(),
    )
