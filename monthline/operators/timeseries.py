"""Time series calculations on the fact table. Each job shuffles the facts once, by series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthline.functions.periods import first_day, month_label, month_of_year, year_of
from monthline.functions.values import (
    DROP_THRESHOLD_PCT,
    ratio_pct_change,
    diff_pct_change,
)
from monthline.operators.series import (
    RESERVES,
    series_month_window,
    previous_month_value,
    select_monthly_values,
    lag_months,
    filter_by_concept,
    with_previous_and_pct_change,
)


def compute_year_over_year(facts: DataFrame) -> DataFrame:
    """Compute the year-over-year change and year-to-date mean for each series and month."""
    ytd_window = Window.partitionBy("indicador", year_of()).orderBy("month_no")
    return (
        select_monthly_values(facts)
        .withColumn("valor_year_ago", lag_months("valor", 12))
        .select(
            "indicador",
            month_label().alias("periodo"),
            "valor",
            "valor_year_ago",
            ratio_pct_change("valor", "valor_year_ago").alias("yoy_pct"),
            F.row_number().over(ytd_window).alias("ytd_months"),
            F.avg("valor").over(ytd_window).alias("ytd_mean"),
        )
    )


def fill_gaps(facts: DataFrame) -> DataFrame:
    """Fill missing months within each series using forward fill and linear interpolation.

    Each observed row generates the months up to the next one, avoiding a calendar table join.
    """
    spans = select_monthly_values(facts).withColumns(
        {
            "span": F.coalesce(
                F.lead("month_no").over(series_month_window()) - F.col("month_no"),
                F.lit(1),
            ),
            "valor_next": F.lead("valor").over(series_month_window()),
        }
    )
    interpolated = F.expr(
        "if(step = 0, valor, valor + (valor_next - valor) * step / span)"
    )
    return (
        spans.withColumn("step", F.expr("explode(sequence(0, span - 1))"))
        .withColumn("month_no", F.expr("month_no + step"))
        .select(
            "indicador",
            first_day().alias("fecha"),
            month_label().alias("periodo"),
            F.expr("step = 0").alias("observed"),
            F.col("valor").alias("valor_carried"),
            interpolated.alias("valor_linear"),
        )
    )


def compute_seasonal_adjustment(facts: DataFrame) -> DataFrame:
    """Apply classical additive decomposition, using a centred 2x12 moving average as the trend."""
    window = series_month_window()
    has_full_window = (
        F.lead("month_no", 6).over(window) - F.lag("month_no", 6).over(window) == 12
    )
    endpoint_sum = F.lag("valor", 6).over(window) + F.lead("valor", 6).over(window)
    moving_avg = F.sum("valor").over(window.rowsBetween(-5, 5)) / 12 + endpoint_sum / 24

    season_window = Window.partitionBy("indicador", month_of_year())
    factor_columns = {
        "factor": F.avg(F.col("valor") - F.col("trend")).over(season_window),
        "opens_season": F.col("month_no") == F.min("month_no").over(season_window),
    }
    # Use one row per month of the year so that the twelve factors are weighted equally.
    month_factor = F.when(F.col("opens_season"), F.col("factor"))
    series_window = Window.partitionBy("indicador")
    seasonal = F.when(
        F.count(month_factor).over(series_window) == 12,
        F.col("factor") - F.avg(month_factor).over(series_window),
    )
    return (
        select_monthly_values(facts)
        .withColumn("trend", F.when(has_full_window, moving_avg))
        .withColumns(factor_columns)
        .withColumn("seasonal", seasonal)
        .select(
            "indicador",
            month_label().alias("periodo"),
            "valor",
            "trend",
            "seasonal",
            F.expr("valor - seasonal").alias("valor_adjusted"),
        )
    )


def rank_top_movers(facts: DataFrame, catalog: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` series by absolute monthly percent change, per concept and month.

    Spark turns the rank filter into a per-task limit, so only each task's top rows are shuffled.
    """
    rank_window = Window.partitionBy("concepto", "month_no").orderBy(
        F.abs("variacion_pct").desc(), "indicador"
    )
    return (
        select_monthly_values(facts)
        .withColumn(
            "variacion_pct", ratio_pct_change("valor", previous_month_value("valor"))
        )
        .filter(F.isnotnull("variacion_pct"))
        .join(catalog.filter(F.isnotnull("concepto")), "indicador")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .withColumn("periodo", month_label())
        .select("concepto", "periodo", "place", "indicador", "valor", "variacion_pct")
    )


def detect_drop_alerts(
    monthly_values: DataFrame, threshold: float = DROP_THRESHOLD_PCT
) -> DataFrame:
    """Return rows whose percent change from the series' previous value is below ``threshold``."""
    return (
        with_previous_and_pct_change(
            monthly_values.withColumn(
                "month_previous", F.lag("month_no").over(series_month_window())
            )
        )
        .filter(F.col("variacion_pct_mom") < threshold)
        .select(
            "indicador",
            month_label().alias("periodo"),
            "valor",
            month_label("month_previous").alias("periodo_previous"),
            "valor_previous",
            "variacion_pct_mom",
        )
    )


def find_drop_episodes(
    facts: DataFrame,
    catalog: DataFrame,
    concept: str = RESERVES,
    threshold: float = DROP_THRESHOLD_PCT,
) -> DataFrame:
    """Find streaks of consecutive drops, their total decline and the month of full recovery."""
    is_drop = F.coalesce(F.col("variacion_pct_mom") < threshold, F.lit(False))
    # Gaps and islands: each segment is a non-drop row plus the consecutive drops that follow it.
    segments = (
        with_previous_and_pct_change(
            select_monthly_values(filter_by_concept(facts, catalog, concept))
        )
        .withColumn("stretch", F.count_if(~is_drop).over(series_month_window()))
        .groupBy("indicador", "stretch")
        .agg(
            F.sort_array(F.collect_list(F.struct("month_no", "valor"))).alias("points")
        )
        .groupBy("indicador")
        .agg(F.sort_array(F.collect_list("points")).alias("stretches"))
        .withColumn("history", F.flatten("stretches"))
        .transform(_with_block_maxima)
    )
    episodes = F.expr(f"""
        transform(filter(stretches, s -> size(s) > 1), s -> named_struct(
            'first_month', s[1].month_no,
            'last_month', element_at(s, -1).month_no,
            'n_drops', size(s) - 1,
            'valor_before', s[0].valor,
            'valor_end', element_at(s, -1).valor,
            'recovered', {_first_month_reaching_sql("s[0].valor", after="element_at(s, -1).month_no")}
        ))
    """)
    return segments.select("indicador", F.inline(episodes)).select(
        "indicador",
        month_label("first_month").alias("periodo_inicio"),
        month_label("last_month").alias("periodo_fin"),
        "n_drops",
        "valor_before",
        "valor_end",
        diff_pct_change("valor_end", "valor_before").alias("total_pct"),
        month_label("recovered").alias("periodo_recovered"),
    )


def _with_block_maxima(series: DataFrame, length: int = 256) -> DataFrame:
    """Split ``history`` into ``blocks`` with maxima in ``peaks``, so searches can skip blocks."""
    blocks_sql = f"transform(sequence(1, size(history), {length}), at -> slice(history, at, {length}))"
    maxima_sql = """
        transform(blocks, (block, n) -> named_struct(
            'n', n, 'last_month', array_max(block.month_no), 'valor', array_max(block.valor)
        ))
    """
    return series.withColumn("blocks", F.expr(blocks_sql)).withColumn(
        "peaks", F.expr(maxima_sql)
    )


def _first_month_reaching_sql(level: str, after: str) -> str:
    """Build SQL for the first month later than ``after`` with a value of at least ``level``.

    Two candidate blocks are searched: the first may only reach the level at or before ``after``,
    in which case any match is in the second.
    """
    candidate_blocks = (
        f"filter(peaks, peak -> peak.last_month > {after} AND peak.valor >= {level})"
    )
    candidate_points = (
        f"flatten(transform(slice({candidate_blocks}, 1, 2), peak -> blocks[peak.n]))"
    )
    matches = (
        f"filter({candidate_points}, p -> p.month_no > {after} AND p.valor >= {level})"
    )
    return f"get({matches}, 0).month_no"
