"""Analytical view definitions, as Spark SQL over named relations.

They are SQL text rather than DataFrame code because Spark re-resolves a view's text on every
query and can store it in the metastore. A DataFrame would stay bound to its initial file listing.
Each function takes the names of its relations; :func:`evaluate_view` runs one on DataFrames.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from monthline.functions.periods import (
    SortOrder,
    first_day_sql,
    is_label_sql,
    label_month_sql,
    label_year_sql,
    month_label_sql,
    order_column,
    valid_label_month_sql,
)
from monthline.functions.values import (
    DROP_THRESHOLD_PCT,
    out_of_range_sql,
    diff_pct_change_sql,
)
from monthline.operators.series import (
    HEADLINE_COLUMNS,
    INFLATION,
    POLICY_RATE,
    primary_series_sql,
)
from monthline.session import run_sql

# Freshness status by maximum days since the last load. Any other series is stale.
FRESHNESS_STATES = {1: "Actualizado", 7: "Esta semana", 30: "Este mes"}
STALE_STATE = "Desactualizado"
STALE_AFTER_DAYS = max(FRESHNESS_STATES)


def evaluate_view(
    definition: Callable[..., str], facts: DataFrame, **kwargs
) -> DataFrame:
    """Run a view's definition with DataFrames in place of its relations."""
    dataframes = {
        name: value for name, value in kwargs.items() if isinstance(value, DataFrame)
    }
    dataframes["facts"] = facts
    placeholders = {name: "{" + name + "}" for name in dataframes}
    return run_sql(definition(**kwargs | placeholders), **dataframes)


def _with_month_sql(relation: str) -> str:
    return f"(SELECT *, {label_month_sql()} AS month_no FROM {relation})"


def _valid_label_rows_sql(relation: str) -> str:
    month_expr = valid_label_month_sql()
    return (
        f"(SELECT *, {month_expr} AS month_no FROM {relation} WHERE {is_label_sql()})"
    )


def _pivot_concept_sql(column: str, concept: str, alias: str) -> str:
    return f"max({column}) FILTER (WHERE concepto = '{concept}') AS {alias}"


def calendar(facts: str) -> str:
    """Build SQL for each distinct label with its date, year and month. Gaps are not filled."""
    return f"""
        SELECT periodo,
               {first_day_sql()} AS fecha,
               {label_year_sql()} AS anio,
               month_no % 12 + 1 AS mes_numero,
               date_format({first_day_sql()}, 'MMMM') AS mes_nombre,
               int(month_no div 12) * 100 + month_no % 12 + 1 AS anio_mes
        FROM {_with_month_sql(f"(SELECT DISTINCT periodo FROM {facts})")}
    """


def long_facts(facts: str) -> str:
    """Build SQL for all facts with a typed date and year. Derived columns are not recomputed."""
    return f"""
        SELECT id, indicador, periodo, {first_day_sql()} AS fecha, {label_year_sql()} AS anio,
               valor, nombre_api, variacion_pct, media_movil_3m, fecha_carga
        FROM {_with_month_sql(facts)}
    """


def pivot(
    facts: str, catalog: str, columns: Mapping[str, str] = HEADLINE_COLUMNS
) -> str:
    """Build SQL that pivots each concept's primary series into a column, per economy and label.

    A label found only in the economy's other series still produces a row, with null values.
    """
    pivot_exprs = [
        _pivot_concept_sql("valor", concept, name) for concept, name in columns.items()
    ]
    return f"""
        WITH members AS (
            SELECT indicador, listed.economia, leads.concepto
            FROM {catalog} AS listed
            LEFT JOIN ({primary_series_sql(catalog, list(columns))}) AS leads USING (indicador)
            WHERE listed.economia IS NOT NULL
        ),
        wide AS (
            SELECT economia, periodo, {", ".join(pivot_exprs)}
            FROM {facts} JOIN members USING (indicador)
            GROUP BY economia, periodo
        )
        SELECT economia, periodo, {first_day_sql()} AS fecha, {label_year_sql()} AS anio,
               {", ".join(columns.values())}
        FROM {_with_month_sql("wide")}
    """


def annual_stats(facts: str, order: SortOrder = "calendar") -> str:
    """Build SQL for each series' annual count, mean, min, max, sample stddev, open and close."""
    return f"""
        SELECT indicador,
               int(month_no div 12) AS anio,
               count(*) AS meses_con_datos,
               avg(valor) AS promedio,
               min(valor) AS minimo,
               max(valor) AS maximo,
               stddev_samp(valor) AS desviacion,
               max_by(valor, {order_column(order)}) AS cierre_anual,
               min_by(valor, {order_column(order)}) AS apertura_anual
        FROM {_valid_label_rows_sql(facts)}
        GROUP BY ALL
    """


def pair_with_lags(
    facts: str,
    catalog: str,
    lags: Sequence[int] = (1, 3),
    order: SortOrder = "calendar",
) -> str:
    """Build SQL that pairs each economy's inflation and policy rate, with row-based lags of both.

    Lags are computed within each series before pivoting. A single shuffle by economy serves
    both the window and the aggregation.
    """
    prefixes = {INFLATION: "inflacion", POLICY_RATE: "tasa"}
    pivot_exprs = [
        _pivot_concept_sql("valor", concept, HEADLINE_COLUMNS[concept])
        for concept in prefixes
    ]
    for concept, prefix in prefixes.items():
        pivot_exprs += [
            _pivot_concept_sql(f"lag_{n}", concept, f"{prefix}_lag_{n}m") for n in lags
        ]
    return f"""
        WITH leads AS ({primary_series_sql(catalog, [INFLATION, POLICY_RATE])}),
        both_series AS (
            SELECT /*+ REPARTITION(economia) */ economia, concepto, periodo, month_no, valor
            FROM {_valid_label_rows_sql(facts)} JOIN leads USING (indicador)
        ),
        lagged AS (
            SELECT *, {", ".join(f"lag(valor, {n}) OVER series AS lag_{n}" for n in lags)}
            FROM both_series
            WINDOW series AS (PARTITION BY economia, concepto ORDER BY {order_column(order)})
        )
        SELECT economia, periodo, {first_day_sql()} AS fecha, {", ".join(pivot_exprs)}
        FROM lagged
        GROUP BY economia, periodo, month_no
    """


def trend_alerts(
    facts: str, window_size: int = 12, threshold: float = DROP_THRESHOLD_PCT
) -> str:
    """Build SQL for monthly changes, a moving average and a flag on drops beyond ``threshold``."""
    pct_change = diff_pct_change_sql("valor", "previous")
    window_spec = "PARTITION BY indicador ORDER BY month_no"
    return f"""
        WITH stepped AS (
            SELECT indicador, periodo, month_no, valor,
                   lag(valor) OVER ({window_spec}) AS previous,
                   avg(valor) OVER ({window_spec} ROWS {window_size - 1} PRECEDING) AS trailing_mean
            FROM {_valid_label_rows_sql(facts)}
        )
        SELECT indicador, periodo, {first_day_sql()} AS fecha, valor,
               valor - previous AS variacion_absoluta,
               {pct_change} AS variacion_pct_mom,
               trailing_mean AS media_movil_{window_size}m,
               if({pct_change} < {threshold}, 1, 0) AS caida_significativa
        FROM stepped
    """


def outliers(facts: str, rules: str) -> str:
    """Build SQL for the values strictly outside their series' bounds, along with those bounds."""
    return f"""
        WITH breaches AS (
            SELECT * FROM {facts} JOIN {rules} USING (indicador) WHERE {out_of_range_sql()}
        )
        SELECT id, indicador, periodo, {first_day_sql()} AS fecha, valor, nombre_api,
               limite_inferior, limite_superior
        FROM {_with_month_sql("breaches")}
    """


def load_freshness(
    facts: str, today: date | None = None, order: SortOrder = "calendar"
) -> str:
    """Build SQL for the row count, month range and days since the last load, per series and title.

    If ``today`` is omitted, the age is relative to the date on which the view is queried.
    """
    as_of_date = "current_date()" if today is None else f"DATE '{today:%Y-%m-%d}'"
    if order_column(order) == "periodo":
        first_period, last_period = "earliest", "latest"
    else:
        first_period = month_label_sql("earliest")
        last_period = month_label_sql("latest")
    when_clauses = [
        f"WHEN age <= {days} THEN '{state}'" for days, state in FRESHNESS_STATES.items()
    ]
    return f"""
        WITH loads AS (
            SELECT indicador, nombre_api,
                   count(*) AS total_registros,
                   min({order_column(order)}) AS earliest,
                   max({order_column(order)}) AS latest,
                   max(fecha_carga) AS ultima_carga,
                   datediff({as_of_date}, date(max(fecha_carga))) AS age
            FROM {_with_month_sql(facts)}
            GROUP BY indicador, nombre_api
        )
        SELECT indicador, nombre_api, total_registros,
               {first_period} AS periodo_min,
               {last_period} AS periodo_max,
               ultima_carga,
               age AS dias_desde_ultima_carga,
               CASE {" ".join(when_clauses)} ELSE '{STALE_STATE}' END AS estado_actualizacion
        FROM loads
    """
