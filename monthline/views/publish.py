"""Register the eight analytical views for SQL clients."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from monthline import schemas
from monthline.concurrency import side_jobs
from monthline.functions.periods import SortOrder
from monthline.operators.enrich import DERIVED_COLUMNS
from monthline.operators.series import EXCHANGE_RATE, HEADLINE_COLUMNS, RESERVES
from monthline.views import definitions


@dataclass(frozen=True)
class ViewOptions:
    """Options for the published views.

    ``today`` is the reference date for load ages and defaults to the query date. ``order`` and
    ``pivot_columns`` (concept to column name) let the views match the values and column names
    that existing dashboards expect.
    """

    today: date | None = None
    order: SortOrder = "calendar"
    pivot_columns: Mapping[str, str] = field(default_factory=HEADLINE_COLUMNS.copy)


def build_view_queries(
    facts: str, catalog: str, rules: str, options: ViewOptions
) -> dict[str, str]:
    """Return each view's SQL query over the three relations, keyed by view name."""

    def build_concept_subquery(concept: str) -> str:
        series_query = f"SELECT indicador FROM {catalog} WHERE concepto = '{concept}'"
        return f"(SELECT * FROM {facts} WHERE indicador IN ({series_query}))"

    return {
        "vw_calendario": definitions.calendar(facts),
        "vw_indicadores_long": definitions.long_facts(facts),
        "vw_indicadores_pivot": definitions.pivot(
            facts, catalog, options.pivot_columns
        ),
        "vw_tipo_cambio_anual": f"""
            SELECT indicador, anio, meses_con_datos,
                   promedio AS tc_promedio,
                   minimo AS tc_minimo,
                   maximo AS tc_maximo,
                   desviacion AS tc_stddev,
                   cierre_anual AS tc_cierre_anual,
                   apertura_anual AS tc_apertura_anual
            FROM ({definitions.annual_stats(build_concept_subquery(EXCHANGE_RATE), options.order)})
        """,
        "vw_inflacion_vs_tasa": definitions.pair_with_lags(
            facts, catalog, order=options.order
        ),
        "vw_reservas_tendencia": f"""
            SELECT *, valor AS reservas_millon_usd
            FROM ({definitions.trend_alerts(build_concept_subquery(RESERVES))})
        """,
        "vw_outliers": definitions.outliers(facts, rules),
        "vw_ultima_carga": definitions.load_freshness(
            facts, options.today, options.order
        ),
    }


def publish(
    spark: SparkSession,
    facts: str,
    catalog: str,
    rules: str,
    database: str | None = None,
    options: ViewOptions = ViewOptions(),
) -> list[str]:
    """Create or replace the views and return their names.

    A relation is anything valid in a FROM clause: a table name (e.g. from ``ParquetTable.as_view``),
    a :func:`parquet_relation` or a parenthesized subquery. The views store only their SQL text, so
    each query sees all loads so far, including any derived columns they added. The views are
    permanent if ``database`` is given, and session-scoped temporary views otherwise.
    """
    view_type, prefix = ("VIEW", f"{database}.") if database else ("TEMPORARY VIEW", "")
    queries = build_view_queries(_current_schema_sql(facts), catalog, rules, options)
    with side_jobs(spark) as submit:
        for name, query in queries.items():
            submit(
                spark.sql, f"CREATE OR REPLACE {view_type} {prefix}{name} AS {query}"
            )
    return [prefix + name for name in queries]


def _current_schema_sql(facts: str) -> str:
    """Build SQL for the facts with both derived columns, using null for any the table lacks.

    Spark resolves a name to a table column if one exists, and otherwise to a lateral column alias.
    """
    base_columns = ", ".join(schemas.PLAIN_FACTS)
    fallback_exprs = (
        f"double(NULL) AS {name}, {name} AS found_{name}" for name in DERIVED_COLUMNS
    )
    derived_exprs = (f"found_{name} AS {name}" for name in DERIVED_COLUMNS)
    return f"""(
        SELECT {base_columns}, {", ".join(derived_exprs)} FROM (SELECT {base_columns}, {", ".join(fallback_exprs)} FROM {facts})
    )"""


def parquet_relation(path: str) -> str:
    """Return a SQL relation for a Parquet path. Each query rediscovers its files and schema."""
    return f"parquet.`{path}` WITH (mergeSchema = true)"


def count_view_rows(spark: SparkSession, views: Iterable[str]) -> DataFrame:
    """Read each view by name and count its rows."""
    with side_jobs(spark) as submit:
        futures = [
            submit(
                spark.sql,
                f"SELECT '{name}' AS view_name, count(*) AS n_rows FROM {name}",
            )
            for name in views
        ]
    return reduce(DataFrame.union, (future.result() for future in futures))
