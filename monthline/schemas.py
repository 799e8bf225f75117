"""Schemas of the input tables and the fact table, as mappings of column name to SQL type."""

from pyspark.sql import DataFrame, SparkSession

Columns = dict[str, str]

SERIES_CATALOG: Columns = {
    "indicador": "string",
    "codigo": "string",
    "economia": "string",
    "concepto": "string",
}
RANGE_RULES: Columns = {
    "indicador": "string",
    "limite_inferior": "double",
    "limite_superior": "double",
}
LOAD_RUNS: Columns = {
    "run_id": "bigint",
    "started_at": "timestamp_ntz",
    "ended_at": "timestamp_ntz",
    "modo": "string",
    "inicio": "string",
    "fin": "string",
    "indicadores": "array<string>",
}
API_RESPONSES: Columns = {
    "response_id": "bigint",
    "indicador": "string",
    "codigo": "string",
    "inicio": "string",
    "fin": "string",
    "fetched_at": "timestamp_ntz",
    "http_status": "int",
    "body": "string",
}
# Columns required to validate and load a batch.
BATCH: Columns = {
    "indicador": "string",
    "periodo": "string",
    "valor": "double",
    "nombre_api": "string",
    "fecha_carga": "timestamp_ntz",
}
STAGED_ROWS: Columns = {"pos": "bigint", "run_id": "bigint", **BATCH}
DATED_READINGS: Columns = {
    "reading_id": "bigint",
    "indicador": "string",
    "observed_at": "timestamp_ntz",
    "valor": "double",
}
FACTS: Columns = {
    "id": "bigint",
    "indicador": "string",
    "periodo": "string",
    "valor": "double",
    "nombre_api": "string",
    "variacion_pct": "double",
    "media_movil_3m": "double",
    "fecha_carga": "timestamp_ntz",
}
# Legacy fact table schema, without the two derived columns.
PLAIN_FACTS: Columns = {"id": "bigint", **BATCH}

FACT_KEY = ["indicador", "periodo"]
# Maximum lengths of the fact table's string columns, in characters.
LENGTH_LIMITS = {"indicador": 100, "periodo": 20, "nombre_api": 300}


def to_ddl(columns: Columns) -> str:
    return ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())


def column_list(columns: Columns, existing_columns: list[str]) -> list[str]:
    """Build SQL casts for the declared columns, using typed nulls for missing ones."""
    return [
        f"CAST({name if name in existing_columns else 'NULL'} AS {sql_type}) AS {name}"
        for name, sql_type in columns.items()
    ]


def conform(df: DataFrame, columns: Columns) -> DataFrame:
    """Select and cast the declared columns in order, adding any missing from ``df`` as nulls."""
    return df.selectExpr(*column_list(columns, df.columns))


def empty_dataframe(spark: SparkSession, columns: Columns) -> DataFrame:
    return spark.sql(f"SELECT {', '.join(column_list(columns, []))} WHERE false")
