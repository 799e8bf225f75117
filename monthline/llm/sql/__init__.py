"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

from importlib import resources


def get_query_sql(name: str) -> str:
    """Return the SQL for a query, which expects views named after the input tables."""
    return (resources.files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
