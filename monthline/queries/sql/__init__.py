"""DuckDB SQL reference implementations of the queries, over views named after the input tables.

These statements favour readability over scalability. They document each result and serve as its
test oracle.
"""

from importlib import resources


def names() -> list[str]:
    filenames = (path.name for path in resources.files(__name__).iterdir())
    return sorted(
        name[:-4] for name in filenames if name.endswith(".sql") and name[0] != "_"
    )


def statement(name: str) -> str:
    """Return a query's reference SQL, prefixed with the shared definitions it may use."""
    folder = resources.files(__name__)
    shared_sql = (folder / "_terms.sql").read_text(encoding="utf-8")
    query_sql = (folder / f"{name}.sql").read_text(encoding="utf-8")
    load_sql = (folder / "_table_after_load.sql").read_text(encoding="utf-8")
    return f"{shared_sql}SELECT * FROM (\n{query_sql.replace('{table_after_load}', load_sql)})"
