"""Synthetic document builders and reference implementations for the operator tests."""

import random
from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Names that collide with the operators' intermediate columns.
COLLIDING_COLUMNS = "row key node words line lines spans possible cell draw _hash _block count a.b".split()


def documents(spark, texts: Sequence) -> DataFrame:
    """Build a documents DataFrame from (id, text) pairs or from texts, assigning IDs from 0."""
    rows = [
        text if isinstance(text, tuple) else (n, text) for n, text in enumerate(texts)
    ]
    return table(spark, rows, "doc_id long, text string")


def table(spark, rows: Sequence[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(spark.createDataFrame(rows, schema).toArrow())


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in COLLIDING_COLUMNS))


def colliding_columns_preserved(rows: list[dict]) -> bool:
    return bool(rows) and all(
        row[name] == name for row in rows for name in COLLIDING_COLUMNS
    )


def records(df: DataFrame, order_by: str = "doc_id") -> list[dict]:
    """Collect the rows as dicts, sorted by `order_by` with nulls first."""
    rows = df.toArrow().to_pylist()
    return sorted(rows, key=lambda row: (row[order_by] is not None, row[order_by]))


def random_text(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def label_connected_components(items: Sequence, has_edge: Callable) -> list[int]:
    """Label each item with the smallest index in its connected component."""
    labels = list(range(len(items)))
    for a, b in combinations(range(len(items)), 2):
        if labels[a] != labels[b] and has_edge(items[a], items[b]):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels
