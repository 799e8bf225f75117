"""Helpers that let operators process documents with arbitrary additional columns."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from monthline.functions.workers import shipped


def document_key() -> Column:
    """Return a key that identifies a document even if ids are null or duplicated. Keys sort by id."""
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash")
    )


def pack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct and add the given working columns beside it."""
    working_cols = (column.alias(name) for name, column in columns.items())
    return df.select(F.struct("*").alias("row"), *working_cols)


def unpack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Restore the original columns from the ``row`` struct, adding or replacing the given ones."""
    row = F.col("row")
    for name, column in columns.items():
        row = row.withField(name, column)
    return df.select(row.alias("row")).select("row.*")


def evaluate_once(**columns: Column) -> Column:
    """Wrap columns for ``select`` so that they are evaluated exactly once per row.

    Spark would otherwise inline an expensive expression into downstream filters, or defer it until
    after an ``explode`` and recompute it for every element.
    """
    return F.inline(
        F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    )


@shipped
def for_each_value(
    func_factory: Callable[[], Callable], return_type: pa.DataType
) -> Callable[..., Column]:
    """Build an element-wise Arrow UDF from the function that ``func_factory`` returns once per task.

    Input values are converted to Python objects one at a time to limit memory use for long texts.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            yield pa.array([func(value.as_py()) for value in batch], return_type)

    return F.arrow_udf(apply, from_arrow_type(return_type))
