"""Fetch source documents without loading them, to save or reconcile against the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthline.functions.periods import (
    DEFAULT_END,
    DEFAULT_START,
    month_label,
    parse_month_option,
)
from monthline.operators.dedup import keep_first
from monthline.operators.payloads import explode_periods, parse_responses
from monthline.operators.requests import with_request_columns
from monthline.operators.series import (
    MONTH_KEY,
    select_monthly_values,
    filter_usable_rows,
)
from monthline.sources.publisher import Source
from monthline.storage import checkpoint


def extract_documents(source: Source, requests: DataFrame, path: str) -> DataFrame:
    """Fetch and parse one document per request, write them all to Parquet and read them back.

    Valid payloads go to ``<path>/kind=payload``. The rest go to ``<path>/kind=reject``, with the
    reason in ``outcome``. Both partitions are written in one pass, so the source is queried once.
    """
    kind = F.when(F.col("outcome") == "ok", "payload").otherwise("reject")
    documents = parse_responses(source.fetch(requests)).withColumn("kind", kind)
    documents.write.partitionBy("kind").parquet(path)
    return requests.sparkSession.read.schema(documents.schema).parquet(path)


def reconcile(
    catalog: DataFrame,
    source: Source,
    facts: DataFrame,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
) -> DataFrame:
    """Return months where the source and the fact table differ, for successfully fetched series."""
    first_month = parse_month_option(start)
    last_month = parse_month_option(end)
    ranges = catalog.withColumns(
        {"first_month": F.lit(first_month), "last_month": F.lit(last_month)}
    )
    responses = parse_responses(source.fetch(with_request_columns(ranges)))
    documents = checkpoint(
        responses.filter("outcome = 'ok'").select("indicador", "periods")
    )

    in_range = F.col("month_no").between(first_month, last_month)
    source_values = keep_first(
        filter_usable_rows(explode_periods(documents)).filter(in_range),
        MONTH_KEY,
        "entry_pos",
    )
    stored_values = select_monthly_values(facts).filter(in_range)
    difference = (
        F.when(F.isnull("valor_store"), "only_source")
        .when(F.isnull("valor_source"), "only_store")
        .when(F.col("valor_source") != F.col("valor_store"), "changed")
    )
    return (
        source_values.select(*MONTH_KEY, F.col("valor").alias("valor_source"))
        .join(
            stored_values.withColumnRenamed("valor", "valor_store"), MONTH_KEY, "full"
        )
        .withColumns({"periodo": month_label(), "difference": difference})
        .filter(F.isnotnull("difference"))
        .join(documents.select("indicador"), "indicador")
        .select("indicador", "periodo", "difference", "valor_source", "valor_store")
    )
