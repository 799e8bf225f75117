"""Parse the publisher's API responses into long-format rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthline.functions.documents import parse_document
from monthline.functions.periods import SortOrder, is_label, label_month, order_column
from monthline.functions.values import number_status, parse_number
from monthline.operators.enrich import enrich_where
from monthline.session import task_count
from monthline.storage import materialize


def latest_responses(
    responses: DataFrame, series: DataFrame | None = None
) -> DataFrame:
    """Return the latest status and body for each series, optionally limited to ``series``.

    Responses are selected by id alone, to avoid sorting the bodies of the other responses.
    """
    latest_ids = responses.groupBy("indicador").agg(
        F.max("response_id").alias("response_id")
    )
    if series is not None:
        latest_ids = latest_ids.join(series, "indicador", "left_semi")
    latest = responses.join(
        materialize(latest_ids.select("response_id")), "response_id", "left_semi"
    )
    return latest.select("indicador", "http_status", "body")


def repartition_documents(documents: DataFrame, key: str) -> DataFrame:
    """Repartition documents by a unique key into a fixed number of partitions.

    They compress so well that adaptive execution, which coalesces by size, would leave cores idle.
    """
    return documents.repartition(task_count(documents.sparkSession), key)


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace each ``body`` with its ``outcome``, its title and its ``periods``.

    The outcome is one of 'ok', 'no_response', 'http_error', 'bad_json' or 'no_periods'. Title
    and periods are null unless it is 'ok'.
    """
    status = F.col("http_status")
    document = F.when(status < 400, parse_document(F.col("body")))
    outcome = (
        F.when(status.isNull(), "no_response")
        .when(status >= 400, "http_error")
        .when(F.isnull("document"), "bad_json")
        .when(F.isnull("document.periods"), "no_periods")
        .otherwise("ok")
    )
    title = F.when(
        F.isnotnull("document.periods"), F.get("document.config.series", 0)["name"]
    )
    return (
        # Filters cannot be pushed through a generator, so no body is parsed a second time.
        responses.withColumn("document", F.explode(F.array(document)))
        .select(
            "*", outcome.alias("outcome"), title.alias("nombre_api"), "document.periods"
        )
        .drop("body", "document")
    )


def explode_periods(documents: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode ``periods`` into one row per entry, with its position, label, raw and parsed value.

    With ``keep_empty``, a document without entries yields one row in which those are null.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    return (
        documents.select("*", explode("periods").alias("entry_pos", "entry"))
        .withColumns(
            {"periodo": F.col("entry.name"), "valor_texto": F.get("entry.values", 0)}
        )
        .withColumn("valor", parse_number("valor_texto"))
        .drop("periods", "entry")
    )


def extraction_outcomes(documents: DataFrame) -> DataFrame:
    """Return each series' fetch outcome and its entry count before any cleaning."""
    n_periods = F.array_size("periods").cast("bigint").alias("n_periods")
    return documents.select("indicador", "codigo", "outcome", n_periods, "nombre_api")


def extracted_counts(responses: DataFrame) -> DataFrame:
    """Count the responses, successful responses, entries and usable entries per series."""
    documents = parse_responses(responses)
    is_first_row = F.coalesce("entry_pos", F.lit(0)) == 0
    return (
        explode_periods(documents, keep_empty=True)
        .groupBy("indicador")
        .agg(
            F.count_if(is_first_row).alias("n_responses"),
            F.count_if(is_first_row & (F.col("outcome") == "ok")).alias("n_good"),
            F.count("entry_pos").alias("n_entries"),
            F.count_if(is_label() & F.isnotnull("valor")).alias("n_usable"),
        )
    )


def flatten_responses(responses: DataFrame) -> DataFrame:
    """Return one row per entry of each successful response, with its value's parse status."""
    return explode_periods(parse_responses(responses)).select(
        "response_id",
        "entry_pos",
        "indicador",
        "periodo",
        "valor_texto",
        "valor",
        "nombre_api",
        number_status("valor_texto", "valor").alias("status"),
    )


def transform_responses(
    responses: DataFrame, order: SortOrder = "calendar"
) -> DataFrame:
    """Clean and enrich each successful response independently.

    Non-numeric entries are dropped first. Duplicate labels are kept, in arrival order. Rows with
    an invalid label are also kept, but excluded from the derived columns. Only the compact
    documents are shuffled; the windows need no further shuffle.
    """
    entries = (
        explode_periods(
            parse_responses(repartition_documents(responses, "response_id"))
        )
        .filter(F.isnotnull("valor"))
        .withColumn("month_no", label_month())
    )
    enriched = enrich_where(
        entries,
        F.isnotnull("month_no"),
        row_id="entry_pos",
        group="response_id",
        order=[order_column(order), "entry_pos"],
    )
    return enriched.select(
        "response_id",
        "entry_pos",
        "indicador",
        "periodo",
        "valor",
        "nombre_api",
        F.col("fetched_at").alias("fecha_carga"),
        "variacion_pct",
        "media_movil_3m",
    )
