"""Sources for the publisher's documents: its API, a directory of files, or an archive table.

Each source takes a DataFrame of requests and adds ``http_status`` and ``body`` columns.
Failures are rows with an error or null status, so one failing series never blocks the others.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthline import schemas
from monthline.operators.payloads import latest_responses, repartition_documents
from monthline.sources import transport
from monthline.storage import Location, materialize

# Timeout for remote requests, which are never retried.
TIMEOUT_SECONDS = 15

_INDEX_SCHEMA = "indicador string, landed_status int, file string"


class Source(Protocol):
    def fetch(self, requests_df: DataFrame) -> DataFrame:
        """Fetch a response for each request. Expects one request per ``indicador``."""


@dataclass(frozen=True)
class ArchiveSource:
    """Serves each series' latest archived response, whether or not it succeeded."""

    responses: DataFrame

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        latest_df = latest_responses(self.responses, requests_df)
        # Response bodies are much larger once decompressed, so they must never be broadcast.
        return repartition_documents(requests_df, "indicador").join(
            latest_df.hint("merge"), "indicador", "left"
        )


@dataclass(frozen=True)
class UrlSource:
    """Fetches ``<base_url>/<request_path>`` on the executors, up to ``connections`` at a time."""

    base_url: str
    connections: int = 8
    timeout: float = TIMEOUT_SECONDS

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        download = partial(
            transport.download, self.base_url.rstrip("/"), timeout=self.timeout
        )
        partitioned_df = requests_df.repartition(self.connections, "indicador")
        # Materialize and repartition the responses so that parsing uses every core.
        return repartition_documents(
            materialize(_fetch_responses(partitioned_df, download, ["request_path"])),
            "indicador",
        )


@dataclass(frozen=True)
class FolderSource:
    """One UTF-8 file per series under ``documents/``, and an ``index`` of statuses and files.

    Executors open files by their indexed paths, which avoids listing the directory.
    """

    base: str

    def land(self, responses_df: DataFrame) -> "FolderSource":
        """Write the body of each series' latest response to a file, byte for byte."""
        base = Location(responses_df.sparkSession, self.base)
        # A digest is a safe file name for any series; its first byte shards files by directory.
        digest = F.sha2("indicador", 256)
        relative_path = F.concat(
            F.substring(digest, 1, 2), F.lit("/"), digest, F.lit(".json")
        )
        (
            repartition_documents(latest_responses(responses_df), "indicador")
            .withColumnRenamed("http_status", "landed_status")
            .withColumn("file", F.when(F.isnotnull("body"), relative_path))
            .mapInArrow(
                partial(transport.write_files, (base / "documents").uri), _INDEX_SCHEMA
            )
            .write.parquet((base / "index").path)
        )
        return self

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        base = Location(requests_df.sparkSession, self.base)
        index_df = base.spark.read.schema(_INDEX_SCHEMA).parquet((base / "index").path)
        joined_df = repartition_documents(requests_df, "indicador").join(
            index_df, "indicador", "left"
        )
        read_document = partial(transport.read_file, (base / "documents").uri)
        return _fetch_responses(
            joined_df, read_document, ["landed_status", "file"]
        ).drop("landed_status", "file")


def _fetch_responses(
    requests_df: DataFrame, fetch_fn: Callable, arg_columns: list[str]
) -> DataFrame:
    columns = dict(requests_df.dtypes) | {"http_status": "int", "body": "string"}
    fetch_batches = partial(transport.answer_all, fetch_fn, arg_columns)
    return requests_df.mapInArrow(fetch_batches, schemas.to_ddl(columns))
