"""Full-table maintenance jobs: backfill derived columns and export the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthline.functions.periods import SortOrder, first_day, month_label
from monthline.operators.enrich import enrich_facts
from monthline.operators.ordered import HOT_GROUP_ROWS, number_rows_per_group
from monthline.operators.series import filter_usable_rows
from monthline.sources.facts import FactTable
from monthline.storage import write_and_read


def backfill_derived(table: FactTable, order: SortOrder = "calendar") -> None:
    """Backfill the derived columns for all history in a single commit."""
    table.commit(
        enrich_facts(table.read(), order),
        table.partitions,
        stamp=table.progress("stamp"),
    )


def union_feeds(facts: DataFrame, staged: DataFrame) -> DataFrame:
    """Union the usable stored and staged rows, keeping duplicates and each row's source ID."""

    def normalize_feed(df: DataFrame, id_column: str, is_staged: bool) -> DataFrame:
        return filter_usable_rows(df).select(
            "indicador",
            "month_no",
            "valor",
            F.lit(is_staged).alias("is_staged"),
            F.col(id_column).alias("source_id"),
        )

    return normalize_feed(facts, "id", False).union(normalize_feed(staged, "pos", True))


def export_sorted(
    facts: DataFrame, staged: DataFrame, path: str, skew_threshold: int = HOT_GROUP_ROWS
) -> DataFrame:
    """Export both feeds to a new folder, sorting each file by series and month, and read it back.

    ``row_no`` is the row number within a series, ordered by month, then feed (stored before
    staged), then arrival order.
    """
    sort_columns = ["month_no", "is_staged", "source_id"]
    numbered = number_rows_per_group(
        union_feeds(facts, staged),
        ["indicador"],
        sort_columns,
        "row_no",
        skew_threshold,
    )
    export_df = numbered.sortWithinPartitions("indicador", "row_no").select(
        "indicador",
        "row_no",
        month_label().alias("periodo"),
        first_day().alias("fecha"),
        "valor",
        F.when(F.col("is_staged"), "staged").otherwise("stored").alias("feed"),
        "source_id",
    )
    return write_and_read(export_df, path)
