"""Import user-supplied rows, which have no associated run or arrival order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthline import schemas
from monthline.concurrency import side_jobs
from monthline.functions.values import finite_or_null
from monthline.operators.constraints import violates_constraint, first_violated_rule
from monthline.operators.validation import ValidationResult, validate
from monthline.sizing import bounded_tasks
from monthline.sources.facts import FactTable


def latest_first_order() -> Column:
    """Build a deduplication sort key: latest load time, then lowest value and title, nulls last."""
    age = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00' - fecha_carga")
    sort_keys = [age, finite_or_null(), F.col("nombre_api")]
    return F.struct(*(field for key in sort_keys for field in (key.isNull(), key)))


def import_rows(
    table: FactTable,
    df: DataFrame,
    rules: DataFrame,
    order_by: Column | str,
    report_dir: str,
) -> ValidationResult:
    """Validate five-column rows as one batch and upsert them into the table with derived columns.

    ``order_by`` determines which duplicate is kept. Nothing is loaded if a finding is critical.
    Rows that violate table constraints are quarantined without blocking the others. ``findings``
    and ``quarantine`` are written as new tables under ``report_dir``.
    """
    validation = validate(df.drop("run_id"), rules, order_by)
    validated = validation.rows.select(*schemas.BATCH)
    quarantined = validated.filter(violates_constraint()).withColumn(
        "reason", first_violated_rule()
    )
    with bounded_tasks(df, rules), side_jobs(table.spark) as submit:
        submit(validation.findings().write.parquet, f"{report_dir}/findings")
        submit(quarantined.write.parquet, f"{report_dir}/quarantine")
        table.create()
        table.upsert(validated.filter(~violates_constraint()), derive=True)
    return validation
