"""Build the run report's tables, for any number of runs at once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthline.functions.values import is_outlier, is_finite
from monthline.operators import quality
from monthline.operators.dedup import BATCH_KEY
from monthline.operators.lookup import skew_aware_join
from monthline.operators.ordered import number_rows_per_group
from monthline.operators.small import cross_join_runs
from monthline.storage import materialize

# For each check: the failure message, which follows the count, and the success message.
CHECKLIST_MESSAGES = {
    "nulos": ("valores nulos en 'valor'", "Sin valores nulos en columnas críticas"),
    "duplicados": ("registros duplicados eliminados", "Sin registros duplicados"),
    "rangos": ("valores fuera de rango", "Todos los valores dentro del rango esperado"),
}
STRUCTURE_MESSAGE = "%d registros, %d indicadores"


def build_run_records(
    runs: DataFrame, staged: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return each run's duration, status and counts, including failed and empty runs."""
    batch_metrics = quality.compute_batch_metrics(
        quality.compute_series_metrics(quality.deduplicate_and_flag_rows(staged, rules))
    )
    count_cols = ["n_staged", "n_rows", "n_series", "n_outliers"]
    succeeded = F.isnull("failed_phase")
    return (
        runs.join(batch_metrics, "run_id", "left")
        .fillna(0, count_cols)
        .select(
            "run_id",
            "started_at",
            (F.col("ended_at") - F.col("started_at"))
            .cast("bigint")
            .alias("duration_s"),
            F.when(succeeded, "SUCCESS").otherwise("FAILED").alias("estado"),
            "failed_phase",
            *count_cols,
            F.when(succeeded, F.col("n_rows")).otherwise(0).alias("n_loaded"),
        )
    )


def compute_catalog_stats(
    staged: DataFrame, catalog: DataFrame, rules: DataFrame
) -> DataFrame:
    """Compute row and outlier counts, min, max and mean per batch and catalog series, even if absent."""
    series_metrics = quality.compute_series_metrics(
        quality.deduplicate_and_flag_rows(staged, rules)
    )
    expected = cross_join_runs(
        catalog.select("indicador"), staged.select("run_id").distinct()
    )
    return expected.join(series_metrics, ["run_id", "indicador"], "left").select(
        "run_id",
        "indicador",
        F.coalesce("n_rows", F.lit(0)).alias("registros"),
        F.coalesce("n_outliers", F.lit(0)).alias("outliers"),
        "minimo",
        "maximo",
        "promedio",
    )


def list_outliers(staged: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per outlier (not an array), numbered in arrival order per batch and series."""
    group_cols = ["indicador", "run_id"]
    flagged = quality.deduplicate_and_flag_rows(staged, rules).filter("is_outlier")
    outliers = materialize(flagged.select(*group_cols, "pos", "periodo", "valor"))
    outlier_counts = outliers.groupBy(*group_cols).agg(F.count("*").alias("n_outliers"))
    with_counts = skew_aware_join(outliers, outlier_counts, "pos", key=group_cols)
    numbered = number_rows_per_group(with_counts, group_cols, ["pos"], "item_no")
    return numbered.select(
        "run_id", "indicador", "item_no", "periodo", "valor", "n_outliers"
    )


def build_checklist(runs: DataFrame, staged: DataFrame, rules: DataFrame) -> DataFrame:
    """Run four checks on each run's raw staged batch, returning a flag, count and message for each."""
    key_counts = (
        staged.join(rules, "indicador", "left")
        .groupBy(*BATCH_KEY)
        .agg(
            F.count("*").alias("estructura"),
            F.count_if(~is_finite()).alias("nulos"),
            (F.count("*") - 1).alias("duplicados"),
            F.count_if(is_outlier()).alias("rangos"),
        )
    )
    count_cols = ["estructura", *CHECKLIST_MESSAGES]
    batch_counts = key_counts.groupBy("run_id").agg(
        *(F.sum(name).alias(name) for name in count_cols),
        F.count_distinct("indicador").alias("n_series"),
    )
    return build_checklist_from_counts(
        runs.join(batch_counts, "run_id", "left").fillna(0, [*count_cols, "n_series"])
    )


def build_checklist_from_counts(batch_counts: DataFrame) -> DataFrame:
    """Build four checklist rows per ``run_id`` from ``n_series`` and each check's count column."""
    structure_message = F.format_string(STRUCTURE_MESSAGE, "estructura", "n_series")
    items = [_build_checklist_item("estructura", F.lit(True), structure_message)]
    for name, (failure_message, success_message) in CHECKLIST_MESSAGES.items():
        passed = F.col(name) == 0
        message = F.when(passed, success_message).otherwise(
            F.format_string(f"%d {failure_message}", name)
        )
        items.append(_build_checklist_item(name, passed, message))
    return batch_counts.select("run_id", F.inline(F.array(*items)))


def _build_checklist_item(name: str, passed: Column, message: Column) -> Column:
    return F.struct(
        F.lit(name).alias("check_name"),
        passed.alias("ok"),
        F.col(name).alias("n"),
        message.alias("message"),
    )
