"""Checks for fact table constraints, which Parquet does not enforce."""

from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthline.functions.values import finite_or_null
from monthline.schemas import FACT_KEY, LENGTH_LIMITS


def row_rules() -> dict[str, Column]:
    """Map each row-level rule to a non-null predicate that is true when the rule is violated."""
    null_checks = {f"null_{name}": F.isnull(name) for name in FACT_KEY}
    length_checks = {
        f"long_{name}": F.expr(f"coalesce(char_length({name}) > {limit}, false)")
        for name, limit in LENGTH_LIMITS.items()
    }
    return null_checks | length_checks


def violates_constraint() -> Column:
    """Return whether a row has a null key or a string that exceeds its length limit."""
    return reduce(or_, row_rules().values())


def first_violated_rule() -> Column:
    """Return the name of the first rule that the row violates, or null."""
    return F.coalesce(
        *(F.when(is_violated, rule) for rule, is_violated in row_rules().items())
    )


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite doubles with null, since the table stores only finite numbers."""
    return df.withColumns(
        {name: finite_or_null(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def constraint_violations(staged: DataFrame) -> DataFrame:
    """Count violations per batch and rule, and flag whether each batch can be written."""
    rules = row_rules()
    key_violations = staged.groupBy("run_id", *FACT_KEY).agg(
        *(F.count_if(is_violated).alias(rule) for rule, is_violated in rules.items()),
        F.greatest(F.expr("count(indicador, periodo)") - 1, F.lit(0)).alias(
            "repeated_key"
        ),
    )
    rule_names = [*rules, "repeated_key"]
    return (
        key_violations.groupBy("run_id")
        .agg(*(F.sum(name).alias(name) for name in rule_names))
        .withColumn("accepted", reduce(add, map(F.col, rule_names)) == 0)
        .unpivot(["run_id", "accepted"], rule_names, "rule", "n_violations")
        .select("run_id", "rule", "n_violations", "accepted")
    )
