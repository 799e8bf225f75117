"""Expressions for series values: parsing, missing values, percent changes and range checks."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The publisher's marker for a value that is not available.
NOT_AVAILABLE = "n.d."
# A monthly change strictly below this percentage is a significant drop.
DROP_THRESHOLD_PCT = -5

_WHITESPACE = " \t\r\n"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:[.,][0-9]*)?|[.,][0-9]+)(?:[eE][+-]?[0-9]+)?"


def is_finite(value: Column | str = "valor") -> Column:
    """Return false for null, NaN and infinite values. Spark orders NaN above infinity."""
    return F.isnotnull(value) & (F.abs(value) < float("inf"))


def finite_or_null(value: Column | str = "valor") -> Column:
    """Replace NaN and infinite values with null."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(F.abs(value) < float("inf"), value)


def parse_number(text_col: str) -> Column:
    """Parse a number with a dot or comma as its decimal separator; null for anything else.

    The pattern is needed because a plain cast also accepts ``NaN``, ``inf``, ``1d`` and ``0x1p3``.
    """
    is_well_formed = F.col(text_col).rlike(
        rf"\A[{_WHITESPACE}]*{_DECIMAL_PATTERN}[{_WHITESPACE}]*\z"
    )
    number = F.replace(text_col, F.lit(","), F.lit(".")).try_cast("double")
    return F.when(is_well_formed, finite_or_null(number))


def number_status(text_col: str, number_col: str) -> Column:
    """Return the parse status: 'ok', 'empty', 'not_available' or 'junk'."""
    trimmed = F.coalesce(F.btrim(text_col, F.lit(_WHITESPACE)), F.lit(""))
    return (
        F.when(F.isnotnull(number_col), "ok")
        .when(trimmed == "", "empty")
        .when(trimmed == NOT_AVAILABLE, "not_available")
        .otherwise("junk")
    )


def ratio_pct_change(value: Column | str, base: Column | str) -> Column:
    """Compute percent change as ``(value / base - 1) * 100``; null if base is null or zero."""
    return (F.try_divide(value, base) - 1) * 100


def diff_pct_change_sql(value: str, base: str) -> str:
    return f"try_divide({value} - {base}, {base}) * 100"


def diff_pct_change(value: str, base: str) -> Column:
    """Compute percent change as ``(value - base) / base * 100``; null if base is null or zero.

    Alerts use this form: from 100 to 95 it gives exactly -5, whereas :func:`ratio_pct_change` gives
    -5.000000000000004 and would cross the threshold.
    """
    return F.expr(diff_pct_change_sql(value, base))


def out_of_range_sql(value: str = "valor") -> str:
    out_of_bounds = f"{value} < limite_inferior OR {value} > limite_superior"
    return f"(({out_of_bounds}) AND abs({value}) < double('inf'))"


def is_outlier(value: str = "valor") -> Column:
    """Check whether a value is outside its row's bounds; false if it is missing or unbounded."""
    return F.expr(f"coalesce({out_of_range_sql(value)}, false)")
