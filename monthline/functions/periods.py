"""Conversions between the three month representations.

* A *label* is the format used by the publisher and the fact table: ``Ene.2020``.
* A *request month* is the format used to request a date range: ``2020-1``.
* A *month number* is ``year * 12 + month - 1``. Jobs use these because labels do not sort
  in calendar order and an integer is cheap to shuffle, subtract and aggregate.

The ``*_sql`` functions return SQL text, so that the published views share these definitions.
"""

import re
from datetime import datetime
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

# The publisher's Spanish abbreviations, January to December.
MONTH_NAMES = (
    "Ene",
    "Feb",
    "Mar",
    "Abr",
    "May",
    "Jun",
    "Jul",
    "Ago",
    "Sep",
    "Oct",
    "Nov",
    "Dic",
)

# Default date range for a load.
DEFAULT_START = "2020-1"
DEFAULT_END = "2025-12"

# "label" sorts months lexicographically, so Abr.2025 comes before Ene.2020. It exists to reproduce
# figures from systems that sorted that way.
SortOrder = Literal["calendar", "label"]

_YEAR_PATTERN = "[1-9][0-9][0-9][0-9]"
_REQUEST_MONTH_PATTERN = f"({_YEAR_PATTERN})-(0?[1-9]|1[0-2])"


def order_column(order: SortOrder) -> str:
    """Return the name of the sort column for the given order."""
    if order not in ("calendar", "label"):
        raise ValueError(f"order must be 'calendar' or 'label', not {order!r}")
    return "month_no" if order == "calendar" else "periodo"


def is_label_sql(label: str = "periodo") -> str:
    return rf"{label} RLIKE r'\A(?:{'|'.join(MONTH_NAMES)})\.{_YEAR_PATTERN}\z'"


def valid_label_month_sql(label: str = "periodo") -> str:
    """Return SQL for the month number of an already validated label."""
    month = f"find_in_set(substr({label}, 1, 3), '{','.join(MONTH_NAMES)}')"
    return f"(try_cast(substr({label}, 5) AS INT) * 12 + {month} - 1)"


def label_month_sql(label: str = "periodo") -> str:
    """Return SQL that converts a label to a month number, or to null if it is invalid."""
    return f"CASE WHEN {is_label_sql(label)} THEN {valid_label_month_sql(label)} END"


def label_year_sql(label: str = "periodo") -> str:
    """Return SQL that extracts the year after a label's only dot, even if the month is invalid."""
    has_year = rf"{label} RLIKE r'\A[^.]*\.{_YEAR_PATTERN}\z'"
    return f"CASE WHEN {has_year} THEN try_cast(right({label}, 4) AS INT) END"


def first_day_sql(month_no: str = "month_no") -> str:
    return f"make_date(int({month_no} div 12), {month_no} % 12 + 1, 1)"


def month_label_sql(month_no: str = "month_no") -> str:
    names = ", ".join(f"'{name}'" for name in MONTH_NAMES)
    return f"concat(get(array({names}), {month_no} % 12), '.', {month_no} div 12)"


def is_label(label: str = "periodo") -> Column:
    """Check whether the label matches ``Mmm.YYYY`` exactly; false for null."""
    return F.expr(f"coalesce({is_label_sql(label)}, false)")


def label_month(label: str = "periodo") -> Column:
    """Convert a label to a month number; null if the label is invalid."""
    return F.expr(label_month_sql(label))


def label_year(label: str = "periodo") -> Column:
    """Extract the year from a label, even if its month is invalid."""
    return F.expr(label_year_sql(label))


def label_rejection_reason(label: str = "periodo") -> Column:
    """Return the rejection reason: 'null', 'format', 'year' or 'month'. Null for a valid label."""
    return (
        F.when(is_label(label), None)
        .when(F.isnull(label), "null")
        .when(~F.col(label).rlike(r"\A[^.]*\.[^.]*\z"), "format")
        .when(label_year(label).isNull(), "year")
        .otherwise("month")
    )


def first_day(month_no: str = "month_no") -> Column:
    """Return the first day of the month as a date."""
    return F.expr(first_day_sql(month_no))


def month_label(month_no: str = "month_no") -> Column:
    """Format a month number as a label such as ``Ene.2020``."""
    return F.expr(month_label_sql(month_no))


def year_of(month_no: str = "month_no") -> Column:
    return F.expr(f"int({month_no} div 12)")


def month_of_year(month_no: str = "month_no") -> Column:
    """Return the zero-based month of the year (0 for January, 11 for December)."""
    return F.expr(f"{month_no} % 12")


def date_to_month_number(date_col: str) -> Column:
    """Convert a date or timestamp column to a month number."""
    return F.expr(f"year({date_col}) * 12 + month({date_col}) - 1")


def format_request_month(month_no: Column) -> Column:
    """Format a month number as unpadded ``YYYY-M``."""
    year = F.floor(month_no / 12)
    month = month_no % 12 + 1
    return F.concat(year.cast("string"), F.lit("-"), month.cast("string"))


def parse_request_month(text_col: str) -> Column:
    """Parse a ``YYYY-M`` or ``YYYY-MM`` column into a month number; null for anything else."""
    year = F.substring(text_col, 1, 4).try_cast("int")
    month = F.substring(text_col, 6, 2).try_cast("int")
    return F.when(
        F.col(text_col).rlike(rf"\A{_REQUEST_MONTH_PATTERN}\z"), year * 12 + month - 1
    )


def month_after_watermark(watermark_col: str) -> Column:
    """Return the month after a series' watermark, or the default start if it has none."""
    return F.coalesce(
        F.col(watermark_col) + 1, F.lit(parse_month_option(DEFAULT_START))
    )


def parse_month_option(text: str) -> int:
    """Parse a ``YYYY-M`` option into a month number."""
    match = re.fullmatch(_REQUEST_MONTH_PATTERN, text)
    if match is None:
        raise ValueError(f"expected a month such as 2020-1, not {text!r}")
    return int(match[1]) * 12 + int(match[2]) - 1


def to_timestamp_ntz(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal that is independent of the session time zone."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")
