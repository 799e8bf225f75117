"""Detect likely typos that pass validation in series names, period labels and decimal points."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthline.functions.periods import MONTH_NAMES, is_label, month_label
from monthline.operators.lookup import skew_aware_join
from monthline.operators.series import series_month_window, filter_usable_rows
from monthline.storage import materialize

# Spanish letters with diacritics and their ASCII equivalents.
ACCENTED, PLAIN = "áéíóúüñ", "aeiouun"
# Lowercase month abbreviations that may appear in a mistyped label: Spanish, with both spellings of
# September, and the English ones that differ.
MONTH_SPELLINGS = {name.lower(): number for number, name in enumerate(MONTH_NAMES, 1)}
MONTH_SPELLINGS |= {"set": 9, "jan": 1, "apr": 4, "aug": 8, "dec": 12}


def _normalize_name(column: str) -> Column:
    """Lowercase a name, strip its accents and trim surrounding spaces."""
    return F.trim(
        F.regexp_replace(F.translate(F.lower(column), ACCENTED, PLAIN), r"\p{M}", "")
    )


def find_name_variants(staged: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find uncatalogued staged names matching a catalog name except for case, accents or padding.

    Keys are matched exactly, so each variant would be loaded as a separate series. ``catalog_name``
    is the first in sort order of the ``n_candidates`` matching catalog names.
    """
    normalized_catalog = catalog.groupBy(
        _normalize_name("indicador").alias("folded")
    ).agg(F.min("indicador").alias("catalog_name"), F.count("*").alias("n_candidates"))
    return (
        staged.groupBy("indicador")
        .agg(F.count("*").alias("n_rows"), F.max("run_id").alias("last_run_id"))
        .join(catalog, "indicador", "left_anti")
        .withColumn("folded", _normalize_name("indicador"))
        .join(normalized_catalog, "folded")
        .select("indicador", "catalog_name", "n_candidates", "n_rows", "last_run_id")
    )


def _infer_month_number(column: str) -> Column:
    """Infer the month number from a label such as ``jun2021p``, ``2021-06`` or ``M6.2021``.

    Two-digit years are not parsed because they could also be days.
    """
    normalized_label = F.lower(
        F.translate(column, "０１２３４５６７８９", "0123456789")
    )
    dotted_pattern = r"(?s)\A\s*(?:[0-9]{1,2}\.)?(?:([a-z]{3})\.?|m([0-9]{1,2})\.)([0-9]{4})(?:[^0-9].*)?\z"
    dashed_pattern = r"\A\s*([0-9]{4})-([0-9]{1,2})\s*\z"

    def extract_int(pattern: str, group: int) -> Column:
        return F.nullif(
            F.regexp_extract(normalized_label, pattern, group), F.lit("")
        ).cast("int")

    month_lookup = F.map_from_arrays(
        F.lit([*MONTH_SPELLINGS]), F.lit([*MONTH_SPELLINGS.values()])
    )
    month_from_name = F.try_element_at(
        month_lookup, F.regexp_extract(normalized_label, dotted_pattern, 1)
    )
    month = F.coalesce(
        month_from_name, extract_int(dotted_pattern, 2), extract_int(dashed_pattern, 2)
    )
    year = F.coalesce(extract_int(dotted_pattern, 3), extract_int(dashed_pattern, 1))
    return F.when(month.between(1, 12) & (year >= 1000), year * 12 + month - 1)


def suggest_label_repairs(facts: DataFrame) -> DataFrame:
    """Suggest corrected labels for stored rows excluded from all analyses by an invalid label.

    The status is 'unreadable' if there is no suggestion, 'taken' if the series already has that
    month, 'contested' if another invalid label maps to it, and 'free' if the row can be relabelled.
    """
    join_keys = ["indicador", "periodo_suggested"]
    invalid = materialize(
        facts.filter(~is_label())
        .withColumn("month_no", _infer_month_number("periodo"))
        .select("id", "indicador", "periodo", month_label().alias("periodo_suggested"))
    )
    existing_keys = facts.select(
        "indicador", F.col("periodo").alias("periodo_suggested")
    )
    conflicts = existing_keys.join(invalid, join_keys, "left_semi").withColumn(
        "is_taken", F.lit(True)
    )
    suggestion_counts = (
        invalid.groupBy(*join_keys).count().join(conflicts, join_keys, "left")
    )
    status = (
        F.when(F.isnull("periodo_suggested"), "unreadable")
        .when(F.col("is_taken"), "taken")
        .when(F.col("count") > 1, "contested")
        .otherwise("free")
    )
    repairs = skew_aware_join(invalid, suggestion_counts, "id", "left", join_keys)
    return repairs.select(*invalid.columns, status.alias("status"))


def find_decimal_shift_errors(
    facts: DataFrame, tolerance: float = 0.25, window_radius: int = 6
) -> DataFrame:
    """Find values within ``tolerance`` of both neighbours once rescaled by a power of ten.

    Tenfold changes are normal near zero, so a value is skipped if at least a quarter of the other
    values within ``window_radius`` rows are zero or have the opposite sign.
    """
    window = series_month_window()
    nearby_signs = F.collect_list(F.signum("valor")).over(
        window.rowsBetween(-window_radius, window_radius)
    )
    neighbour_columns = {
        "before": F.lag("valor").over(window),
        "after": F.lead("valor").over(window),
        "signs": nearby_signs,
    }
    has_stable_sign = F.expr(
        "4 * size(array_remove(signs, signum(valor))) < size(signs) - 1"
    )
    matches_previous, matches_next = (
        F.abs(F.try_divide("valor_suggested", neighbour) - 1) < tolerance
        for neighbour in ("before", "after")
    )
    return (
        filter_usable_rows(facts)
        .select("id", "indicador", "month_no", "valor")
        .withColumns(neighbour_columns)
        .withColumn(
            "places", F.expr("round(log10(try_divide(2 * valor, before + after)))")
        )
        .withColumn("valor_suggested", F.expr("try_divide(valor, pow(10, places))"))
        .filter(
            (F.col("places") != 0) & matches_previous & matches_next & has_stable_sign
        )
        .withColumns({"periodo": month_label(), "places": F.col("places").cast("int")})
        .select("id", "indicador", "periodo", "valor", "places", "valor_suggested")
    )
