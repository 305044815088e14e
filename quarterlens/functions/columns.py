"""Scalar column functions shared by the jobs. All are built-in Spark expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def coerce_numeric(col: Column) -> Column:
    """Filed text to a double.

    Trailing percent signs are removed without dividing; anything that is not a
    plain decimal number afterwards (empty, free text, ``NaN``, ``1d``, booleans)
    becomes null.
    """
    stripped = F.regexp_replace(col, r"%+$", "")
    return F.when(stripped.rlike(PLAIN_NUMBER), stripped.cast("double"))


def parse_yyyymmdd(col: Column) -> Column:
    """``yyyyMMdd`` text to a date; anything else is null."""
    return F.when(col.rlike(r"^[0-9]{8}$"), F.try_to_date(col, "yyyyMMdd"))


def quarter_end(col: Column) -> Column:
    """Last day of the calendar quarter holding a date."""
    return F.last_day(F.add_months(F.trunc(col, "quarter"), 2))


def latest_quarter_end(col: Column) -> Column:
    """Last quarter end on or before a date."""
    return F.date_sub(F.trunc(F.date_add(col, 1), "quarter"), 1)


def month_boundaries(start: Column, end: Column) -> Column:
    """Calendar month boundaries crossed between two dates; 0 when the end is missing."""
    months = 12 * (F.year(end) - F.year(start)) + F.month(end) - F.month(start)
    return F.coalesce(months, F.lit(0)).cast("int")


def id_from_url(col: Column, start: int = 62, width: int = 8) -> Column:
    """Integer id written at a fixed offset of a URL: the leading digits of the
    ``width`` characters from ``start``; non-numeric gives null."""
    digits = F.regexp_extract(F.substring(col, start, width), r"^([0-9]+)", 1)
    return F.when(digits != "", digits.cast("bigint"))


def normalize_units(value: Column, unit: Column) -> Column:
    """Dollars to thousands and fractions to percent; other units unchanged."""
    return (
        F.when(unit == "USD", value / 1000.0)
        .when(unit == "PURE", value * 100.0)
        .otherwise(value)
    )


def yes_no(cond: Column) -> Column:
    return F.when(cond, F.lit("Yes")).otherwise(F.lit("No"))


def nan_to_null(col: Column) -> Column:
    return F.when(F.isnan(col), None).otherwise(col)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, where ``value`` is computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def total(numbers: Column) -> Column:
    """Sum of an array of doubles."""
    return F.aggregate(numbers, F.lit(0.0), lambda a, x: a + x)


def lagged_products(numbers: Column, lag: Column | int) -> Column:
    """Sum over an array of each element times the one ``lag`` places before it."""
    lag = lag if isinstance(lag, Column) else F.lit(lag)
    rest = F.greatest(F.size(numbers) - lag, F.lit(0))
    return total(F.zip_with(F.slice(numbers, lag + 1, rest), F.slice(numbers, F.lit(1), rest), lambda x, y: x * y))
