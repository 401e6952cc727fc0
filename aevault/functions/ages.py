"""Patient ages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Divisors turning an age in each reported unit into years; DEC (decades) multiplies by 10
# and YR is unchanged.
UNIT_DIVISORS = {"MON": 12.0, "WK": 52.14, "DY": 365.0, "HR": 8760.0}
KNOWN_UNITS = ("YR", "MON", "WK", "DY", "HR", "DEC")


def round_half_away(c: Column | str) -> Column:
    """Round to the nearest whole number, halves away from zero, as a bigint."""
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c, 0).cast("bigint")


def age_in_years(age: Column | str, unit: Column | str) -> Column:
    """Whole years from an age and its unit; null for a null age or an unknown unit.

    Divisions are true divisions by double literals, then floored, so 23 months is 1 and
    8760 hours is 1.
    """
    age = F.col(age) if isinstance(age, str) else age
    unit = F.col(unit) if isinstance(unit, str) else unit
    years = F.when(unit == "YR", age)
    for code, divisor in UNIT_DIVISORS.items():
        years = years.when(unit == code, F.floor(age.cast("double") / F.lit(divisor)))
    years = years.when(unit == "DEC", age * 10)
    return years.cast("bigint")


def has_known_unit(unit: Column | str) -> Column:
    unit = F.col(unit) if isinstance(unit, str) else unit
    return unit.isin(*KNOWN_UNITS)
