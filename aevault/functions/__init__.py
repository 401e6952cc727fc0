"""Column functions: date layouts, flag codes and age units, all native Spark expressions."""

from aevault.functions.ages import age_in_years, round_half_away
from aevault.functions.dates import report_date
from aevault.functions.flags import fill_false, presence_flag, tristate, y_flag

__all__ = [
    "age_in_years",
    "fill_false",
    "presence_flag",
    "report_date",
    "round_half_away",
    "tristate",
    "y_flag",
]
