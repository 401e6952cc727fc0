"""Report dates written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two layouts of vaccine report dates: zero-padded month/day/four-digit year, and
# month-day-two-digit year, where a two-digit year always means 20yy.
SLASH_LAYOUT = r"^\d{2}/\d{2}/\d{4}$"
DASH_LAYOUT = r"^\d{2}-\d{2}-\d{2}$"


def report_date(c: Column | str) -> Column:
    """Parse ``MM/DD/YYYY`` or ``MM-DD-YY`` text to a date.

    Null, any other layout and impossible days (such as 02/30/2018) give null. Parsing
    is strict: ``try_to_date`` rejects impossible days, and the layout is checked first
    so lenient forms such as ``1/2/2018`` are not accepted.
    """
    c = F.col(c) if isinstance(c, str) else c
    return (
        F.when(c.rlike(SLASH_LAYOUT), F.try_to_date(c, "MM/dd/yyyy"))
        .when(c.rlike(DASH_LAYOUT), F.try_to_date(c, "MM-dd-yy"))
        .otherwise(F.lit(None).cast("date"))
    )
