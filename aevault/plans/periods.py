"""Report periods."""

from __future__ import annotations

import datetime as dt

# Default report period: calendar year 2018, both ends included.
DEFAULT_PERIOD = (dt.date(2018, 1, 1), dt.date(2018, 12, 31))
# Default country of drug events.
DEFAULT_COUNTRY = "US"


def as_period(period) -> tuple[dt.date, dt.date]:
    lo, hi = period
    lo = dt.date.fromisoformat(lo) if isinstance(lo, str) else lo
    hi = dt.date.fromisoformat(hi) if isinstance(hi, str) else hi
    return lo, hi
