"""Outcome flag codes.

Raw flags hold ``Y`` or nothing. Codes compare exactly: case and spacing differences are
not the expected code. A boolean cast is never used, since it also accepts ``F``, ``t``
and similar text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def y_flag(c: Column | str) -> Column:
    """Staging flag: exactly ``Y`` is true, anything else (null included) is null."""
    c = _col(c)
    return F.when(c == "Y", F.lit(True)).otherwise(F.lit(None).cast("boolean"))


def tristate(c: Column | str) -> Column:
    """Recovery code: ``Y`` true, ``N`` false; ``U``, null and any other text null."""
    c = _col(c)
    return F.when(c == "Y", F.lit(True)).when(c == "N", F.lit(False)).otherwise(F.lit(None).cast("boolean"))


def presence_flag(c: Column | str) -> Column:
    """Presence code: ``Y`` true, null false, any other text null."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(False)).when(c == "Y", F.lit(True)).otherwise(F.lit(None).cast("boolean"))


def fill_false(c: Column | str) -> Column:
    """A nullable boolean with null read as false."""
    return F.coalesce(_col(c).cast("boolean"), F.lit(False))
