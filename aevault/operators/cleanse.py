"""Cleansing of the vaccine adverse-event and vaccination tables.

Each stage maps one row to one row with native column expressions; the three event
stages fuse into one projection and run in the same stage as the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aevault.functions.flags import fill_false, presence_flag, tristate

# Outcome flags where a missing value means "no".
OUTCOME_FLAGS = ("died", "l_threat", "ofc_visit", "er_visit", "er_ed_visit", "hospital", "x_stay", "disable")

# Codes written where funding, route or site is not reported.
UNKNOWN_CODES = {"v_fundby": "UNK", "vax_route": "UN", "vax_site": "UN"}


def recovery_to_boolean(df: DataFrame) -> DataFrame:
    """Stage 1: ``recovd`` Y/N to true/false; U, null and other text to null."""
    return df.withColumn("recovd", tristate(F.col("recovd").cast("string")))


def birth_defect_to_boolean(df: DataFrame) -> DataFrame:
    """Stage 2: ``birth_defect`` Y to true, null to false, other text to null."""
    return df.withColumn("birth_defect", presence_flag(F.col("birth_defect").cast("string")))


def fill_outcome_flags(df: DataFrame, flags=OUTCOME_FLAGS) -> DataFrame:
    """Stage 3: null outcome flags become false."""
    return df.withColumns({f: fill_false(f) for f in flags})


EVENT_STAGES = (
    ("recovery", recovery_to_boolean),
    ("birth_defect", birth_defect_to_boolean),
    ("outcome_flags", fill_outcome_flags),
)


def cleanse_events(event: DataFrame) -> DataFrame:
    """All three event stages, in order.

    Cleansing a cleansed table changes nothing: a code column that is already boolean
    skips its conversion, and filling nulls with false is idempotent.
    """
    for name, stage in EVENT_STAGES:
        column = {"recovery": "recovd", "birth_defect": "birth_defect"}.get(name)
        if column and dict(event.dtypes).get(column) == "boolean":
            continue
        event = stage(event)
    return event


def fill_unknown_codes(vaccination: DataFrame, defaults=None) -> DataFrame:
    """Null funding, route and site become their unknown codes; other values stay."""
    return vaccination.fillna(dict(defaults or UNKNOWN_CODES))
