"""Disproportionality screening of (exposure, event) pairs over reports.

The proportional reporting ratio compares how often an event is reported with an
exposure against how often it is reported with every other exposure, from the 2x2 table
of report counts; the chi-square statistic of that table and a screening flag come with
it. Every count is a grouped aggregate with map-side combining; the only broadcast is the
one-row total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Screening thresholds of a disproportionality signal: reports, PRR and chi-square.
SIGNAL_MIN_REPORTS = 3
SIGNAL_MIN_PRR = 2.0
SIGNAL_MIN_CHI2 = 4.0


def disproportionality(exposures: DataFrame, events: DataFrame, exposure: str, event: str) -> DataFrame:
    """PRR, chi-square and screening flag of each (exposure, event) pair over reports.

    ``exposures`` and ``events`` hold distinct ``(report, value)`` rows with the report
    id in column ``report``. Only reports with at least one exposure and one event are
    counted. For a pair, ``reports`` (a) have both, ``exposure_reports`` (a + b) the
    exposure, ``event_reports`` (a + c) the event, ``total_reports`` (a + b + c + d) any.
    PRR = (a / (a + b)) / (c / (c + d)); null where c is 0, which counts as above any threshold.
    """
    exposures = exposures.join(events.select("report").distinct(), "report", "left_semi")
    events = events.join(exposures.select("report").distinct(), "report", "left_semi")
    total = exposures.agg(F.count_distinct("report").alias("total_reports"))
    per_exposure = exposures.groupBy(exposure).agg(F.count(F.lit(1)).alias("exposure_reports"))
    per_event = events.groupBy(event).agg(F.count(F.lit(1)).alias("event_reports"))
    pairs = exposures.join(events, "report").groupBy(exposure, event).agg(F.count(F.lit(1)).alias("reports"))
    t = pairs.join(per_exposure, exposure).join(per_event, event).crossJoin(F.broadcast(total))
    a = F.col("reports").cast("double")
    b = (F.col("exposure_reports") - F.col("reports")).cast("double")
    c = (F.col("event_reports") - F.col("reports")).cast("double")
    d = (F.col("total_reports") - F.col("exposure_reports") - F.col("event_reports") + F.col("reports")).cast("double")
    prr = (a / (a + b)) / (c / (c + d))
    n = a + b + c + d
    chi2 = n * F.pow(a * d - b * c, 2) / ((a + b) * (c + d) * (a + c) * (b + d))
    out = t.select(
        exposure,
        event,
        "reports",
        "exposure_reports",
        "event_reports",
        "total_reports",
        F.when(c > 0, prr).alias("prr"),
        F.when(((a + b) * (c + d) * (a + c) * (b + d)) > 0, chi2).alias("chi_square"),
    )
    flag = (
        (F.col("reports") >= SIGNAL_MIN_REPORTS)
        & F.coalesce(F.col("prr") >= SIGNAL_MIN_PRR, F.col("event_reports") == F.col("reports"))
        & (F.coalesce(F.col("chi_square") >= SIGNAL_MIN_CHI2, F.lit(False)))
    )
    return out.withColumn("signal", flag)
