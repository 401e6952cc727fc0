"""Streams that keep a state per drug case and per run of deaths.

Both keep their whole result in the state store and rewrite its table with each batch, so
rows may arrive in any order and in batches of any size, and a batch that runs again after
a stop changes nothing. The state grows with the number of cases or runs, not with that of
the rows that arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aevault import schemas
from aevault.plans.risks import ONSET_SQL
from aevault.plans.vaccine import typed_column
from aevault.sources.sinks import replace_table

CURRENT = ("primaryid", "caseversion", "event_dt_num", "sex", "occr_country")


def version_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Drug report versions of ``folder`` as an append-only stream with the declared schema."""
    reader = spark.readStream.schema(schemas.struct(schemas.DRUG_DEMO))
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(folder)


def case_register(versions: DataFrame) -> DataFrame:
    """Each case's current version and its history in brief: number of versions, first and last receipt.

    The current version is the one of the highest ``caseversion``, then the latest FDA date,
    then the highest id. Copies change nothing.
    """
    rank = F.struct("caseversion", "fda_dt_num", "primaryid")
    state = versions.groupBy("caseid").agg(
        F.max_by(F.struct(*CURRENT), rank).alias("current"),
        F.collect_set("primaryid").alias("seen"),
        F.min("fda_dt_num").alias("first_received"),
        F.max("fda_dt_num").alias("last_received"),
    )
    return state.select("caseid", "current.*", F.size("seen").cast("bigint").alias("versions"), "first_received", "last_received")


def death_runs(reports: DataFrame, gap: int = 7, max_delay: int | None = None) -> DataFrame:
    """Runs of fatal reports of one state whose onset dates follow each other at most ``gap`` days apart.

    Returns ``state, late, first_onset, last_onset, deaths``. With ``max_delay``, reports
    received more than so many days after onset are ``late`` and form runs of their own.
    """
    types = dict(reports.dtypes)
    dated = reports.select("state", "died", *[typed_column(c, types[c]).alias(c) for c in ("onset_date", "recvdate")])
    late = F.lit(False) if max_delay is None else F.coalesce(F.datediff("recvdate", "onset_date") > max_delay, F.lit(False))
    fatal = dated.where("died = 'Y' AND state IS NOT NULL AND onset_date IS NOT NULL").withColumn("late", late)
    # Half a day more than the gap, so that both of its ends count and no change of clocks matters.
    window = F.session_window(F.col("onset_date").cast("timestamp"), f"{gap * 24 + 12} hours")
    runs = fatal.groupBy("state", "late", window).agg(F.min("onset_date").alias("first_onset"), F.max("onset_date").alias("last_onset"), F.count(F.lit(1)).alias("deaths"))
    return runs.select("state", "late", "first_onset", "last_onset", "deaths")


def _keep(result: DataFrame, checkpoint: str, publish) -> StreamingQuery:
    writer = result.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    return writer.foreachBatch(lambda batch, _: publish(batch)).trigger(availableNow=True).start()


def case_register_stream(versions: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Start the register of drug cases, keeping catalog table ``table`` current."""
    return _keep(case_register(versions), checkpoint, lambda batch: replace_table(batch, table))


def death_runs_stream(reports: DataFrame, table: str, checkpoint: str, gap: int = 7, max_delay: int | None = None) -> StreamingQuery:
    """Start the watch for runs of deaths, keeping catalog table ``table`` current.

    With ``max_delay``, the reports left out as late are counted per state in ``<table>_late``.
    """

    def publish(batch: DataFrame) -> None:
        batch = batch.persist()
        replace_table(batch.where("NOT late").drop("late"), table)
        if max_delay is not None:
            replace_table(batch.where("late").groupBy("state").agg(F.sum("deaths").alias("reports")), f"{table}_late")
        batch.unpersist()

    return _keep(death_runs(reports, gap, max_delay), checkpoint, publish)


# Reference SQL (DuckDB dialect) over the raw tables, used to test the streams above.

CASE_REGISTER_SQL = """
SELECT caseid, l.* EXCLUDE (caseid), versions, first_received, last_received
FROM (
  SELECT caseid, primaryid, caseversion, event_dt_num, sex, occr_country FROM drug_demo
  QUALIFY row_number() OVER (PARTITION BY caseid ORDER BY caseversion DESC, fda_dt_num DESC, primaryid DESC) = 1) l
JOIN (
  SELECT caseid, count(DISTINCT primaryid) AS versions, min(fda_dt_num) AS first_received, max(fda_dt_num) AS last_received
  FROM drug_demo GROUP BY caseid) USING (caseid)
"""

DEATH_RUNS_SQL = f"""
WITH d AS (SELECT state, {ONSET_SQL} AS onset FROM vax_reports WHERE died = 'Y' AND state IS NOT NULL),
s AS (
  SELECT state, onset, coalesce(date_diff('day', lag(onset) OVER (PARTITION BY state ORDER BY onset), onset) > 7, TRUE) AS opens
  FROM d WHERE onset IS NOT NULL),
r AS (SELECT state, onset, sum(CAST(opens AS INT)) OVER (PARTITION BY state ORDER BY onset ROWS UNBOUNDED PRECEDING) AS run FROM s)
SELECT state, min(onset) AS first_onset, max(onset) AS last_onset, count(*) AS deaths FROM r GROUP BY state, run
"""
