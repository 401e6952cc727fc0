"""Streaming adverse-event cleansing and daily case counts.

Reports arrive as Parquet files in a folder. Both queries keep their progress in a
checkpoint folder, so a restart resumes from the last committed batch without losing
or repeating rows.

- ``cleanse_stream`` is stateless: each batch is typed and cleansed row by row and
  appended through the file sink, whose commit log makes the output exactly-once.
- ``cases_by_date_stream`` keeps one count row per onset date in the state store. No
  watermark is set, so a late report still updates its date; the state holds one row
  per calendar day, which stays small at any data size. Each batch rewrites the whole
  (small) result table from the state, so the table is always current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aevault import schemas
from aevault.plans.vaccine import clean_events
from aevault.sources.sinks import replace_table


def report_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None, glob: str | None = None) -> DataFrame:
    """Raw report files of ``folder`` as an append-only stream with the declared schema."""
    reader = spark.readStream.schema(schemas.struct(schemas.VAX_REPORTS_RAW))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(folder)


def cleanse_stream(
    reports: DataFrame, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the streaming cleansing of ``reports`` into Parquet files at ``output``."""
    clean = clean_events(reports).to(schemas.struct(schemas.CLEAN_EVENTS))
    writer = clean.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(output)


def daily_counts(reports: DataFrame) -> DataFrame:
    """Reports, deaths and recoveries per non-null onset date, as a streaming aggregate."""
    ev = clean_events(reports).filter(F.col("onset_date").isNotNull())
    return ev.groupBy(F.col("onset_date").alias("date")).agg(
        F.count(F.lit(1)).alias("cases"),
        F.count_if(F.col("died")).alias("deaths"),
        F.count_if(F.col("recovd")).alias("recovered"),
    )


def cases_by_date_stream(
    reports: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the streaming daily counts, keeping catalog table ``table`` current."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, table)

    writer = (
        daily_counts(reports)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
