"""Streaming cleansing and daily counts: batches of any size, restarts without loss or repeats."""

from __future__ import annotations

import pathlib

from pyspark.sql import functions as F

from aevault import runs
from aevault.plans import reports, vaccine
from aevault.sources.raw import read_raw
from aevault.streaming import reports_stream
from tests.helpers import rows_of


def _split(spark, root, folder, parts):
    """Write the report table as ``parts`` files, late rows first, to stream from."""
    df = read_raw(spark, root, "vax_reports").orderBy(F.col("vaers_id").desc())
    chunks = df.randomSplit([1.0] * parts, seed=3)
    paths = []
    for i, chunk in enumerate(chunks):
        path = f"{folder}/part{i}"
        chunk.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_cleanse_stream_restarts_without_loss_or_repeats(spark, small_root, tmp_path):
    src = tmp_path / "incoming"
    src.mkdir()
    staged = _split(spark, small_root, str(tmp_path / "staged"), 4)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def run():
        stream = reports_stream.report_stream(spark, str(src), files_per_batch=1)
        reports_stream.cleanse_stream(stream, out, ck).awaitTermination()

    for p in staged[:2]:
        (src / p.rsplit("/", 1)[1]).symlink_to(next(pathlib.Path(p).glob("*.parquet")))
    run()
    run()
    for p in staged[2:]:
        (src / p.rsplit("/", 1)[1]).symlink_to(next(pathlib.Path(p).glob("*.parquet")))
    run()
    expected = rows_of(vaccine.clean_events(read_raw(spark, small_root, "vax_reports")))
    assert rows_of(spark.read.parquet(out)) == expected


def test_daily_counts_stream_matches_batch_counts(spark, small_root, tmp_path):
    src = tmp_path / "incoming"
    src.mkdir()
    staged = _split(spark, small_root, str(tmp_path / "staged"), 3)
    table, ck = "default.t_cases_by_date_stream", str(tmp_path / "ck")
    for i, p in enumerate(staged):
        (src / f"p{i}.parquet").symlink_to(next(pathlib.Path(p).glob("*.parquet")))
        stream = reports_stream.report_stream(spark, str(src), files_per_batch=1)
        reports_stream.cases_by_date_stream(stream, table, ck).awaitTermination()
    expected = rows_of(reports.cases_by_date(read_raw(spark, small_root, "vax_reports"), k=None))
    assert rows_of(spark.table(table)) == expected


def test_streaming_jobs_take_only_new_files_when_called_again(spark, small_root, tmp_path):
    staged = _split(spark, small_root, str(tmp_path / "staged"), 2)
    table = tmp_path / "raw" / "vax_reports.parquet"
    table.mkdir(parents=True)
    for i, p in enumerate(staged):
        (table / f"p{i}.parquet").symlink_to(next(pathlib.Path(p).glob("*.parquet")))
        for _ in range(2):
            events = runs.cleanse_vaccine_events_stream(spark, str(tmp_path / "raw"))
            counts = runs.cases_by_date_stream(spark, str(tmp_path / "raw"))
            now = spark.read.parquet(str(table))
            assert rows_of(events) == rows_of(vaccine.clean_events(now))
            assert rows_of(counts) == rows_of(reports.cases_by_date(now, k=None))
