"""Streams with a state: any order of arrival, late rows, and restarts in a new process. Rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
import pathlib
import random
import subprocess
import sys

from aevault.plans import vaccine
from aevault.sources.raw import read_raw
from aevault.streaming import cases_stream, reports_stream
from tests.builders import raw
from tests.helpers import rows_of


def _arrive(spark, table: str, rows: list[dict], folder: pathlib.Path, files: int) -> str:
    """Write the rows in any order as files that arrive one after another."""
    rows = random.Random(6).sample(rows, len(rows))
    for i in range(files):
        raw(spark, table, rows[i::files]).coalesce(1).write.mode("append").parquet(str(folder))
    return str(folder)


def test_register_keeps_the_latest_version_whatever_comes_last(spark, tmp_path):
    day = [dt.date(2018, 7, d) for d in range(1, 10)]
    versions = [(11, 1, day[3], "F"), (12, 2, day[1], "M"), (13, 3, day[2], None), (21, 1, day[5], "F"), (22, 1, day[6], "M"), (23, 1, day[6], "X")]
    rows = [{"caseid": p // 10, "primaryid": p, "caseversion": v, "fda_dt_num": d, "sex": s} for p, v, d, s in versions for _ in range(3)]
    source = _arrive(spark, "drug_demo", rows, tmp_path / "in", 6)
    for _ in range(2):
        stream = cases_stream.version_stream(spark, source, files_per_batch=1)
        cases_stream.case_register_stream(stream, "register_test", str(tmp_path / "ck")).awaitTermination()
    spark.catalog.refreshTable("register_test")
    want = [(1, 13, 3, None, None, None, 3, day[1], day[3]), (2, 23, 1, None, "X", None, 3, day[5], day[6])]
    assert rows_of(spark.table("register_test")) == want


def test_runs_of_deaths_join_when_a_report_between_them_arrives(spark, tmp_path):
    onsets = [("TX", 1), ("TX", 8), ("TX", 16), ("TX", 16), ("TX", 31), ("TX", 24), ("VT", 9), (None, 2)]
    rows = [{"vaers_id": i, "state": s, "died": "Y", "onset_date": f"03/{d:02}/2018", "recvdate": "04/01/2018"} for i, (s, d) in enumerate(onsets)]
    rows += [{"vaers_id": 90, "state": "TX", "died": None, "onset_date": "03/12/2018"}, {"vaers_id": 91, "state": "TX", "died": "Y"}]
    source = _arrive(spark, "vax_reports", rows, tmp_path / "in", 5)

    def run(table: str, **options) -> list:
        stream = reports_stream.report_stream(spark, source, files_per_batch=1)
        cases_stream.death_runs_stream(stream, table, str(tmp_path / table), **options).awaitTermination()
        spark.catalog.refreshTable(table)
        return rows_of(spark.table(table))

    day = lambda d: dt.date(2018, 3, d)
    assert run("runs_week") == [("TX", day(1), day(8), 2), ("TX", day(16), day(16), 2), ("TX", day(24), day(31), 2), ("VT", day(9), day(9), 1)]
    assert run("runs_eight", gap=8) == [("TX", day(1), day(31), 6), ("VT", day(9), day(9), 1)]
    # Received on 1 April, reports of onsets before 12 March are more than 20 days late.
    assert run("runs_late", max_delay=20) == [("TX", day(16), day(16), 2), ("TX", day(24), day(31), 2)]
    assert rows_of(spark.table("runs_late_late")) == [("TX", 2), ("VT", 1)]


_CALL = """
import json, sys
from aevault import runs
from aevault.session import local_session
source, base = sys.argv[1:3]
spark = local_session(cores=2, warehouse_dir=base + "/" + sys.argv[3], checkpoint_dir=base + "/shared")
names = ["cleanse_vaccine_events_stream", "cases_by_date_stream", "drug_case_register_stream", "death_clusters_stream"]
print(json.dumps({n: [list(map(str, r)) for r in getattr(runs, n)(spark, source).collect()] for n in names}))
"""


def test_streams_go_on_in_a_new_process(spark, small_root, tmp_path):
    source = tmp_path / "raw"
    halves = {t: read_raw(spark, small_root, t).randomSplit([1.0, 1.0], seed=4) for t in ("vax_reports", "drug_demo")}
    repo = str(pathlib.Path(__file__).resolve().parents[1])
    env = {**os.environ, "PYTHONPATH": repo}
    results = []
    for turn in range(2):
        for table, parts in halves.items():
            parts[turn].coalesce(1).write.mode("append").parquet(f"{source}/{table}.parquet")
        done = subprocess.run([sys.executable, "-c", _CALL, str(source), str(tmp_path), str(turn)], env=env, capture_output=True, text=True, check=True)
        results.append(json.loads(done.stdout.splitlines()[-1]))
    reports, versions = read_raw(spark, small_root, "vax_reports"), read_raw(spark, small_root, "drug_demo")
    want = {
        "cleanse_vaccine_events_stream": vaccine.clean_events(reports),
        "cases_by_date_stream": reports_stream.daily_counts(reports),
        "drug_case_register_stream": cases_stream.case_register(versions),
        "death_clusters_stream": cases_stream.death_runs(reports).drop("late"),
    }
    for name, df in want.items():
        assert sorted(results[1][name]) == sorted(list(map(str, r)) for r in df.collect()), name
        assert len(results[0][name]) < len(results[1][name])
    # Each file was read in one batch of one process alone.
    logs = sorted(tmp_path.glob("shared/streams/cases_by_date/*/checkpoint/sources/0/[0-9]"))
    assert len(logs) == 2
