"""Histories of drug cases on rows written by hand, made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random
import re

from aevault import runs, schemas
from aevault.operators.components import connected_components
from aevault.plans import histories
from tests.builders import raw
from tests.helpers import rows_of

EVENT = {"event_dt": 20180302, "age": 40, "age_cod": "YR", "sex": "F", "occr_country": "US"}


def _rows(spark, table, columns, rows):
    """Every row twice: copies change nothing."""
    return raw(spark, table, [dict(zip(columns.split(), r)) for r in [*rows, *rows]])


def _demo(spark, rows):
    return _rows(spark, "drug_demo", "caseid primaryid caseversion fda_dt_num", rows)


def test_followups_are_compared_with_the_nearest_earlier_version(spark):
    day = dt.date(2018, 1, 10)
    demo = _demo(spark, [(1, 11, 1, day), (1, 14, 4, dt.date(2018, 1, 5)), (1, 15, 5, day), (2, 21, 1, day)])
    lines = _rows(spark, "drug_lines", "primaryid drug_seq role_cod prod_ai", [(11, 1, "PS", "B"), (11, 2, "C", "C"), (14, 1, "SS", "A"), (14, 2, "PS", "C"), (14, 3, "PS", None)])
    reactions = _rows(spark, "drug_reactions", "primaryid pt", [(11, "Rash"), (14, "Rash"), (15, "rash")])
    outcomes = _rows(spark, "drug_outcomes", "primaryid outc_cod", [(14, "DE")])
    assert rows_of(histories.followup_changes(demo, lines, reactions, outcomes)) == [
        (1, 14, 11, -5, ["A", "C"], ["B"], [], [], ["DE"], []),
        (1, 15, 14, 5, [], ["A", "C"], ["rash"], ["Rash"], [], ["DE"]),
    ]


def test_reactions_that_came_back(spark):
    day = dt.date(2018, 1, 10)
    demo = _demo(spark, [(i, i * 10 + 1, 1, day) for i in range(1, 6)] + [(5, 52, 2, day)])
    tests = [(11, "PS", "Y", "Y"), (21, "SS", "Y", "N"), (31, "C", "Y", "Y"), (41, "PS", "N", "Y"), (51, "PS", "Y", "Y")]
    lines = _rows(spark, "drug_lines", "primaryid role_cod dechal rechal prod_ai", [(*t, "A") for t in tests] + [(11, "PS", "Y", "N", "A")])
    reactions = _rows(spark, "drug_reactions", "primaryid pt drug_rec_act", [(11, "Pain", "Rash"), *[(i, "Rash", None) for i in (21, 31, 41)], (51, "Rash", "Rash")])
    assert rows_of(histories.rechallenge_evidence(demo, lines, reactions)) == [("A", "Rash", 1, 2, 0.5)]


def test_a_case_file_holds_everything_of_the_latest_version(spark):
    day = dt.date(2018, 1, 10)
    demo = _demo(spark, [(1, 11, 1, day), (1, 12, 2, day), (2, 21, 1, day)])
    lines = _rows(spark, "drug_lines", "primaryid drug_seq role_cod drugname prod_ai", [(12, 10, "C", "x", None), (12, 2, "PS", None, "A"), (11, 1, "PS", "old", "O")])
    indications = _rows(spark, "drug_indications", "primaryid indi_drug_seq indi_pt", [(12, 2, "b"), (12, 2, "B"), (12, 7, "Gout"), (12, 8, "Gout"), (11, 1, "old")])
    reactions = _rows(spark, "drug_reactions", "primaryid pt", [(12, "é"), (12, "z"), (11, "old")])
    first, second = histories.case_files(demo, lines, reactions, _rows(spark, "drug_outcomes", "primaryid outc_cod", []), indications).orderBy("caseid").collect()
    assert [tuple(d) for d in first.drugs] == [(2, "PS", None, "A", ["B", "b"]), (10, "C", "x", "UNKNOWN", [])]
    assert (first.primaryid, first.other_indications, first.reactions, first.outcomes) == (12, ["Gout"], ["z", "é"], [])
    assert tuple(second)[-4:] == ([], [], [], [])


def test_case_files_shuffle_drugs_by_version_alone(spark):
    tables = [raw(spark, t, []) for t in ("drug_demo", "drug_lines", "drug_reactions", "drug_outcomes", "drug_indications")]
    plan = histories.case_files(*tables)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(primaryid#\d+L, drug_seq", plan)


def test_case_files_are_written_as_one_line_of_json_each(spark, small_root):
    files = runs.drug_case_files(spark, small_root)
    lines = [json.loads(r.value) for r in spark.read.text(files.inputFiles()).collect()]
    assert {x["caseid"]: len(x["drugs"]) for x in lines} == {r.caseid: len(r.drugs) for r in files.collect()}
    assert len(lines) == runs.drug_latest_versions(spark, small_root).count()


def test_chains_of_duplicates_are_one_event(spark):
    demo = raw(spark, "drug_demo", [{"caseid": i, "primaryid": i, "caseversion": 1, **EVENT} for i in (9, 8, 3, 4)] + [{"caseid": 5, "primaryid": 5, "caseversion": 1}])
    lines = _rows(spark, "drug_lines", "primaryid role_cod prod_ai", [(3, "PS", "A"), (8, "PS", "A"), (8, "SS", "B"), (9, "PS", "B"), (4, "C", "A")])
    reactions = _rows(spark, "drug_reactions", "primaryid pt", [(i, "Rash") for i in (3, 4, 5, 8, 9)])
    events = histories.same_events(demo, lines, reactions)
    assert rows_of(events) == [(3, 3, 3), (4, 4, 1), (5, 5, 1), (8, 3, 3), (9, 3, 3)]
    assert rows_of(histories.one_version_per_event(demo, events)) == [(3,), (4,), (5,)]


def test_written_tables_hold_one_version_per_event(spark, tmp_path):
    versions = [(1, 11, 1), (1, 12, 2), (2, 21, 1), (3, 31, 1)]  # cases 1 and 2 report one event
    demo = [{"caseid": c, "primaryid": p, "caseversion": v, **EVENT, "age": 40 + (c == 3)} for c, p, v in versions]
    ids = [{"primaryid": p} for _, p, _ in versions]
    tables = {
        "drug_demo": demo, "drug_lines": [{**i, "role_cod": "PS", "prod_ai": "A"} for i in ids], "drug_reactions": [{**i, "pt": "Rash"} for i in ids],
        "drug_outcomes": ids + ids, "drug_indications": ids,
    }
    for name, rows in tables.items():
        raw(spark, name, rows).write.parquet(f"{tmp_path}/{name}.parquet")
    for _ in range(2):  # a second run replaces the tables
        assert rows_of(runs.deduplicate_drug_cases(spark, str(tmp_path))) == [(1, 1, 2), (2, 1, 2), (3, 3, 1)]
    for name, rows in tables.items():
        stored = spark.table(f"faers_events.{name}")
        assert stored.columns == schemas.column_names(schemas.RAW_TABLES[name])
        assert rows_of(stored.select("primaryid")) == sorted((r["primaryid"],) for r in rows if r["primaryid"] in (12, 31))


def test_components_of_long_chains_and_stars(spark):
    draw = random.Random(3)
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 180)] + [(200, 200), (None, 5)]
    draw.shuffle(links)
    df = spark.createDataFrame([(b, a) if draw.random() < 0.5 else (a, b) for a, b in links], "a long, b long")
    assert rows_of(connected_components(df)) == [(i, 0) for i in range(1, 61)] + [(i, 100) for i in range(101, 180)]
