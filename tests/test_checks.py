"""Integrity checks catch planted faults and pass clean inputs."""

from __future__ import annotations

import re

from aevault.operators.checks import (
    check_duplicates,
    check_foreign_key,
    check_primary_key,
    code_audit,
    duplicate_counts,
    relationship,
    value_domain,
)
from aevault.plans.profiles import staging_key_profile
from tests.builders import raw


def _one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_primary_key_fails_on_null_and_repeat(spark):
    null_key = spark.createDataFrame([(1,), (2,), (None,)], "k long")
    assert tuple(_one(check_primary_key(null_key, ["k"], "pk"))) == ("pk", 3, 1, False)
    repeat = spark.createDataFrame([(1,), (1,), (2,)], "k long")
    assert _one(check_primary_key(repeat, ["k"], "pk")).violations == 1
    clean = spark.createDataFrame([(1,), (2,), (3,)], "k long")
    assert _one(check_primary_key(clean, ["k"], "pk")).passed


def test_duplicates_treat_nulls_as_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "a")], "a long, b string")
    assert tuple(_one(check_duplicates(df, "dup"))) == ("dup", 3, 1, False)
    assert _one(check_duplicates(df.dropDuplicates(), "dup")).passed


def test_foreign_key_counts_nulls_and_orphans(spark):
    parent = spark.createDataFrame([(1,), (2,), (2,)], "k long")
    child = spark.createDataFrame([(1,), (2,), (3,), (None,), (2,)], "k long")
    assert tuple(_one(check_foreign_key(child, parent, "k", "fk"))) == ("fk", 5, 2, False)
    assert _one(check_foreign_key(child.filter("k in (1, 2)"), parent, "k", "fk")).passed


def test_relationship_and_join_size(spark):
    # One report with two symptom rows and three dose rows joins to six rows.
    left = spark.createDataFrame([(7,), (7,), (8,)], "vaers_id long")
    right = spark.createDataFrame([(7,), (7,), (7,), (None,)], "vaers_id long")
    r = _one(relationship(left, right, "vaers_id"))
    assert (r.left_rows, r.right_rows, r.left_keys, r.right_keys, r.kind, r.join_rows) == (3, 4, 2, 1, "many-to-many", 6)
    one = spark.createDataFrame([(7,), (8,)], "vaers_id long")
    assert _one(relationship(one, right, "vaers_id")).kind == "one-to-many"
    assert _one(relationship(right.filter("vaers_id is null"), one, "vaers_id")).kind == "one-to-one"


def test_code_audit_splits_every_row(spark):
    df = spark.createDataFrame([("Y",), ("N",), ("y",), (None,), (" Y",)], "c string")
    r = _one(code_audit(df, {"c": ("Y", "N")}))
    assert (r.column_name, r.null_rows, r.expected_rows, r.other_rows) == ("c", 1, 2, 2)


def test_value_domain_lists_nulls_first(spark):
    df = spark.createDataFrame([(2,), (None,), (1,), (2,)], "v long")
    assert [tuple(r) for r in value_domain(df, "v").collect()] == [(None, 1), (1, 1), (2, 2)]


def test_staging_key_profile_on_built_tables(spark):
    tables = {
        "vax_reports": raw(spark, "vax_reports", [{"vaers_id": 1}, {"vaers_id": 2}]),
        "drug_demo": raw(spark, "drug_demo", [{"primaryid": 11}, {"primaryid": 11}]),
        "drug_lines": raw(spark, "drug_lines", [{"primaryid": 11, "drug_seq": 1}, {"primaryid": 11, "drug_seq": None}]),
        "drug_outcomes": raw(spark, "drug_outcomes", [{"primaryid": 11, "outc_cod": "DE"}, {"primaryid": 11, "outc_cod": "HO"}]),
    }
    got = {(r.table_name, r.key_columns): (r.rows, r.distinct_keys, r.passed) for r in staging_key_profile(tables).collect()}
    assert got == {
        ("vax_reports", "vaers_id"): (2, 2, True),
        ("drug_demo", "primaryid"): (2, 1, False),
        ("drug_lines", "primaryid,drug_seq"): (2, 1, False),
        ("drug_outcomes", "primaryid,outc_cod"): (2, 2, True),
    }


def test_rows_of_many_texts_are_told_apart_without_moving_the_texts(spark):
    rows = [(1, "a", None, "", "b"), (1, None, "a", "", "b"), (1, "a", "", None, "b"), (1, "a1:b", "", "", ""), (1, "a", "b", "", ""), (1, "a", None, "", "b"), (None, None, None, None, None)]
    df = spark.createDataFrame([*rows, rows[-1]], "n long, t1 string, t2 string, t3 string, t4 string")
    counts = duplicate_counts(df)
    assert tuple(counts.first()) == (8, 6)
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(n#" in plan and not re.search(r"hashpartitioning\([^)]*t1#", plan)
