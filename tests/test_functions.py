"""Column functions and cleansing on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from aevault.functions.ages import age_in_years, round_half_away
from aevault.functions.dates import report_date
from aevault.functions.flags import presence_flag, tristate, y_flag
from aevault.operators.cleanse import cleanse_events, fill_unknown_codes
from aevault.operators.repair import DRUG_RULES, apply_repairs, audit_repairs, rules_for


def test_report_dates_accept_two_layouts_only(spark):
    rows = [
        ("11/19/2018", dt.date(2018, 11, 19)),
        ("01-03-19", dt.date(2019, 1, 3)),
        ("12-31-99", dt.date(2099, 12, 31)),
        ("02/30/2018", None),
        ("1/2/2018", None),
        ("2018-01-02", None),
        ("01/02/18", None),
        (" 01/02/2018", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "s string")
    got = [r.d for r in df.select(report_date("s").alias("d")).collect()]
    assert got == [r[1] for r in rows]


def test_flag_codes_compare_exactly(spark):
    df = spark.createDataFrame([("Y",), ("N",), ("U",), (None,), ("F",), ("y",), ("Y ",)], "c string")
    out = df.select(y_flag("c").alias("y"), tristate("c").alias("t"), presence_flag("c").alias("p")).collect()
    assert [r.y for r in out] == [True, None, None, None, None, None, None]
    assert [r.t for r in out] == [True, False, None, None, None, None, None]
    assert [r.p for r in out] == [True, None, None, False, None, None, None]


def test_age_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(0.17,), (0.5,), (1.5,), (2.5,), (None,), (99.49,)], "a double")
    assert [r.y for r in df.select(round_half_away("a").alias("y")).collect()] == [0, 1, 2, 3, None, 99]


def test_age_units_floor_to_whole_years(spark):
    rows = [
        (23, "MON", 1), (24, "MON", 2), (52, "WK", 0), (53, "WK", 1), (364, "DY", 0), (365, "DY", 1),
        (8759, "HR", 0), (8760, "HR", 1), (7, "DEC", 70), (40, "YR", 40), (40, None, None), (40, "yr", None),
        (None, "MON", None),
    ]
    df = spark.createDataFrame([r[:2] for r in rows], "age bigint, unit string")
    got = [r.y for r in df.select(age_in_years("age", "unit").alias("y")).collect()]
    assert got == [r[2] for r in rows]


DEMO_COLUMNS = "mfr_sndr string, age bigint, age_cod string, age_grp string, event_dt_num date"


def _demo(spark):
    rows = [
        (None, 30, "YR", "A", dt.date(2018, 5, 1)),
        ("ACME", -3, "YR", "A", dt.date(2108, 9, 26)),
        ("ACME", 5, "HR", "A", dt.date(1018, 3, 2)),
        ("ACME", 5, "WK", "A", dt.date(2108, 9, 27)),
        ("ACME", 5, "DY", "A", None),
        ("ACME", 5, "HR", None, dt.date(2019, 7, 29)),
        ("ACME", None, None, None, dt.date(1118, 7, 2)),
    ]
    return spark.createDataFrame(rows, DEMO_COLUMNS)


def test_drug_repairs_follow_the_recorded_rules(spark):
    fixed = apply_repairs(_demo(spark), rules_for("drug_demo")).collect()
    assert fixed[0].mfr_sndr == "FDA-CTU"
    assert fixed[1].age == 10 and fixed[1].event_dt_num == dt.date(2018, 9, 26)
    assert (fixed[2].age_cod, fixed[2].event_dt_num) == ("YR", dt.date(2018, 3, 2))
    assert (fixed[3].age_cod, fixed[3].event_dt_num) == ("YR", dt.date(2108, 9, 27))
    assert (fixed[4].age_cod, fixed[4].age_grp) == ("DY", "N")
    assert (fixed[5].age_cod, fixed[5].age_grp, fixed[5].event_dt_num) == ("HR", None, dt.date(2018, 7, 29))
    assert fixed[6].event_dt_num == dt.date(2018, 7, 2) and fixed[6].age is None


def test_repairs_are_idempotent_and_audited(spark):
    demo = _demo(spark)
    once = apply_repairs(demo, rules_for("drug_demo"))
    twice = apply_repairs(once, rules_for("drug_demo"))
    assert once.collect() == twice.collect()
    audit = {r.rule: (r.matched_before, r.matched_after) for r in audit_repairs(demo, once, DRUG_RULES, "drug_demo").collect()}
    assert audit == {
        "fill_sender": (1, 0),
        "negative_age": (1, 0),
        "adult_age_unit": (2, 0),
        "neonate_group": (1, 0),
        "event_date_remap": (4, 0),
    }


def test_missing_ingredient_becomes_unknown(spark):
    df = spark.createDataFrame([("X",), (None,), ("",)], "prod_ai string")
    assert [r.prod_ai for r in apply_repairs(df, rules_for("drug_lines")).collect()] == ["X", "UNKNOWN", ""]


EVENT_COLUMNS = (
    "vaers_id bigint, recovd string, birth_defect string, died boolean, l_threat boolean, ofc_visit boolean, "
    "er_visit boolean, er_ed_visit boolean, hospital boolean, x_stay boolean, disable boolean"
)


def test_event_cleansing_and_idempotence(spark):
    flags = (True, None, None, None, None, None, None, None)
    rows = [
        (1, "Y", "Y", *flags),
        (2, "N", None, *flags),
        (3, "U", "N", *flags),
        (4, None, None, *flags),
        (5, "F", "y", *flags),
    ]
    df = spark.createDataFrame(rows, EVENT_COLUMNS)
    clean = cleanse_events(df)
    out = clean.orderBy("vaers_id").collect()
    assert [r.recovd for r in out] == [True, False, None, None, None]
    assert [r.birth_defect for r in out] == [True, False, None, False, None]
    assert all(r.died is True and r.l_threat is False and r.disable is False for r in out)
    assert cleanse_events(clean).orderBy("vaers_id").collect() == out


def test_unknown_codes_fill_only_nulls(spark):
    df = spark.createDataFrame([(None, None, None), ("UN", "UNK", "LA"), ("PVT", "IM", None)], "v_fundby string, vax_route string, vax_site string")
    out = [tuple(r) for r in fill_unknown_codes(df).collect()]
    assert out == [("UNK", "UN", "UN"), ("UN", "UNK", "LA"), ("PVT", "IM", "UN")]


def test_no_python_evaluation_in_cleansing(spark):
    df = spark.createDataFrame([(1, "Y", None)], "vaers_id bigint, recovd string, birth_defect string").withColumns(
        {c: F.lit(None).cast("boolean") for c in ("died", "l_threat", "ofc_visit", "er_visit", "er_ed_visit", "hospital", "x_stay", "disable")}
    )
    plan = cleanse_events(df)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_untyped_counts_report_values_that_typing_turns_into_null(spark):
    from aevault.plans.jobs import untyped_counts
    from tests.builders import raw

    # Made-up raw reports: an impossible day, a third layout, an 'N' flag and a lower-case flag.
    rows = [
        {"vaers_id": 1, "recvdate": "02/30/2018", "died": "N", "sex": "F", "form_vers": 2},
        {"vaers_id": 2, "recvdate": "2018-01-02", "hospital": "y", "onset_date": "01-03-19", "sex": "M", "form_vers": 2},
        {"vaers_id": 3, "recvdate": "01/02/2018", "died": "Y", "datedied": None, "sex": "U", "form_vers": 1},
    ]
    assert untyped_counts(raw(spark, "vax_reports", rows)).first().untyped == 4
