"""Risk screens over vaccine reports on rows written by hand, made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from aevault.operators.asof import join_latest_before
from aevault.plans import risks
from tests.builders import raw
from tests.helpers import rows_of


def _reports(spark, rows):
    return raw(spark, "vax_reports", [{"sex": "F", "age_yrs": 31.0, **r} for r in rows])


def _doses(spark, rows):
    return raw(spark, "vax_doses", [{"vaers_id": i, "vax_type": t, "vax_manu": "M", "vax_lot": lot, "vax_name": t} for i, t, lot in rows])


def test_risk_of_each_value_against_all_other_reports(spark):
    reports = _reports(spark, [
        {"vaers_id": 1, "died": "Y", "cur_ill": " None "}, {"vaers_id": 2, "cur_ill": "Flu", "age_yrs": 39.5},
        {"vaers_id": 3, "died": "Y", "sex": "M"}, {"vaers_id": 4, "died": "N", "age_yrs": None, "state": "TX"},
    ])
    doses = _doses(spark, [(1, "FLU4", "a"), (1, "FLU4", "b"), (2, "FLU4", None), (3, "HEP", None), (9, "FLU4", None)])
    got = {(r.factor, r.value): tuple(r)[2:] for r in risks.death_risk_factors(reports, doses).collect()}
    assert got == {
        ("sex", "F"): (3, 1, 1 / 3, 1 / 3), ("sex", "M"): (1, 1, 1.0, 3.0), ("state", "TX"): (1, 0, 0.0, 0.0),
        ("age", "30"): (2, 2, 1.0, None), ("age", "40"): (1, 0, 0.0, 0.0), ("illness", "N"): (3, 2, 2 / 3, None), ("illness", "Y"): (1, 0, 0.0, 0.0),
        ("vax_type", "FLU4"): (2, 1, 0.5, 1.0), ("vax_type", "HEP"): (1, 1, 1.0, 3.0), ("vax_manu", "M"): (3, 2, 2 / 3, None),
    }


def test_controls_are_the_latest_earlier_survivors(spark):
    day = "03/{:02}/2018".format
    reports = _reports(spark, [
        {"vaers_id": 1, "onset_date": day(5)}, {"vaers_id": 2, "onset_date": day(5), "died": "N"}, {"vaers_id": 3, "onset_date": day(9)},
        {"vaers_id": 4, "onset_date": day(8), "died": "Y"}, {"vaers_id": 5, "onset_date": day(9), "died": "Y"},
        {"vaers_id": 6, "onset_date": day(9), "died": "Y", "sex": "U"}, {"vaers_id": 7, "died": "Y"}, {"vaers_id": 8, "onset_date": day(1), "died": "Y"},
    ])
    doses = _doses(spark, [(i, "FLU4", None) for i in range(1, 9)] + [(4, "FLU4", "again"), (4, "HEP", None)])
    got = rows_of(risks.match_death_controls(reports, doses))
    none = [(i, "FLU4", None, None) for i in (6, 7, 8)]
    assert got == [(4, "FLU4", 2, 3), (4, "HEP", None, None), (5, "FLU4", 3, 0), *none]


def test_latest_earlier_row_across_ranges_equals_brute_force(spark):
    rng = random.Random(4)
    # A third of all rows are in one group, which spans several ranges.
    left = [(i, rng.choice(["hot", "a", "b", "c", "d", None]), rng.choice([None, *range(60)])) for i in range(200)]
    right = [(i, rng.choice(["hot", "hot", "a", "b", None]), rng.choice([None, *range(0, 60, 7)])) for i in range(60)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = join_latest_before(
            spark.createDataFrame(left, "id long, g string, t int"), spark.createDataFrame(right, "n long, g string, t int"), ["g"], "t", "n", "found"
        ).cache()
        got = {r.id: r.found and r.found.n for r in out.collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    want = {}
    for i, g, t in left:
        earlier = [(u, n) for n, h, u in right if None not in (g, t, h, u) and h == g and u <= t]
        want[i] = max(earlier)[1] if earlier else None
    assert got == want


def test_reports_of_a_lot_within_a_week(spark):
    reports = _reports(spark, [{"vaers_id": i, "onset_date": f"03/{d:02}/2018", "died": died} for i, d, died in [(1, 1, None), (2, 8, "Y"), (3, 9, "Y"), (4, 9, "Y")]])
    doses = _doses(spark, [(1, "FLU4", "L"), (2, "FLU4", "L"), (2, "HEP", "L"), (3, "FLU4", "L"), (4, "FLU4", None), (4, "FLU4", "l"), (7, "FLU4", "L")])
    got = [tuple(r)[1:3] + tuple(r)[4:] for r in risks.lot_report_clusters(reports, doses).orderBy("vaers_id").collect()]
    assert got == [("L", 1, 1, 1), ("L", 2, 2, 1), ("L", 3, 1, 1), ("l", 4, 0, 0)]
    assert risks.lot_report_clusters(reports, doses, days=8).where("vaers_id = 1").first().nearby_reports == 2


def test_time_profiles_of_two_years_combine_within_the_allowed_error(spark):
    rng = random.Random(2)
    times = {i: (int(rng.expovariate(0.02)), None if i % 3 else rng.randrange(40)) for i in range(6000)}
    years = []
    for year in (0, 1):
        ids = [i for i in times if i % 2 == year]
        reports = _reports(spark, [{"vaers_id": i, "numdays": times[i][0], "hospdays": times[i][1]} for i in ids] + [{"vaers_id": -1 - year}])
        years.append(risks.time_sketches(reports, _doses(spark, [(i, "FLU", None) for i in ids * 2] + [(-1 - year, "NEW", None)])))
    rows = {r.vax_name: r for r in risks.time_profile(years[0].unionByName(years[1])).collect()}
    assert tuple(rows["NEW"]) == ("NEW", 0, None, None, 0, None, None)
    for name, known in (("onset", [t[0] for t in times.values()]), ("stay", [t[1] for t in times.values() if t[1] is not None])):
        assert rows["FLU"][f"{name}_reports"] == len(known)
        for label, q in (("median", 0.5), ("p90", 0.9)):
            value = rows["FLU"][f"{name}_{label}"]
            assert value in known
            assert sum(v <= value for v in known) >= (q - 0.01) * len(known)
            assert sum(v >= value for v in known) >= (1 - q - 0.01) * len(known)


def test_no_rows_give_no_rows(spark):
    reports, doses = _reports(spark, []), _doses(spark, [])
    for screen in (risks.death_risk_factors, risks.match_death_controls, risks.lot_report_clusters, risks.time_sketches):
        assert screen(reports, doses).count() == 0
    assert reports.select(F.count(risks.has_illness())).first()[0] == 0


def test_adjusted_risk_minimizes_the_penalized_loss(spark):
    draw = random.Random(4)
    rows = [{"vaers_id": i, "sex": draw.choice("FMU"), "age_yrs": draw.choice([None, 2.0, 35.5, 71.0]), "cur_ill": draw.choice([None, "Flu"])} for i in range(300)]
    rows = [{**r, "died": "Y" if draw.random() < (0.6 if r["sex"] == "M" else 0.2) else None} for r in rows]
    given = [(r["vaers_id"], t, None) for r in rows for t in draw.choices(["FLU4", "HEP", "RV5"], k=draw.randrange(3))]
    found = {(r.factor, r.value): (r.reports, r.odds_ratio) for r in risks.adjusted_death_risk(_reports(spark, rows), _doses(spark, given)).collect()}
    names = [("age", "10 years"), ("sex", "M"), ("illness", "Y"), ("vax_type", "FLU4"), ("vax_type", "HEP"), ("vax_type", "RV5")]
    used = [r for r in rows if r["sex"] != "U" and r["age_yrs"] is not None]
    types = {(i, t) for i, t, _ in given}
    x = np.array([[1, int(r["age_yrs"] + 0.5) / 10, r["sex"] == "M", r["cur_ill"] == "Flu", *[(r["vaers_id"], t) in types for _, t in names[3:]]] for r in used], float)
    y = np.array([r["died"] == "Y" for r in used], float)
    w, penalty = np.zeros(7), np.diag([0.0] + [1.0] * 6)
    for _ in range(30):  # Newton's method
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + penalty, x.T @ (p - y) + penalty @ w)
    assert found.keys() == set(names)
    for i, name in enumerate(names, 1):
        assert found[name] == (int((x[:, i] > 0).sum()), pytest.approx(np.exp(w[i]), rel=1e-6))


def test_adjusted_risk_needs_both_outcomes(spark):
    for died in ("Y", None):
        assert risks.adjusted_death_risk(_reports(spark, [{"vaers_id": 1, "died": died}]), _doses(spark, [])).count() == 0
