"""Reports and listings on rows written by hand, in the order that each promises.

All report rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from aevault.plans import listings, reports
from tests.builders import raw

_ONSET = dt.date(2018, 5, 5)


def _reports(spark, *rows: dict):
    """Reports numbered from 1, with onset on one day of 2018 unless a row says otherwise."""
    return raw(spark, "vax_reports", [{"vaers_id": i, "onset_date": "05/05/2018", **r} for i, r in enumerate(rows, 1)])


def _doses(spark, *rows: tuple):
    """Doses from (report, vaccine name, maker), all of one type."""
    return raw(spark, "vax_doses", [{"vaers_id": i, "vax_type": "FLUX", "vax_name": n, "vax_manu": m} for i, n, m in rows])


def _rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def test_cases_by_date_newest_first(spark):
    rows = _reports(spark, {"died": "Y"}, {"recovd": "Y"}, {"onset_date": "06/01/2018", "recovd": "N"}, {"onset_date": None})
    want = [(dt.date(2018, 6, 1), 1, 0, 0), (_ONSET, 2, 1, 1)]
    assert _rows(reports.cases_by_date(rows)) == want
    assert _rows(reports.cases_by_date(rows, k=1)) == want[:1]


def test_cases_by_state_counts_the_period_only(spark):
    rows = _reports(spark, *({"state": s} for s in ("CA", "TX", "TX", "AL", None)), {"state": "CA", "onset_date": "05/05/2016"})
    assert _rows(reports.cases_by_state(rows)) == [("TX", 2), ("AL", 1), ("CA", 1)]


def test_death_age_by_state_ignores_unknown_ages_in_the_mean_only(spark):
    dead = [("CA", None), ("TX", 40.0), ("TX", None), ("TX", 51.0)]
    rows = _reports(spark, *({"state": s, "age_yrs": a, "died": "Y"} for s, a in dead), {"state": "NY", "age_yrs": 9.0})
    assert _rows(reports.death_age_by_state(rows)) == [("TX", 45.5, 3), ("CA", None, 1)]


def test_deaths_by_age_round_halves_up(spark):
    rows = _reports(spark, *({"age_yrs": a, "died": "Y"} for a in (70.0, 40.4, 39.5, 60.0, None)), {"age_yrs": 70.0})
    assert _rows(reports.deaths_by_age(rows)) == [(40, 2), (60, 1), (70, 1)]


def test_deaths_by_manufacturer_leave_unknown_makers_out(spark):
    rows = _reports(spark, {"died": "Y"}, {"died": "Y"}, {})
    doses = _doses(spark, (1, "A", "MB"), (1, "B", "MB"), (2, "B", "MC"), (2, "A", "MA"), (2, "A", "UNKNOWN MANUFACTURER"), (2, "A", None), (3, "A", "MA"))
    assert _rows(reports.deaths_by_manufacturer(rows, doses)) == [("MB", 2), ("MA", 1), ("MC", 1)]


def test_multi_maker_vaccines_need_two_known_makers_with_reports(spark):
    doses = _doses(
        spark, (1, "D", "M1"), (1, "D", "M3"), (1, "A", "M1"), (1, "A", "M2"), (1, "B", "M1"), (1, "B", "UNKNOWN MANUFACTURER"), (1, "C", "M1"), (9, "C", "M2")
    )
    assert _rows(reports.multi_maker_vaccines(_reports(spark, {}), doses)) == [("A", 2), ("D", 2)]


def test_hospitalizations_by_sex_and_by_vaccine(spark):
    rows = _reports(spark, *({"sex": s, "hospital": "Y"} for s in ("M", "F", "M", "U", None)), {"sex": "F"})
    assert _rows(reports.hospitalizations_by_sex(rows)) == [("M", 2), ("F", 1)]
    doses = _doses(spark, (1, "B", "M"), (2, "B", "M"), (1, "A", "M"), (2, None, "M"), (6, "A", "M"))
    assert _rows(reports.hospitalizations_by_vaccine(rows, doses)) == [("B", 2), ("A", 1)]


def test_youngest_hospital_deaths_and_child_er_visits(spark):
    dead = {"died": "Y", "hospital": "Y"}
    rows = _reports(spark, {"age_yrs": 70.0, **dead}, {"age_yrs": 5.0, **dead}, {"age_yrs": 5.0, **dead}, dead, {"age_yrs": 1.0, "died": "Y"})
    assert [r.vaers_id for r in listings.youngest_hospital_deaths(rows).collect()] == [2, 3, 1]
    visits = _reports(spark, *({"age_yrs": a, "sex": s, "er_visit": "Y"} for a, s in ((9.9, "M"), (10.0, "F"), (3.0, None), (2.0, "F"))), {"age_yrs": 2.0})
    assert [r.vaers_id for r in listings.child_er_visits(visits).collect()] == [3, 4, 1]


def test_symptom_pair_needs_the_given_order(spark):
    pairs = [(3, "Nausea", "Vomiting"), (2, "Vomiting", "Nausea"), (1, "Nausea", "Vomiting"), (4, "Nausea", None)]
    symptoms = raw(spark, "vax_symptoms", [{"vaers_id": i, "symptom1": a, "symptom2": b} for i, a, b in pairs])
    assert [r.vaers_id for r in listings.symptom_pair(symptoms).collect()] == [1, 3]


def test_known_maker_doses_keep_copies(spark):
    doses = _doses(spark, (1, "A", "M"), (1, "A", "M"), (2, "A", None), (3, "A", "UNKNOWN MANUFACTURER"))
    assert [r.vaers_id for r in listings.known_maker_doses(doses).collect()] == [1, 1]
    assert listings.known_maker_doses(doses, "FLU3").count() == 0


def test_fatal_case_routes_repeat_for_each_symptom_row(spark):
    rows = _reports(spark, {"died": "Y", "vax_date": "04/01/2018"}, {"died": "Y", "vax_date": "06/01/2018"}, {"vax_date": "07/01/2018"})
    doses = raw(spark, "vax_doses", [{"vaers_id": i, "vax_route": r} for i, r in ((1, "IM"), (2, "SC"), (3, "IM"))])
    symptoms = raw(spark, "vax_symptoms", [{"vaers_id": 1, "symptom1": s} for s in "AB"])
    early = (dt.date(2018, 4, 1), _ONSET, "IM")
    assert _rows(listings.fatal_case_routes(rows, symptoms, doses)) == [(dt.date(2018, 6, 1), _ONSET, "SC"), early, early]


def test_life_threat_er_symptoms_latest_vaccination_first(spark):
    both = {"er_visit": "Y", "l_threat": "Y"}
    rows = _reports(spark, {"vax_date": "04/01/2018", **both}, {"vax_date": "06/01/2018", **both}, {"vax_date": "07/01/2018", "er_visit": "Y"})
    symptoms = raw(spark, "vax_symptoms", [{"vaers_id": i, "symptom1": s} for i, s in ((1, "A"), (3, "B"))])
    assert _rows(listings.life_threat_er_symptoms(rows, symptoms)) == [(None, None, None), ("A", None, None)]
