"""Orphans and symptom terms on rows written by hand.

All report rows are made up for the tests.
"""

from __future__ import annotations

from aevault.plans import profiles, signals
from tests.builders import raw


def _table(spark, name: str, columns: str, *rows: tuple):
    return raw(spark, name, [dict(zip(columns.split(), r)) for r in rows])


def test_vaccine_orphans_count_the_rows_of_each_missing_report(spark):
    reports = _table(spark, "vax_reports", "vaers_id", (1,), (2,))
    symptoms = _table(spark, "vax_symptoms", "vaers_id symptom1", (1, "Fever"), (3, "Fever"), (3, "Rash"))
    doses = _table(spark, "vax_doses", "vaers_id vax_type", (1, "FLUX"), (2, "FLUX"), (4, "HPV4"))
    found = {tuple(r) for r in profiles.vaccine_orphans(reports, symptoms, doses).collect()}
    assert found == {("vax_symptoms", 3, 2), ("vax_doses", 4, 1)}


def test_drug_orphans_miss_their_version_or_their_drug_row(spark):
    demo = _table(spark, "drug_demo", "primaryid", (10,))
    lines = _table(spark, "drug_lines", "primaryid drug_seq", (10, 1), (11, 1))
    reactions = _table(spark, "drug_reactions", "primaryid pt", (10, "Nausea"), (12, "Nausea"), (12, "Rash"))
    outcomes = _table(spark, "drug_outcomes", "primaryid outc_cod", (10, "DE"))
    indications = _table(spark, "drug_indications", "primaryid indi_drug_seq", (10, 1), (10, 2), (11, 1))
    found = {tuple(r) for r in profiles.drug_orphans(demo, lines, reactions, outcomes, indications).collect()}
    assert found == {("drug_reactions", 12, None, 2), ("drug_lines", 11, None, 1), ("drug_indications", 10, 2, 1)}


def test_symptom_terms_count_reports_once_and_come_most_reported_first(spark):
    reports = _table(spark, "vax_reports", "vaers_id", (1,), (2,))
    symptoms = _table(
        spark, "vax_symptoms", "vaers_id symptom1 symptom5", (1, "Chills", "Fever"), (1, "Fever", None), (2, "Fever", None), (3, "Rash", None)
    )
    doses = _table(spark, "vax_doses", "vaers_id vax_type", (1, "FLUX"), (1, "FLUX"), (2, "HPV4"), (2, "FLUX"), (2, None), (3, "FLUX"))
    found = [tuple(r) for r in signals.vaccine_symptom_terms(reports, symptoms, doses).collect()]
    assert found == [("FLUX", "Fever", 2), ("FLUX", "Chills", 1), ("HPV4", "Fever", 1)]
