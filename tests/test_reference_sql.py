"""Every query with reference SQL returns exactly the rows of that SQL, run by DuckDB
over the same raw tables: the same columns, in order, and the same multiset of rows.
The SQL is written as the literal joins of the warehouse entities, so it also checks
the shortcuts the Spark plans take (pre-aggregation, single scans, bounded repeats).
"""

from __future__ import annotations

import os

import pytest

from aevault import runs
from aevault.plans import cases, cross, drug, histories, listings, profiles, reports, risks, signals, vaccine
from tests.conftest import duck_views
from tests.helpers import bag, rows_of

CASES = {
    "staging_key_profile": profiles.STAGING_KEY_PROFILE_SQL,
    "duplicate_row_profile": profiles.DUPLICATE_ROW_PROFILE_SQL,
    "event_date_domain": profiles.EVENT_DATE_DOMAIN_SQL,
    "vaccine_orphans": profiles.VACCINE_ORPHANS_SQL,
    "drug_orphans": profiles.DRUG_ORPHANS_SQL,
    "flag_code_audit": profiles.FLAG_CODE_AUDIT_SQL,
    "staging_relationships": profiles.STAGING_RELATIONSHIPS_SQL,
    "drug_age_reconcile": drug.DRUG_AGE_RECONCILE_SQL,
    "compare_by_age": cross.COMPARE_BY_AGE_SQL,
    "compare_by_month": cross.COMPARE_BY_MONTH_SQL,
    "compare_by_sex": cross.COMPARE_BY_SEX_SQL,
    "compare_by_date": cross.COMPARE_BY_DATE_SQL,
    "drug_repaired_demo": drug.DRUG_REPAIRED_DEMO_SQL,
    "drug_repaired_lines": drug.DRUG_REPAIRED_LINES_SQL,
    "drug_patient": drug.DRUG_PATIENT_SQL,
    "drug_maker": drug.DRUG_MAKER_SQL,
    "drug_event": drug.DRUG_EVENT_SQL,
    "drug_case": drug.DRUG_CASE_SQL,
    "drug_name_dim": drug.DRUG_NAME_DIM_SQL,
    "drug_ingredient_dim": drug.DRUG_INGREDIENT_DIM_SQL,
    "drug_admin": drug.DRUG_ADMIN_SQL,
    "drug_reaction_fact": drug.DRUG_REACTION_FACT_SQL,
    "drug_diagnosis": drug.DRUG_DIAGNOSIS_SQL,
    "drug_patient_years": drug.DRUG_PATIENT_YEARS_SQL,
    "cleanse_vaccine_events": vaccine.CLEANSE_VACCINE_EVENTS_SQL,
    "cleanse_vaccinations": vaccine.CLEANSE_VACCINATIONS_SQL,
    "youngest_hospital_deaths": listings.YOUNGEST_HOSPITAL_DEATHS_SQL,
    "child_er_visits": listings.CHILD_ER_VISITS_SQL,
    "symptom_pair": listings.SYMPTOM_PAIR_SQL,
    "known_maker_doses": listings.KNOWN_MAKER_DOSES_SQL,
    "fatal_case_vaccines": listings.FATAL_CASE_VACCINES_SQL,
    "fatal_case_routes": listings.FATAL_CASE_ROUTES_SQL,
    "vaccines_for_symptom": listings.VACCINES_FOR_SYMPTOM_SQL,
    "symptoms_for_vaccine": listings.SYMPTOMS_FOR_VACCINE_SQL,
    "life_threat_er_symptoms": listings.LIFE_THREAT_ER_SYMPTOMS_SQL,
    "recovered_in_state": listings.RECOVERED_IN_STATE_SQL,
    "cases_by_date": reports.CASES_BY_DATE_SQL,
    "cases_by_state": reports.CASES_BY_STATE_SQL,
    "deaths_by_vaccine": reports.DEATHS_BY_VACCINE_SQL,
    "death_age_by_state": reports.DEATH_AGE_BY_STATE_SQL,
    "deaths_by_manufacturer": reports.DEATHS_BY_MANUFACTURER_SQL,
    "multi_maker_vaccines": reports.MULTI_MAKER_VACCINES_SQL,
    "states_above_average_deaths": reports.STATES_ABOVE_AVERAGE_DEATHS_SQL,
    "deaths_by_age": reports.DEATHS_BY_AGE_SQL,
    "hospitalizations_by_sex": reports.HOSPITALIZATIONS_BY_SEX_SQL,
    "hospitalizations_by_vaccine": reports.HOSPITALIZATIONS_BY_VACCINE_SQL,
    "vax_typed_reports": vaccine.VAX_TYPED_REPORTS_SQL,
    "vax_patient": vaccine.VAX_PATIENT_SQL,
    "vax_event": vaccine.VAX_EVENT_SQL,
    "vax_symptom": vaccine.VAX_SYMPTOM_SQL,
    "vax_vaccine_dim": vaccine.VAX_VACCINE_DIM_SQL,
    "vax_maker_dim": vaccine.VAX_MAKER_DIM_SQL,
    "vax_vaccination": vaccine.VAX_VACCINATION_SQL,
    "vax_patient_event": vaccine.VAX_PATIENT_EVENT_SQL,
    "vax_vaccine_event": vaccine.VAX_VACCINE_EVENT_SQL,
    "vaccine_symptom_terms": signals.VACCINE_SYMPTOM_TERMS_SQL,
    "drug_reaction_signal": signals.DRUG_REACTION_SIGNAL_SQL,
    "drug_latest_versions": drug.DRUG_LATEST_VERSIONS_SQL,
    "vaccine_symptom_signal": signals.VACCINE_SYMPTOM_SIGNAL_SQL,
    "drug_duplicate_cases": cases.DUPLICATE_CASES_SQL,
    "drug_interaction_signal": cases.INTERACTION_SIGNAL_SQL,
    "match_drug_names": cases.MATCH_NAMES_SQL,
    "drug_safety_profile": cases.SAFETY_PROFILE_SQL,
    "drug_followup_changes": histories.FOLLOWUP_CHANGES_SQL,
    "rechallenge_evidence": histories.RECHALLENGE_EVIDENCE_SQL,
    "deduplicate_drug_cases": histories.SAME_EVENTS_SQL,
    "death_risk_factors": risks.DEATH_RISK_FACTORS_SQL,
    "match_death_controls": risks.MATCH_DEATH_CONTROLS_SQL,
    "lot_report_clusters": risks.LOT_REPORT_CLUSTERS_SQL,
}

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def scale_root(request):
    path = f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/{request.param}"
    if not os.path.isdir(path):
        path = f"{os.path.dirname(os.environ['TEST_DATA_DIR'].rstrip('/'))}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"no tables at {request.param}")
    return path


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, scale_root, name):
    df = getattr(runs, name)(spark, scale_root)
    rel = duck_views(scale_root).sql(CASES[name])
    assert df.columns == rel.columns
    assert rows_of(df) == bag(rel.fetchall())
