"""Plan shape: no Python evaluation, filters and column pruning reach the scans, and
keys never funnel the rows through one partition."""

from __future__ import annotations

import contextlib
import io

import pytest

from aevault import runs

LAZY_QUERIES = [
    "cases_by_date", "cases_by_state", "death_age_by_state", "deaths_by_age", "hospitalizations_by_sex",
    "states_above_average_deaths", "deaths_by_vaccine", "deaths_by_manufacturer", "multi_maker_vaccines",
    "hospitalizations_by_vaccine", "compare_by_month", "compare_by_age", "compare_by_sex", "compare_by_date",
    "approx_compare_by_month", "fatal_case_vaccines", "fatal_case_routes", "vaccines_for_symptom",
    "symptoms_for_vaccine", "life_threat_er_symptoms", "recovered_in_state", "youngest_hospital_deaths",
    "child_er_visits", "symptom_pair", "known_maker_doses", "staging_key_profile", "duplicate_row_profile",
    "event_date_domain", "vaccine_orphans", "drug_orphans", "flag_code_audit", "staging_relationships",
    "drug_age_reconcile", "vaccine_symptom_terms", "vaccine_symptom_signal", "drug_reaction_signal", "drug_repaired_demo",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _scan_details(text: str, table: str) -> str:
    """The formatted details block of the first Parquet scan of ``table``."""
    blocks = text.split("\n\n")
    return next(b for b in blocks if "Scan parquet" in b and f"/{table}.parquet" in b)


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_no_python_evaluation(spark, small_root, name):
    plan = _plan(getattr(runs, name)(spark, small_root))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_drug_period_and_country_reach_the_scan(spark, small_root):
    text = _formatted(runs.compare_by_month(spark, small_root))
    demo_scan = _scan_details(text, "drug_demo")
    assert "GreaterThanOrEqual(event_dt_num,2018-01-01)" in demo_scan and "EqualTo(occr_country,US)" in demo_scan
    assert "ReadSchema: struct<primaryid:bigint,event_dt_num:date,occr_country:string>" in demo_scan
    assert "In(outc_cod, [DE,HO])" in _scan_details(text, "drug_outcomes")


def test_flag_filters_reach_the_scan_and_text_columns_are_pruned(spark, small_root):
    scan = _scan_details(_formatted(runs.death_age_by_state(spark, small_root)), "vax_reports")
    assert "EqualTo(died,Y)" in scan
    assert "ReadSchema: struct<state:string,age_yrs:double,died:string>" in scan


def test_keyed_tables_rank_only_partition_sizes(spark, small_root):
    keyed = runs.drug_admin(spark, small_root)
    keyed.collect()
    plan = keyed._jdf.queryExecution().executedPlan().toString()
    # The numbered rows come from the checkpoint; the only window ranks partition sizes,
    # inside the broadcast side of the join.
    rows_side, _, sizes_side = plan.partition("BroadcastExchange")
    assert "Window" not in rows_side
    assert "Window" in sizes_side
