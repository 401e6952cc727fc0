"""Warehouse jobs: staging loads, repairs, builds, views and the trial cleansing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aevault import runs
from aevault.plans import jobs, reports, views
from aevault.sources.raw import SchemaMismatch, read_raw, validate_schema
from tests.helpers import rows_of


@pytest.fixture(scope="module")
def layers(tmp_path_factory):
    base = str(tmp_path_factory.mktemp("layers"))
    return (
        jobs.Layers("t_vax_staging", "t_vax_warehouse", base),
        jobs.Layers("t_drug_staging", "t_drug_warehouse", base),
    )


def test_vaccine_build_reports_checks_and_reruns_identically(spark, small_root, layers):
    vax, _ = layers
    first = {r.check: r for r in jobs.build_vaccine_warehouse(spark, small_root, vax).collect()}
    tables = {t: rows_of(spark.table(f"{vax.warehouse}.{t}")) for t in jobs.VACCINE_KEYS}
    second = {r.check: r for r in jobs.build_vaccine_warehouse(spark, small_root, vax).collect()}
    assert {t: rows_of(spark.table(f"{vax.warehouse}.{t}")) for t in jobs.VACCINE_KEYS} == tables
    assert {k: tuple(v) for k, v in first.items()} == {k: tuple(v) for k, v in second.items()}
    expected = {f"pk:{t}.{k}" for t, k in jobs.VACCINE_KEYS.items()}
    expected |= {f"dup:{t}" for t in ("vax_patient", "vax_event", "vax_symptom", "vax_vaccine_dim", "vax_maker_dim", "vax_vaccination")}
    expected |= {"fk:vax_patient.vaers_id", "fk:vax_symptom.vaers_id", "fk:vax_vaccination.vaers_id",
                 "fk:vax_vaccination.vax_id", "fk:vax_vaccination.manu_id"}
    assert set(first) == expected
    assert all(first[f"pk:{t}.{k}"].passed for t, k in jobs.VACCINE_KEYS.items())
    # Symptom rows naming missing reports are reported, not raised.
    orphans = runs.vaccine_orphans(spark, small_root).filter(F.col("table_name") == "vax_symptoms")
    assert first["fk:vax_symptom.vaers_id"].violations == (orphans.agg(F.sum("rows")).first()[0] or 0)
    # Stored tables equal the query functions.
    assert tables["cleanse_vaccine_events"] == rows_of(runs.cleanse_vaccine_events(spark, small_root))
    assert tables["vax_vaccination"] == rows_of(runs.vax_vaccination(spark, small_root))
    staged = spark.table(f"{vax.staging}.events")
    assert staged.columns == runs.vax_typed_reports(spark, small_root).columns


def test_drug_build_reports_checks(spark, small_root, layers):
    _, drug_layers = layers
    report = {r.check: r for r in jobs.build_drug_warehouse(spark, small_root, drug_layers).collect()}
    assert len(report) == 20
    # A drug row with no name gets no drug key, which the foreign-key check reports.
    nameless = read_raw(spark, small_root, "drug_lines").filter(F.col("drugname").isNull()).count()
    assert report["fk:drug_admin.drug_id"].violations == nameless
    assert report["fk:drug_admin.ingredient_id"].passed
    patients = spark.table(f"{drug_layers.warehouse}.drug_patient").count()
    assert report["rows:drug_patient_years"].rows == patients
    lost = runs.drug_age_reconcile(spark, small_root).agg(F.sum("lost")).first()[0]
    assert report["rows:drug_patient_years"].violations == (lost or 0)
    assert rows_of(spark.table(f"{drug_layers.warehouse}.drug_diagnosis")) == rows_of(runs.drug_diagnosis(spark, small_root))


def test_load_drug_staging_rejects_a_wrong_schema(spark, small_root):
    demo = read_raw(spark, small_root, "drug_demo").withColumn("age", F.col("age").cast("double"))
    with pytest.raises(SchemaMismatch):
        validate_schema(demo, jobs.schemas.DRUG_DEMO, "drug_demo")


def test_staging_loads_keep_every_row(spark, small_root, layers):
    vax, drug_layers = layers
    counts = {r.table_name: (r.rows, r.untyped) for r in jobs.load_vaccine_staging(spark, small_root, vax).collect()}
    assert counts["events"][0] == read_raw(spark, small_root, "vax_reports").count()
    assert counts["symptoms"] == (read_raw(spark, small_root, "vax_symptoms").count(), 0)
    drug_counts = {r.table_name: r.rows for r in jobs.load_drug_staging(spark, small_root, drug_layers).collect()}
    assert drug_counts["drug"] == read_raw(spark, small_root, "drug_lines").count()
    audit = jobs.repair_drug_staging(spark, small_root, drug_layers).collect()
    assert [r.rule for r in audit] == ["fill_sender", "negative_age", "adult_age_unit", "neonate_group", "event_date_remap", "fill_ingredient"]
    assert all(r.matched_after == 0 for r in audit)
    staged = spark.table(f"{drug_layers.staging}.demographic"), spark.table(f"{drug_layers.staging}.drug")
    assert [t.filter(F.col(c).isNull()).count() for t, c in zip(staged, ("mfr_sndr", "prod_ai"))] == [0, 0]


def test_views_equal_the_reports(spark, small_root, layers):
    vax, drug_layers = layers
    jobs.build_vaccine_tables(spark, small_root, vax)
    jobs.build_drug_tables(spark, small_root, drug_layers)
    counts = {r.view_name: r.rows for r in views.publish_views(spark, vax.warehouse, views.vaccine_view_sql(vax.warehouse)).collect()}
    raw_reports = read_raw(spark, small_root, "vax_reports")
    assert rows_of(spark.table(f"{vax.warehouse}.v_cases_by_date")) == rows_of(reports.cases_by_date(raw_reports, k=None))
    assert rows_of(spark.table(f"{vax.warehouse}.v_cases_by_state")) == rows_of(reports.cases_by_state(raw_reports, k=None))
    assert rows_of(spark.table(f"{vax.warehouse}.v_deaths_by_age")) == rows_of(reports.deaths_by_age(raw_reports, k=None))
    assert counts["v_cases_by_date"] == reports.cases_by_date(raw_reports, k=None).count()
    ns = "t_reporting"
    views.publish_views(spark, ns, views.cross_view_sql(vax.warehouse, drug_layers.warehouse), vax.location)
    pairs = {"cases_by_age": runs.compare_by_age, "cases_by_month": runs.compare_by_month,
             "cases_by_gender": runs.compare_by_sex, "cases_by_date": runs.compare_by_date}
    for view, query in pairs.items():
        assert rows_of(spark.table(f"{ns}.{view}")) == rows_of(query(spark, small_root))


def test_trial_cleansing_rows_equal_the_full_cleansing(spark, small_root, layers, tmp_path):
    vax, _ = layers
    trial = jobs.cleanse_events_trial(spark, small_root, str(tmp_path / "snapshots"), vax)
    rows = trial.collect()
    assert len(rows) == 50
    full = {r.vaers_id: tuple(r) for r in runs.cleanse_vaccine_events(spark, small_root).collect()}
    assert all(full[r.vaers_id] == tuple(r) for r in rows)
    stages = sorted(p.name for p in next((tmp_path / "snapshots").iterdir()).iterdir())
    assert stages == ["0_input", "1_recovery", "2_birth_defect", "3_outcome_flags"]


JOB_SQL = {
    "build_vaccine_warehouse": jobs.BUILD_VACCINE_WAREHOUSE_SQL,
    "build_drug_warehouse": jobs.BUILD_DRUG_WAREHOUSE_SQL,
    "load_vaccine_staging": jobs.LOAD_VACCINE_STAGING_SQL,
    "load_drug_staging": jobs.LOAD_DRUG_STAGING_SQL,
    "repair_drug_staging": jobs.REPAIR_DRUG_STAGING_SQL,
    "publish_vaccine_views": views.PUBLISH_VACCINE_VIEWS_SQL,
    "publish_cross_dataset_views": views.PUBLISH_CROSS_DATASET_VIEWS_SQL,
}


@pytest.mark.parametrize("name", sorted(JOB_SQL))
def test_job_reports_match_reference_sql(spark, small_root, name):
    from tests.conftest import duck_views
    from tests.helpers import bag

    df = getattr(runs, name)(spark, small_root)
    rel = duck_views(small_root).sql(JOB_SQL[name])
    assert df.columns == rel.columns
    assert rows_of(df) == bag(rel.fetchall())
