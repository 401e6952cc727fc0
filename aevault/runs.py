"""Named queries over a folder of raw report tables.

Each function takes a session and the folder holding the raw ``<table>.parquet``
files and returns the query's DataFrame, lazily where possible. Surrogate keys are
minted with a reliable checkpoint, which runs when the keyed frame is built.
"""

from __future__ import annotations

import hashlib
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aevault import schemas
from aevault.operators.keys import rows_listed
from aevault.session import ensure_checkpoint_dir, shared_dir
from aevault.sources.sinks import run_id
from aevault.plans import cases, cross, drug, histories, jobs, listings, profiles, reports, risks, signals, vaccine, views
from aevault.sources.raw import drug_tables, read_raw, table_glob, vaccine_tables
from aevault.sources.sinks import attach_table, create_namespace, replace_table, snapshot
from aevault.streaming import cases_stream, reports_stream


def _raw(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_raw(spark, root, n) for n in names}


# Vaccine warehouse models.

def vax_typed_reports(spark: SparkSession, root: str) -> DataFrame:
    return vaccine.typed_reports(read_raw(spark, root, "vax_reports"))


def vax_patient(spark: SparkSession, root: str) -> DataFrame:
    return vaccine.patient(read_raw(spark, root, "vax_reports"))


def vax_event(spark: SparkSession, root: str) -> DataFrame:
    return vaccine.event(read_raw(spark, root, "vax_reports"))


def vax_symptom(spark: SparkSession, root: str) -> DataFrame:
    return vaccine.symptom(read_raw(spark, root, "vax_symptoms"))


def vax_vaccine_dim(spark: SparkSession, root: str) -> DataFrame:
    return vaccine.vaccine_dim(read_raw(spark, root, "vax_doses"))


def vax_maker_dim(spark: SparkSession, root: str) -> DataFrame:
    return vaccine.maker_dim(read_raw(spark, root, "vax_doses"))


def vax_vaccination(spark: SparkSession, root: str) -> DataFrame:
    v = vaccine_tables(spark, root)
    return vaccine.vaccination(v.reports, v.doses, vaccine.vaccine_dim(v.doses), vaccine.maker_dim(v.doses))


def vax_patient_event(spark: SparkSession, root: str) -> DataFrame:
    v = vaccine_tables(spark, root)
    return vaccine.patient_event(v.reports, v.symptoms)


def vax_vaccine_event(spark: SparkSession, root: str) -> DataFrame:
    v = vaccine_tables(spark, root)
    return vaccine.vaccine_event(v.reports, v.doses)


def cleanse_vaccine_events(spark: SparkSession, root: str) -> DataFrame:
    return vaccine.clean_events(read_raw(spark, root, "vax_reports"))


def cleanse_vaccinations(spark: SparkSession, root: str) -> DataFrame:
    return vaccine.clean_vaccination(vax_vaccination(spark, root))


# Vaccine reports.

def cases_by_date(spark: SparkSession, root: str, k: int | None = 10) -> DataFrame:
    return reports.cases_by_date(read_raw(spark, root, "vax_reports"), k)


def cases_by_state(spark: SparkSession, root: str, k: int | None = 10) -> DataFrame:
    return reports.cases_by_state(read_raw(spark, root, "vax_reports"), k=k)


def deaths_by_vaccine(spark: SparkSession, root: str) -> DataFrame:
    v = vaccine_tables(spark, root)
    return reports.deaths_by_vaccine(v.reports, v.doses)


def death_age_by_state(spark: SparkSession, root: str) -> DataFrame:
    return reports.death_age_by_state(read_raw(spark, root, "vax_reports"))


def deaths_by_manufacturer(spark: SparkSession, root: str) -> DataFrame:
    v = vaccine_tables(spark, root)
    return reports.deaths_by_manufacturer(v.reports, v.doses)


def multi_maker_vaccines(spark: SparkSession, root: str) -> DataFrame:
    v = vaccine_tables(spark, root)
    return reports.multi_maker_vaccines(v.reports, v.doses)


def states_above_average_deaths(spark: SparkSession, root: str) -> DataFrame:
    return reports.states_above_average_deaths(read_raw(spark, root, "vax_reports"))


def deaths_by_age(spark: SparkSession, root: str, k: int | None = 10) -> DataFrame:
    return reports.deaths_by_age(read_raw(spark, root, "vax_reports"), k=k)


def hospitalizations_by_sex(spark: SparkSession, root: str) -> DataFrame:
    return reports.hospitalizations_by_sex(read_raw(spark, root, "vax_reports"))


def hospitalizations_by_vaccine(spark: SparkSession, root: str) -> DataFrame:
    v = vaccine_tables(spark, root)
    return reports.hospitalizations_by_vaccine(v.reports, v.doses)


# Listings.

def youngest_hospital_deaths(spark: SparkSession, root: str) -> DataFrame:
    return listings.youngest_hospital_deaths(read_raw(spark, root, "vax_reports"))


def child_er_visits(spark: SparkSession, root: str) -> DataFrame:
    return listings.child_er_visits(read_raw(spark, root, "vax_reports"))


def symptom_pair(spark: SparkSession, root: str) -> DataFrame:
    return listings.symptom_pair(read_raw(spark, root, "vax_symptoms"))


def known_maker_doses(spark: SparkSession, root: str) -> DataFrame:
    return listings.known_maker_doses(read_raw(spark, root, "vax_doses"))


def fatal_case_vaccines(spark: SparkSession, root: str) -> DataFrame:
    v = vaccine_tables(spark, root)
    return listings.fatal_case_vaccines(v.reports, v.symptoms, v.doses)


def fatal_case_routes(spark: SparkSession, root: str) -> DataFrame:
    v = vaccine_tables(spark, root)
    return listings.fatal_case_routes(v.reports, v.symptoms, v.doses)


def vaccines_for_symptom(spark: SparkSession, root: str) -> DataFrame:
    v = vaccine_tables(spark, root)
    return listings.vaccines_for_symptom(v.symptoms, v.doses)


def symptoms_for_vaccine(spark: SparkSession, root: str) -> DataFrame:
    v = vaccine_tables(spark, root)
    return listings.symptoms_for_vaccine(v.symptoms, v.doses)


def life_threat_er_symptoms(spark: SparkSession, root: str) -> DataFrame:
    v = vaccine_tables(spark, root)
    return listings.life_threat_er_symptoms(v.reports, v.symptoms)


def recovered_in_state(spark: SparkSession, root: str) -> DataFrame:
    v = vaccine_tables(spark, root)
    return listings.recovered_in_state(v.reports, v.symptoms, v.doses)


# Drug warehouse models.

def drug_repaired_demo(spark: SparkSession, root: str) -> DataFrame:
    """The repaired demographics, written to the drug staging layer."""
    return jobs.store_repaired(spark, root, "drug_demo", _layers(spark, jobs.DRUG_LAYERS))


def drug_repaired_lines(spark: SparkSession, root: str) -> DataFrame:
    """The repaired drug rows, written to the drug staging layer."""
    return jobs.store_repaired(spark, root, "drug_lines", _layers(spark, jobs.DRUG_LAYERS))


def drug_patient(spark: SparkSession, root: str) -> DataFrame:
    return drug.patient(read_raw(spark, root, "drug_demo"))


def drug_maker(spark: SparkSession, root: str) -> DataFrame:
    return drug.maker(read_raw(spark, root, "drug_demo"))


def drug_event(spark: SparkSession, root: str) -> DataFrame:
    d = drug_tables(spark, root)
    return drug.event(d.demo, d.outcomes)


def drug_case(spark: SparkSession, root: str) -> DataFrame:
    demo = read_raw(spark, root, "drug_demo")
    return drug.case(demo, drug.maker(demo))


def drug_name_dim(spark: SparkSession, root: str) -> DataFrame:
    return drug.name_dim(read_raw(spark, root, "drug_lines"))


def drug_ingredient_dim(spark: SparkSession, root: str) -> DataFrame:
    return drug.ingredient_dim(read_raw(spark, root, "drug_lines"))


def drug_admin(spark: SparkSession, root: str) -> DataFrame:
    lines = read_raw(spark, root, "drug_lines")
    return drug.admin(lines, drug.name_dim(lines), drug.ingredient_dim(lines))


def drug_reaction_fact(spark: SparkSession, root: str) -> DataFrame:
    d = drug_tables(spark, root)
    return drug.reaction_fact(d.reactions, drug.case_ids(d.demo))


def drug_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    d = drug_tables(spark, root)
    return drug.diagnosis(d.indications, drug_admin(spark, root))


def drug_latest_versions(spark: SparkSession, root: str) -> DataFrame:
    return drug.latest_versions(read_raw(spark, root, "drug_demo"))


def drug_patient_years(spark: SparkSession, root: str) -> DataFrame:
    return drug.patient_years(drug_patient(spark, root))


def drug_age_reconcile(spark: SparkSession, root: str) -> DataFrame:
    return drug.age_reconcile(drug.patient_rows(read_raw(spark, root, "drug_demo")))


# Risk screens over vaccine reports.

def death_risk_factors(spark: SparkSession, root: str) -> DataFrame:
    v = vaccine_tables(spark, root)
    return risks.death_risk_factors(v.reports, v.doses)


def adjusted_death_risk(spark: SparkSession, root: str) -> DataFrame:
    v = vaccine_tables(spark, root)
    return risks.adjusted_death_risk(v.reports, v.doses)


def match_death_controls(spark: SparkSession, root: str) -> DataFrame:
    v = vaccine_tables(spark, root)
    return risks.match_death_controls(v.reports, v.doses)


def lot_report_clusters(spark: SparkSession, root: str) -> DataFrame:
    v = vaccine_tables(spark, root)
    return risks.lot_report_clusters(v.reports, v.doses)


def vaccine_time_profile(spark: SparkSession, root: str) -> DataFrame:
    v = vaccine_tables(spark, root)
    return risks.time_profile(risks.time_sketches(v.reports, v.doses))


# Drug cases, each counted once.

def drug_duplicate_cases(spark: SparkSession, root: str) -> DataFrame:
    d = drug_tables(spark, root)
    return cases.duplicate_cases(d.demo, d.lines, d.reactions)


def drug_interaction_signal(spark: SparkSession, root: str) -> DataFrame:
    d = drug_tables(spark, root)
    return cases.interaction_signal(d.demo, d.lines, d.reactions)


def match_drug_names(spark: SparkSession, root: str) -> DataFrame:
    return cases.match_names(read_raw(spark, root, "drug_lines"))


def drug_safety_profile(spark: SparkSession, root: str) -> DataFrame:
    d = drug_tables(spark, root)
    return cases.safety_profile(d.demo, d.lines, d.reactions, d.outcomes, d.indications)


def drug_followup_changes(spark: SparkSession, root: str) -> DataFrame:
    d = drug_tables(spark, root)
    return histories.followup_changes(d.demo, d.lines, d.reactions, d.outcomes)


def rechallenge_evidence(spark: SparkSession, root: str) -> DataFrame:
    d = drug_tables(spark, root)
    return histories.rechallenge_evidence(d.demo, d.lines, d.reactions)


def drug_case_files(spark: SparkSession, root: str) -> DataFrame:
    """Write each case as a line of JSON text in a folder of this run; return the documents read back."""
    d = drug_tables(spark, root)
    files = histories.case_files(d.demo, d.lines, d.reactions, d.outcomes, d.indications)
    path = snapshot(files, _run_folder(spark, "case_files"), "cases", "latest")
    return spark.read.schema(files.schema).json(path)


def deduplicate_drug_cases(spark: SparkSession, root: str) -> DataFrame:
    """Write the five report tables with one case version per event; return the event of each case."""
    d = drug_tables(spark, root)
    layers = _layers(spark, jobs.DRUG_LAYERS)
    namespace = create_namespace(spark, "faers_events", layers.location)
    events = replace_table(histories.same_events(d.demo, d.lines, d.reactions), f"`{namespace}`.`case_events`")
    kept = replace_table(histories.one_version_per_event(d.demo, events), f"`{namespace}`.`kept_versions`")
    for name, table in _raw(spark, root, *[t for t in schemas.RAW_TABLES if t.startswith("drug_")]).items():
        replace_table(rows_listed(table, kept, "primaryid"), f"`{namespace}`.`{name}`")
    return events


# Cross-dataset comparisons.

def _cross_inputs(spark: SparkSession, root: str):
    t = _raw(spark, root, "vax_reports", "drug_demo", "drug_outcomes")
    return t["vax_reports"], t["drug_demo"], t["drug_outcomes"]


def compare_by_age(spark: SparkSession, root: str) -> DataFrame:
    return cross.compare_by_age(*_cross_inputs(spark, root))


def compare_by_month(spark: SparkSession, root: str) -> DataFrame:
    return cross.compare_by_month(*_cross_inputs(spark, root))


def compare_by_month_cases(spark: SparkSession, root: str) -> DataFrame:
    return cross.compare_by_month_cases(*_cross_inputs(spark, root))


def total_cases_by_age(spark: SparkSession, root: str) -> DataFrame:
    return cross.total_cases_by_age(*_cross_inputs(spark, root))


def compare_by_sex(spark: SparkSession, root: str) -> DataFrame:
    return cross.compare_by_sex(*_cross_inputs(spark, root))


def compare_by_date(spark: SparkSession, root: str) -> DataFrame:
    return cross.compare_by_date(*_cross_inputs(spark, root))


def approx_compare_by_month(spark: SparkSession, root: str) -> DataFrame:
    return cross.approx_compare_by_month(*_cross_inputs(spark, root))


# Profiles of the raw tables.

def staging_key_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiles.staging_key_profile(_raw(spark, root, "vax_reports", "drug_demo", "drug_lines", "drug_outcomes"))


def duplicate_row_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiles.duplicate_row_profile(_raw(spark, root, *schemas.RAW_TABLES))


def event_date_domain(spark: SparkSession, root: str) -> DataFrame:
    return profiles.event_date_domain(read_raw(spark, root, "drug_demo"))


def vaccine_orphans(spark: SparkSession, root: str) -> DataFrame:
    v = vaccine_tables(spark, root)
    return profiles.vaccine_orphans(v.reports, v.symptoms, v.doses)


def drug_orphans(spark: SparkSession, root: str) -> DataFrame:
    d = drug_tables(spark, root)
    return profiles.drug_orphans(d.demo, d.lines, d.reactions, d.outcomes, d.indications)


def flag_code_audit(spark: SparkSession, root: str) -> DataFrame:
    return profiles.flag_code_audit(read_raw(spark, root, "vax_reports"))


def staging_relationships(spark: SparkSession, root: str) -> DataFrame:
    v = vaccine_tables(spark, root)
    return profiles.staging_relationships(v.reports, v.symptoms, v.doses)


# Jobs that write catalog tables, views and streams. Each Spark application keeps its
# namespaces in a folder of its own under the catalog warehouse, so runs in separate
# processes never meet (or replace) each other's files; within one application a rerun
# replaces its own tables. Snapshots go to a fresh folder of the current run under the
# shared checkpoint folder. A stream keeps one folder there per source, so a call after a
# stop goes on where the last one ended.


def _layers(spark: SparkSession, base: jobs.Layers) -> jobs.Layers:
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return replace(base, location=f"{warehouse}/aevault_runs/{spark.sparkContext.applicationId}")


def _run_folder(spark: SparkSession, purpose: str) -> str:
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/{purpose}/{run_id()}"


def _stream_folder(spark: SparkSession, purpose: str, root: str, table: str) -> str:
    """The folder of a stream's progress and results, the same in each application.

    It is named for the table read and the first of its files, so a table that was
    replaced as a whole counts as another one.
    """
    files = spark.read.format("binaryFile").load(table_glob(root, table))
    first = files.agg(F.min(F.struct("modificationTime", "path", "length"))).first()[0]
    name = hashlib.sha256(f"{root.rstrip('/')} {first}".encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/streams/{purpose}/{name}"


def _stream_table(spark: SparkSession, folder: str, ddl: str) -> str:
    """The result table of a stream, kept in its folder."""
    *_, purpose, name = folder.split("/")
    namespace = create_namespace(spark, f"stream_{name}", folder)
    attach_table(spark, f"`{namespace}`.`{purpose}`", ddl)
    return f"`{namespace}`.`{purpose}`"


def _finish(spark: SparkSession, stream, table: str) -> DataFrame:
    stream.awaitTermination()
    # The stream writes through its own session; drop this session's cached file listing.
    spark.catalog.refreshTable(table)
    return spark.table(table)


def load_vaccine_staging(spark: SparkSession, root: str) -> DataFrame:
    return jobs.load_vaccine_staging(spark, root, _layers(spark, jobs.VACCINE_LAYERS))


def load_drug_staging(spark: SparkSession, root: str) -> DataFrame:
    return jobs.load_drug_staging(spark, root, _layers(spark, jobs.DRUG_LAYERS))


def repair_drug_staging(spark: SparkSession, root: str) -> DataFrame:
    return jobs.repair_drug_staging(spark, root, _layers(spark, jobs.DRUG_LAYERS))


def cleanse_vaccine_events_job(spark: SparkSession, root: str) -> DataFrame:
    """The event cleansing written to its declared schema in the vaccine warehouse."""
    layers = _layers(spark, jobs.VACCINE_LAYERS)
    create_namespace(spark, layers.warehouse, layers.location)
    event = vaccine.event(read_raw(spark, root, "vax_reports"))
    return jobs.cleanse_events_to_table(event, f"`{layers.warehouse}`.`cleanse_vaccine_events`")


def cleanse_vaccinations_job(spark: SparkSession, root: str) -> DataFrame:
    """The vaccination cleansing written to its declared schema in the vaccine warehouse."""
    layers = _layers(spark, jobs.VACCINE_LAYERS)
    create_namespace(spark, layers.warehouse, layers.location)
    return jobs.cleanse_vaccinations_to_table(vax_vaccination(spark, root), f"`{layers.warehouse}`.`cleanse_vaccinations`")


def cleanse_vaccine_events_trial(spark: SparkSession, root: str) -> DataFrame:
    return jobs.cleanse_events_trial(spark, root, _run_folder(spark, "snapshots"), _layers(spark, jobs.VACCINE_LAYERS))


def build_vaccine_warehouse(spark: SparkSession, root: str) -> DataFrame:
    return jobs.build_vaccine_warehouse(spark, root, _layers(spark, jobs.VACCINE_LAYERS))


def build_drug_warehouse(spark: SparkSession, root: str) -> DataFrame:
    return jobs.build_drug_warehouse(spark, root, _layers(spark, jobs.DRUG_LAYERS))


def publish_vaccine_views(spark: SparkSession, root: str) -> DataFrame:
    """Build the report tables, then publish the three vaccine dashboard views."""
    layers = _layers(spark, jobs.VACCINE_LAYERS)
    jobs.build_report_tables(spark, root, layers)
    return views.publish_views(spark, layers.warehouse, views.vaccine_view_sql(layers.warehouse), layers.location)


def publish_cross_dataset_views(spark: SparkSession, root: str) -> DataFrame:
    """Build the tables compared, then publish the four comparison views in the reporting namespace."""
    vax, drg = _layers(spark, jobs.VACCINE_LAYERS), _layers(spark, jobs.DRUG_LAYERS)
    jobs.build_report_tables(spark, root, vax)
    jobs.build_version_tables(spark, root, drg)
    sql = views.cross_view_sql(vax.warehouse, drg.warehouse)
    return views.publish_views(spark, jobs.REPORTING, sql, vax.location)


def cleanse_vaccine_events_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the reports that no earlier call took through the cleansing; return all output so far."""
    folder = _stream_folder(spark, "cleanse_vaccine_events", root, "vax_reports")
    source = reports_stream.report_stream(spark, table_glob(root, "vax_reports"))
    reports_stream.cleanse_stream(source, f"{folder}/output", f"{folder}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{folder}/output")


def cases_by_date_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the reports that no earlier call took into the daily counts table; return the table."""
    folder = _stream_folder(spark, "cases_by_date", root, "vax_reports")
    table = _stream_table(spark, folder, "date date, cases bigint, deaths bigint, recovered bigint")
    source = reports_stream.report_stream(spark, table_glob(root, "vax_reports"))
    return _finish(spark, reports_stream.cases_by_date_stream(source, table, f"{folder}/checkpoint"), table)


def drug_case_register_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the report versions that no earlier call took into the register of cases; return the register."""
    folder = _stream_folder(spark, "drug_case_register", root, "drug_demo")
    columns = "caseid bigint, primaryid bigint, caseversion bigint, event_dt_num date, sex string, occr_country string"
    table = _stream_table(spark, folder, f"{columns}, versions bigint, first_received date, last_received date")
    source = cases_stream.version_stream(spark, table_glob(root, "drug_demo"))
    return _finish(spark, cases_stream.case_register_stream(source, table, f"{folder}/checkpoint"), table)


def death_clusters_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the reports that no earlier call took into the runs of deaths; return all runs."""
    folder = _stream_folder(spark, "death_clusters", root, "vax_reports")
    table = _stream_table(spark, folder, "state string, first_onset date, last_onset date, deaths bigint")
    source = reports_stream.report_stream(spark, table_glob(root, "vax_reports"))
    return _finish(spark, cases_stream.death_runs_stream(source, table, f"{folder}/checkpoint"), table)


# Signal screens.


def vaccine_symptom_terms(spark: SparkSession, root: str) -> DataFrame:
    v = vaccine_tables(spark, root)
    return signals.vaccine_symptom_terms(v.reports, v.symptoms, v.doses)


def drug_reaction_signal(spark: SparkSession, root: str) -> DataFrame:
    d = drug_tables(spark, root)
    return signals.drug_reaction_signal(d.lines, d.reactions)


def vaccine_symptom_signal(spark: SparkSession, root: str) -> DataFrame:
    v = vaccine_tables(spark, root)
    return signals.vaccine_symptom_signal(v.reports, v.symptoms, v.doses)
