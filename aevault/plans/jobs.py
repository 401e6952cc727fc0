"""End-to-end jobs: load staging, repair, cleanse, build the two warehouses, publish views.

Jobs read the raw tables (a folder of Parquet tables, or tables loaded from any source,
such as ``csv_tables``), write catalog tables in namespaces and return small report
DataFrames. Each stored table is read back before the next step uses it, so lineage is
cut at every table and a lost executor only recomputes work since the last table.
Every write replaces the earlier version, so a rerun after a stop gives the same
tables. Steps run in dependency order and a failing step raises, stopping the job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aevault import schemas
from aevault.operators.checks import check_duplicates, check_foreign_key, check_primary_key, combine, reconcile_counts
from aevault.operators.cleanse import EVENT_STAGES, fill_unknown_codes
from aevault.operators.repair import DRUG_RULES, audit_repairs
from aevault.plans import drug, vaccine
from aevault.sources.raw import RawSource, raw_table, validate_schema
from aevault.sources.sinks import create_namespace, replace_table, run_id, snapshot, write_to_schema


@dataclass(frozen=True)
class Layers:
    """Namespace names of the warehouse layers, an optional common location, and the
    bucket count of the fact tables (the session's shuffle partitions by default)."""

    staging: str
    warehouse: str
    location: str | None = None
    buckets: int | None = None


VACCINE_LAYERS = Layers("vaers_staging", "vaers_warehouse")
DRUG_LAYERS = Layers("faers_staging", "faers_warehouse")
REPORTING = "adverse_event_reporting"

# Staging table names of the raw tables.
VACCINE_STAGING = {"vax_reports": "events", "vax_symptoms": "symptoms", "vax_doses": "vaccines"}
DRUG_STAGING = {
    "drug_demo": "demographic",
    "drug_lines": "drug",
    "drug_reactions": "reaction",
    "drug_outcomes": "outcome",
    "drug_indications": "indication",
}


def _name(ns: str, table: str) -> str:
    return f"`{ns}`.`{table}`"


def _row_counts(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    frames = [spark.table(full).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(short).alias("table_name"), "rows")
              for short, full in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# Staging loads.

def untyped_counts(reports: DataFrame) -> DataFrame:
    """Non-null raw values that typing turns into null, in one aggregate over the reports."""
    terms = [F.count_if(F.col(c).isNotNull() & vaccine.typed_column(c).isNull()) for c in (*vaccine.DATE_COLUMNS, *vaccine.FLAG_COLUMNS)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return reports.agg(total.cast("bigint").alias("untyped"))


def load_vaccine_staging(spark: SparkSession, root: RawSource, layers: Layers = VACCINE_LAYERS) -> DataFrame:
    """Typed staging tables of the three raw vaccine tables, and rows that failed typing."""
    create_namespace(spark, layers.staging, layers.location)
    raw = {n: validate_schema(raw_table(spark, root, n), schemas.RAW_TABLES[n], n) for n in VACCINE_STAGING}
    replace_table(vaccine.typed_reports(raw["vax_reports"]), _name(layers.staging, "events"))
    replace_table(raw["vax_symptoms"], _name(layers.staging, "symptoms"))
    replace_table(raw["vax_doses"], _name(layers.staging, "vaccines"))
    counts = _row_counts(spark, {s: _name(layers.staging, s) for s in VACCINE_STAGING.values()})
    untyped = untyped_counts(raw["vax_reports"]).select(F.lit("events").alias("__t"), "untyped")
    out = counts.join(untyped, counts["table_name"] == untyped["__t"], "left")
    return out.select("table_name", "rows", F.coalesce("untyped", F.lit(0)).cast("bigint").alias("untyped"))


def load_drug_staging(spark: SparkSession, root: RawSource, layers: Layers = DRUG_LAYERS) -> DataFrame:
    """The five raw drug tables, checked against their declared schemas, as staging tables."""
    _stage_drug_tables(spark, root, layers, list(DRUG_STAGING))
    return _row_counts(spark, {s: _name(layers.staging, s) for s in DRUG_STAGING.values()})


def _stage_drug_tables(spark: SparkSession, root: RawSource, layers: Layers, names: list[str]) -> None:
    create_namespace(spark, layers.staging, layers.location)
    raw = {n: validate_schema(raw_table(spark, root, n), schemas.RAW_TABLES[n], n) for n in DRUG_STAGING}
    for n in names:
        replace_table(raw[n], _name(layers.staging, DRUG_STAGING[n]))


def store_repaired(spark: SparkSession, root: RawSource, name: str, layers: Layers = DRUG_LAYERS) -> DataFrame:
    """Write the repaired rows of ``drug_demo`` or ``drug_lines`` as their staging table and return it."""
    create_namespace(spark, layers.staging, layers.location)
    repaired = {"drug_demo": drug.repaired_demo, "drug_lines": drug.repaired_lines}[name]
    delivered = validate_schema(raw_table(spark, root, name), schemas.RAW_TABLES[name], name)
    return replace_table(repaired(delivered), _name(layers.staging, DRUG_STAGING[name]))


def repair_drug_staging(spark: SparkSession, root: RawSource, layers: Layers = DRUG_LAYERS) -> DataFrame:
    """Repaired demographic and drug staging tables, and a per-rule audit.

    Repairs read the delivered tables, never their own output, so a second run writes
    the same tables and the audit reads the same counts.
    """
    demo = raw_table(spark, root, "drug_demo")
    lines = raw_table(spark, root, "drug_lines")
    demo_fixed = store_repaired(spark, root, "drug_demo", layers)
    lines_fixed = store_repaired(spark, root, "drug_lines", layers)
    order = {r.name: i for i, r in enumerate(DRUG_RULES)}
    audit = audit_repairs(demo, demo_fixed, DRUG_RULES, "drug_demo").unionByName(
        audit_repairs(lines, lines_fixed, DRUG_RULES, "drug_lines")
    )
    rank = F.create_map(*[x for n, i in order.items() for x in (F.lit(n), F.lit(i))])
    return audit.orderBy(rank[F.col("rule")])


# Cleansing jobs.

def cleanse_events_to_table(
    event: DataFrame, table: str, snapshots: str | None = None, run: str | None = None, buckets: int | None = None
) -> DataFrame:
    """Cleanse adverse events stage by stage and write them to the declared schema.

    With ``snapshots``, the rows before and after each stage are written as JSON text
    under ``snapshots/<run>/``; the input is then persisted so the stages read it once.
    """
    run = run or run_id()
    if snapshots:
        event = event.persist()
        snapshot(event, snapshots, run, "0_input")
    for i, (name, stage) in enumerate(EVENT_STAGES, start=1):
        event = stage(event)
        if snapshots:
            snapshot(event, snapshots, run, f"{i}_{name}")
    return write_to_schema(event, table, schemas.CLEAN_EVENTS, "vaers_id", buckets)


def cleanse_vaccinations_to_table(
    vaccinations: DataFrame, table: str, snapshots: str | None = None, run: str | None = None, buckets: int | None = None
) -> DataFrame:
    """Fill unknown codes in the vaccination table and write it to the declared schema."""
    run = run or run_id()
    if snapshots:
        snapshot(vaccinations, snapshots, run, "0_input")
    clean = fill_unknown_codes(vaccinations)
    if snapshots:
        snapshot(clean, snapshots, run, "1_unknown_codes")
    return write_to_schema(clean, table, schemas.CLEAN_VACCINATIONS, "vaers_id", buckets)


def cleanse_events_trial(
    spark: SparkSession, root: RawSource, snapshots: str, layers: Layers = VACCINE_LAYERS, rows: int = 50
) -> DataFrame:
    """Trial run of the event cleansing on ``rows`` reports, written to a separate table.

    Which reports are taken is open; snapshots of every stage are always written. The
    full cleansed table is left alone.
    """
    create_namespace(spark, layers.warehouse, layers.location)
    sample = vaccine.event(raw_table(spark, root, "vax_reports")).limit(rows)
    sample = replace_table(sample, _name(layers.warehouse, "cleanse_vaccine_events_trial_input"))
    return cleanse_events_to_table(sample, _name(layers.warehouse, "cleanse_vaccine_events_trial"), snapshots)


# Warehouse builds.

VACCINE_KEYS = {
    "vax_patient": "patient_id",
    "vax_event": "vaers_id",
    "vax_symptom": "symptom_id",
    "vax_vaccine_dim": "vax_id",
    "vax_maker_dim": "manu_id",
    "vax_vaccination": "vaccination_id",
    "cleanse_vaccine_events": "vaers_id",
    "cleanse_vaccinations": "vaccination_id",
}


def build_report_tables(spark: SparkSession, root: RawSource, layers: Layers = VACCINE_LAYERS) -> dict[str, DataFrame]:
    """The warehouse tables with one row per vaccine report, from the raw reports alone."""
    create_namespace(spark, layers.warehouse, layers.location)
    reports, wh, n = raw_table(spark, root, "vax_reports"), layers.warehouse, layers.buckets
    return {
        "vax_patient": replace_table(vaccine.patient(reports), _name(wh, "vax_patient"), "vaers_id", n),
        "cleanse_vaccine_events": cleanse_events_to_table(vaccine.event(reports), _name(wh, "cleanse_vaccine_events"), buckets=n),
    }


def build_version_tables(spark: SparkSession, root: RawSource, layers: Layers = DRUG_LAYERS) -> dict[str, DataFrame]:
    """Patients in years and events of drug report versions, from demographics and outcomes alone."""
    create_namespace(spark, layers.warehouse, layers.location)
    demo, outcomes, wh, n = raw_table(spark, root, "drug_demo"), raw_table(spark, root, "drug_outcomes"), layers.warehouse, layers.buckets
    return {
        "drug_patient_years": replace_table(drug.patient_years(drug.patient(demo)), _name(wh, "drug_patient_years"), "case_id", n),
        "drug_event": replace_table(drug.event(demo, outcomes), _name(wh, "drug_event"), "case_id", n),
    }


def build_vaccine_tables(spark: SparkSession, root: RawSource, layers: Layers = VACCINE_LAYERS) -> dict[str, DataFrame]:
    """Typed staging and the eight vaccine warehouse tables; returns the stored tables."""
    load_vaccine_staging(spark, root, layers)
    create_namespace(spark, layers.warehouse, layers.location)
    st = {s: spark.table(_name(layers.staging, s)) for s in VACCINE_STAGING.values()}
    reports, symptoms, doses = st["events"], st["symptoms"], st["vaccines"]
    wh, n = layers.warehouse, layers.buckets
    t: dict[str, DataFrame] = {}
    # Report-level tables are bucketed on the report id, so views and checks join them locally.
    t["vax_patient"] = replace_table(vaccine.patient(reports), _name(wh, "vax_patient"), "vaers_id", n)
    t["vax_event"] = replace_table(vaccine.event(reports), _name(wh, "vax_event"), "vaers_id", n)
    t["vax_symptom"] = replace_table(vaccine.symptom(symptoms), _name(wh, "vax_symptom"), "vaers_id", n)
    t["vax_vaccine_dim"] = replace_table(vaccine.vaccine_dim(doses), _name(wh, "vax_vaccine_dim"))
    t["vax_maker_dim"] = replace_table(vaccine.maker_dim(doses), _name(wh, "vax_maker_dim"))
    t["vax_vaccination"] = replace_table(
        vaccine.vaccination(reports, doses, t["vax_vaccine_dim"], t["vax_maker_dim"]), _name(wh, "vax_vaccination"), "vaers_id", n
    )
    t["cleanse_vaccine_events"] = cleanse_events_to_table(t["vax_event"], _name(wh, "cleanse_vaccine_events"), buckets=n)
    t["cleanse_vaccinations"] = cleanse_vaccinations_to_table(t["vax_vaccination"], _name(wh, "cleanse_vaccinations"), buckets=n)
    return t


def vaccine_checks(t: dict[str, DataFrame]) -> DataFrame:
    """Key, duplicate and foreign-key checks of the vaccine warehouse tables."""
    checks = [check_primary_key(t[n], [k], f"pk:{n}.{k}") for n, k in VACCINE_KEYS.items()]
    for n in ("vax_patient", "vax_event", "vax_symptom", "vax_vaccine_dim", "vax_maker_dim", "vax_vaccination"):
        key = VACCINE_KEYS[n] if n != "vax_event" else None
        cols = [c for c in t[n].columns if c != key]
        checks.append(check_duplicates(t[n], f"dup:{n}", cols))
    for child in ("vax_patient", "vax_symptom", "vax_vaccination"):
        checks.append(check_foreign_key(t[child], t["vax_event"], "vaers_id", f"fk:{child}.vaers_id"))
    checks.append(check_foreign_key(t["vax_vaccination"], t["vax_vaccine_dim"], "vax_id", "fk:vax_vaccination.vax_id"))
    checks.append(check_foreign_key(t["vax_vaccination"], t["vax_maker_dim"], "manu_id", "fk:vax_vaccination.manu_id"))
    return combine(checks)


def build_vaccine_warehouse(spark: SparkSession, root: RawSource, layers: Layers = VACCINE_LAYERS) -> DataFrame:
    """Raw vaccine tables to typed staging, eight warehouse tables and an integrity report."""
    return vaccine_checks(build_vaccine_tables(spark, root, layers))


DRUG_KEYS = {
    "drug_patient": "patient_id",
    "drug_maker": "manu_id",
    "drug_event": "event_id",
    "drug_case": "case_id",
    "drug_name_dim": "drug_id",
    "drug_ingredient_dim": "ingredient_id",
    "drug_admin": "admin_id",
    "drug_reaction_fact": "reaction_id",
    "drug_diagnosis": "diagnosis_id",
    "drug_patient_years": "patient_id",
}


def build_drug_tables(spark: SparkSession, root: RawSource, layers: Layers = DRUG_LAYERS) -> dict[str, DataFrame]:
    """Repaired staging and the ten drug warehouse tables, in dependency order."""
    _stage_drug_tables(spark, root, layers, ["drug_reactions", "drug_outcomes", "drug_indications"])
    for name in ("drug_demo", "drug_lines"):
        store_repaired(spark, root, name, layers)
    create_namespace(spark, layers.warehouse, layers.location)
    st = {s: spark.table(_name(layers.staging, s)) for s in DRUG_STAGING.values()}
    demo, lines = st["demographic"], st["drug"]
    wh, n = layers.warehouse, layers.buckets
    t: dict[str, DataFrame] = {}
    # Case-level tables are bucketed on the case id, so views and checks join them locally.
    t["drug_patient"] = replace_table(drug.patient(demo), _name(wh, "drug_patient"), "case_id", n)
    t["drug_event"] = replace_table(drug.event(demo, st["outcome"]), _name(wh, "drug_event"), "case_id", n)
    t["drug_maker"] = replace_table(drug.maker(demo), _name(wh, "drug_maker"))
    t["drug_case"] = replace_table(drug.case(demo, t["drug_maker"]), _name(wh, "drug_case"), "case_id", n)
    t["drug_reaction_fact"] = replace_table(
        drug.reaction_fact(st["reaction"], t["drug_case"]), _name(wh, "drug_reaction_fact"), "case_id", n
    )
    t["drug_name_dim"] = replace_table(drug.name_dim(lines), _name(wh, "drug_name_dim"))
    t["drug_ingredient_dim"] = replace_table(drug.ingredient_dim(lines), _name(wh, "drug_ingredient_dim"))
    t["drug_admin"] = replace_table(
        drug.admin(lines, t["drug_name_dim"], t["drug_ingredient_dim"]), _name(wh, "drug_admin"), "case_id", n
    )
    t["drug_diagnosis"] = replace_table(drug.diagnosis(st["indication"], t["drug_admin"]), _name(wh, "drug_diagnosis"))
    t["drug_patient_years"] = replace_table(
        drug.patient_years(t["drug_patient"]), _name(wh, "drug_patient_years"), "case_id", n
    )
    return t


def drug_checks(t: dict[str, DataFrame]) -> DataFrame:
    """Key, foreign-key and row reconciliation checks of the drug warehouse tables."""
    checks = [check_primary_key(t[n], [k], f"pk:{n}.{k}") for n, k in DRUG_KEYS.items()]
    for child in ("drug_patient", "drug_event", "drug_admin", "drug_reaction_fact", "drug_patient_years"):
        checks.append(check_foreign_key(t[child], t["drug_case"], "case_id", f"fk:{child}.case_id"))
    checks.append(check_foreign_key(t["drug_case"], t["drug_maker"], "manu_id", "fk:drug_case.manu_id"))
    checks.append(check_foreign_key(t["drug_admin"], t["drug_name_dim"], "drug_id", "fk:drug_admin.drug_id"))
    checks.append(
        check_foreign_key(t["drug_admin"], t["drug_ingredient_dim"], "ingredient_id", "fk:drug_admin.ingredient_id")
    )
    checks.append(check_foreign_key(t["drug_diagnosis"], t["drug_admin"], "admin_id", "fk:drug_diagnosis.admin_id"))
    checks.append(reconcile_counts(t["drug_patient"], t["drug_patient_years"], "rows:drug_patient_years"))
    return combine(checks)


def build_drug_warehouse(spark: SparkSession, root: RawSource, layers: Layers = DRUG_LAYERS) -> DataFrame:
    """Raw drug tables to repaired staging, ten warehouse tables and an integrity report."""
    return drug_checks(build_drug_tables(spark, root, layers))


# Reference SQL (DuckDB dialect) over the raw tables for the reports the jobs return,
# used to test the jobs above.


def _sql_pk(name: str, sql: str, key: str) -> str:
    return (
        f"SELECT 'pk:{name}.{key}' AS \"check\", count(*) AS rows, count(*) - count(DISTINCT {key}) AS violations "
        f"FROM ({sql})"
    )


def _sql_dup(name: str, sql: str, cols: list[str]) -> str:
    c = ", ".join(cols)
    return (
        f"SELECT 'dup:{name}' AS \"check\", (SELECT count(*) FROM ({sql})) AS rows, "
        f"(SELECT count(*) FROM ({sql})) - (SELECT count(*) FROM (SELECT DISTINCT {c} FROM ({sql}))) AS violations"
    )


def _sql_fk(name: str, child: str, parent: str, key: str, parent_key: str | None = None) -> str:
    pk = parent_key or key
    return (
        f"SELECT 'fk:{name}.{key}' AS \"check\", count(*) AS rows, "
        f"count(*) FILTER (WHERE c.{key} IS NULL OR c.{key} NOT IN (SELECT {pk} FROM ({parent}) WHERE {pk} IS NOT NULL)) "
        f"AS violations FROM ({child}) c"
    )


def _sql_report(parts: list[str]) -> str:
    body = " UNION ALL ".join(f"({p})" for p in parts)
    return f'SELECT "check", rows, violations, violations = 0 AS passed FROM ({body})'


def _vaccine_report_sql() -> str:
    v = vaccine
    tables = {
        "vax_patient": v.VAX_PATIENT_SQL,
        "vax_event": v.VAX_EVENT_SQL,
        "vax_symptom": v.VAX_SYMPTOM_SQL,
        "vax_vaccine_dim": v.VAX_VACCINE_DIM_SQL,
        "vax_maker_dim": v.VAX_MAKER_DIM_SQL,
        "vax_vaccination": v.VAX_VACCINATION_SQL,
        "cleanse_vaccine_events": v.CLEANSE_VACCINE_EVENTS_SQL,
        "cleanse_vaccinations": v.CLEANSE_VACCINATIONS_SQL,
    }
    cols = {
        "vax_patient": ["vaers_id", "state", "age_yrs", "sex", "allergies"],
        "vax_event": list(v.EVENT_COLUMNS),
        "vax_symptom": ["vaers_id", *v.SYMPTOM_SLOTS],
        "vax_vaccine_dim": ["vax_name", "vax_type"],
        "vax_maker_dim": ["vax_manu"],
        "vax_vaccination": list(v.VACCINATION_COLUMNS),
    }
    parts = [_sql_pk(n, tables[n], k) for n, k in VACCINE_KEYS.items()]
    parts += [_sql_dup(n, tables[n], c) for n, c in cols.items()]
    parts += [_sql_fk(c, tables[c], tables["vax_event"], "vaers_id") for c in ("vax_patient", "vax_symptom", "vax_vaccination")]
    parts.append(_sql_fk("vax_vaccination", tables["vax_vaccination"], tables["vax_vaccine_dim"], "vax_id"))
    parts.append(_sql_fk("vax_vaccination", tables["vax_vaccination"], tables["vax_maker_dim"], "manu_id"))
    return _sql_report(parts)


def _drug_report_sql() -> str:
    d = drug
    tables = {
        "drug_patient": d.DRUG_PATIENT_SQL,
        "drug_maker": d.DRUG_MAKER_SQL,
        "drug_event": d.DRUG_EVENT_SQL,
        "drug_case": d.DRUG_CASE_SQL,
        "drug_name_dim": d.DRUG_NAME_DIM_SQL,
        "drug_ingredient_dim": d.DRUG_INGREDIENT_DIM_SQL,
        "drug_admin": d.DRUG_ADMIN_SQL,
        "drug_reaction_fact": d.DRUG_REACTION_FACT_SQL,
        "drug_diagnosis": d.DRUG_DIAGNOSIS_SQL,
        "drug_patient_years": d.DRUG_PATIENT_YEARS_SQL,
    }
    parts = [_sql_pk(n, tables[n], k) for n, k in DRUG_KEYS.items()]
    parts += [
        _sql_fk(c, tables[c], tables["drug_case"], "case_id")
        for c in ("drug_patient", "drug_event", "drug_admin", "drug_reaction_fact", "drug_patient_years")
    ]
    parts.append(_sql_fk("drug_case", tables["drug_case"], tables["drug_maker"], "manu_id"))
    parts.append(_sql_fk("drug_admin", tables["drug_admin"], tables["drug_name_dim"], "drug_id"))
    parts.append(_sql_fk("drug_admin", tables["drug_admin"], tables["drug_ingredient_dim"], "ingredient_id"))
    parts.append(_sql_fk("drug_diagnosis", tables["drug_diagnosis"], tables["drug_admin"], "admin_id"))
    parts.append(
        "SELECT 'rows:drug_patient_years' AS \"check\", "
        f"(SELECT count(*) FROM ({tables['drug_patient']})) AS rows, "
        f"(SELECT count(*) FROM ({tables['drug_patient']})) - (SELECT count(*) FROM ({tables['drug_patient_years']})) "
        "AS violations"
    )
    return _sql_report(parts)


BUILD_VACCINE_WAREHOUSE_SQL = _vaccine_report_sql()

BUILD_DRUG_WAREHOUSE_SQL = _drug_report_sql()

LOAD_DRUG_STAGING_SQL = " UNION ALL ".join(
    f"SELECT '{short}' AS table_name, count(*) AS rows FROM {raw}" for raw, short in DRUG_STAGING.items()
)

_UNTYPED_TERMS = [
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND ({vaccine._sql_date(c)}) IS NULL)" for c in vaccine.DATE_COLUMNS
] + [f"count(*) FILTER (WHERE {c} IS NOT NULL AND {c} <> 'Y')" for c in vaccine.FLAG_COLUMNS]

LOAD_VACCINE_STAGING_SQL = (
    f"SELECT 'events' AS table_name, count(*) AS rows, CAST({' + '.join(_UNTYPED_TERMS)} AS BIGINT) AS untyped "
    "FROM vax_reports UNION ALL "
    "SELECT 'symptoms', count(*), CAST(0 AS BIGINT) FROM vax_symptoms UNION ALL "
    "SELECT 'vaccines', count(*), CAST(0 AS BIGINT) FROM vax_doses"
)

_REMAP_DATES = ", ".join(f"DATE '{d.isoformat()}'" for d in drug._EVENT_DATE_FIXES)

_RULE_CONDITIONS = (
    ("fill_sender", "drug_demo", "mfr_sndr IS NULL"),
    ("negative_age", "drug_demo", "age < 0"),
    ("adult_age_unit", "drug_demo", "age_grp = 'A' AND age_cod IN ('HR', 'WK')"),
    ("neonate_group", "drug_demo", "age_cod = 'DY' AND age_grp = 'A'"),
    ("event_date_remap", "drug_demo", f"event_dt_num IN ({_REMAP_DATES})"),
    ("fill_ingredient", "drug_lines", "prod_ai IS NULL"),
)

REPAIR_DRUG_STAGING_SQL = " UNION ALL ".join(
    f"SELECT '{rule}' AS rule, '{table}' AS table_name, "
    f"(SELECT count(*) FROM {table} WHERE {cond}) AS matched_before, "
    f"(SELECT count(*) FROM ({drug.DRUG_REPAIRED_DEMO_SQL if table == 'drug_demo' else drug.DRUG_REPAIRED_LINES_SQL}) "
    f"WHERE {cond}) AS matched_after"
    for rule, table, cond in _RULE_CONDITIONS
)
