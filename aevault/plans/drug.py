"""Drug warehouse models.

Inputs are the raw drug tables; the recorded repairs run on the way in (staging stays
as delivered). Keyed entities mint their key with ``add_surrogate_key``; the unkeyed
``*_rows`` forms feed the cross-dataset reports, which never use the keys. Tables that grow
with the reports are joined by shuffle, never by broadcast, however small their files seem.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aevault.functions.ages import age_in_years, has_known_unit
from aevault.operators.keys import add_surrogate_key, attach_key, build_dimension
from aevault.operators.repair import EVENT_DATE_FIXES as _EVENT_DATE_FIXES
from aevault.operators.repair import apply_repairs, rules_for

PATIENT_COLUMNS = ("case_id", "sex", "age", "age_unit", "age_group", "weight", "weight_unit")
ADMIN_COLUMNS = (
    "case_id", "drug_id", "ingredient_id", "drug_seq", "drug_role", "drug_lot", "drug_route", "dose_form",
    "dose_freq", "dose_amt", "dose_unit", "cum_dose", "cum_dose_unit", "dechal", "rechal",
)
CASE_COLUMNS = (
    "case_id", "status", "type", "case_date", "fda_date", "manu_date", "manu_id", "manu_notifd",
    "reporter_occp", "reporter_country",
)


def repaired_demo(demo: DataFrame) -> DataFrame:
    """Demographics after the five demographic repairs, in order; copies stay."""
    return apply_repairs(demo, rules_for("drug_demo"))


def repaired_lines(lines: DataFrame) -> DataFrame:
    """Drug rows after the ingredient repair; names keep their spelling."""
    return apply_repairs(lines, rules_for("drug_lines"))


def patient_rows(demo: DataFrame) -> DataFrame:
    """Patient entity without its key, from repaired demographics."""
    return repaired_demo(demo).select(
        F.col("primaryid").alias("case_id"),
        "sex",
        "age",
        F.col("age_cod").alias("age_unit"),
        F.col("age_grp").alias("age_group"),
        F.col("wt").alias("weight"),
        F.col("wt_cod").alias("weight_unit"),
    )


def patient(demo: DataFrame) -> DataFrame:
    """One row per report version, ``patient_id`` numbering by ``case_id`` then the rest."""
    return add_surrogate_key(patient_rows(demo), "patient_id", list(PATIENT_COLUMNS))


def maker(demo: DataFrame) -> DataFrame:
    """Distinct senders after the sender repair, ``manu_id`` by name."""
    senders = repaired_demo(demo).select(F.col("mfr_sndr").alias("drug_manu"))
    return build_dimension(senders, ["drug_manu"], "manu_id")


def event_rows(demo: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Each report version with each of its outcome codes (one null outcome if none)."""
    d = repaired_demo(demo).select(
        F.col("primaryid").alias("case_id"),
        F.col("event_dt_num").alias("event_date"),
        F.col("occr_country").alias("country"),
    )
    o = outcomes.select(F.col("primaryid").alias("__pid"), F.col("outc_cod").alias("outcome"))
    return d.join(o.hint("merge"), d["case_id"] == o["__pid"], "left").drop("__pid")


def event(demo: DataFrame, outcomes: DataFrame) -> DataFrame:
    return add_surrogate_key(event_rows(demo, outcomes), "event_id", ["case_id", "event_date", "country", "outcome"])


def case(demo: DataFrame, makers: DataFrame) -> DataFrame:
    """Case entity: report versions with the sender key; an unmatched sender drops out."""
    rows = repaired_demo(demo).select(
        F.col("primaryid").alias("case_id"),
        F.col("i_f_code").alias("status"),
        F.col("rept_cod").alias("type"),
        F.col("rept_dt_num").alias("case_date"),
        F.col("fda_dt_num").alias("fda_date"),
        F.col("mfr_dt_num").alias("manu_date"),
        "mfr_sndr",
        F.col("to_mfr").alias("manu_notifd"),
        F.col("occp_cod").alias("reporter_occp"),
        "reporter_country",
    )
    return attach_key(rows, makers, {"mfr_sndr": "drug_manu"}, "manu_id", how="inner").select(*CASE_COLUMNS)


def case_ids(demo: DataFrame) -> DataFrame:
    """``case_id`` of every drug case row, without building the sender dimension.

    A case row exists for each repaired demographic row whose sender matches the sender
    dimension, which holds every non-null repaired sender.
    """
    return repaired_demo(demo).filter(F.col("mfr_sndr").isNotNull()).select(F.col("primaryid").alias("case_id"))


def name_dim(lines: DataFrame) -> DataFrame:
    """Distinct drug names as spelled (null is one value), ``drug_id`` by name."""
    return build_dimension(lines.select(F.col("drugname").alias("drug_name")), ["drug_name"], "drug_id")


def ingredient_dim(lines: DataFrame) -> DataFrame:
    """Distinct repaired ingredients, ``ingredient_id`` by name."""
    ai = repaired_lines(lines).select(F.col("prod_ai").alias("active_ingredient"))
    return build_dimension(ai, ["active_ingredient"], "ingredient_id")


def admin_rows(lines: DataFrame, names: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Administration fact without its key: each drug row with drug and ingredient keys and dosing."""
    rows = repaired_lines(lines).select(
        F.col("primaryid").alias("case_id"),
        "drugname",
        "prod_ai",
        "drug_seq",
        F.col("role_cod").alias("drug_role"),
        F.col("lot_num").alias("drug_lot"),
        F.col("route").alias("drug_route"),
        "dose_form",
        "dose_freq",
        "dose_amt",
        "dose_unit",
        F.col("cum_dose_chr").alias("cum_dose"),
        "cum_dose_unit",
        "dechal",
        "rechal",
    )
    rows = attach_key(rows, names, {"drugname": "drug_name"}, "drug_id")
    rows = attach_key(rows, ingredients, {"prod_ai": "active_ingredient"}, "ingredient_id")
    return rows.select(*ADMIN_COLUMNS)


def admin(lines: DataFrame, names: DataFrame, ingredients: DataFrame) -> DataFrame:
    return add_surrogate_key(admin_rows(lines, names, ingredients), "admin_id", list(ADMIN_COLUMNS))


def reaction_rows(reactions: DataFrame, cases: DataFrame) -> DataFrame:
    """Each reaction with each case row of its version; orphans keep a null case."""
    c = cases.select(F.col("case_id"))
    r = reactions.select("primaryid", F.col("pt").alias("reaction"), F.col("drug_rec_act").alias("recur_reaction"))
    return r.join(c.hint("merge"), r["primaryid"] == c["case_id"], "left").select("case_id", "reaction", "recur_reaction")


def reaction_fact(reactions: DataFrame, cases: DataFrame) -> DataFrame:
    return add_surrogate_key(reaction_rows(reactions, cases), "reaction_id", ["case_id", "reaction", "recur_reaction"])


def diagnosis_rows(indications: DataFrame, admins: DataFrame) -> DataFrame:
    """Each indication with each administration of the drug it names (null if none)."""
    a = admins.select("admin_id", F.col("case_id").alias("__case"), F.col("drug_seq").alias("__seq"))
    i = indications.select("primaryid", "indi_drug_seq", F.col("indi_pt").alias("diagnosis"))
    cond = (i["primaryid"] == a["__case"]) & (i["indi_drug_seq"] == a["__seq"])
    return i.join(a.hint("merge"), cond, "left").select("admin_id", "diagnosis")


def diagnosis(indications: DataFrame, admins: DataFrame) -> DataFrame:
    return add_surrogate_key(diagnosis_rows(indications, admins), "diagnosis_id", ["admin_id", "diagnosis"])


def latest_versions(demo: DataFrame) -> DataFrame:
    """The repaired demographic row of each case's latest version, one row per case id."""
    return latest_rows(repaired_demo(demo))


def latest_rows(demo: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``columns`` (all by default) of each case's latest version as given, one row per case id.

    The latest version has the highest ``caseversion``, then the latest FDA date, then
    the highest ``primaryid``. It is picked with one grouped ``max_by``, which combines
    map-side, so a case with very many rows never lands whole in one task; copies of the
    chosen version are identical, so any one of them is the row.
    """
    cols = list(columns or demo.columns)
    order = F.struct(
        F.coalesce(F.col("caseversion"), F.lit(-1)).alias("v"),
        F.coalesce(F.col("fda_dt_num"), F.lit("0001-01-01").cast("date")).alias("d"),
        F.col("primaryid").alias("p"),
    )
    picked = demo.groupBy("caseid").agg(F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("__row"))
    return picked.select(*[F.col(f"__row.{c}").alias(c) for c in cols])


def patient_years(patients: DataFrame) -> DataFrame:
    """Patients with age in whole years; a row with an age but no known unit is dropped."""
    kept = patients.filter(keeps_age())
    return kept.select(
        *[c for c in ("patient_id",) if c in patients.columns],
        "case_id",
        "sex",
        age_in_years("age", "age_unit").alias("age_yrs"),
        "age_group",
        "weight",
        "weight_unit",
    )


def keeps_age(age="age", unit="age_unit"):
    """True for patient rows the age conversion keeps: no age, or an age with a known unit."""
    return F.col(age).isNull() | F.coalesce(has_known_unit(unit), F.lit(False))


def age_reconcile(patients: DataFrame) -> DataFrame:
    """Rows per age unit (null included) before and after the age conversion.

    The converted table is a filtered copy of the patient table, one row per patient
    row kept, so both counts come from a single grouped aggregate over the patients.
    """
    return patients.groupBy("age_unit").agg(
        F.count(F.lit(1)).alias("before_rows"),
        F.count_if(keeps_age()).alias("after_rows"),
    ).select("age_unit", "before_rows", "after_rows", (F.col("before_rows") - F.col("after_rows")).alias("lost"))


# Reference SQL (DuckDB dialect) over the raw tables, used to test the models above.


def _nulls_first(cols) -> str:
    return ", ".join(f"{c} ASC NULLS FIRST" for c in cols)


_DATE_FIXES_SQL = " ".join(
    f"WHEN DATE '{bad.isoformat()}' THEN DATE '{good.isoformat()}'" for bad, good in _EVENT_DATE_FIXES.items()
)

DRUG_REPAIRED_DEMO_SQL = f"""
SELECT * REPLACE (
  CASE event_dt_num {_DATE_FIXES_SQL} ELSE event_dt_num END AS event_dt_num,
  coalesce(mfr_sndr, 'FDA-CTU') AS mfr_sndr,
  CASE WHEN age < 0 THEN CAST(10 AS BIGINT) ELSE age END AS age,
  CASE WHEN age_grp = 'A' AND age_cod IN ('HR', 'WK') THEN 'YR' ELSE age_cod END AS age_cod,
  CASE WHEN age_cod = 'DY' AND age_grp = 'A' THEN 'N' ELSE age_grp END AS age_grp)
FROM drug_demo
"""

DRUG_REPAIRED_LINES_SQL = "SELECT * REPLACE (coalesce(prod_ai, 'UNKNOWN') AS prod_ai) FROM drug_lines"

DRUG_PATIENT_SQL = f"""
SELECT row_number() OVER (ORDER BY {_nulls_first(PATIENT_COLUMNS)}) AS patient_id, * FROM (
  SELECT primaryid AS case_id, sex, age, age_cod AS age_unit, age_grp AS age_group, wt AS weight,
         wt_cod AS weight_unit
  FROM ({DRUG_REPAIRED_DEMO_SQL}))
"""

DRUG_MAKER_SQL = f"""
SELECT row_number() OVER (ORDER BY drug_manu ASC NULLS FIRST) AS manu_id, drug_manu
FROM (SELECT DISTINCT mfr_sndr AS drug_manu FROM ({DRUG_REPAIRED_DEMO_SQL}))
"""

DRUG_EVENT_SQL = f"""
SELECT row_number() OVER (ORDER BY {_nulls_first(('case_id', 'event_date', 'country', 'outcome'))}) AS event_id, *
FROM (
  SELECT d.primaryid AS case_id, d.event_dt_num AS event_date, d.occr_country AS country, o.outc_cod AS outcome
  FROM ({DRUG_REPAIRED_DEMO_SQL}) d LEFT JOIN drug_outcomes o ON d.primaryid = o.primaryid)
"""

DRUG_CASE_SQL = f"""
SELECT d.primaryid AS case_id, d.i_f_code AS status, d.rept_cod AS type, d.rept_dt_num AS case_date,
       d.fda_dt_num AS fda_date, d.mfr_dt_num AS manu_date, m.manu_id, d.to_mfr AS manu_notifd,
       d.occp_cod AS reporter_occp, d.reporter_country
FROM ({DRUG_REPAIRED_DEMO_SQL}) d JOIN ({DRUG_MAKER_SQL}) m ON d.mfr_sndr = m.drug_manu
"""

DRUG_NAME_DIM_SQL = """
SELECT row_number() OVER (ORDER BY drug_name ASC NULLS FIRST) AS drug_id, drug_name
FROM (SELECT DISTINCT drugname AS drug_name FROM drug_lines)
"""

DRUG_INGREDIENT_DIM_SQL = f"""
SELECT row_number() OVER (ORDER BY active_ingredient ASC NULLS FIRST) AS ingredient_id, active_ingredient
FROM (SELECT DISTINCT prod_ai AS active_ingredient FROM ({DRUG_REPAIRED_LINES_SQL}))
"""

DRUG_ADMIN_SQL = f"""
SELECT row_number() OVER (ORDER BY {_nulls_first(ADMIN_COLUMNS)}) AS admin_id, * FROM (
  SELECT l.primaryid AS case_id, n.drug_id, i.ingredient_id, l.drug_seq, l.role_cod AS drug_role,
         l.lot_num AS drug_lot, l.route AS drug_route, l.dose_form, l.dose_freq, l.dose_amt, l.dose_unit,
         l.cum_dose_chr AS cum_dose, l.cum_dose_unit, l.dechal, l.rechal
  FROM ({DRUG_REPAIRED_LINES_SQL}) l
  LEFT JOIN ({DRUG_NAME_DIM_SQL}) n ON l.drugname = n.drug_name
  LEFT JOIN ({DRUG_INGREDIENT_DIM_SQL}) i ON l.prod_ai = i.active_ingredient)
"""

DRUG_REACTION_FACT_SQL = f"""
SELECT row_number() OVER (ORDER BY {_nulls_first(('case_id', 'reaction', 'recur_reaction'))}) AS reaction_id, *
FROM (
  SELECT c.case_id, r.pt AS reaction, r.drug_rec_act AS recur_reaction
  FROM drug_reactions r LEFT JOIN ({DRUG_CASE_SQL}) c ON r.primaryid = c.case_id)
"""

DRUG_DIAGNOSIS_SQL = f"""
SELECT row_number() OVER (ORDER BY admin_id ASC NULLS FIRST, diagnosis ASC NULLS FIRST) AS diagnosis_id, *
FROM (
  SELECT a.admin_id, i.indi_pt AS diagnosis
  FROM drug_indications i LEFT JOIN ({DRUG_ADMIN_SQL}) a
    ON i.primaryid = a.case_id AND i.indi_drug_seq = a.drug_seq)
"""

DRUG_PATIENT_YEARS_SQL = f"""
SELECT patient_id, case_id, sex,
  CAST(CASE age_unit WHEN 'YR' THEN age
    WHEN 'MON' THEN floor(CAST(age AS DOUBLE) / 12.0)
    WHEN 'WK' THEN floor(CAST(age AS DOUBLE) / 52.14)
    WHEN 'DY' THEN floor(CAST(age AS DOUBLE) / 365.0)
    WHEN 'HR' THEN floor(CAST(age AS DOUBLE) / 8760.0)
    WHEN 'DEC' THEN age * 10 END AS BIGINT) AS age_yrs,
  age_group, weight, weight_unit
FROM ({DRUG_PATIENT_SQL})
WHERE age IS NULL OR age_unit IN ('YR', 'MON', 'WK', 'DY', 'HR', 'DEC')
"""

DRUG_AGE_RECONCILE_SQL = f"""
WITH p AS ({DRUG_PATIENT_SQL}), y AS ({DRUG_PATIENT_YEARS_SQL}),
b AS (SELECT age_unit, count(*) AS before_rows FROM p GROUP BY age_unit),
a AS (SELECT p.age_unit, count(*) AS after_rows FROM y JOIN p ON y.patient_id = p.patient_id GROUP BY p.age_unit)
SELECT b.age_unit, b.before_rows, coalesce(a.after_rows, 0) AS after_rows,
       b.before_rows - coalesce(a.after_rows, 0) AS lost
FROM b LEFT JOIN a ON b.age_unit IS NOT DISTINCT FROM a.age_unit
"""

DRUG_LATEST_VERSIONS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY caseid
    ORDER BY coalesce(caseversion, -1) DESC, coalesce(fda_dt_num, DATE '0001-01-01') DESC, primaryid DESC) AS rn
  FROM ({DRUG_REPAIRED_DEMO_SQL}))
WHERE rn = 1
"""
