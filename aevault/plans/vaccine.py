"""Vaccine warehouse models.

Raw reports carry dates and flags as text; ``typed_reports`` converts them once and
every model reads through it, so one column is typed the same way everywhere. Models
that reports and listings use also come in an unkeyed form: minting a surrogate key
costs a range shuffle and a checkpoint, so it is done only for tables that are stored.

The report id is unique in the report table, so the patient and adverse-event entities
(both one row per report) pair one-to-one; reports that combine them read one scan of
the report table instead of joining it to itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aevault import schemas
from aevault.functions.ages import round_half_away
from aevault.functions.dates import report_date
from aevault.functions.flags import y_flag
from aevault.operators.cleanse import cleanse_events, fill_unknown_codes
from aevault.operators.keys import add_surrogate_key, attach_key, build_dimension

DATE_COLUMNS = ("recvdate", "datedied", "vax_date", "onset_date", "todays_date")
FLAG_COLUMNS = ("died", "l_threat", "er_visit", "hospital", "x_stay", "disable", "ofc_visit", "er_ed_visit")

EVENT_COLUMNS = (
    "vaers_id", "onset_date", "recovd", "died", "datedied", "l_threat", "ofc_visit", "er_visit",
    "er_ed_visit", "hospital", "hospdays", "x_stay", "disable", "birth_defect", "other_meds",
    "cur_ill", "history", "prior_vax",
)
PATIENT_COLUMNS = ("vaers_id", "state", "age_yrs", "sex", "allergies")
SYMPTOM_SLOTS = ("symptom1", "symptom2", "symptom3", "symptom4", "symptom5")
VACCINATION_COLUMNS = (
    "vaers_id", "vax_date", "vax_id", "manu_id", "v_adminby", "v_fundby", "vax_route", "vax_site",
)
UNKNOWN_MAKER = "UNKNOWN MANUFACTURER"


def typed_column(name: str, current: str = "string"):
    """The typed form of one report column; a column already typed passes through."""
    if name in DATE_COLUMNS and current == "string":
        return report_date(name).alias(name)
    if name in FLAG_COLUMNS and current == "string":
        return y_flag(name).alias(name)
    return F.col(name)


def typed_reports(reports: DataFrame, columns=None) -> DataFrame:
    """Reports with text dates parsed and ``Y`` flags as booleans; order kept.

    Accepts the raw table or the typed staging table. ``columns`` selects a subset, so
    a report reading three columns scans three.
    """
    names = list(columns or schemas.column_names(schemas.VAX_REPORTS_TYPED))
    types = dict(reports.dtypes)
    return reports.select(*[typed_column(c, types.get(c, "string")) for c in names])


def patient_rows(reports: DataFrame) -> DataFrame:
    """Patient entity without its key: age rounded to whole years, halves away from zero."""
    return reports.select(
        "vaers_id", "state", round_half_away("age_yrs").alias("age_yrs"), "sex", "allergies"
    )


def patient(reports: DataFrame) -> DataFrame:
    """One row per report, ``patient_id`` numbering rows by ``vaers_id``."""
    return add_surrogate_key(patient_rows(reports), "patient_id", ["vaers_id"])


def event(reports: DataFrame) -> DataFrame:
    """Adverse-event entity before cleansing: 18 typed columns per report."""
    return typed_reports(reports, EVENT_COLUMNS)


def clean_events(reports: DataFrame) -> DataFrame:
    """The adverse-event entity after the three cleansing stages."""
    return cleanse_events(event(reports))


def symptom(symptoms: DataFrame) -> DataFrame:
    """Every symptom row with ``symptom_id``; copies and orphans kept, versions dropped."""
    return add_surrogate_key(symptoms.select("vaers_id", *SYMPTOM_SLOTS), "symptom_id", ["vaers_id", *SYMPTOM_SLOTS])


def vaccine_dim(doses: DataFrame) -> DataFrame:
    """Distinct ``(vax_name, vax_type)`` pairs with ``vax_id``."""
    return build_dimension(doses, ["vax_name", "vax_type"], "vax_id")


def maker_dim(doses: DataFrame) -> DataFrame:
    """Distinct ``vax_manu`` values with ``manu_id``."""
    return build_dimension(doses, ["vax_manu"], "manu_id")


def _reported_doses(reports: DataFrame, doses: DataFrame) -> DataFrame:
    """Each dose, without lot, series and type, beside its report's vaccination columns."""
    rep = typed_reports(reports, ["vaers_id", "vax_date", "v_adminby", "v_fundby"])
    return doses.select("vaers_id", "vax_name", "vax_manu", "vax_route", "vax_site").join(rep, "vaers_id")


def administrations(reports: DataFrame, doses: DataFrame) -> DataFrame:
    """Distinct vaccinations with natural values in place of the dimension keys.

    Columns ``vaers_id, vax_date, vax_name, vax_type, vax_manu, v_adminby, v_fundby,
    vax_route, vax_site``. Doses pair with their report (doses without one drop out),
    then with every type reported under the same name, since the vaccine lookup matches
    on name alone. A dose's own type is replaced by the matched one, and doses differing
    only in lot or series collapse. ``(vax_name, vax_type)`` stands for ``vax_id`` and
    ``vax_manu`` for ``manu_id``: both lookups are one-to-one on these values, and a null
    name or maker (which matches no dimension row) stays null.

    ``reports`` may be filtered first (for example to fatal reports); since every row
    carries its ``vaers_id``, filtering before the distinct gives the same rows as
    filtering after.
    """
    name_types = doses.select(F.col("vax_name").alias("__name"), F.col("vax_type").alias("__type")).distinct()
    paired = _reported_doses(reports, doses)
    typed = paired.join(name_types, paired["vax_name"] == name_types["__name"], "left")
    return typed.select(
        "vaers_id",
        "vax_date",
        "vax_name",
        F.col("__type").alias("vax_type"),
        "vax_manu",
        "v_adminby",
        "v_fundby",
        "vax_route",
        "vax_site",
    ).distinct()


def vaccination(reports: DataFrame, doses: DataFrame, vaccines: DataFrame, makers: DataFrame) -> DataFrame:
    """Vaccination junction: distinct administrations with vaccine and maker keys.

    A name known under several types gives one row per type. Doses are made distinct before
    the lookups; every dimension row has a key of its own, so the rows stay distinct.
    """
    rows = attach_key(_reported_doses(reports, doses).distinct(), vaccines, {"vax_name": "vax_name"}, "vax_id")
    rows = attach_key(rows, makers, {"vax_manu": "vax_manu"}, "manu_id")
    return add_surrogate_key(rows.select(*VACCINATION_COLUMNS), "vaccination_id", list(VACCINATION_COLUMNS), distinct=True)


def clean_vaccination(vaccinations: DataFrame) -> DataFrame:
    """Null funding, route and site become the unknown codes; no further deduplication."""
    return fill_unknown_codes(vaccinations)


def patient_event(reports: DataFrame, symptoms: DataFrame) -> DataFrame:
    """Report columns beside each symptom row of the report (one null row if none)."""
    rep = typed_reports(
        reports,
        ["vaers_id", "state", "sex", "age_yrs", "died", "er_visit", "l_threat", "hospital", "datedied", "onset_date", "recovd"],
    )
    return rep.join(symptoms.select("vaers_id", *SYMPTOM_SLOTS), "vaers_id", "left")


def vaccine_event(reports: DataFrame, doses: DataFrame) -> DataFrame:
    """Each dose whose report exists, with the report's vaccination date."""
    rep = typed_reports(reports, ["vaers_id", "vax_date"])
    return doses.join(rep, "vaers_id").select(
        "vaers_id", "vax_date", "vax_type", "vax_manu", "vax_name", "vax_lot", "vax_route", "vax_site"
    )


# Reference SQL (DuckDB dialect) over the raw tables, used to test the models above.


def _sql_date(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '\\d{{2}}/\\d{{2}}/\\d{{4}}') THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) "
        f"WHEN regexp_full_match({c}, '\\d{{2}}-\\d{{2}}-\\d{{2}}') "
        f"THEN CAST(try_strptime(substr({c}, 1, 6) || '20' || substr({c}, 7, 2), '%m-%d-%Y') AS DATE) END"
    )


def _sql_typed(c: str) -> str:
    if c in DATE_COLUMNS:
        return f"{_sql_date(c)} AS {c}"
    if c in FLAG_COLUMNS:
        return f"CASE WHEN {c} = 'Y' THEN TRUE END AS {c}"
    return c


def _nulls_first(cols) -> str:
    return ", ".join(f"{c} ASC NULLS FIRST" for c in cols)


VAX_TYPED_REPORTS_SQL = (
    "SELECT " + ", ".join(_sql_typed(c) for c in schemas.column_names(schemas.VAX_REPORTS_TYPED)) + " FROM vax_reports"
)

VAX_EVENT_SQL = f"SELECT {', '.join(EVENT_COLUMNS)} FROM ({VAX_TYPED_REPORTS_SQL})"

CLEANSE_VACCINE_EVENTS_SQL = (
    "SELECT vaers_id, onset_date, CASE WHEN recovd = 'Y' THEN TRUE WHEN recovd = 'N' THEN FALSE END AS recovd, "
    "coalesce(died, FALSE) AS died, datedied, coalesce(l_threat, FALSE) AS l_threat, "
    "coalesce(ofc_visit, FALSE) AS ofc_visit, coalesce(er_visit, FALSE) AS er_visit, "
    "coalesce(er_ed_visit, FALSE) AS er_ed_visit, coalesce(hospital, FALSE) AS hospital, hospdays, "
    "coalesce(x_stay, FALSE) AS x_stay, coalesce(disable, FALSE) AS disable, "
    "CASE WHEN birth_defect IS NULL THEN FALSE WHEN birth_defect = 'Y' THEN TRUE END AS birth_defect, "
    f"other_meds, cur_ill, history, prior_vax FROM ({VAX_EVENT_SQL})"
)

VAX_PATIENT_SQL = (
    f"SELECT row_number() OVER (ORDER BY {_nulls_first(PATIENT_COLUMNS)}) AS patient_id, * FROM ("
    "SELECT vaers_id, state, CAST(round(age_yrs) AS BIGINT) AS age_yrs, sex, allergies FROM vax_reports)"
)

VAX_SYMPTOM_SQL = (
    f"SELECT row_number() OVER (ORDER BY {_nulls_first(('vaers_id',) + SYMPTOM_SLOTS)}) AS symptom_id, "
    f"vaers_id, {', '.join(SYMPTOM_SLOTS)} FROM vax_symptoms"
)

VAX_VACCINE_DIM_SQL = (
    f"SELECT row_number() OVER (ORDER BY {_nulls_first(('vax_name', 'vax_type'))}) AS vax_id, vax_name, vax_type "
    "FROM (SELECT DISTINCT vax_name, vax_type FROM vax_doses)"
)

VAX_MAKER_DIM_SQL = (
    "SELECT row_number() OVER (ORDER BY vax_manu ASC NULLS FIRST) AS manu_id, vax_manu "
    "FROM (SELECT DISTINCT vax_manu FROM vax_doses)"
)

VAX_VACCINATION_SQL = f"""
WITH vdim AS ({VAX_VACCINE_DIM_SQL}),
mdim AS ({VAX_MAKER_DIM_SQL}),
tr AS ({VAX_TYPED_REPORTS_SQL}),
adm AS (
  SELECT DISTINCT d.vaers_id, r.vax_date, v.vax_id, m.manu_id, r.v_adminby, r.v_fundby, d.vax_route, d.vax_site
  FROM vax_doses d JOIN tr r ON d.vaers_id = r.vaers_id
  LEFT JOIN vdim v ON d.vax_name = v.vax_name
  LEFT JOIN mdim m ON d.vax_manu = m.vax_manu)
SELECT row_number() OVER (ORDER BY {_nulls_first(VACCINATION_COLUMNS)}) AS vaccination_id, * FROM adm
"""

CLEANSE_VACCINATIONS_SQL = (
    "SELECT vaccination_id, vaers_id, vax_date, vax_id, manu_id, v_adminby, coalesce(v_fundby, 'UNK') AS v_fundby, "
    f"coalesce(vax_route, 'UN') AS vax_route, coalesce(vax_site, 'UN') AS vax_site FROM ({VAX_VACCINATION_SQL})"
)

VAX_PATIENT_EVENT_SQL = f"""
SELECT r.vaers_id, r.state, r.sex, r.age_yrs, r.died, r.er_visit, r.l_threat, r.hospital, r.datedied, r.onset_date,
       r.recovd, s.symptom1, s.symptom2, s.symptom3, s.symptom4, s.symptom5
FROM ({VAX_TYPED_REPORTS_SQL}) r LEFT JOIN vax_symptoms s ON r.vaers_id = s.vaers_id
"""

VAX_VACCINE_EVENT_SQL = f"""
SELECT d.vaers_id, r.vax_date, d.vax_type, d.vax_manu, d.vax_name, d.vax_lot, d.vax_route, d.vax_site
FROM vax_doses d JOIN ({VAX_TYPED_REPORTS_SQL}) r ON d.vaers_id = r.vaers_id
"""
