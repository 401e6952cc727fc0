"""Case listings and exploratory queries over the vaccine tables.

Listings that pair the symptom rows and dose rows of a report return every pair, so a
row repeats once per partner. They are top-k listings: a row that repeats ``m`` times
can contribute at most ``k`` copies, so repeats are counted per report and expanded
only up to ``k``, and no report's full set of pairs is ever built. Where both sides of
a pair vary, each report keeps only its ``k`` first rows of either side (a ranked
window with a limit, which Spark applies before the shuffle as well), which is enough
for the ``k`` first pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aevault.operators.compare import any_slot_equals, ordered_by, top_k
from aevault.plans.vaccine import (
    SYMPTOM_SLOTS,
    UNKNOWN_MAKER,
    VAX_PATIENT_EVENT_SQL,
    VAX_TYPED_REPORTS_SQL,
    VAX_VACCINE_EVENT_SQL,
    typed_reports,
)

SYMPTOM_PAIR_COLUMNS = (
    "vaers_id", "symptom1", "symptomversion1", "symptom2", "symptomversion2", "symptom3", "symptomversion3",
    "symptom4", "symptomversion4", "symptom5", "symptomversion5",
)


def youngest_hospital_deaths(reports: DataFrame, k: int | None = 10) -> DataFrame:
    """Typed reports of hospitalized patients who died, youngest first."""
    rows = reports.filter((F.col("died") == "Y") & (F.col("hospital") == "Y") & F.col("age_yrs").isNotNull())
    return top_k(typed_reports(rows), [F.col("age_yrs").asc(), F.col("vaers_id").asc()], k)


def child_er_visits(reports: DataFrame, under: float = 10, k: int | None = 20) -> DataFrame:
    """Typed reports of patients younger than ``under`` with an emergency-room visit, by sex."""
    rows = reports.filter((F.col("age_yrs") < under) & (F.col("er_visit") == "Y"))
    return top_k(typed_reports(rows), [F.col("sex").asc_nulls_first(), F.col("vaers_id").asc()], k)


def symptom_pair(symptoms: DataFrame, first: str = "Nausea", second: str = "Vomiting", k: int | None = 5) -> DataFrame:
    """Symptom rows whose first two slots hold ``first`` and ``second``, in that order."""
    rows = symptoms.filter((F.col("symptom1") == first) & (F.col("symptom2") == second))
    return top_k(rows.select(*SYMPTOM_PAIR_COLUMNS), ordered_by(SYMPTOM_PAIR_COLUMNS), k)


def known_maker_doses(doses: DataFrame, vax_type: str = "FLUX") -> DataFrame:
    """Doses of one vaccine type whose manufacturer is known; copies stay."""
    return doses.filter(
        (F.col("vax_type") == vax_type) & F.col("vax_manu").isNotNull() & (F.col("vax_manu") != UNKNOWN_MAKER)
    )


def _repeat(df: DataFrame, times: Column, k: int | None) -> DataFrame:
    """Each row ``times`` times, capped at ``k`` copies when a top-k follows."""
    n = times if k is None else F.least(times, F.lit(k))
    return df.withColumn("__copy", F.explode(F.sequence(F.lit(1), n.cast("int")))).drop("__copy")


def _fatal_dose_pairs(reports: DataFrame, symptoms: DataFrame, doses: DataFrame, k: int | None) -> DataFrame:
    """Dose rows of fatal reports, each repeated once per symptom row (at least once)."""
    fatal = typed_reports(reports.filter(F.col("died") == "Y"), ["vaers_id", "datedied", "vax_date", "onset_date"])
    per_report = symptoms.groupBy("vaers_id").agg(F.count(F.lit(1)).alias("__s"))
    fatal = fatal.join(per_report, "vaers_id", "left").withColumn("__m", F.coalesce("__s", F.lit(1)))
    pairs = doses.select("vaers_id", "vax_name", "vax_type", "vax_manu", "vax_route").join(fatal, "vaers_id")
    return _repeat(pairs, F.col("__m"), k)


def fatal_case_vaccines(reports: DataFrame, symptoms: DataFrame, doses: DataFrame, k: int | None = 12) -> DataFrame:
    """Vaccines of fatal cases, latest deaths first; one row per symptom and dose pair."""
    cols = ["datedied", "vax_date", "vax_name", "vax_type", "vax_manu"]
    rows = _fatal_dose_pairs(reports, symptoms, doses, k).select(*cols)
    return top_k(rows, ordered_by(cols[1:], [F.col("datedied").desc_nulls_last()]), k)


def fatal_case_routes(reports: DataFrame, symptoms: DataFrame, doses: DataFrame, k: int | None = 12) -> DataFrame:
    """Vaccination and onset dates with route in fatal cases, latest vaccinations first."""
    cols = ["vax_date", "onset_date", "vax_route"]
    rows = _fatal_dose_pairs(reports, symptoms, doses, k).select(*cols)
    return top_k(rows, ordered_by(cols[1:], [F.col("vax_date").desc_nulls_last()]), k)


def vaccines_for_symptom(
    symptoms: DataFrame, doses: DataFrame, term: str = "Blindness", slots: int = 3, k: int | None = 12
) -> DataFrame:
    """Vaccines reported with ``term`` in the first ``slots`` symptom slots.

    Each matching symptom row pairs with every dose of its report, or gives one row of
    nulls when the report has no dose.
    """
    cols = ["vax_name", "vax_type", "vax_manu"]
    matching = symptoms.filter(any_slot_equals(SYMPTOM_SLOTS[:slots], term))
    per_report = matching.groupBy("vaers_id").agg(F.count(F.lit(1)).alias("__m"))
    d = doses.select(F.col("vaers_id").alias("__vid"), *cols)
    rows = per_report.join(d, per_report["vaers_id"] == d["__vid"], "left")
    return top_k(_repeat(rows, F.col("__m"), k).select(*cols), ordered_by(cols), k)


def symptoms_for_vaccine(symptoms: DataFrame, doses: DataFrame, vax_type: str = "HPVX", k: int | None = 12) -> DataFrame:
    """First three symptom slots reported with a vaccine type, latest report ids first.

    Each matching dose row pairs with every symptom row of its report, or gives one row
    of nulls when the report has no symptom row.
    """
    cols = ["symptom1", "symptom2", "symptom3"]
    per_report = doses.filter(F.col("vax_type") == vax_type).groupBy("vaers_id").agg(F.count(F.lit(1)).alias("__m"))
    s = symptoms.select(F.col("vaers_id").alias("__sid"), *cols)
    rows = per_report.join(s, per_report["vaers_id"] == s["__sid"], "left")
    rows = _repeat(rows, F.col("__m"), k).select("vaers_id", *cols)
    return top_k(rows, ordered_by(cols, [F.col("vaers_id").desc()]), k).select(*cols)


def life_threat_er_symptoms(reports: DataFrame, symptoms: DataFrame, k: int | None = None) -> DataFrame:
    """First three symptom slots of life-threatening cases with an emergency-room visit.

    Ordered by the report's vaccination date, latest first; a report with no symptom
    row gives one row of nulls.
    """
    cols = ["symptom1", "symptom2", "symptom3"]
    rep = typed_reports(reports.filter((F.col("er_visit") == "Y") & (F.col("l_threat") == "Y")), ["vaers_id", "vax_date"])
    rows = rep.join(symptoms.select("vaers_id", *cols), "vaers_id", "left")
    first = [F.col("vax_date").desc_nulls_last()]
    order = first if k is None else ordered_by(cols, first)
    return top_k(rows, order, k).select(*cols)


def _first_rows_per_report(df: DataFrame, order: list[Column], k: int | None) -> DataFrame:
    if k is None:
        return df
    w = Window.partitionBy("vaers_id").orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") <= k).drop("__rn")


def recovered_in_state(
    reports: DataFrame, symptoms: DataFrame, doses: DataFrame, state: str = "TX", k: int | None = 12
) -> DataFrame:
    """Vaccines and symptoms of recovered patients in one state; every dose-symptom pair."""
    ids = reports.filter((F.col("recovd") == "Y") & (F.col("state") == state)).select("vaers_id")
    d = doses.select("vaers_id", "vax_name", "vax_type").join(ids, "vaers_id", "left_semi")
    s = symptoms.select("vaers_id", "symptom1", "symptom2", "symptom3").join(ids, "vaers_id", "left_semi")
    d = _first_rows_per_report(d, ordered_by(["vax_name", "vax_type"]), k)
    s = _first_rows_per_report(s, ordered_by(["symptom1", "symptom2", "symptom3"]), k)
    cols = ["vax_name", "vax_type", "symptom1", "symptom2", "symptom3"]
    rows = d.join(s, "vaers_id").select(*cols)
    return top_k(rows, ordered_by(cols), k)


# Reference SQL (DuckDB dialect) over the raw tables, written as the literal joins the
# listings describe, used to test the listings above.

YOUNGEST_HOSPITAL_DEATHS_SQL = f"""
SELECT * FROM ({VAX_TYPED_REPORTS_SQL}) WHERE died AND hospital AND age_yrs IS NOT NULL
ORDER BY age_yrs, vaers_id LIMIT 10
"""

CHILD_ER_VISITS_SQL = f"""
SELECT * FROM ({VAX_TYPED_REPORTS_SQL}) WHERE age_yrs < 10 AND er_visit
ORDER BY sex ASC NULLS FIRST, vaers_id LIMIT 20
"""

SYMPTOM_PAIR_SQL = """
SELECT * FROM vax_symptoms WHERE symptom1 = 'Nausea' AND symptom2 = 'Vomiting'
ORDER BY """ + ", ".join(f"{c} ASC NULLS FIRST" for c in SYMPTOM_PAIR_COLUMNS) + " LIMIT 5"

KNOWN_MAKER_DOSES_SQL = """
SELECT * FROM vax_doses WHERE vax_type = 'FLUX' AND vax_manu IS NOT NULL AND vax_manu <> 'UNKNOWN MANUFACTURER'
"""

FATAL_CASE_VACCINES_SQL = f"""
SELECT p.datedied, v.vax_date, v.vax_name, v.vax_type, v.vax_manu
FROM ({VAX_PATIENT_EVENT_SQL}) p JOIN ({VAX_VACCINE_EVENT_SQL}) v ON p.vaers_id = v.vaers_id
WHERE p.died
ORDER BY p.datedied DESC NULLS LAST, v.vax_date ASC NULLS FIRST, v.vax_name ASC NULLS FIRST,
         v.vax_type ASC NULLS FIRST, v.vax_manu ASC NULLS FIRST
LIMIT 12
"""

FATAL_CASE_ROUTES_SQL = f"""
SELECT v.vax_date, p.onset_date, v.vax_route
FROM ({VAX_PATIENT_EVENT_SQL}) p JOIN ({VAX_VACCINE_EVENT_SQL}) v ON p.vaers_id = v.vaers_id
WHERE p.died
ORDER BY v.vax_date DESC NULLS LAST, p.onset_date ASC NULLS FIRST, v.vax_route ASC NULLS FIRST
LIMIT 12
"""

VACCINES_FOR_SYMPTOM_SQL = """
SELECT d.vax_name, d.vax_type, d.vax_manu
FROM vax_doses d FULL OUTER JOIN vax_symptoms s ON d.vaers_id = s.vaers_id
WHERE s.symptom1 = 'Blindness' OR s.symptom2 = 'Blindness' OR s.symptom3 = 'Blindness'
ORDER BY d.vax_name ASC NULLS FIRST, d.vax_type ASC NULLS FIRST, d.vax_manu ASC NULLS FIRST
LIMIT 12
"""

SYMPTOMS_FOR_VACCINE_SQL = """
SELECT s.symptom1, s.symptom2, s.symptom3
FROM vax_symptoms s FULL OUTER JOIN vax_doses d ON s.vaers_id = d.vaers_id
WHERE d.vax_type = 'HPVX'
ORDER BY d.vaers_id DESC, s.symptom1 ASC NULLS FIRST, s.symptom2 ASC NULLS FIRST, s.symptom3 ASC NULLS FIRST
LIMIT 12
"""

LIFE_THREAT_ER_SYMPTOMS_SQL = f"""
SELECT s.symptom1, s.symptom2, s.symptom3
FROM vax_symptoms s FULL OUTER JOIN ({VAX_TYPED_REPORTS_SQL}) r ON s.vaers_id = r.vaers_id
WHERE r.er_visit AND r.l_threat
ORDER BY r.vax_date DESC NULLS LAST
"""

RECOVERED_IN_STATE_SQL = """
SELECT d.vax_name, d.vax_type, s.symptom1, s.symptom2, s.symptom3
FROM vax_reports r JOIN vax_doses d ON r.vaers_id = d.vaers_id JOIN vax_symptoms s ON r.vaers_id = s.vaers_id
WHERE r.recovd = 'Y' AND r.state = 'TX'
ORDER BY d.vax_name ASC NULLS FIRST, d.vax_type ASC NULLS FIRST, s.symptom1 ASC NULLS FIRST,
         s.symptom2 ASC NULLS FIRST, s.symptom3 ASC NULLS FIRST
LIMIT 12
"""
