"""Vaccine adverse-event reports: cases, deaths and hospitalizations by date, state,
age, sex, vaccine and manufacturer.

The patient and cleansed adverse-event entities are one row per report id, and the id
is unique, so reports that pair them read a single scan of the report table with the
needed columns only. Flag filters are written on the raw ``Y`` text, which is exactly
when the cleansed flag is true, so they reach the Parquet scan. Reports over
vaccinations filter reports first and build administrations for those reports only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aevault.functions.ages import round_half_away
from aevault.functions.dates import report_date
from aevault.operators.compare import above_average, top_k
from aevault.plans.periods import DEFAULT_PERIOD, as_period
from aevault.plans.vaccine import (
    CLEANSE_VACCINATIONS_SQL,
    CLEANSE_VACCINE_EVENTS_SQL,
    UNKNOWN_MAKER,
    VAX_MAKER_DIM_SQL,
    VAX_PATIENT_SQL,
    VAX_VACCINE_DIM_SQL,
    administrations,
    clean_events,
)

# Raw-text forms of the cleansed flags: a cleansed flag is true exactly when the raw
# text is 'Y'.
def died() -> F.Column:
    return F.col("died") == "Y"


def hospitalized() -> F.Column:
    return F.col("hospital") == "Y"


def _onset_in(period) -> F.Column:
    lo, hi = as_period(period)
    return report_date("onset_date").between(F.lit(lo), F.lit(hi))


def cases_by_date(reports: DataFrame, k: int | None = 10) -> DataFrame:
    """Reports, deaths and recoveries per onset date; the ``k`` newest dates."""
    ev = clean_events(reports).filter(F.col("onset_date").isNotNull())
    agg = ev.groupBy(F.col("onset_date").alias("date")).agg(
        F.count(F.lit(1)).alias("cases"),
        F.count_if(F.col("died")).alias("deaths"),
        F.count_if(F.col("recovd")).alias("recovered"),
    )
    return top_k(agg, [F.col("date").desc()], k)


def cases_by_state(reports: DataFrame, period=DEFAULT_PERIOD, k: int | None = 10) -> DataFrame:
    """Reports with onset in ``period`` per state; the ``k`` states with most."""
    rows = reports.filter(F.col("state").isNotNull() & _onset_in(period))
    agg = rows.groupBy("state").agg(F.count(F.lit(1)).alias("cases"))
    return top_k(agg, [F.col("cases").desc(), F.col("state").asc()], k)


def _fatal_vaccinations(reports: DataFrame, doses: DataFrame) -> DataFrame:
    return administrations(reports.filter(died()), doses)


def deaths_by_vaccine(reports: DataFrame, doses: DataFrame, over: int = 5) -> DataFrame:
    """Vaccine names with more than ``over`` fatal vaccinations, with oldest and youngest age.

    Deaths count vaccination rows, so a report with several vaccinations of a name
    counts several times. Groups whose ages are all unknown are dropped.
    """
    adm = _fatal_vaccinations(reports, doses).filter(F.col("vax_name").isNotNull())
    ages = reports.filter(died()).select("vaers_id", round_half_away("age_yrs").alias("age_yrs"))
    agg = adm.join(ages, "vaers_id").groupBy(F.col("vax_name").alias("vaccine_name")).agg(
        F.count(F.lit(1)).alias("deaths"),
        F.max("age_yrs").alias("max_patient_age"),
        F.min("age_yrs").alias("min_patient_age"),
    )
    kept = agg.filter((F.col("deaths") > over) & F.col("max_patient_age").isNotNull())
    return kept.orderBy(F.col("deaths").desc(), F.col("vaccine_name").asc())


def death_age_by_state(reports: DataFrame, k: int | None = 10) -> DataFrame:
    """Deaths per state and the mean whole-year age of those with a known age."""
    rows = reports.filter(died() & F.col("state").isNotNull())
    agg = rows.groupBy("state").agg(
        F.avg(round_half_away("age_yrs")).alias("average_age"),
        F.count(F.lit(1)).alias("deaths"),
    )
    return top_k(agg, [F.col("deaths").desc(), F.col("state").asc()], k)


def deaths_by_manufacturer(reports: DataFrame, doses: DataFrame) -> DataFrame:
    """Fatal vaccination rows per known manufacturer."""
    adm = _fatal_vaccinations(reports, doses)
    known = adm.filter(F.col("vax_manu").isNotNull() & (F.col("vax_manu") != UNKNOWN_MAKER))
    agg = known.groupBy(F.col("vax_manu").alias("vaccine_manufacturer")).agg(F.count(F.lit(1)).alias("deaths"))
    return agg.orderBy(F.col("deaths").desc(), F.col("vaccine_manufacturer").asc())


def multi_maker_vaccines(reports: DataFrame, doses: DataFrame) -> DataFrame:
    """Vaccine names given with more than one known manufacturer.

    A (name, maker) pair appears among vaccinations exactly when some dose with that
    name and maker belongs to an existing report, so doses are semi-joined to the report
    ids instead of building the distinct administrations.
    """
    known = doses.filter(
        F.col("vax_name").isNotNull() & F.col("vax_manu").isNotNull() & (F.col("vax_manu") != UNKNOWN_MAKER)
    ).select("vaers_id", "vax_name", "vax_manu")
    present = known.join(reports.select("vaers_id"), "vaers_id", "left_semi")
    agg = present.groupBy(F.col("vax_name").alias("vaccine_name")).agg(
        F.count_distinct("vax_manu").alias("num_manufacturers")
    )
    return agg.filter(F.col("num_manufacturers") > 1).orderBy("vaccine_name")


def states_above_average_deaths(reports: DataFrame, k: int | None = 10) -> DataFrame:
    """States whose deaths exceed the mean deaths per state (zero-death states included)."""
    per_state = reports.filter(F.col("state").isNotNull()).groupBy("state").agg(F.count_if(died()).alias("deaths"))
    return top_k(above_average(per_state, "deaths"), [F.col("deaths").desc(), F.col("state").asc()], k)


def deaths_by_age(reports: DataFrame, period=DEFAULT_PERIOD, k: int | None = 10) -> DataFrame:
    """Deaths with onset in ``period`` per whole-year age; the ``k`` ages with most."""
    rows = reports.filter(died() & F.col("age_yrs").isNotNull() & _onset_in(period))
    agg = rows.groupBy(round_half_away("age_yrs").alias("age")).agg(F.count(F.lit(1)).alias("deaths"))
    return top_k(agg, [F.col("deaths").desc(), F.col("age").asc()], k)


def hospitalizations_by_sex(reports: DataFrame) -> DataFrame:
    """Hospitalizations per sex, unknown sex ('U') excluded."""
    rows = reports.filter(hospitalized() & F.col("sex").isNotNull() & (F.col("sex") != "U"))
    agg = rows.groupBy("sex").agg(F.count(F.lit(1)).alias("hospitalizations"))
    return agg.orderBy(F.col("hospitalizations").desc(), F.col("sex").asc())


def hospitalizations_by_vaccine(reports: DataFrame, doses: DataFrame, k: int | None = 10) -> DataFrame:
    """Hospitalized vaccination rows per vaccine name; the ``k`` names with most."""
    adm = administrations(reports.filter(hospitalized()), doses).filter(F.col("vax_name").isNotNull())
    agg = adm.groupBy("vax_name").agg(F.count(F.lit(1)).alias("hospitalizations"))
    return top_k(agg, [F.col("hospitalizations").desc(), F.col("vax_name").asc()], k)


# Reference SQL (DuckDB dialect) over the raw tables, written as the literal joins of
# the warehouse entities, used to test the reports above.

_ENTITIES = f"""
WITH ev AS ({CLEANSE_VACCINE_EVENTS_SQL}),
pt AS ({VAX_PATIENT_SQL}),
vc AS ({CLEANSE_VACCINATIONS_SQL}),
vd AS ({VAX_VACCINE_DIM_SQL}),
md AS ({VAX_MAKER_DIM_SQL})
"""

CASES_BY_DATE_SQL = _ENTITIES + """
SELECT onset_date AS date, count(*) AS cases, count(*) FILTER (WHERE died) AS deaths,
       count(*) FILTER (WHERE recovd) AS recovered
FROM ev WHERE onset_date IS NOT NULL GROUP BY onset_date ORDER BY date DESC LIMIT 10
"""

CASES_BY_DATE_ALL_SQL = _ENTITIES + """
SELECT onset_date AS date, count(*) AS cases, count(*) FILTER (WHERE died) AS deaths,
       count(*) FILTER (WHERE recovd) AS recovered
FROM ev WHERE onset_date IS NOT NULL GROUP BY onset_date
"""

CASES_BY_STATE_SQL = _ENTITIES + """
SELECT pt.state, count(*) AS cases FROM pt JOIN ev ON pt.vaers_id = ev.vaers_id
WHERE pt.state IS NOT NULL AND ev.onset_date BETWEEN DATE '2018-01-01' AND DATE '2018-12-31'
GROUP BY pt.state ORDER BY cases DESC, state LIMIT 10
"""

DEATHS_BY_VACCINE_SQL = _ENTITIES + """
SELECT vd.vax_name AS vaccine_name, count(*) AS deaths, max(pt.age_yrs) AS max_patient_age,
       min(pt.age_yrs) AS min_patient_age
FROM vd JOIN vc ON vd.vax_id = vc.vax_id JOIN ev ON vc.vaers_id = ev.vaers_id JOIN pt ON vc.vaers_id = pt.vaers_id
WHERE ev.died GROUP BY vd.vax_name HAVING count(*) > 5 AND max(pt.age_yrs) IS NOT NULL
ORDER BY deaths DESC, vaccine_name
"""

DEATH_AGE_BY_STATE_SQL = _ENTITIES + """
SELECT pt.state, avg(pt.age_yrs) AS average_age, count(*) AS deaths FROM pt JOIN ev ON pt.vaers_id = ev.vaers_id
WHERE ev.died AND pt.state IS NOT NULL GROUP BY pt.state ORDER BY deaths DESC, state LIMIT 10
"""

DEATHS_BY_MANUFACTURER_SQL = _ENTITIES + """
SELECT md.vax_manu AS vaccine_manufacturer, count(*) AS deaths
FROM md JOIN vc ON md.manu_id = vc.manu_id JOIN ev ON vc.vaers_id = ev.vaers_id
WHERE ev.died AND md.vax_manu IS NOT NULL AND md.vax_manu <> 'UNKNOWN MANUFACTURER'
GROUP BY md.vax_manu ORDER BY deaths DESC, vaccine_manufacturer
"""

MULTI_MAKER_VACCINES_SQL = _ENTITIES + """
SELECT vd.vax_name AS vaccine_name, count(DISTINCT md.vax_manu) AS num_manufacturers
FROM md JOIN vc ON md.manu_id = vc.manu_id JOIN vd ON vc.vax_id = vd.vax_id
WHERE md.vax_manu IS NOT NULL AND md.vax_manu <> 'UNKNOWN MANUFACTURER'
GROUP BY vd.vax_name HAVING count(DISTINCT md.vax_manu) > 1 ORDER BY vaccine_name
"""

STATES_ABOVE_AVERAGE_DEATHS_SQL = _ENTITIES + """,
per_state AS (
  SELECT pt.state, count(*) FILTER (WHERE ev.died) AS deaths FROM pt JOIN ev ON pt.vaers_id = ev.vaers_id
  WHERE pt.state IS NOT NULL GROUP BY pt.state)
SELECT state, deaths FROM per_state WHERE deaths > (SELECT avg(deaths) FROM per_state)
ORDER BY deaths DESC, state LIMIT 10
"""

DEATHS_BY_AGE_SQL = _ENTITIES + """
SELECT pt.age_yrs AS age, count(*) AS deaths FROM pt JOIN ev ON pt.vaers_id = ev.vaers_id
WHERE ev.died AND pt.age_yrs IS NOT NULL AND ev.onset_date BETWEEN DATE '2018-01-01' AND DATE '2018-12-31'
GROUP BY pt.age_yrs ORDER BY deaths DESC, age LIMIT 10
"""

HOSPITALIZATIONS_BY_SEX_SQL = _ENTITIES + """
SELECT pt.sex, count(*) AS hospitalizations FROM pt JOIN ev ON pt.vaers_id = ev.vaers_id
WHERE ev.hospital AND pt.sex IS NOT NULL AND pt.sex <> 'U' GROUP BY pt.sex ORDER BY hospitalizations DESC, sex
"""

HOSPITALIZATIONS_BY_VACCINE_SQL = _ENTITIES + """
SELECT vd.vax_name, count(*) AS hospitalizations
FROM vd JOIN vc ON vd.vax_id = vc.vax_id JOIN ev ON vc.vaers_id = ev.vaers_id
WHERE ev.hospital AND vd.vax_name IS NOT NULL GROUP BY vd.vax_name ORDER BY hospitalizations DESC, vax_name LIMIT 10
"""
