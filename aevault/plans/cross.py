"""Drug and vaccine adverse events side by side.

The two sources share no key, so each side is aggregated to the common grain (age,
month, sex or day) and only the aggregates are joined. On the drug side, outcome rows
are first reduced to per-version outcome counts, and patients to per-case counts, so
the joins meet one row per case instead of every patient-event pair; the counted
measures are sums of products of those counts, which equal the pair counts exactly.

Drug events are filtered on the repaired event date. A range on the raw date (plus the
few raw dates the repair moves into the period) is applied first, so the filter reaches
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aevault.functions.ages import round_half_away
from aevault.functions.dates import report_date
from aevault.operators.compare import compare_sources
from aevault.operators.repair import repaired_event_date_prefilter
from aevault.plans.drug import DRUG_EVENT_SQL, DRUG_PATIENT_YEARS_SQL, latest_versions, patient_rows, patient_years, repaired_demo
from aevault.plans.periods import DEFAULT_COUNTRY, DEFAULT_PERIOD, as_period
from aevault.plans.vaccine import CLEANSE_VACCINE_EVENTS_SQL, VAX_PATIENT_SQL

# Outcome codes counted by the comparisons.
OUTCOME_MEASURES = {"death": "DE", "hospitalization": "HO", "life_threat": "LT", "disability": "DS"}
# Log2 of the HLL sketch buckets for estimated distinct counts (relative error ~0.8%).
SKETCH_LG_K = 14
# Vaccine flags matching those outcomes.
FLAG_MEASURES = {"death": "died", "hospitalization": "hospital", "life_threat": "l_threat", "disability": "disable"}


def drug_events_in(demo: DataFrame, period=DEFAULT_PERIOD, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Repaired report versions whose event date is in ``period`` and country matches.

    Columns ``case_id, event_date``; copies of a version stay.
    """
    lo, hi = as_period(period)
    raw = demo.filter(repaired_event_date_prefilter(lo, hi) & (F.col("occr_country") == country))
    rep = repaired_demo(raw).filter(F.col("event_dt_num").between(F.lit(lo), F.lit(hi)))
    return rep.select(F.col("primaryid").alias("case_id"), F.col("event_dt_num").alias("event_date"))


def outcome_counts(outcomes: DataFrame, measures: dict[str, str]) -> DataFrame:
    """Per report version, the number of outcome rows of each measured code."""
    codes = list(measures.values())
    return (
        outcomes.filter(F.col("outc_cod").isin(*codes))
        .groupBy(F.col("primaryid").alias("__pid"))
        .agg(*[F.count_if(F.col("outc_cod") == code).alias(f"__{m}") for m, code in measures.items()])
    )


def _with_outcomes(events: DataFrame, outcomes: DataFrame, measures: dict[str, str]) -> DataFrame:
    counts = outcome_counts(outcomes, measures)
    joined = events.join(counts, events["case_id"] == counts["__pid"], "left").drop("__pid")
    return joined.fillna(0, subset=[f"__{m}" for m in measures])


def _vaccine_rows(reports: DataFrame, period) -> DataFrame:
    lo, hi = as_period(period)
    onset = report_date("onset_date")
    return reports.filter(onset.between(F.lit(lo), F.lit(hi))).withColumn("__onset", onset)


def _vaccine_measures(measures: dict[str, str]) -> list[Column]:
    return [F.count_if(F.col(FLAG_MEASURES[m]) == "Y").alias(f"vaccine_{m}") for m in measures]


def _by_event_grain(reports, demo, outcomes, period, country, grain: str, approx: bool) -> DataFrame:
    measures = {"death": "DE", "hospitalization": "HO"}
    events = drug_events_in(demo, period, country)
    drug = _with_outcomes(events, outcomes, measures)
    if grain == "month":
        drug = drug.withColumn(grain, F.month("event_date").cast("bigint"))
        vax = _vaccine_rows(reports, period).withColumn(grain, F.month("__onset").cast("bigint"))
    else:
        drug = drug.withColumn(grain, F.col("event_date"))
        vax = _vaccine_rows(reports, period).withColumn(grain, F.col("__onset"))

    def distinct(c: str) -> Column:
        if approx:
            return F.hll_sketch_estimate(F.hll_sketch_agg(c, SKETCH_LG_K)).cast("bigint")
        return F.count_distinct(c)

    out = compare_sources(
        drug,
        vax,
        grain,
        [distinct("case_id").alias("drug_cases")]
        + [F.sum(f"__{m}").cast("bigint").alias(f"drug_{m}") for m in measures],
        [distinct("vaers_id").alias("vaccine_cases")] + _vaccine_measures(measures),
    )
    return out.select(
        grain, "drug_cases", "drug_death", "drug_hospitalization", "vaccine_cases", "vaccine_death",
        "vaccine_hospitalization",
    ).orderBy(grain)


def compare_by_month(reports, demo, outcomes, period=DEFAULT_PERIOD, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Cases (distinct), deaths and hospitalizations per month number on both sides."""
    return _by_event_grain(reports, demo, outcomes, period, country, "month", approx=False)


def approx_compare_by_month(reports, demo, outcomes, period=DEFAULT_PERIOD, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """``compare_by_month`` with the two distinct case counts estimated by HLL sketches.

    Each task builds a small mergeable sketch per month instead of shuffling every
    (month, case) pair; with ``SKETCH_LG_K`` = 14 the relative standard error is about
    0.8%, and small counts are held exactly.
    """
    return _by_event_grain(reports, demo, outcomes, period, country, "month", approx=True)


def compare_by_date(reports, demo, outcomes, period=DEFAULT_PERIOD, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """The monthly measures per calendar day; a day missing on either side is dropped."""
    return _by_event_grain(reports, demo, outcomes, period, country, "date", approx=False)


def _drug_patients_in(demo: DataFrame, period, country: str) -> DataFrame:
    """Patients, age in years, of the report versions of ``drug_events_in``, from one scan.

    All rows of a version are copies, so its patient and its event date are in one row.
    """
    lo, hi = as_period(period)
    raw = demo.filter(repaired_event_date_prefilter(lo, hi) & (F.col("occr_country") == country))
    rows = repaired_demo(raw).filter(F.col("event_dt_num").between(F.lit(lo), F.lit(hi)))
    return patient_years(patient_rows(rows))


def _drug_cases_by_age(demo: DataFrame, period, country: str) -> DataFrame:
    ages = _drug_patients_in(demo, period, country).filter(F.col("age_yrs").isNotNull())
    return ages.groupBy(F.col("age_yrs").alias("age")).agg(F.count_distinct("case_id").alias("drug_cases"))


def _vaccine_cases_by_age(reports: DataFrame, period) -> DataFrame:
    ages = _vaccine_rows(reports, period).groupBy(round_half_away("age_yrs").alias("age"))
    return ages.agg(F.count_distinct("vaers_id").alias("vaccine_cases"))


def compare_by_age(reports, demo, outcomes, period=DEFAULT_PERIOD, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Distinct drug and vaccine cases per whole-year age; ages of the drug side only.

    ``outcomes`` does not change which versions have an event row (a version without
    outcomes still has one), so only the report versions are needed.
    """
    drug = _drug_cases_by_age(demo, period, country)
    return drug.join(_vaccine_cases_by_age(reports, period), "age", "left").select("age", "drug_cases", "vaccine_cases").orderBy("age")


def compare_by_month_cases(reports, demo, outcomes, period=DEFAULT_PERIOD, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """The monthly comparison with each drug case counted once, by its latest version.

    The latest version is chosen from all versions, before the period and country apply.
    """
    lo, hi = as_period(period)
    measures = {"death": "DE", "hospitalization": "HO"}
    latest = latest_versions(demo).filter(F.col("event_dt_num").between(F.lit(lo), F.lit(hi)) & (F.col("occr_country") == country))
    cases = latest.select(F.col("primaryid").alias("case_id"), F.month("event_dt_num").cast("bigint").alias("month"))
    vax = _vaccine_rows(reports, period).withColumn("month", F.month("__onset").cast("bigint"))
    out = compare_sources(
        _with_outcomes(cases, outcomes, measures),
        vax,
        "month",
        [F.count(F.lit(1)).alias("drug_cases"), *[F.count_if(F.col(f"__{m}") > 0).alias(f"drug_{m}") for m in measures]],
        [F.count_distinct("vaers_id").alias("vaccine_cases"), *_vaccine_measures(measures)],
    )
    columns = [f"{side}_{m}" for side in ("drug", "vaccine") for m in ("cases", *measures)]
    return out.select("month", *columns).orderBy("month")


def total_cases_by_age(reports, demo, outcomes, period=DEFAULT_PERIOD, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Drug and vaccine cases together per whole-year age of either side, the most first."""
    drug, vax = _drug_cases_by_age(demo, period, country), _vaccine_cases_by_age(reports, period)
    sides = drug.withColumn("vaccine_cases", F.lit(0).cast("bigint")).unionByName(vax.withColumn("drug_cases", F.lit(0).cast("bigint")))
    total = sides.filter("age IS NOT NULL").groupBy("age").agg(F.sum("drug_cases").alias("drug_cases"), F.sum("vaccine_cases").alias("vaccine_cases"))
    return total.withColumn("total_cases", F.col("drug_cases") + F.col("vaccine_cases")).orderBy(F.desc("total_cases"), "age")


def compare_by_sex(reports, demo, outcomes, period=DEFAULT_PERIOD, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Cases, deaths, hospitalizations, life threats and disabilities for M and F."""
    measures = OUTCOME_MEASURES
    sexes = ("M", "F")
    # Each of a version's n copies is a patient and an event, which makes n * n pairs.
    patients = _drug_patients_in(demo, period, country).filter(F.col("sex").isin(*sexes))
    versions = patients.groupBy("case_id", "sex").agg(F.count(F.lit(1)).alias("__n"))
    pairs = _with_outcomes(versions, outcomes, measures)
    drug = pairs.groupBy("sex").agg(
        F.count(F.lit(1)).alias("drug_cases"),
        *[F.sum(F.col("__n") * F.col("__n") * F.col(f"__{m}")).cast("bigint").alias(f"drug_{m}") for m in measures],
    )
    vax = (
        _vaccine_rows(reports, period)
        .filter(F.col("sex").isin(*sexes))
        .groupBy(F.col("sex").alias("__sex"))
        .agg(F.count_distinct("vaers_id").alias("vaccine_cases"), *_vaccine_measures(measures))
    )
    out = drug.join(vax, drug["sex"] == vax["__sex"])
    return out.select(
        "sex",
        "drug_cases",
        *[f"drug_{m}" for m in measures],
        "vaccine_cases",
        *[f"vaccine_{m}" for m in measures],
    ).orderBy("sex")


# Reference SQL (DuckDB dialect) over the raw tables, written as the literal joins of
# the warehouse entities with default parameters, used to test the comparisons above.

_CROSS_ENTITIES = f"""
WITH de AS ({DRUG_EVENT_SQL}),
py AS ({DRUG_PATIENT_YEARS_SQL}),
ev AS ({CLEANSE_VACCINE_EVENTS_SQL}),
pt AS ({VAX_PATIENT_SQL}),
de_f AS (SELECT * FROM de WHERE event_date BETWEEN DATE '2018-01-01' AND DATE '2018-12-31' AND country = 'US'),
ev_f AS (SELECT * FROM ev WHERE onset_date BETWEEN DATE '2018-01-01' AND DATE '2018-12-31')
"""

COMPARE_BY_AGE_SQL = _CROSS_ENTITIES + """,
d AS (SELECT py.age_yrs AS age, count(DISTINCT py.case_id) AS drug_cases
      FROM py JOIN de_f ON py.case_id = de_f.case_id GROUP BY py.age_yrs),
v AS (SELECT pt.age_yrs AS age, count(DISTINCT pt.vaers_id) AS vaccine_cases
      FROM pt JOIN ev_f ON pt.vaers_id = ev_f.vaers_id GROUP BY pt.age_yrs)
SELECT d.age, d.drug_cases, v.vaccine_cases FROM d LEFT JOIN v ON d.age = v.age
WHERE d.age IS NOT NULL ORDER BY d.age
"""


def _month_like_sql(grain: str, drug_expr: str, vax_expr: str) -> str:
    return _CROSS_ENTITIES + f""",
d AS (SELECT {drug_expr} AS {grain}, count(DISTINCT case_id) AS drug_cases,
             count(*) FILTER (WHERE outcome = 'DE') AS drug_death,
             count(*) FILTER (WHERE outcome = 'HO') AS drug_hospitalization
      FROM de_f GROUP BY 1),
v AS (SELECT {vax_expr} AS {grain}, count(DISTINCT vaers_id) AS vaccine_cases,
             count(*) FILTER (WHERE died) AS vaccine_death,
             count(*) FILTER (WHERE hospital) AS vaccine_hospitalization
      FROM ev_f GROUP BY 1)
SELECT d.{grain}, d.drug_cases, d.drug_death, d.drug_hospitalization, v.vaccine_cases, v.vaccine_death,
       v.vaccine_hospitalization
FROM d JOIN v ON d.{grain} = v.{grain} ORDER BY d.{grain}
"""


COMPARE_BY_MONTH_SQL = _month_like_sql("month", "month(event_date)", "month(onset_date)")

COMPARE_BY_DATE_SQL = _month_like_sql("date", "event_date", "onset_date")

COMPARE_BY_SEX_SQL = _CROSS_ENTITIES + """,
d AS (SELECT py.sex, count(DISTINCT py.case_id) AS drug_cases,
             count(*) FILTER (WHERE de_f.outcome = 'DE') AS drug_death,
             count(*) FILTER (WHERE de_f.outcome = 'HO') AS drug_hospitalization,
             count(*) FILTER (WHERE de_f.outcome = 'LT') AS drug_life_threat,
             count(*) FILTER (WHERE de_f.outcome = 'DS') AS drug_disability
      FROM py JOIN de_f ON py.case_id = de_f.case_id WHERE py.sex IN ('M', 'F') GROUP BY py.sex),
v AS (SELECT pt.sex, count(DISTINCT pt.vaers_id) AS vaccine_cases,
             count(*) FILTER (WHERE ev_f.died) AS vaccine_death,
             count(*) FILTER (WHERE ev_f.hospital) AS vaccine_hospitalization,
             count(*) FILTER (WHERE ev_f.l_threat) AS vaccine_life_threat,
             count(*) FILTER (WHERE ev_f.disable) AS vaccine_disability
      FROM pt JOIN ev_f ON pt.vaers_id = ev_f.vaers_id WHERE pt.sex IN ('M', 'F') GROUP BY pt.sex)
SELECT d.sex, d.drug_cases, d.drug_death, d.drug_hospitalization, d.drug_life_threat, d.drug_disability,
       v.vaccine_cases, v.vaccine_death, v.vaccine_hospitalization, v.vaccine_life_threat, v.vaccine_disability
FROM d JOIN v ON d.sex = v.sex ORDER BY d.sex
"""
