"""Dashboard views over the stored warehouse tables.

Views are stored SQL over stored tables, so a dashboard reads current data without the
library. Each view is the query of the matching report with no row limit; the
cross-dataset views aggregate each side before joining, exactly as the DataFrame
reports do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aevault.plans import cross, reports
from aevault.sources.sinks import create_namespace, publish_view

_PERIOD = "BETWEEN DATE'2018-01-01' AND DATE'2018-12-31'"


def vaccine_view_sql(wh: str) -> dict[str, str]:
    """Spark SQL of the three vaccine views over warehouse namespace ``wh``."""
    ev, pt = f"`{wh}`.cleanse_vaccine_events", f"`{wh}`.vax_patient"
    return {
        "v_cases_by_date": f"""
            SELECT onset_date AS date, count(*) AS cases, count_if(died) AS deaths, count_if(recovd) AS recovered
            FROM {ev} WHERE onset_date IS NOT NULL GROUP BY onset_date""",
        "v_cases_by_state": f"""
            SELECT p.state, count(*) AS cases FROM {pt} p JOIN {ev} e ON p.vaers_id = e.vaers_id
            WHERE p.state IS NOT NULL AND e.onset_date {_PERIOD} GROUP BY p.state""",
        "v_deaths_by_age": f"""
            SELECT p.age_yrs AS age, count(*) AS deaths FROM {pt} p JOIN {ev} e ON p.vaers_id = e.vaers_id
            WHERE e.died AND p.age_yrs IS NOT NULL AND e.onset_date {_PERIOD} GROUP BY p.age_yrs""",
    }


def cross_view_sql(vax_wh: str, drug_wh: str) -> dict[str, str]:
    """Spark SQL of the four cross-dataset views over the two warehouse namespaces."""
    ev, pt = f"`{vax_wh}`.cleanse_vaccine_events", f"`{vax_wh}`.vax_patient"
    de, py = f"`{drug_wh}`.drug_event", f"`{drug_wh}`.drug_patient_years"
    drug_events = f"(SELECT * FROM {de} WHERE event_date {_PERIOD} AND country = 'US')"
    vax_events = f"(SELECT * FROM {ev} WHERE onset_date {_PERIOD})"
    # Per case: event rows and rows of each measured outcome.
    per_case = f"""(SELECT case_id, count(*) AS n, count_if(outcome = 'DE') AS de, count_if(outcome = 'HO') AS ho,
                      count_if(outcome = 'LT') AS lt, count_if(outcome = 'DS') AS ds
                    FROM {drug_events} GROUP BY case_id)"""

    def by_grain(grain: str, drug_expr: str, vax_expr: str) -> str:
        return f"""
            SELECT d.{grain}, d.drug_cases, d.drug_death, d.drug_hospitalization,
                   v.vaccine_cases, v.vaccine_death, v.vaccine_hospitalization
            FROM (SELECT {drug_expr} AS {grain}, count(DISTINCT case_id) AS drug_cases,
                         count_if(outcome = 'DE') AS drug_death, count_if(outcome = 'HO') AS drug_hospitalization
                  FROM {drug_events} GROUP BY 1) d
            JOIN (SELECT {vax_expr} AS {grain}, count(DISTINCT vaers_id) AS vaccine_cases,
                         count_if(died) AS vaccine_death, count_if(hospital) AS vaccine_hospitalization
                  FROM {vax_events} GROUP BY 1) v
            ON d.{grain} = v.{grain}"""

    return {
        "cases_by_age": f"""
            SELECT d.age, d.drug_cases, v.vaccine_cases
            FROM (SELECT a.age_yrs AS age, count(*) AS drug_cases
                  FROM (SELECT DISTINCT case_id, age_yrs FROM {py} WHERE age_yrs IS NOT NULL) a
                  JOIN (SELECT DISTINCT case_id FROM {drug_events}) c ON a.case_id = c.case_id
                  GROUP BY a.age_yrs) d
            LEFT JOIN (SELECT p.age_yrs AS age, count(DISTINCT p.vaers_id) AS vaccine_cases
                       FROM {pt} p JOIN {vax_events} e ON p.vaers_id = e.vaers_id GROUP BY p.age_yrs) v
            ON d.age = v.age""",
        "cases_by_month": by_grain("month", "CAST(month(event_date) AS BIGINT)", "CAST(month(onset_date) AS BIGINT)"),
        "cases_by_gender": f"""
            SELECT d.sex, d.drug_cases, d.drug_death, d.drug_hospitalization, d.drug_life_threat, d.drug_disability,
                   v.vaccine_cases, v.vaccine_death, v.vaccine_hospitalization, v.vaccine_life_threat,
                   v.vaccine_disability
            FROM (SELECT p.sex, count(*) AS drug_cases, CAST(sum(p.n * c.de) AS BIGINT) AS drug_death,
                         CAST(sum(p.n * c.ho) AS BIGINT) AS drug_hospitalization,
                         CAST(sum(p.n * c.lt) AS BIGINT) AS drug_life_threat,
                         CAST(sum(p.n * c.ds) AS BIGINT) AS drug_disability
                  FROM (SELECT case_id, sex, count(*) AS n FROM {py} WHERE sex IN ('M', 'F') GROUP BY case_id, sex) p
                  JOIN {per_case} c ON p.case_id = c.case_id GROUP BY p.sex) d
            JOIN (SELECT p.sex, count(DISTINCT p.vaers_id) AS vaccine_cases, count_if(e.died) AS vaccine_death,
                         count_if(e.hospital) AS vaccine_hospitalization, count_if(e.l_threat) AS vaccine_life_threat,
                         count_if(e.disable) AS vaccine_disability
                  FROM {pt} p JOIN {vax_events} e ON p.vaers_id = e.vaers_id WHERE p.sex IN ('M', 'F')
                  GROUP BY p.sex) v
            ON d.sex = v.sex""",
        "cases_by_date": by_grain("date", "event_date", "onset_date"),
    }


def publish_views(spark: SparkSession, namespace: str, views: dict[str, str], location: str | None = None) -> DataFrame:
    """Create or replace ``views`` in ``namespace``; return each view's current row count."""
    create_namespace(spark, namespace, location)
    counts = []
    for name, sql in views.items():
        full = f"`{namespace}`.`{name}`"
        publish_view(spark, full, sql)
        counts.append(spark.table(full).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("view_name"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# Reference SQL (DuckDB dialect) over the raw tables: the row counts the published views
# yield, from the unlimited report queries.


def _count_sql(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS view_name, count(*) AS rows FROM ({sql})"


def _vaccine_counts_sql() -> str:
    by_state = reports.CASES_BY_STATE_SQL.replace("ORDER BY cases DESC, state LIMIT 10", "")
    by_age = reports.DEATHS_BY_AGE_SQL.replace("ORDER BY deaths DESC, age LIMIT 10", "")
    return " UNION ALL ".join(
        [
            _count_sql("v_cases_by_date", reports.CASES_BY_DATE_ALL_SQL),
            _count_sql("v_cases_by_state", by_state),
            _count_sql("v_deaths_by_age", by_age),
        ]
    )


def _cross_counts_sql() -> str:
    pairs = (
        ("cases_by_age", cross.COMPARE_BY_AGE_SQL),
        ("cases_by_month", cross.COMPARE_BY_MONTH_SQL),
        ("cases_by_gender", cross.COMPARE_BY_SEX_SQL),
        ("cases_by_date", cross.COMPARE_BY_DATE_SQL),
    )
    return " UNION ALL ".join(_count_sql(n, s) for n, s in pairs)


PUBLISH_VACCINE_VIEWS_SQL = _vaccine_counts_sql()

PUBLISH_CROSS_DATASET_VIEWS_SQL = _cross_counts_sql()
