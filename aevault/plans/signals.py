"""Signal screens over the two sources.

``vaccine_symptom_terms`` counts, per vaccine type and symptom term, the reports that
name both, over all five symptom slots. ``vaccine_symptom_signal`` and
``drug_reaction_signal`` compute the proportional reporting ratio (PRR) of each vaccine
type and symptom term, and of each active ingredient and reaction term: how much more
often the event is reported with the exposure than with all others, with the
chi-square statistic of the 2x2 table and the usual screening flag (at least 3 reports,
PRR at least 2, chi-square at least 4).

All reduce each side to distinct (report, value) pairs before pairing, so a report
contributes each combination once and the pairs of one report are bounded by the
vocabularies (ingredients times reaction terms, types times symptom terms), however
many rows the report has. Every count is a grouped aggregate with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aevault.operators.repair import UNKNOWN_INGREDIENT
from aevault.operators.signal import disproportionality
from aevault.plans.drug import repaired_lines
from aevault.plans.vaccine import SYMPTOM_SLOTS


def symptom_terms(symptoms: DataFrame) -> DataFrame:
    """Distinct ``(vaers_id, term)`` over all five slots, nulls dropped."""
    terms = symptoms.select("vaers_id", F.explode(F.array(*[F.col(c) for c in SYMPTOM_SLOTS])).alias("term"))
    return terms.filter(F.col("term").isNotNull()).distinct()


def vaccine_symptom_terms(reports: DataFrame, symptoms: DataFrame, doses: DataFrame) -> DataFrame:
    """Reports per vaccine type and symptom term, for reports that exist; most reported first."""
    ids = reports.select("vaers_id")
    terms = symptom_terms(symptoms).join(ids, "vaers_id", "left_semi")
    types = doses.select("vaers_id", "vax_type").filter(F.col("vax_type").isNotNull()).distinct()
    pairs = terms.join(types, "vaers_id")
    counts = pairs.groupBy("vax_type", "term").agg(F.count(F.lit(1)).alias("reports"))
    return counts.orderBy(F.col("reports").desc(), "vax_type", "term")


def drug_reaction_signal(lines: DataFrame, reactions: DataFrame) -> DataFrame:
    """PRR and chi-square of each (active ingredient, reaction term) pair over report versions.

    Only versions with at least one known ingredient and one reaction are counted.
    Columns: ``active_ingredient, reaction, reports`` (versions with both),
    ``ingredient_reports``, ``reaction_reports``, ``total_reports``, ``prr``, ``chi_square``
    and ``signal``.
    """
    ingredients = (
        repaired_lines(lines)
        .filter(F.col("prod_ai") != UNKNOWN_INGREDIENT)
        .select(F.col("primaryid").alias("report"), F.col("prod_ai").alias("active_ingredient"))
        .distinct()
    )
    terms = (
        reactions.filter(F.col("pt").isNotNull())
        .select(F.col("primaryid").alias("report"), F.col("pt").alias("reaction"))
        .distinct()
    )
    out = disproportionality(ingredients, terms, "active_ingredient", "reaction")
    return out.withColumnRenamed("exposure_reports", "ingredient_reports").withColumnRenamed("event_reports", "reaction_reports")


def vaccine_symptom_signal(reports: DataFrame, symptoms: DataFrame, doses: DataFrame) -> DataFrame:
    """PRR and chi-square of each (vaccine type, symptom term) pair over existing reports.

    Columns: ``vax_type, term, reports``, ``type_reports``, ``term_reports``,
    ``total_reports``, ``prr``, ``chi_square`` and ``signal``.
    """
    ids = reports.select("vaers_id")
    types = (
        doses.filter(F.col("vax_type").isNotNull())
        .select("vaers_id", "vax_type")
        .distinct()
        .join(ids, "vaers_id", "left_semi")
        .withColumnRenamed("vaers_id", "report")
    )
    terms = symptom_terms(symptoms).join(ids, "vaers_id", "left_semi").withColumnRenamed("vaers_id", "report")
    out = disproportionality(types, terms, "vax_type", "term")
    return out.withColumnRenamed("exposure_reports", "type_reports").withColumnRenamed("event_reports", "term_reports")


# Reference SQL (DuckDB dialect) over the raw tables, used to test the screens above.

VACCINE_SYMPTOM_TERMS_SQL = """
WITH terms AS (
  SELECT DISTINCT vaers_id, term FROM (
    SELECT vaers_id, unnest([symptom1, symptom2, symptom3, symptom4, symptom5]) AS term FROM vax_symptoms)
  WHERE term IS NOT NULL AND vaers_id IN (SELECT vaers_id FROM vax_reports)),
types AS (SELECT DISTINCT vaers_id, vax_type FROM vax_doses WHERE vax_type IS NOT NULL)
SELECT y.vax_type, t.term, count(*) AS reports FROM terms t JOIN types y ON t.vaers_id = y.vaers_id
GROUP BY y.vax_type, t.term ORDER BY reports DESC, vax_type, term
"""

DRUG_REACTION_SIGNAL_SQL = """
WITH i0 AS (SELECT DISTINCT primaryid, coalesce(prod_ai, 'UNKNOWN') AS active_ingredient FROM drug_lines),
r0 AS (SELECT DISTINCT primaryid, pt AS reaction FROM drug_reactions WHERE pt IS NOT NULL),
i AS (SELECT * FROM i0 WHERE active_ingredient <> 'UNKNOWN' AND primaryid IN (SELECT primaryid FROM r0)),
r AS (SELECT * FROM r0 WHERE primaryid IN (SELECT primaryid FROM i)),
n AS (SELECT count(DISTINCT primaryid) AS total_reports FROM i),
pi AS (SELECT active_ingredient, count(*) AS ingredient_reports FROM i GROUP BY 1),
pr AS (SELECT reaction, count(*) AS reaction_reports FROM r GROUP BY 1),
p AS (SELECT active_ingredient, reaction, count(*) AS reports FROM i JOIN r USING (primaryid) GROUP BY 1, 2),
t AS (
  SELECT p.active_ingredient, p.reaction, p.reports, pi.ingredient_reports, pr.reaction_reports, n.total_reports,
         CAST(p.reports AS DOUBLE) AS a, CAST(pi.ingredient_reports - p.reports AS DOUBLE) AS b,
         CAST(pr.reaction_reports - p.reports AS DOUBLE) AS c,
         CAST(n.total_reports - pi.ingredient_reports - pr.reaction_reports + p.reports AS DOUBLE) AS d
  FROM p JOIN pi USING (active_ingredient) JOIN pr USING (reaction) CROSS JOIN n),
s AS (
  SELECT active_ingredient, reaction, reports, ingredient_reports, reaction_reports, total_reports,
         CASE WHEN c > 0 THEN (a / (a + b)) / (c / (c + d)) END AS prr,
         CASE WHEN (a + b) * (c + d) * (a + c) * (b + d) > 0
              THEN (a + b + c + d) * pow(a * d - b * c, 2) / ((a + b) * (c + d) * (a + c) * (b + d)) END AS chi_square
  FROM t)
SELECT *, reports >= 3 AND coalesce(prr >= 2, reaction_reports = reports) AND coalesce(chi_square >= 4, FALSE) AS signal FROM s
"""

VACCINE_SYMPTOM_SIGNAL_SQL = """
WITH i AS (
  SELECT DISTINCT vaers_id AS report, vax_type FROM vax_doses
  WHERE vax_type IS NOT NULL AND vaers_id IN (SELECT vaers_id FROM vax_reports)),
r0 AS (
  SELECT DISTINCT vaers_id AS report, term FROM (
    SELECT vaers_id, unnest([symptom1, symptom2, symptom3, symptom4, symptom5]) AS term FROM vax_symptoms)
  WHERE term IS NOT NULL AND vaers_id IN (SELECT vaers_id FROM vax_reports)),
e AS (SELECT * FROM i WHERE report IN (SELECT report FROM r0)),
r AS (SELECT * FROM r0 WHERE report IN (SELECT report FROM e)),
n AS (SELECT count(DISTINCT report) AS total_reports FROM e),
pe AS (SELECT vax_type, count(*) AS type_reports FROM e GROUP BY 1),
pr AS (SELECT term, count(*) AS term_reports FROM r GROUP BY 1),
p AS (SELECT vax_type, term, count(*) AS reports FROM e JOIN r USING (report) GROUP BY 1, 2),
t AS (
  SELECT p.vax_type, p.term, p.reports, pe.type_reports, pr.term_reports, n.total_reports,
         CAST(p.reports AS DOUBLE) AS a, CAST(pe.type_reports - p.reports AS DOUBLE) AS b,
         CAST(pr.term_reports - p.reports AS DOUBLE) AS c,
         CAST(n.total_reports - pe.type_reports - pr.term_reports + p.reports AS DOUBLE) AS d
  FROM p JOIN pe USING (vax_type) JOIN pr USING (term) CROSS JOIN n),
s AS (
  SELECT vax_type, term, reports, type_reports, term_reports, total_reports,
         CASE WHEN c > 0 THEN (a / (a + b)) / (c / (c + d)) END AS prr,
         CASE WHEN (a + b) * (c + d) * (a + c) * (b + d) > 0
              THEN (a + b + c + d) * pow(a * d - b * c, 2) / ((a + b) * (c + d) * (a + c) * (b + d)) END AS chi_square
  FROM t)
SELECT *, reports >= 3 AND coalesce(prr >= 2, term_reports = reports) AND coalesce(chi_square >= 4, FALSE) AS signal FROM s
"""
