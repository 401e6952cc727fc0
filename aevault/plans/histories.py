"""Histories of drug cases: what follow-ups changed, drugs given again, whole case files, and each event once.

Copies of rows change no result. Text compares exactly, and lists of text are in code
point order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aevault.operators.components import connected_components
from aevault.plans.cases import DUPLICATE_CASES_SQL, LATEST_SQL, MATCH_COLUMNS, SUSPECT_ROLES, matchable_cases
from aevault.plans.drug import latest_rows, repaired_demo, repaired_lines


def _values(df: DataFrame, column: str, name: str) -> DataFrame:
    """The different values of ``column`` in each report version."""
    return df.where(F.col(column).isNotNull()).groupBy("primaryid").agg(F.collect_set(column).alias(name))


def _or_empty(name: str) -> Column:
    return F.coalesce(name, F.array().cast("array<string>"))


def followup_changes(demo: DataFrame, lines: DataFrame, reactions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """What each follow-up version of a case changed against the version before it.

    Versions are ordered by number, then FDA date, then id; missing numbers are passed over.
    One row per version that has one before it, with the days between the two and the
    suspected ingredients, reactions and outcomes added and removed, empty where nothing changed.
    """
    versions = demo.select("caseid", "primaryid", "caseversion", "fda_dt_num").distinct()
    lists = {
        "suspects": _values(lines.where(F.col("role_cod").isin(*SUSPECT_ROLES)), "prod_ai", "suspects"),
        "reactions": _values(reactions, "pt", "reactions"),
        "outcomes": _values(outcomes, "outc_cod", "outcomes"),
    }
    for name, values in lists.items():
        versions = versions.join(values, "primaryid", "left").withColumn(name, _or_empty(name))
    order = Window.partitionBy("caseid").orderBy("caseversion", "fda_dt_num", "primaryid")
    before = F.lag(F.struct("primaryid", "fda_dt_num", *lists)).over(order)
    changed = versions.withColumn("before", before).where("before IS NOT NULL")
    out = [F.col("before.primaryid").alias("previous_primaryid"), F.datediff("fda_dt_num", "before.fda_dt_num").cast("bigint").alias("days_between")]
    for name in lists:
        out.append(F.array_sort(F.array_except(name, f"before.{name}")).alias(f"{name}_added"))
        out.append(F.array_sort(F.array_except(f"before.{name}", name)).alias(f"{name}_removed"))
    return changed.select("caseid", "primaryid", *out)


def rechallenge_evidence(demo: DataFrame, lines: DataFrame, reactions: DataFrame) -> DataFrame:
    """Reactions that came back when a withdrawn drug was given again, per ingredient.

    A latest version retests a suspected ingredient if the reaction stopped when the drug was
    withdrawn and it is known whether it came back. Of the cases that ``retested`` an
    ingredient and name the reaction, ``recurred`` counts those in which it came back.
    """
    ids = latest_rows(demo, ["primaryid"])
    suspected = F.col("role_cod").isin(*SUSPECT_ROLES) & F.col("prod_ai").isNotNull()
    tested = lines.where(suspected & (F.col("dechal") == "Y") & F.col("rechal").isin("Y", "N")).join(ids, "primaryid", "left_semi")
    tested = tested.groupBy("primaryid", F.col("prod_ai").alias("ingredient")).agg(F.max(F.col("rechal") == "Y").alias("positive"))
    named = [F.struct(F.col(c).alias("reaction"), F.lit(c == "drug_rec_act").alias("back")) for c in ("pt", "drug_rec_act")]
    terms = reactions.select("primaryid", F.inline(F.array(*named))).where("reaction IS NOT NULL")
    terms = terms.groupBy("primaryid", "reaction").agg(F.max("back").alias("back"))
    counts = tested.join(terms, "primaryid").groupBy("ingredient", "reaction")
    counts = counts.agg(F.count_if(F.col("positive") & F.col("back")).alias("recurred"), F.count(F.lit(1)).alias("retested"))
    return counts.where("recurred > 0").withColumn("recurred_share", F.col("recurred") / F.col("retested"))


def case_files(demo: DataFrame, lines: DataFrame, reactions: DataFrame, outcomes: DataFrame, indications: DataFrame) -> DataFrame:
    """One nested document per case: its latest version with drugs, their indications, reactions and outcomes.

    An indication belongs to the drug of its version that it numbers; those that number none are
    listed apart. Lists are in order and never null. Everything of a version meets by its id, so
    each table is shuffled once, and of the demographics only the columns that are shown.
    """
    columns = ["caseid", "primaryid", "event_dt_num", "age", "age_cod", "sex", "occr_country"]
    cases = latest_rows(repaired_demo(demo), columns)
    drugs = repaired_lines(lines).select("primaryid", "drug_seq", F.struct("drug_seq", "role_cod", "drugname", "prod_ai").alias("drug"))
    drugs = drugs.repartition("primaryid").groupBy("primaryid", "drug_seq").agg(F.min("drug").alias("drug"))
    drugs = drugs.groupBy("primaryid").agg(F.collect_list("drug").alias("drugs"))
    uses = indications.where("indi_pt IS NOT NULL").groupBy("primaryid").agg(F.collect_set(F.struct("indi_drug_seq", "indi_pt")).alias("uses"))
    out = cases.join(drugs.hint("merge"), "primaryid", "left").join(uses.hint("merge"), "primaryid", "left")
    for values in (_values(reactions, "pt", "reactions"), _values(outcomes, "outc_cod", "outcomes")):
        out = out.join(values.hint("merge"), "primaryid", "left")
    for name, of in (("drugs", drugs), ("uses", uses)):
        out = out.withColumn(name, F.coalesce(name, F.array().cast(of.schema[name].dataType)))

    def terms(chosen: Callable[[Column], Column]) -> Column:
        return F.array_sort(F.array_distinct(F.transform(F.filter("uses", chosen), lambda u: u["indi_pt"])))

    def with_uses(d: Column) -> Column:
        own = terms(lambda u: u["indi_drug_seq"] == d["drug_seq"]).alias("indications")
        return F.struct(*[d[c].alias(c) for c in ("drug_seq", "role_cod", "drugname", "prod_ai")], own)

    numbers = F.array_compact(F.col("drugs.drug_seq"))
    others = terms(lambda u: ~F.coalesce(F.array_contains(numbers, u["indi_drug_seq"]), F.lit(False)))
    texts = [F.array_sort(_or_empty(c)).alias(c) for c in ("reactions", "outcomes")]
    return out.select(*columns, F.array_sort(F.transform("drugs", with_uses)).alias("drugs"), others.alias("other_indications"), *texts)


def same_events(demo: DataFrame, lines: DataFrame, reactions: DataFrame) -> DataFrame:
    """The event that each case reports: cases linked as duplicates, directly or through others, report one.

    Returns ``caseid``, ``event_id`` (the smallest case id of the event) and ``event_cases``.
    Cases are duplicates exactly if they share a group of equal columns, ingredient and
    reaction, so linking each case to the smallest of its groups joins the same cases as
    all their pairs would.
    """
    group = [*MATCH_COLUMNS, "ingredient", "reaction"]
    rows = matchable_cases(demo, lines, reactions).select("caseid", *group)
    first = rows.groupBy(*group).agg(F.min("caseid").alias("first"), F.max("caseid").alias("last")).where("first < last").drop("last")
    roots = connected_components(rows.join(first, group).select("caseid", "first"))
    ids = demo.select("caseid").distinct().join(roots.withColumnRenamed("node", "caseid"), "caseid", "left")
    ids = ids.select("caseid", F.coalesce("root", "caseid").alias("event_id"))
    return ids.join(ids.groupBy("event_id").agg(F.count(F.lit(1)).alias("event_cases")), "event_id").select("caseid", "event_id", "event_cases")


def one_version_per_event(demo: DataFrame, events: DataFrame) -> DataFrame:
    """Ids of the report versions to keep: the latest of each event's first case."""
    first = events.where("caseid = event_id").select("caseid")
    return latest_rows(demo, ["caseid", "primaryid"]).join(first.hint("merge"), "caseid", "left_semi").select("primaryid")


# Reference SQL (DuckDB dialect) over the raw tables, used to test the histories above.


def _changes_sql(name: str) -> str:
    added, removed = f"v.{name}, p.{name}", f"p.{name}, v.{name}"
    return ", ".join(
        f"list_sort(list_filter({new}, lambda x: NOT list_contains({old}, x))) AS {name}_{what}"
        for what, (new, old) in (("added", added.split(", ")), ("removed", removed.split(", ")))
    )


FOLLOWUP_CHANGES_SQL = f"""
WITH s AS (SELECT primaryid, list(DISTINCT prod_ai) AS suspects FROM drug_lines WHERE role_cod IN ('PS', 'SS') AND prod_ai IS NOT NULL GROUP BY ALL),
r AS (SELECT primaryid, list(DISTINCT pt) AS reactions FROM drug_reactions GROUP BY ALL),
o AS (SELECT primaryid, list(DISTINCT outc_cod) AS outcomes FROM drug_outcomes GROUP BY ALL),
n AS (
  SELECT *, row_number() OVER (PARTITION BY caseid ORDER BY caseversion, fda_dt_num, primaryid) AS n
  FROM (SELECT DISTINCT caseid, primaryid, caseversion, fda_dt_num FROM drug_demo)),
v AS (
  SELECT n.*, coalesce(suspects, []) AS suspects, coalesce(reactions, []) AS reactions, coalesce(outcomes, []) AS outcomes
  FROM n LEFT JOIN s USING (primaryid) LEFT JOIN r USING (primaryid) LEFT JOIN o USING (primaryid))
SELECT v.caseid, v.primaryid, p.primaryid AS previous_primaryid, v.fda_dt_num - p.fda_dt_num AS days_between,
  {_changes_sql("suspects")}, {_changes_sql("reactions")}, {_changes_sql("outcomes")}
FROM v JOIN v p ON p.caseid = v.caseid AND p.n = v.n - 1
"""

RECHALLENGE_EVIDENCE_SQL = f"""
WITH latest AS {LATEST_SQL},
l AS (
  SELECT primaryid, prod_ai AS ingredient, rechal FROM drug_lines SEMI JOIN latest USING (primaryid)
  WHERE prod_ai IS NOT NULL AND role_cod IN ('PS', 'SS') AND dechal = 'Y' AND rechal IN ('Y', 'N')),
t AS (SELECT primaryid, pt AS reaction FROM drug_reactions UNION SELECT primaryid, drug_rec_act FROM drug_reactions WHERE drug_rec_act IS NOT NULL),
retested AS (SELECT ingredient, reaction, count(DISTINCT primaryid) AS retested FROM l JOIN t USING (primaryid) GROUP BY ALL),
recurred AS (
  SELECT ingredient, drug_rec_act AS reaction, count(DISTINCT primaryid) AS recurred
  FROM l JOIN drug_reactions USING (primaryid) WHERE rechal = 'Y' AND drug_rec_act IS NOT NULL GROUP BY ALL)
SELECT ingredient, reaction, recurred, retested, recurred / retested AS recurred_share FROM recurred JOIN retested USING (ingredient, reaction)
"""

SAME_EVENTS_SQL = f"""
WITH RECURSIVE pairs AS ({DUPLICATE_CASES_SQL}),
links AS (SELECT case_a AS a, case_b AS b FROM pairs UNION ALL SELECT case_b, case_a FROM pairs),
reached AS (SELECT DISTINCT caseid, caseid AS other FROM drug_demo UNION SELECT caseid, b FROM reached JOIN links ON other = a)
SELECT caseid, min(other) AS event_id, count(*) AS event_cases FROM reached GROUP BY caseid
"""
