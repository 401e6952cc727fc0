"""Analyses of drug cases, each counted once by its latest version.

The other drug tables join the latest versions on ``primaryid``. Every count is of cases:
ingredients, reactions and outcomes are made distinct per case first, so copies and
repeated drugs change nothing. Text compares exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aevault.operators.compare import commonest
from aevault.operators.keys import attach_key, build_dimension, sized_for_broadcast
from aevault.operators.pairs import pairs_within
from aevault.plans.drug import latest_rows, repaired_lines

# Roles of a drug that is suspected to have caused the event: primary and secondary suspect.
SUSPECT_ROLES = ("PS", "SS")
# Columns in which two reports of one event agree.
MATCH_COLUMNS = ("event_dt", "age", "age_cod", "sex", "occr_country")
UNKNOWN_INDICATION = "Product used for unknown indication"
OUTCOMES = {"deaths": "DE", "hospitalizations": "HO", "life_threats": "LT", "disabilities": "DS"}


def matchable_cases(demo: DataFrame, lines: DataFrame, reactions: DataFrame) -> DataFrame:
    """Cases with a known event date, age, sex and country, once per suspected ingredient and reaction.

    Two cases probably report one event if they are equal in ``MATCH_COLUMNS``, ``ingredient``
    and ``reaction`` of any of these rows.
    """
    known = (F.col("event_dt") >= 10_000_000) & F.col("sex").isin("F", "M")
    cases = latest_rows(demo, ["caseid", "primaryid", *MATCH_COLUMNS]).where(known).dropna(subset=list(MATCH_COLUMNS))
    suspects = lines.where(F.col("role_cod").isin(*SUSPECT_ROLES) & F.col("prod_ai").isNotNull())
    suspects = suspects.groupBy("primaryid").agg(F.collect_set("prod_ai").alias("ingredients"))
    terms = reactions.where(F.col("pt").isNotNull()).groupBy("primaryid").agg(F.collect_set("pt").alias("reactions"))
    rows = cases.join(suspects.hint("merge"), "primaryid").join(terms.hint("merge"), "primaryid").drop("primaryid")
    return rows.withColumn("ingredient", F.explode("ingredients")).withColumn("reaction", F.explode("reactions"))


def duplicate_cases(demo: DataFrame, lines: DataFrame, reactions: DataFrame) -> DataFrame:
    """Pairs of cases that probably report one event under different case ids.

    The two agree in event date, age, age unit, sex and country, none of them null, and
    share a suspected ingredient and a reaction. A date without a day and a sex other than
    F or M match nothing. Returns ``case_a, case_b, shared_ingredients, shared_reactions``.
    """
    rows = matchable_cases(demo, lines, reactions)
    pairs = pairs_within(rows, [*MATCH_COLUMNS, "ingredient", "reaction"], "caseid")
    ingredients, terms = (F.array_intersect(f"a.{c}", f"b.{c}") for c in ("ingredients", "reactions"))
    # A pair that meets in several groups counts in the first of them.
    first = (F.col("a.ingredient") == F.array_min(ingredients)) & (F.col("a.reaction") == F.array_min(terms))
    return pairs.where(first).select(
        F.least("a.caseid", "b.caseid").alias("case_a"),
        F.greatest("a.caseid", "b.caseid").alias("case_b"),
        F.size(ingredients).cast("bigint").alias("shared_ingredients"),
        F.size(terms).cast("bigint").alias("shared_reactions"),
    )


def interaction_signal(demo: DataFrame, lines: DataFrame, reactions: DataFrame, min_reports: int = 3) -> DataFrame:
    """Ingredient pairs whose joint use is reported with a reaction more often than either alone explains.

    Per pair and reaction named together by at least ``min_reports`` cases: the number
    of these cases; the number ``expected`` among the cases naming both, if the odds that each
    ingredient alone adds to those of cases naming neither just added up; ``omega``, the
    logarithm (base 2) of their ratio, each raised by a half; its lower 95 % bound, and
    ``signal`` where that is above 0. Ingredients and reactions are numbered in code point
    order first, so that the many pairs that are counted are pairs of numbers.
    """
    ids = latest_rows(demo, ["primaryid"]).hint("merge")
    count = F.count(F.lit(1))

    def numbered(df: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
        """The different values of ``column`` with their numbers, and the numbers named by each case."""
        rows = df.where(F.col(column).isNotNull()).select("primaryid", column)
        values = build_dimension(rows, [column], "number")
        rows = attach_key(rows, values, {column: column}, "number", how="inner").select("primaryid", "number")
        return values, rows.join(ids, "primaryid", "left_semi").groupBy("primaryid").agg(F.collect_set("number").alias(column))

    ingredients, named = numbered(lines, "prod_ai")
    terms_named, terms = numbered(reactions, "pt")
    both = named.join(terms.hint("merge"), "primaryid").withColumn("reaction", F.explode("pt"))

    def paired(df: DataFrame) -> DataFrame:
        first = df.withColumn("a", F.explode("prod_ai"))
        return first.withColumn("b", F.explode(F.filter("prod_ai", lambda x: x > F.col("a"))))

    out = paired(both).groupBy("a", "b", "reaction").agg(count.alias("reports")).where(F.col("reports") >= min_reports)
    out = out.join(paired(named).groupBy("a", "b").agg(count.alias("n_ab")), ["a", "b"])
    per_ingredient = named.select(F.explode("prod_ai").alias("x")).groupBy("x").agg(count.alias("n"))
    per_reaction = terms.select(F.explode("pt").alias("reaction")).groupBy("reaction").agg(count.alias("r_all"))
    with_term = both.select(F.explode("prod_ai").alias("x"), "reaction").groupBy("x", "reaction").agg(count.alias("r"))
    with_term = with_term.where(F.col("r") >= min_reports).join(per_ingredient, "x").join(per_reaction, "reaction")
    for side, more in (("a", ["r_all"]), ("b", [])):
        single = with_term.select(F.col("x").alias(side), "reaction", F.col("r").alias(f"r_{side}"), F.col("n").alias(f"n_{side}"), *more)
        out = out.join(single, [side, "reaction"])
    for number, values, column, name in (("a", ingredients, "prod_ai", "ingredient_a"), ("b", ingredients, "prod_ai", "ingredient_b"), ("reaction", terms_named, "pt", "term")):
        values = values.select(F.col("number").alias(number), F.col(column).alias(name))
        out = out.join(sized_for_broadcast(values), number).drop(number)
    out = out.withColumnRenamed("term", "reaction")
    out = out.crossJoin(F.broadcast(ids.agg(count.alias("n_all"))))

    c = F.col
    shares = {  # cases naming the reaction, of all cases: naming neither ingredient, only a, only b
        "0": (c("r_all") - c("r_a") - c("r_b") + c("reports"), c("n_all") - c("n_a") - c("n_b") + c("n_ab")),
        "a": (c("r_a") - c("reports"), c("n_a") - c("n_ab")),
        "b": (c("r_b") - c("reports"), c("n_b") - c("n_ab")),
    }
    certain = F.lit(False)
    for side, (some, of) in shares.items():
        certain = certain | ((some == of) & (of > 0))
        share = F.when(of > 0, some / of).otherwise(0.0)
        out = out.withColumn(f"o_{side}", F.when(share < 1, share / (1 - share)))
    odds = F.greatest("o_0", "o_a") + F.greatest("o_0", "o_b") - c("o_0") + 1
    out = out.withColumn("expected", F.when(certain, c("n_ab").cast("double")).otherwise(c("n_ab") * (1 - 1 / odds)))
    out = out.withColumn("omega", F.log2((c("reports") + 0.5) / (c("expected") + 0.5)))
    out = out.withColumn("omega_low", c("omega") - 1.96 / (F.log(F.lit(2.0)) * F.sqrt("reports")))
    return out.select("ingredient_a", "ingredient_b", "reaction", "reports", "expected", "omega", "omega_low", (c("omega_low") > 0).alias("signal"))


def standard_name(name: str) -> Column:
    """A drug name without trademark signs, in upper case, evenly spaced, without a dot or a strength at its end."""
    plain = F.upper(F.regexp_replace(name, "[®™]", ""))
    plain = F.regexp_replace(F.regexp_replace(plain, r"(?U)\s+", " "), "^ | $", "")
    # Dots and strengths such as 2.5 MG at the end, as many as there are.
    return F.regexp_replace(plain, r"(?: ?\.| [0-9]+(?:\.[0-9]+)? MG)+$", "")


def match_names(lines: DataFrame) -> DataFrame:
    """Each spelling of a drug name with its standard name and that name's commonest ingredient.

    Returns ``drugname, rows, standard_name, ingredient``. Rows are first counted per
    spelling and ingredient, so names are standardized once each and not once a row.
    """
    spelled = lines.where("drugname IS NOT NULL").groupBy("drugname", "prod_ai").agg(F.count(F.lit(1)).alias("rows"))
    names = spelled.groupBy("drugname").agg(F.sum("rows").alias("rows")).withColumn("standard_name", standard_name("drugname"))
    counts = spelled.where("prod_ai IS NOT NULL").groupBy(standard_name("drugname").alias("standard_name"), "prod_ai").agg((-F.sum("rows")).alias("n"))
    usual = counts.groupBy("standard_name").agg(F.min(F.struct("n", "prod_ai")).alias("best")).select("standard_name", F.col("best.prod_ai").alias("ingredient"))
    return names.join(usual, "standard_name", "left").select("drugname", "rows", "standard_name", "ingredient")


def safety_profile(demo: DataFrame, lines: DataFrame, reactions: DataFrame, outcomes: DataFrame, indications: DataFrame) -> DataFrame:
    """Cases, serious outcomes, commonest reaction and commonest indication per suspected ingredient.

    An indication counts for the drug rows that it names; the unknown indication is left
    out. Ties go to the first term in code point order; an ingredient without any has null.
    """
    ids = latest_rows(demo, ["primaryid"])
    rows = repaired_lines(lines).where(F.col("role_cod").isin(*SUSPECT_ROLES))
    rows = rows.select("primaryid", "drug_seq", F.col("prod_ai").alias("ingredient")).join(ids, "primaryid", "left_semi")
    suspects = rows.select("primaryid", "ingredient").distinct()
    flags = outcomes.groupBy("primaryid").agg(*[F.max(F.col("outc_cod") == code).alias(name) for name, code in OUTCOMES.items()])
    counts = suspects.join(flags, "primaryid", "left").groupBy("ingredient")
    counts = counts.agg(F.count(F.lit(1)).alias("cases"), *[F.count_if(name).alias(name) for name in OUTCOMES])
    terms = suspects.join(reactions.select("primaryid", "pt").distinct(), "primaryid")
    uses = indications.where(F.col("indi_pt") != UNKNOWN_INDICATION).select("primaryid", F.col("indi_drug_seq").alias("drug_seq"), "indi_pt")
    uses = rows.join(uses, ["primaryid", "drug_seq"]).select("primaryid", "ingredient", "indi_pt").distinct()
    out = counts.join(commonest(terms, ["ingredient"], "pt", "top_reaction"), "ingredient", "left")
    return out.join(commonest(uses, ["ingredient"], "indi_pt", "top_indication"), "ingredient", "left")


# Reference SQL (DuckDB dialect) over the raw tables, used to test the analyses above.

LATEST_SQL = """(
  SELECT * FROM drug_demo
  QUALIFY row_number() OVER (PARTITION BY caseid ORDER BY caseversion DESC, fda_dt_num DESC, primaryid DESC) = 1)"""

DUPLICATE_CASES_SQL = f"""
WITH latest AS {LATEST_SQL},
pairs AS (
  SELECT a.caseid AS case_a, b.caseid AS case_b, a.primaryid AS pa, b.primaryid AS pb
  FROM latest a JOIN latest b ON a.event_dt = b.event_dt AND a.age = b.age AND a.age_cod = b.age_cod
    AND a.sex = b.sex AND a.occr_country = b.occr_country AND a.caseid < b.caseid
  WHERE a.event_dt >= 10000000 AND a.sex IN ('F', 'M')),
s AS (SELECT DISTINCT primaryid, prod_ai AS x FROM drug_lines WHERE role_cod IN ('PS', 'SS') AND prod_ai IS NOT NULL),
r AS (SELECT DISTINCT primaryid, pt AS x FROM drug_reactions),
i AS (SELECT case_a, case_b, count(*) AS n FROM pairs JOIN s a ON a.primaryid = pa JOIN s b ON b.primaryid = pb AND a.x = b.x GROUP BY ALL),
t AS (SELECT case_a, case_b, count(*) AS n FROM pairs JOIN r a ON a.primaryid = pa JOIN r b ON b.primaryid = pb AND a.x = b.x GROUP BY ALL)
SELECT case_a, case_b, i.n AS shared_ingredients, t.n AS shared_reactions FROM i JOIN t USING (case_a, case_b)
"""

INTERACTION_SIGNAL_SQL = f"""
WITH latest AS {LATEST_SQL},
i AS (SELECT DISTINCT primaryid, prod_ai AS x FROM drug_lines SEMI JOIN latest USING (primaryid) WHERE prod_ai IS NOT NULL),
r AS (SELECT DISTINCT primaryid, pt AS reaction FROM drug_reactions SEMI JOIN latest USING (primaryid)),
joint AS (SELECT a.primaryid, a.x AS ingredient_a, b.x AS ingredient_b FROM i a JOIN i b ON a.primaryid = b.primaryid AND a.x < b.x),
found AS (
  SELECT ingredient_a, ingredient_b, reaction, count(*) AS reports FROM joint JOIN r USING (primaryid) GROUP BY ALL HAVING count(*) >= 3),
n_ab AS (SELECT ingredient_a, ingredient_b, count(*) AS nab FROM joint GROUP BY ALL),
n_i AS (SELECT x, count(*) AS n FROM i GROUP BY ALL),
n_ir AS (SELECT x, reaction, count(*) AS n FROM i JOIN r USING (primaryid) GROUP BY ALL),
n_r AS (SELECT reaction, count(*) AS nr FROM r GROUP BY ALL),
c AS (
  SELECT f.*, nab, a.n AS na, b.n AS nb, ar.n AS ra, br.n AS rb, nr, (SELECT count(*) FROM latest) AS nn
  FROM found f JOIN n_ab USING (ingredient_a, ingredient_b) JOIN n_i a ON a.x = ingredient_a JOIN n_i b ON b.x = ingredient_b
  JOIN n_ir ar ON ar.x = ingredient_a AND ar.reaction = f.reaction JOIN n_ir br ON br.x = ingredient_b AND br.reaction = f.reaction
  JOIN n_r ON n_r.reaction = f.reaction),
p AS (
  SELECT *, CASE WHEN nn - na - nb + nab > 0 THEN (nr - ra - rb + reports) / (nn - na - nb + nab) ELSE 0 END AS p0,
    CASE WHEN na > nab THEN (ra - reports) / (na - nab) ELSE 0 END AS pa,
    CASE WHEN nb > nab THEN (rb - reports) / (nb - nab) ELSE 0 END AS pb FROM c),
e AS (
  SELECT *, CASE WHEN greatest(p0, pa, pb) = 1 THEN nab
    ELSE nab * (1 - 1 / (greatest(p0 / (1 - p0), pa / (1 - pa)) + greatest(p0 / (1 - p0), pb / (1 - pb)) - p0 / (1 - p0) + 1)) END AS expected
  FROM p),
o AS (SELECT *, log2((reports + 0.5) / (expected + 0.5)) AS omega FROM e)
SELECT ingredient_a, ingredient_b, reaction, reports, CAST(expected AS DOUBLE) AS expected, omega,
  omega - 1.96 / (ln(2) * sqrt(reports)) AS omega_low, omega - 1.96 / (ln(2) * sqrt(reports)) > 0 AS signal
FROM o
"""

_STANDARD_SQL = r"""regexp_replace(trim(regexp_replace(upper(regexp_replace(drugname, '[®™]', '', 'g')), '\s+', ' ', 'g')),
  '( ?\.| [0-9]+(\.[0-9]+)? MG)+$', '')"""

MATCH_NAMES_SQL = f"""
WITH l AS (SELECT drugname, prod_ai, {_STANDARD_SQL} AS standard_name FROM drug_lines WHERE drugname IS NOT NULL),
best AS (
  SELECT standard_name, prod_ai AS ingredient FROM l WHERE prod_ai IS NOT NULL GROUP BY standard_name, prod_ai
  QUALIFY row_number() OVER (PARTITION BY standard_name ORDER BY count(*) DESC, prod_ai) = 1)
SELECT drugname, count(*) AS rows, standard_name, ingredient FROM l LEFT JOIN best USING (standard_name) GROUP BY ALL
"""

SAFETY_PROFILE_SQL = f"""
WITH latest AS {LATEST_SQL},
rows AS (
  SELECT primaryid, drug_seq, coalesce(prod_ai, 'UNKNOWN') AS ingredient
  FROM drug_lines SEMI JOIN latest USING (primaryid) WHERE role_cod IN ('PS', 'SS')),
s AS (SELECT DISTINCT primaryid, ingredient FROM rows),
counts AS (
  SELECT ingredient, count(*) AS cases,
    {", ".join(f"count(*) FILTER (WHERE primaryid IN (SELECT primaryid FROM drug_outcomes WHERE outc_cod = '{c}')) AS {n}" for n, c in OUTCOMES.items())}
  FROM s GROUP BY ALL),
r AS (
  SELECT ingredient, pt AS top_reaction FROM s JOIN (SELECT DISTINCT primaryid, pt FROM drug_reactions) USING (primaryid) GROUP BY ingredient, pt
  QUALIFY row_number() OVER (PARTITION BY ingredient ORDER BY count(*) DESC, pt) = 1),
u AS (
  SELECT ingredient, indi_pt AS top_indication
  FROM rows JOIN drug_indications i ON i.primaryid = rows.primaryid AND indi_drug_seq = drug_seq
  WHERE indi_pt <> '{UNKNOWN_INDICATION}' GROUP BY ingredient, indi_pt
  QUALIFY row_number() OVER (PARTITION BY ingredient ORDER BY count(DISTINCT rows.primaryid) DESC, indi_pt) = 1)
SELECT * FROM counts LEFT JOIN r USING (ingredient) LEFT JOIN u USING (ingredient)
"""
