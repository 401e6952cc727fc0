"""Risk screens over vaccine reports: factors of death, matched controls, lots and time courses.

Each report counts once, however many doses repeat a value. Doses without a report do not
count. Text compares exactly.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aevault.functions.ages import round_half_away
from aevault.operators.asof import join_latest_before
from aevault.plans.vaccine import typed_column
from aevault.session import ensure_checkpoint_dir

# Text that stands for no current illness.
NO_ILLNESS = ("", "none", "n/a")
# Width of a quantile sketch; ranks are then off by about 0.3 %.
SKETCH_K = 1024


def _died() -> Column:
    return F.col("died").eqNullSafe("Y")


def _decade() -> Column:
    return (F.floor(round_half_away("age_yrs") / 10) * 10).cast("bigint")


def has_illness() -> Column:
    """Whether a report names a current illness."""
    text = F.lower(F.regexp_replace("cur_ill", r"(?U)^\s+|\s+$", ""))
    return F.coalesce(~text.isin(*NO_ILLNESS), F.lit(False))


def _factors(**values) -> Column:
    """One row for each named value that is not null."""
    pairs = [F.struct(F.lit(k).alias("factor"), v.cast("string").alias("value")) for k, v in values.items()]
    return F.inline(F.filter(F.array(*pairs), lambda p: p["value"].isNotNull()))


def death_risk_factors(reports: DataFrame, doses: DataFrame) -> DataFrame:
    """Deaths among the reports with each attribute value, against all other reports.

    Factors are state, sex, decade of age and current illness of the report, and type,
    maker and route of its vaccines. ``relative_risk`` is the share of deaths with the value
    over the share without it; null if there are no others or none of them died. All
    attributes are counted in one pass over each table.
    """
    people = reports.select("vaers_id", _died().alias("died"), "state", "sex", _decade().alias("age"), F.when(has_illness(), "Y").otherwise("N").alias("illness"))
    own = people.select("died", _factors(**{c: F.col(c) for c in ("state", "sex", "age", "illness")}))
    given = doses.select("vaers_id", _factors(**{c: F.col(c) for c in ("vax_type", "vax_manu", "vax_route")})).distinct()
    given = given.join(people.select("vaers_id", "died"), "vaers_id").select("died", "factor", "value")
    found = own.unionByName(given).groupBy("factor", "value").agg(F.count(F.lit(1)).alias("reports"), F.count_if("died").alias("deaths"))
    total = people.agg(F.count(F.lit(1)).alias("__reports"), F.count_if("died").alias("__deaths"))
    others, dead = F.col("__reports") - F.col("reports"), F.col("__deaths") - F.col("deaths")
    share = F.col("deaths") / F.col("reports")
    risk = F.when((others > 0) & (dead > 0), share / (dead / others))
    return found.crossJoin(F.broadcast(total)).select("factor", "value", "reports", "deaths", share.alias("death_share"), risk.alias("relative_risk"))


def adjusted_death_risk(reports: DataFrame, doses: DataFrame, tolerance: float = 1e-12) -> DataFrame:
    """Odds ratios of death for age, sex, illness and each vaccine type, the others held equal.

    A logistic regression over the reports with an age and a sex of F or M; half the sum of
    the squared coefficients is added to its loss, so rare vaccine types stay near 1. Equal
    reports are fitted as one with a weight. Returns ``factor, value, reports, odds_ratio``;
    no rows if none or all of the reports are fatal.
    """
    people = reports.where(F.col("sex").isin("F", "M") & F.col("age_yrs").isNotNull())
    given = doses.groupBy("vaers_id").agg(F.array_sort(F.collect_set("vax_type")).alias("types"))
    rows = people.select(
        "vaers_id", _died().cast("double").alias("died"), (round_half_away("age_yrs") / 10).cast("double").alias("age"),
        (F.col("sex") == "M").cast("double").alias("male"), has_illness().cast("double").alias("ill"),
    ).join(given, "vaers_id", "left").withColumn("types", F.coalesce("types", F.array().cast("array<string>")))
    ensure_checkpoint_dir(reports.sparkSession)
    kinds = rows.groupBy("died", "age", "male", "ill", "types").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    total, deaths = kinds.agg(F.sum("n"), F.sum(F.col("n") * F.col("died"))).first()
    names = [("age", "10 years"), ("sex", "M"), ("illness", "Y")]
    ddl = "factor string, value string, odds_ratio double"
    found = []
    if total and 0 < deaths < total:
        inputs = ["age", "male", "ill"]
        if kinds.where(F.size("types") > 0).limit(1).count():
            counter = CountVectorizer(inputCol="types", outputCol="given", binary=True, vocabSize=2**31 - 1).fit(kinds)
            kinds, inputs = counter.transform(kinds), [*inputs, "given"]
            names += [("vax_type", t) for t in counter.vocabulary]
        rows_in = VectorAssembler(inputCols=inputs, outputCol="features").transform(kinds)
        # The loss is a mean over reports, so the penalty is divided by their number too.
        fit = LogisticRegression(labelCol="died", weightCol="n", regParam=1 / total, standardization=False, tol=tolerance, maxIter=1000).fit(rows_in)
        found = [(*name, math.exp(c)) for name, c in zip(names, fit.coefficients.toArray().tolist())]
    own = _factors(**{f: F.when(F.col(c) > 0, v) for (f, v), c in zip(names, ("age", "male", "ill"))})
    counted = kinds.select("n", own).unionByName(kinds.select("n", F.lit("vax_type").alias("factor"), F.explode("types").alias("value")))
    counted = counted.groupBy("factor", "value").agg(F.sum("n").alias("reports"))
    odds = reports.sparkSession.createDataFrame(found, ddl)
    return odds.join(counted, ["factor", "value"], "left").select("factor", "value", F.coalesce("reports", F.lit(0)).alias("reports"), "odds_ratio")


def match_death_controls(reports: DataFrame, doses: DataFrame) -> DataFrame:
    """Each fatal report and vaccine type with a comparable survivor, for a matched case-control study.

    The control is the report with the latest onset on or before the fatal one's, of the
    same vaccine type, sex (F or M) and decade of age; of several, the highest id. Returns
    ``vaers_id, vax_type, control_id, days_apart``, the last two null if no report qualifies.
    """
    onset = typed_column("onset_date", dict(reports.dtypes)["onset_date"])
    sex = F.when(F.col("sex").isin("F", "M"), F.col("sex"))
    people = reports.select("vaers_id", _died().alias("died"), sex.alias("sex"), _decade().alias("decade"), onset.alias("onset"))
    given = doses.select("vaers_id", "vax_type").distinct().join(people, "vaers_id")
    fatal, others = given.where("died").drop("died"), given.where("NOT died").drop("died")
    out = join_latest_before(fatal, others, ["vax_type", "sex", "decade"], "onset", "vaers_id", "control")
    days = F.datediff("onset", "control.onset").cast("bigint")
    return out.select("vaers_id", "vax_type", F.col("control.vaers_id").alias("control_id"), days.alias("days_apart"))


def lot_report_clusters(reports: DataFrame, doses: DataFrame, days: int = 7) -> DataFrame:
    """For each report of a vaccine lot, the other reports of the lot with onset at most ``days`` away.

    Reports are counted per lot and day first, and the days around each are summed, so
    the reports of a lot never meet in pairs. Returns ``vax_manu, vax_lot, vaers_id,
    onset_date, nearby_reports, nearby_deaths``.
    """
    onset = typed_column("onset_date", dict(reports.dtypes)["onset_date"])
    dated = reports.select("vaers_id", onset.alias("onset_date"), _died().cast("bigint").alias("died")).where("onset_date IS NOT NULL")
    lot = ["vax_manu", "vax_lot"]
    rows = doses.where("vax_lot IS NOT NULL AND vax_manu IS NOT NULL").select("vaers_id", *lot).distinct().join(dated, "vaers_id")
    daily = rows.groupBy(*lot, "onset_date").agg(F.count(F.lit(1)).alias("n"), F.sum("died").alias("deaths"))
    around = Window.partitionBy(*lot).orderBy(F.unix_date("onset_date")).rangeBetween(-days, days)
    near = daily.select(*lot, "onset_date", F.sum("n").over(around).alias("n"), F.sum("deaths").over(around).alias("deaths"))
    return rows.join(near, [*lot, "onset_date"]).select(
        *lot, "vaers_id", "onset_date", (F.col("n") - 1).alias("nearby_reports"), (F.col("deaths") - F.col("died")).alias("nearby_deaths")
    )


TIMES = {"onset": "numdays", "stay": "hospdays"}


def time_sketches(reports: DataFrame, doses: DataFrame) -> DataFrame:
    """Reports with a known time per vaccine name, and sketches of the times' distribution.

    ``onset`` is the days from vaccination to onset, ``stay`` those in hospital. The rows of
    several periods can be stored and combined by ``time_profile``.
    """
    times = reports.select("vaers_id", *TIMES.values())
    rows = doses.where("vax_name IS NOT NULL").select("vaers_id", "vax_name").distinct().join(times, "vaers_id")
    return rows.groupBy("vax_name").agg(
        *[F.count(c).alias(f"{n}_reports") for n, c in TIMES.items()],
        *[F.kll_sketch_agg_bigint(c, F.lit(SKETCH_K)).alias(f"{n}_sketch") for n, c in TIMES.items()],
    )


def time_profile(sketches: DataFrame) -> DataFrame:
    """Median and 90th percentile of the times per vaccine, from the rows of ``time_sketches``.

    An estimate is one of the times; its rank is off by less than 1 %. Without times it is null.
    """
    merged = sketches.groupBy("vax_name").agg(
        *[F.sum(f"{n}_reports").alias(f"{n}_reports") for n in TIMES],
        *[F.kll_merge_agg_bigint(f"{n}_sketch").alias(f"{n}_sketch") for n in TIMES],
    )
    columns = [F.col("vax_name")]
    for n in TIMES:
        columns.append(F.col(f"{n}_reports"))
        for label, q in (("median", 0.5), ("p90", 0.9)):
            value = F.kll_sketch_get_quantile_bigint(f"{n}_sketch", F.lit(q))
            columns.append(F.when(F.col(f"{n}_reports") > 0, value).alias(f"{n}_{label}"))
    return merged.select(*columns)


# Reference SQL (DuckDB dialect) over the raw tables, used to test the screens above.

ONSET_SQL = """CASE WHEN regexp_full_match(onset_date, '\\d{2}/\\d{2}/\\d{4}') THEN CAST(try_strptime(onset_date, '%m/%d/%Y') AS DATE)
  WHEN regexp_full_match(onset_date, '\\d{2}-\\d{2}-\\d{2}')
    THEN CAST(try_strptime(left(onset_date, 6) || '20' || right(onset_date, 2), '%m-%d-%Y') AS DATE) END"""

_PEOPLE_SQL = f"""(
  SELECT vaers_id, coalesce(died = 'Y', FALSE) AS died, state, sex, cur_ill, {ONSET_SQL} AS onset,
    CAST(floor(round(age_yrs) / 10) * 10 AS BIGINT) AS decade FROM vax_reports)"""

DEATH_RISK_FACTORS_SQL = f"""
WITH p AS {_PEOPLE_SQL},
f AS (
  SELECT vaers_id, died, 'state' AS factor, state AS value FROM p UNION ALL
  SELECT vaers_id, died, 'sex', sex FROM p UNION ALL
  SELECT vaers_id, died, 'age', CAST(decade AS VARCHAR) FROM p UNION ALL
  SELECT vaers_id, died, 'illness', CASE WHEN lower(trim(coalesce(cur_ill, ''))) IN ('', 'none', 'n/a') THEN 'N' ELSE 'Y' END FROM p UNION ALL
  SELECT vaers_id, died, 'vax_type', vax_type FROM p JOIN vax_doses USING (vaers_id) UNION ALL
  SELECT vaers_id, died, 'vax_manu', vax_manu FROM p JOIN vax_doses USING (vaers_id) UNION ALL
  SELECT vaers_id, died, 'vax_route', vax_route FROM p JOIN vax_doses USING (vaers_id)),
c AS (
  SELECT factor, value, count(DISTINCT vaers_id) AS reports, count(DISTINCT vaers_id) FILTER (WHERE died) AS deaths
  FROM f WHERE value IS NOT NULL GROUP BY ALL),
t AS (SELECT count(*) AS n, count(*) FILTER (WHERE died) AS d FROM p)
SELECT factor, value, reports, deaths, deaths / reports AS death_share,
  CASE WHEN n > reports AND d > deaths THEN (deaths / reports) / ((d - deaths) / (n - reports)) END AS relative_risk
FROM c, t
"""

MATCH_DEATH_CONTROLS_SQL = f"""
WITH g AS (SELECT DISTINCT vax_type, p.* EXCLUDE (state, cur_ill) FROM {_PEOPLE_SQL} p JOIN vax_doses USING (vaers_id))
SELECT f.vaers_id, f.vax_type, c.vaers_id AS control_id, date_diff('day', c.onset, f.onset) AS days_apart
FROM g f LEFT JOIN g c ON NOT c.died AND c.vax_type = f.vax_type AND c.sex = f.sex AND f.sex IN ('F', 'M')
  AND c.decade = f.decade AND c.onset <= f.onset
WHERE f.died
QUALIFY row_number() OVER (PARTITION BY f.vaers_id, f.vax_type ORDER BY c.onset DESC NULLS LAST, c.vaers_id DESC) = 1
"""

LOT_REPORT_CLUSTERS_SQL = f"""
WITH l AS (
  SELECT DISTINCT vax_manu, vax_lot, p.vaers_id, onset, died FROM {_PEOPLE_SQL} p JOIN vax_doses USING (vaers_id)
  WHERE vax_lot IS NOT NULL AND onset IS NOT NULL)
SELECT a.vax_manu, a.vax_lot, a.vaers_id, a.onset AS onset_date, count(b.vaers_id) AS nearby_reports,
  count(b.vaers_id) FILTER (WHERE b.died) AS nearby_deaths
FROM l a LEFT JOIN l b ON a.vax_manu = b.vax_manu AND a.vax_lot = b.vax_lot AND a.vaers_id <> b.vaers_id
  AND abs(date_diff('day', a.onset, b.onset)) <= 7
GROUP BY ALL
"""
