"""Ordered repair rules: the ``UPDATE ... SET ... WHERE`` surface as column expressions.

A rule sets one column to a value where its condition is true. A null condition leaves
the row alone. Rules apply in order, each seeing the result of the ones before, and all
of them land in one projection, so a table is repaired in a single pass.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """Set ``column`` to ``value(row)`` where ``condition(row)`` is true."""

    name: str
    table: str
    column: str
    condition: Callable[[], Column]
    value: Callable[[], Column]


def apply_repairs(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Apply ``rules`` in order; every other column and every row is kept."""
    for rule in rules:
        cond = F.coalesce(rule.condition(), F.lit(False))
        df = df.withColumn(rule.column, F.when(cond, rule.value()).otherwise(F.col(rule.column)))
    return df


def audit_repairs(before: DataFrame, after: DataFrame, rules: Sequence[Rule], table: str) -> DataFrame:
    """Rows matching each rule's condition before and after repair, one aggregate per side.

    Returns ``rule, table_name, matched_before, matched_after``.
    """
    chosen = [r for r in rules if r.table == table]
    if not chosen:
        raise ValueError(f"no rule for {table}")
    b = before.agg(*[F.count_if(F.coalesce(r.condition(), F.lit(False))).alias(r.name) for r in chosen])
    a = after.agg(*[F.count_if(F.coalesce(r.condition(), F.lit(False))).alias(r.name) for r in chosen])
    pairs = b.crossJoin(a.select([F.col(r.name).alias(f"{r.name}__after") for r in chosen]))
    stack = ", ".join(f"'{r.name}', `{r.name}`, `{r.name}__after`" for r in chosen)
    return pairs.selectExpr(
        f"stack({len(chosen)}, {stack}) as (rule, matched_before, matched_after)"
    ).select(
        "rule",
        F.lit(table).alias("table_name"),
        F.col("matched_before").cast("bigint"),
        F.col("matched_after").cast("bigint"),
    )


# Mistyped event dates of drug reports and their corrections: the same month and day in
# 2018. Other impossible dates are left as they are.
EVENT_DATE_FIXES = {
    dt.date(2108, 9, 26): dt.date(2018, 9, 26),
    dt.date(1118, 7, 2): dt.date(2018, 7, 2),
    dt.date(1018, 3, 2): dt.date(2018, 3, 2),
    dt.date(1018, 1, 21): dt.date(2018, 1, 21),
    dt.date(2019, 8, 28): dt.date(2018, 8, 28),
    dt.date(2019, 7, 29): dt.date(2018, 7, 29),
}

# Sender written on direct reports; a missing sender is read as this value.
DIRECT_SENDER = "FDA-CTU"
# Replacement for a negative age.
NEGATIVE_AGE_VALUE = 10
# Ingredient written where none is reported.
UNKNOWN_INGREDIENT = "UNKNOWN"


def _remapped_event_date() -> Column:
    c = F.col("event_dt_num")
    out = None
    for bad, good in EVENT_DATE_FIXES.items():
        out = (F.when if out is None else out.when)(c == F.lit(bad), F.lit(good))
    return out.otherwise(c)


# The recorded repairs of drug staging, in the order they are applied.
DRUG_RULES: tuple[Rule, ...] = (
    Rule("fill_sender", "drug_demo", "mfr_sndr", lambda: F.col("mfr_sndr").isNull(), lambda: F.lit(DIRECT_SENDER)),
    Rule("negative_age", "drug_demo", "age", lambda: F.col("age") < 0, lambda: F.lit(NEGATIVE_AGE_VALUE).cast("bigint")),
    Rule(
        "adult_age_unit",
        "drug_demo",
        "age_cod",
        lambda: (F.col("age_grp") == "A") & F.col("age_cod").isin("HR", "WK"),
        lambda: F.lit("YR"),
    ),
    Rule(
        "neonate_group",
        "drug_demo",
        "age_grp",
        lambda: (F.col("age_cod") == "DY") & (F.col("age_grp") == "A"),
        lambda: F.lit("N"),
    ),
    Rule(
        "event_date_remap",
        "drug_demo",
        "event_dt_num",
        lambda: F.col("event_dt_num").isin(*[F.lit(d) for d in EVENT_DATE_FIXES]),
        _remapped_event_date,
    ),
    Rule("fill_ingredient", "drug_lines", "prod_ai", lambda: F.col("prod_ai").isNull(), lambda: F.lit(UNKNOWN_INGREDIENT)),
)


def rules_for(table: str) -> tuple[Rule, ...]:
    return tuple(r for r in DRUG_RULES if r.table == table)


def repaired_event_date_prefilter(lo: dt.date, hi: dt.date) -> Column:
    """A filter on the raw event date that keeps every row whose repaired date is in range.

    It is a range or a short list of literals, so it reaches the Parquet scan; the exact
    filter on the repaired date still follows.
    """
    raw = F.col("event_dt_num")
    sources = [bad for bad, good in EVENT_DATE_FIXES.items() if lo <= good <= hi]
    pre = raw.between(F.lit(lo), F.lit(hi))
    if sources:
        pre = pre | raw.isin(*[F.lit(d) for d in sources])
    return pre
