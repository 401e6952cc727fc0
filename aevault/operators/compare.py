"""Comparison and ranking operators used by the reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compare_sources(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_aggs: Sequence[Column],
    right_aggs: Sequence[Column],
    how: str = "inner",
) -> DataFrame:
    """Aggregate two unrelated fact tables to the grain ``key`` and join the results.

    Each side is reduced to one row per key (partial aggregation before its shuffle),
    so the join only meets the small aggregated sides. ``left`` and ``right`` must
    already carry a ``key`` column.
    """
    l = left.groupBy(key).agg(*left_aggs)
    r = right.groupBy(key).agg(*right_aggs).withColumnRenamed(key, "__aev_rkey")
    joined = l.join(r, l[key] == r["__aev_rkey"], how)
    return joined.drop("__aev_rkey")


def above_average(groups: DataFrame, measure: str) -> DataFrame:
    """Groups whose ``measure`` is strictly above its mean over all groups."""
    mean = groups.agg(F.avg(measure)).scalar()
    return groups.filter(F.col(measure) > mean)


def commonest(df: DataFrame, by: Sequence[str], value: str, name: str) -> DataFrame:
    """The value found in most rows of each group, as column ``name``; ties go to the first in code point order.

    Rows are counted per group and value before a group's values meet, so no group is
    gathered in one task. Null values do not count; a group of nulls alone gives no row.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("__n"))
    best = F.min(F.struct((-F.col("__n")).alias("n"), F.col(value).alias("v")))
    return counts.groupBy(*by).agg(best.alias("__best")).select(*by, F.col("__best.v").alias(name))


def any_slot_equals(cols: Sequence[str], value) -> Column:
    """True when any of the repeated columns holds ``value`` (exact match)."""
    return F.array_contains(F.array(*[F.col(c) for c in cols]), value)


def top_k(df: DataFrame, order: Sequence[Column], k: int | None) -> DataFrame:
    """The first ``k`` rows in ``order`` (all rows, ordered, when ``k`` is None).

    With a ``k`` Spark plans this as a per-partition top-k and a final merge, with no
    global sort of the input.
    """
    ordered = df.orderBy(*order)
    return ordered if k is None else ordered.limit(k)


def ordered_by(columns: Sequence[str], first: Sequence[Column] = ()) -> list[Column]:
    """``first`` sort keys, then every listed column ascending with nulls first."""
    return [*first, *[F.col(c).asc_nulls_first() for c in columns]]
