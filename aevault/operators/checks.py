"""Profiling and integrity checks.

Each check returns a small DataFrame of counts and a pass flag rather than printing, so
checks can be collected into one report and asserted in tests. Every check is one
aggregate query: counts and distinct counts are computed together, never by pulling
rows to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

REPORT_COLUMNS = ("check", "rows", "violations", "passed")
# From so many text columns on, their digest is shorter than they are.
DIGEST_COLUMNS = 4


def key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: ``rows`` and ``distinct_keys`` (distinct key tuples without any null)."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(*[F.col(k) for k in keys]).alias("distinct_keys"),
    )


def check_primary_key(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Rows against distinct non-null keys; a null or repeated key is a violation."""
    return _with_passed(
        key_counts(df, keys).select(
            F.lit(name).alias("check"),
            F.col("rows"),
            (F.col("rows") - F.col("distinct_keys")).alias("violations"),
        )
    )


def duplicate_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row: ``rows`` and ``distinct_rows`` over ``cols`` (all columns by default).

    Nulls in the same column compare equal. One grouped aggregate with map-side
    combining, then a global sum. Where there are many text columns, their SHA-256 digest
    is grouped in their place, so that long rows are neither moved nor held.
    """
    cols = list(cols or df.columns)
    text = [f.name for f in df.schema if f.name in cols and f.dataType == StringType()]
    keys = [F.col(f"`{c}`") for c in cols]
    if len(text) >= DIGEST_COLUMNS:
        keys = [*[F.col(f"`{c}`") for c in cols if c not in text], _text_digest(text).alias("__text")]
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    return groups.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )


def _text_digest(cols: Sequence[str]) -> Column:
    """SHA-256 of the texts, each after its length, so that no two rows of texts are written alike."""
    parts = [F.concat(F.octet_length(f"`{c}`").cast("string"), F.lit(":"), F.col(f"`{c}`")) for c in cols]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(p, F.lit("-")) for p in parts]), 256))


def check_duplicates(df: DataFrame, name: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows against distinct rows over ``cols``; leave generated keys out of ``cols``."""
    return _with_passed(
        duplicate_counts(df, cols).select(
            F.lit(name).alias("check"),
            F.col("rows"),
            (F.col("rows") - F.col("distinct_rows")).alias("violations"),
        )
    )


def check_foreign_key(child: DataFrame, parent: DataFrame, on: dict[str, str] | str, name: str) -> DataFrame:
    """Child rows whose key is null or absent from the parent.

    Child rows are counted per key before they meet the parent's distinct keys, so a key
    that very many rows hold is one row of the join.
    """
    on = {on: on} if isinstance(on, str) else dict(on)
    keys = parent.select(*[F.col(p).alias(f"__p{i}") for i, p in enumerate(on.values())]).distinct()
    keys = keys.withColumn("__hit", F.lit(True))
    counted = child.groupBy(*on.keys()).agg(F.count(F.lit(1)).alias("__n"))
    cond = reduce(lambda a, b: a & b, [counted[c] == keys[f"__p{i}"] for i, c in enumerate(on)])
    joined = counted.join(keys, cond, "left")
    return _with_passed(
        joined.agg(
            F.coalesce(F.sum("__n"), F.lit(0)).alias("rows"),
            F.coalesce(F.sum(F.when(F.col("__hit").isNull(), F.col("__n"))), F.lit(0)).alias("violations"),
        ).select(F.lit(name).alias("check"), "rows", "violations")
    )


def orphans(child: DataFrame, parent: DataFrame, on: dict[str, str] | str) -> DataFrame:
    """Child rows with no parent row, as an anti join; null keys never match."""
    on = {on: on} if isinstance(on, str) else dict(on)
    keys = parent.select(*[F.col(p).alias(f"__p{i}") for i, p in enumerate(on.values())])
    cond = reduce(lambda a, b: a & b, [child[c] == keys[f"__p{i}"] for i, c in enumerate(on)])
    return child.join(keys, cond, "left_anti")


def relationship(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Cardinality of two tables on ``key`` and the row count of their inner join.

    Per-key counts are aggregated on each side first, so the join size is
    ``sum(left_count * right_count)`` over shared keys and no pair is materialized.
    """
    lk = left.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    rk = right.groupBy(key).agg(F.count(F.lit(1)).alias("n"))

    def side(k: DataFrame, p: str) -> DataFrame:
        return k.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias(f"{p}_rows"),
            F.count(F.col(key)).alias(f"{p}_keys"),
            F.count_if(F.col(key).isNotNull() & (F.col("n") > 1)).alias(f"{p}_repeats"),
        )

    pairs = (
        lk.filter(F.col(key).isNotNull())
        .alias("l")
        .join(rk.filter(F.col(key).isNotNull()).alias("r"), key)
        .agg(F.coalesce(F.sum(F.col("l.n") * F.col("r.n")), F.lit(0)).cast("bigint").alias("join_rows"))
    )
    out = side(lk, "left").crossJoin(side(rk, "right")).crossJoin(pairs)
    kind = (
        F.when((F.col("left_repeats") == 0) & (F.col("right_repeats") == 0), "one-to-one")
        .when(F.col("left_repeats") == 0, "one-to-many")
        .when(F.col("right_repeats") == 0, "many-to-one")
        .otherwise("many-to-many")
    )
    return out.select("left_rows", "right_rows", "left_keys", "right_keys", kind.alias("kind"), "join_rows")


def reconcile_counts(before: DataFrame, after: DataFrame, name: str) -> DataFrame:
    """Rows before against rows after a transform; any lost row is a violation."""
    b = before.agg(F.count(F.lit(1)).alias("rows"))
    a = after.agg(F.count(F.lit(1)).alias("after_rows"))
    return _with_passed(b.crossJoin(a).select(F.lit(name).alias("check"), "rows", (F.col("rows") - F.col("after_rows")).alias("violations")))


def value_domain(df: DataFrame, col: str) -> DataFrame:
    """Each value of ``col`` (null included) with its row count, ascending, null first."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("rows")).orderBy(F.col(col).asc_nulls_first())


def code_audit(df: DataFrame, expected: dict[str, Sequence[str]]) -> DataFrame:
    """Per column: null rows, rows with an expected code (exact text) and other rows.

    One aggregate over the table for all columns, then unpivoted.
    """
    aggs: list[Column] = []
    for col, codes in expected.items():
        c = F.col(col).cast("string")
        aggs += [
            F.count_if(c.isNull()).alias(f"{col}__null"),
            F.count_if(c.isin(*codes)).alias(f"{col}__exp"),
            F.count_if(c.isNotNull() & ~c.isin(*codes)).alias(f"{col}__other"),
        ]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__null`, `{c}__exp`, `{c}__other`" for c in expected)
    return wide.selectExpr(f"stack({len(expected)}, {stack}) as (column_name, null_rows, expected_rows, other_rows)")


def combine(reports: Sequence[DataFrame]) -> DataFrame:
    """Stack check reports into one."""
    return reduce(DataFrame.unionByName, reports)


def _with_passed(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("check").cast("string"),
        F.col("rows").cast("bigint"),
        F.col("violations").cast("bigint"),
        (F.col("violations") == 0).alias("passed"),
    )
