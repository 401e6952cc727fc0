"""Pairs of rows within groups, with large groups split over many tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aevault.operators.keys import sized_for_broadcast
from aevault.session import ensure_checkpoint_dir

# Rows of a group that meet in one task.
SLICE_ROWS = 2_000


def pairs_within(rows: DataFrame, on: Sequence[str], key: str, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Each pair of rows that are equal in all columns ``on`` and differ in ``key``, once.

    Null equals nothing. Returns structs ``a`` and ``b`` of the columns of ``rows``; which row
    of a pair is ``a`` is open. A group of more than ``slice_rows`` rows is cut into slices by
    a hash of ``key``, and each pair of slices is a join group of its own, so a value held by
    a third of all rows keeps no task longer than others. Rows are written to the checkpoint
    folder first, since they are read three times.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.checkpoint()
    slices = F.ceil(F.col("__n") / slice_rows).cast("int")
    large = rows.groupBy(*on).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > slice_rows).select(*on, slices.alias("__slices"))
    cut = rows.join(sized_for_broadcast(large), list(on), "left").withColumn("__slices", F.coalesce("__slices", F.lit(1)))
    own = F.pmod(F.xxhash64(key), F.col("__slices")).cast("int")
    cut = cut.select(*on, F.struct(*rows.columns).alias("row"), own.alias("own"), "__slices")
    # The rows of slice i meet those of every slice j >= i in group (i, j).
    a = cut.select(*on, F.col("row").alias("a"), F.col("own").alias("i"), F.explode(F.sequence("own", F.col("__slices") - 1)).alias("j"))
    b = cut.select(*on, F.col("row").alias("b"), F.col("own").alias("j"), F.explode(F.sequence(F.lit(0), "own")).alias("i"))
    once = (F.col("i") < F.col("j")) | (F.col(f"a.{key}") < F.col(f"b.{key}"))
    return a.join(b, [*on, "i", "j"]).where(once & (F.col(f"a.{key}") != F.col(f"b.{key}"))).select("a", "b")
