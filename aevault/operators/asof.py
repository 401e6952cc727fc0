"""Join each row with the latest earlier row of its group, however large the group is."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aevault.session import ensure_checkpoint_dir


def join_latest_before(left: DataFrame, right: DataFrame, by: Sequence[str], time: str, tie: str, name: str) -> DataFrame:
    """Add to each row of ``left`` the latest row of ``right`` at or before it, as struct ``name``.

    Both sides have the columns ``by`` and ``time``. Of several latest rows the one with the
    highest ``tie``, a column of ``right``, is taken. Without such a row, or with a null in ``by``
    or ``time``, the struct is null; every row of ``left`` stays.

    The rows of both sides are sorted into ranges of group and time, so that a group may
    span any number of tasks. Each range finds the matches within it; the last row of
    ``right`` in each group and range, one small table, carries over to the ranges after it.
    """
    ensure_checkpoint_dir(left.sparkSession)
    right = right.dropna(subset=[*by, time])
    keys, rank = [F.col(c) for c in (*by, time)], right.schema[tie].dataType
    empty = [F.lit(None).cast(df.select(F.struct(*df.columns)).schema[0].dataType) for df in (left, right)]
    later = left.select(*keys, F.lit(1).alias("__side"), F.lit(None).cast(rank).alias("__tie"), F.struct(*left.columns).alias("__left"), empty[1].alias("__right"))
    earlier = right.select(*keys, F.lit(0).alias("__side"), F.col(tie).alias("__tie"), empty[0].alias("__left"), F.struct(*right.columns).alias("__right"))
    order = [time, "__side", "__tie"]
    rows = later.union(earlier).repartitionByRange(*by, *order).withColumn("__range", F.spark_partition_id()).checkpoint()
    ends = rows.groupBy(*by, "__range").agg(F.max_by("__right", F.when(F.col("__side") == 0, F.struct(time, "__tie"))).alias("__end"))
    before = Window.partitionBy(*by).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*by, "__range", F.last("__end", ignorenulls=True).over(before).alias("__carried")).where("__carried IS NOT NULL")
    within = Window.partitionBy(*by, "__range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    found = rows.withColumn("__right", F.last("__right", ignorenulls=True).over(within)).where("__side = 1")
    found = found.join(carried, [*by, "__range"], "left")
    return found.select("__left.*", F.coalesce("__right", "__carried").alias(name))
