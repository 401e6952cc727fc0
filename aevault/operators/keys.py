"""Deterministic surrogate keys and dimension lookups.

``add_surrogate_key`` numbers rows 1..N in a total order without a single-partition
window. The rows are range-partitioned on the full order and sorted inside each
partition; each row's position inside its partition is read from
``monotonically_increasing_id`` (partition index in the upper 31 bits, position in the
lower 33, as documented). The positioned rows are checkpointed so that the partition
sizes and the positions come from one materialization, then a running offset over the
per-partition counts (one row per partition, so small enough to broadcast) turns
positions into global numbers. Rows that are identical in every column are counted first
and told apart by a copy number, last in the order, so even a value held by a third of the
rows spreads over many partitions, and a task that runs again places every row as before.
Wide rows are counted so only if one of them has very many copies; a few copies may share a
partition, where it does not matter which of them takes which number.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aevault.session import ensure_checkpoint_dir

_POSITION_BITS = 33
_COPY = "__aev_copy"
_COPIES = "__aev_copies"
_NTH = "__aev_nth"
_VALUE = "__aev_value"
_POS = "__aev_pos"
_PART = "__aev_part"
_OFFSET = "__aev_offset"

# Copies of one row that are numbered in one step, and that one task may hold.
_CHUNK = 10_000
# From so many columns on, a hash of each row is counted first, since moving rows costs more.
_WIDE = 7

# Dimensions up to this many rows and bytes of values are broadcast to the join; larger
# ones are joined by shuffle, where adaptive execution still splits skewed keys.
DEFAULT_BROADCAST_ROWS = 500_000
DEFAULT_BROADCAST_BYTES = 64 << 20
# Up to this many ids alone are broadcast to leave their rows out of a table.
BROADCAST_IDS = 3_000_000


def add_surrogate_key(
    df: DataFrame,
    name: str,
    order_by: Sequence[str],
    distinct: bool = False,
) -> DataFrame:
    """Prepend a bigint key numbering the rows 1..N.

    Rows are ordered by ``order_by`` and then by every other column in column order,
    ascending with nulls first. Rows identical in all columns take consecutive numbers.
    ``distinct`` says that there are none, which saves counting them.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    columns = list(df.columns)
    rest = [c for c in columns if c not in order_by]
    order = [F.col(c).asc_nulls_first() for c in [*order_by, *rest]]
    rows = df.withColumn(_COPY, F.lit(0)) if distinct or _few_copies(df) else _numbered_copies(df)
    order.append(F.col(_COPY))
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order).drop(_COPY).withColumn(_POS, F.monotonically_increasing_id())
    positioned = ranged.checkpoint(eager=True)
    part = F.shiftrightunsigned(F.col(_POS), _POSITION_BITS)
    local = F.col(_POS).bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    sizes = positioned.groupBy(part.alias(_PART)).agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, F.coalesce(F.sum("n").over(before), F.lit(0)).alias(_OFFSET))
    keyed = positioned.withColumn(_PART, part).join(F.broadcast(offsets), _PART)
    return keyed.select((F.col(_OFFSET) + local + 1).cast("bigint").alias(name), *[F.col(c) for c in columns])


def _few_copies(df: DataFrame) -> bool:
    """Whether no row of ``df``, if it is wide, has so many copies that they must be spread."""
    if len(df.columns) < _WIDE:
        return False
    same = df.groupBy(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])).agg(F.count(F.lit(1)).alias(_COPIES))
    return (same.agg(F.max(_COPIES)).first()[0] or 0) <= _CHUNK


def _numbered_copies(df: DataFrame) -> DataFrame:
    """The rows of ``df`` with a number that tells identical rows apart."""
    return _each_copy(df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias(_COPIES)))


def _each_copy(counted: DataFrame) -> DataFrame:
    """Each row as often as its count says, with the number of the copy."""
    last = F.col(_COPIES) - 1
    chunks = counted.withColumn(_COPY, F.explode(F.sequence(F.lit(0).cast("bigint"), last, F.lit(_CHUNK).cast("bigint"))))
    return chunks.withColumn(_COPY, F.explode(F.sequence(F.col(_COPY), F.least(F.col(_COPY) + (_CHUNK - 1), last)))).drop(_COPIES)


def keyed_changes(old: DataFrame, fresh: DataFrame, key: str, last: int) -> tuple[DataFrame, DataFrame | None]:
    """What turns the keyed rows ``old`` into the rows ``fresh``, whose keys are not known yet.

    Returns the rows to add, with keys from ``last`` + 1 on, and the keys of the rows to
    remove (None if there are none). A row that is in both keeps its key, copies one by one; where copies become
    fewer, those with the highest keys go. Rows are compared by their counts, so a value
    that a third of the rows hold is never gathered in one task.
    """
    ensure_checkpoint_dir(old.sparkSession)
    columns = [c for c in old.columns if c != key]
    sides = old.select(*columns, F.lit(-1).alias(_COPIES)).union(fresh.select(*columns, F.lit(1)))
    changed = sides.groupBy(*columns).agg(F.sum(_COPIES).alias(_COPIES)).where(F.col(_COPIES) != 0).checkpoint()
    more = _each_copy(changed.where(F.col(_COPIES) > 0)).withColumnRenamed(_COPY, _NTH)
    added = add_surrogate_key(more, key, columns, distinct=True).select(key, *columns).withColumn(key, F.col(key) + last)
    fewer = changed.where(F.col(_COPIES) < 0).select(F.struct(*columns).alias(_VALUE), _COPIES, F.monotonically_increasing_id().alias(_PART))
    if fewer.isEmpty():
        return added, None
    found = old.select(key, F.struct(*columns).alias(_VALUE)).join(sized_for_broadcast(fewer), _VALUE).select(_PART, key, _COPIES)
    ranked = add_surrogate_key(found, _POS, [_PART, key], distinct=True)
    ends = ranked.groupBy(_PART).agg(F.max(_POS).alias(_OFFSET))
    removed = ranked.join(ends, _PART).where(F.col(_POS) - F.col(_OFFSET) > F.col(_COPIES)).select(key)
    return added, removed


def build_dimension(df: DataFrame, cols: Sequence[str], key: str, order_by: Sequence[str] | None = None) -> DataFrame:
    """Distinct values of ``cols`` (null counts as a value), numbered by ``order_by``."""
    return add_surrogate_key(df.select(*cols).distinct(), key, list(order_by or cols), distinct=True)


def sized_for_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast when ``df`` is small in rows and in bytes, else a join by shuffle.

    Estimates from the size of compressed files would still broadcast some large tables,
    at many times that size in the driver's memory. Each partition is measured where it is,
    so no rows are gathered for it.
    """
    size = sum((F.coalesce(F.octet_length(F.col(f"`{c}`").cast("string")), F.lit(0)) for c in df.columns), F.lit(0).cast("bigint"))
    found = df.agg(F.count(F.lit(1)).alias("n"), F.sum(size).alias("bytes")).first()
    return F.broadcast(df) if found["n"] <= max_rows and (found["bytes"] or 0) <= max_bytes else df.hint("merge")


def rows_listed(df: DataFrame, listed: DataFrame, key: str, max_ids: int = BROADCAST_IDS) -> DataFrame:
    """The rows of ``df`` whose id ``key`` is in ``listed``, copies included.

    Only the different ids are compared by shuffle. If few of them are not listed, these are
    broadcast to leave their rows out, and no whole row moves; otherwise rows and ids are joined by shuffle.
    """
    ensure_checkpoint_dir(df.sparkSession)
    others = df.select(key).where(F.col(key).isNotNull()).distinct().join(listed.select(key).hint("merge"), key, "left_anti").checkpoint()
    if others.count() > max_ids:
        return df.join(listed.select(key).hint("merge"), key, "left_semi").select(df.columns)
    return df.where(F.col(key).isNotNull()).join(F.broadcast(others), key, "left_anti").select(df.columns)


def attach_key(
    fact: DataFrame,
    dim: DataFrame,
    on: Mapping[str, str],
    key: str,
    how: str = "left",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Add ``dim[key]`` to each fact row whose ``on`` values equal the dimension's.

    ``on`` maps fact columns to dimension columns. Plain equality is used, so a null
    never matches; with ``how='left'`` unmatched facts keep a null key. A fact row that
    matches several dimension rows repeats.
    """
    renamed = {d: f"__aev_dim_{i}" for i, d in enumerate(on.values())}
    right = dim.select(F.col(key), *[F.col(d).alias(a) for d, a in renamed.items()])
    right = sized_for_broadcast(right, max_broadcast_rows)
    cond: Column | None = None
    for f_col, d_col in on.items():
        left_col, right_col = fact[f_col], right[renamed[d_col]]
        term = left_col == right_col
        cond = term if cond is None else cond & term
    joined = fact.join(right, cond, how)
    return joined.drop(*renamed.values())
