"""Exchange of counts between blocks of texts and ranges of keys.

Texts are dealt into blocks of bounded size. Each block sends its distinct keys (words,
n-grams, shingles) to the ranges that own them, one packed row per block and range; the
range adds the counts of all blocks and answers each block in the order it asked. A key
that every text holds costs one entry per block, so frequent keys load no task more than
rare ones, and no table of all keys is ever gathered in one place.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from aevault.session import ensure_checkpoint_dir

ASK = "part int, block int, keys binary, counts binary"
ANSWER = "block int, part int, totals binary"


def text_bytes(df: DataFrame, text: str = "text") -> int:
    """UTF-8 bytes of all texts."""
    return df.agg(F.sum(F.octet_length(text)).alias("n")).first()["n"] or 0


def in_blocks(df: DataFrame, total: int, block_bytes: int, text: str = "text") -> DataFrame:
    """Add an int column ``block`` that deals the rows into blocks of about ``block_bytes``."""
    count = max(1, -(-total // block_bytes))
    return df.withColumn("block", F.pmod(F.xxhash64(*[c for c in df.columns if c != text], F.octet_length(text)), F.lit(count)).cast("int"))


def checkpointed(df: DataFrame) -> DataFrame:
    """Write the rows to the session's shared checkpoint folder and go on from there."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _split(keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of each range among the sorted keys, and each key's place within its range."""
    edges = np.array([-(-(p << 64) // parts) for p in range(1, parts)], np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]]), keys * np.uint64(parts)


def _pack(values: np.ndarray, width: int) -> bytes:
    """The ``width`` first of eight bytes of each value, byte by byte, so that equal bytes lie together."""
    return values.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _unpack(raw: bytes, width: int) -> np.ndarray:
    out = np.zeros((len(raw) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(raw, np.uint8).reshape(width, -1).T
    return out.reshape(-1).view(">u8").astype(np.uint64)


def _pack_counts(counts: np.ndarray) -> bytes:
    """Four bytes a count, or eight if one of them needs more than four."""
    width = 8 if len(counts) and counts.max() > 0xFFFFFFFF else 4
    return _pack(counts.astype(np.uint64) << np.uint64(64 - 8 * width), width)


def _unpack_counts(raw: bytes, size: int) -> np.ndarray:
    """The ``size`` counts that were packed."""
    width = len(raw) // max(1, size) or 4
    return (_unpack(raw, width) >> np.uint64(64 - 8 * width)).astype(np.int64)


def ask(block: int, keys: np.ndarray, counts: np.ndarray, parts: int, width: int = 8) -> pa.Table:
    """Packed rows that send a block's sorted distinct ``keys`` and their counts to their ranges.

    ``width`` is the number of bytes kept of a key's place in its range: fewer bytes
    shuffle less and merge different keys more often.
    """
    bounds, places = _split(keys, parts)
    full = np.flatnonzero(np.diff(bounds))
    return pa.table(
        {
            "part": pa.array(full, pa.int32()),
            "block": pa.array(np.full(len(full), block), pa.int32()),
            "keys": pa.array([_pack(places[bounds[p] : bounds[p + 1]], width) for p in full], pa.binary()),
            "counts": pa.array([_pack_counts(counts[bounds[p] : bounds[p + 1]]) for p in full], pa.binary()),
        }
    )


def answers(asked: DataFrame, width: int = 8, lead: bool = False) -> DataFrame:
    """Add up the counts of each key over all blocks and answer each block's rows in its order.

    ``lead`` adds a column of bits that mark each key with a count above zero in one block
    only, the first that counted it: what is done there is done once for the corpus.
    """

    def add(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("block") if lead else rows
        keys = [_unpack(k, width) for k in rows["keys"].to_pylist()]
        counts = np.concatenate([_unpack_counts(c, len(k)) for c, k in zip(rows["counts"].to_pylist(), keys)])
        _, which = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(which, weights=counts).astype(np.int64)[which]
        ends = np.cumsum([len(k) for k in keys])[:-1]
        packed = [_pack_counts(t) for t in np.split(totals, ends)]
        out = pa.table({"block": rows["block"], "part": rows["part"], "totals": pa.array(packed, pa.binary())})
        if not lead:
            return out
        counted = np.flatnonzero(counts > 0)
        marked = np.zeros(len(counts), bool)
        marked[counted[np.unique(which[counted], return_index=True)[1]]] = True
        return out.append_column("lead", pa.array([np.packbits(m).tobytes() for m in np.split(marked, ends)], pa.binary()))

    return asked.groupBy("part").applyInArrow(add, f"{ANSWER}, lead binary" if lead else ANSWER)


def read_lead(rows: pa.Table, keys: np.ndarray, parts: int) -> np.ndarray:
    """Whether each of a block's sorted distinct ``keys`` is marked for it."""
    bounds, _ = _split(keys, parts)
    out = np.zeros(len(keys), bool)
    for part, raw in zip(rows["part"].to_pylist(), rows["lead"].to_pylist()):
        out[bounds[part] : bounds[part + 1]] = np.unpackbits(np.frombuffer(raw, np.uint8), count=bounds[part + 1] - bounds[part])
    return out


def read_answers(rows: pa.Table, keys: np.ndarray, parts: int) -> np.ndarray:
    """Totals for a block's sorted distinct ``keys``, from the rows that answer its questions."""
    bounds, _ = _split(keys, parts)
    out = np.zeros(len(keys), np.int64)
    for part, raw in zip(rows["part"].to_pylist(), rows["totals"].to_pylist()):
        out[bounds[part] : bounds[part + 1]] = _unpack_counts(raw, bounds[part + 1] - bounds[part])
    return out


def spread_groups(df: DataFrame, *keys: str) -> GroupedData:
    """The groups of ``df`` by ``keys``, each placed by all of them.

    Rows that a join left placed by one key would else be grouped where they are, all groups
    of that key in one task.
    """
    return df.repartition(*keys).groupBy(*keys)


def per_block(blocks: DataFrame, work: Callable[[int, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply ``work(block number, rows)`` to each block."""
    return blocks.groupBy("block").applyInArrow(lambda key, rows: work(key[0].as_py(), rows), schema)


def with_answers(blocks: DataFrame, answered: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply ``work(rows of a block, answers to it)`` to each block."""
    return blocks.groupBy("block").cogroup(answered.groupBy("block")).applyInArrow(lambda rows, got: work(rows, got), schema)


def owned(asked: DataFrame, width: int = 8) -> tuple[int, int]:
    """Number of distinct keys with a count above zero, and the sum of all counts."""

    def add(rows: pa.Table) -> pa.Table:
        keys = [_unpack(k, width) for k in rows["keys"].to_pylist()]
        counts = np.concatenate([_unpack_counts(c, len(k)) for c, k in zip(rows["counts"].to_pylist(), keys)])
        return pa.table({"kinds": pa.array([len(np.unique(np.concatenate(keys)[counts > 0]))], pa.int64()), "total": pa.array([int(counts.sum(dtype=np.int64))], pa.int64())})

    row = asked.groupBy("part").applyInArrow(add, "kinds long, total long").agg(F.sum("kinds").alias("k"), F.sum("total").alias("t")).first()
    return row["k"] or 0, row["t"] or 0


def slices(batches, text: str = "text", limit: int = 4 << 20):
    """The rows of Arrow batches in tables of about ``limit`` bytes of text each."""
    for batch in batches:
        sizes = np.asarray(pa.compute.fill_null(pa.compute.binary_length(batch[text]), 0), np.int64)
        group = (np.cumsum(sizes) - sizes) // limit
        for at in np.flatnonzero(np.diff(group, prepend=-1)) if len(group) else []:
            end = np.searchsorted(group, group[at], side="right")
            yield pa.Table.from_batches([batch.slice(at, end - at)])
