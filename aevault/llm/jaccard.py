"""Similarity join of texts on their word shingles, exact at any Jaccard threshold.

The order of all shingles is cut into ranges. Each range counts, apart from the others,
how many different texts hold each of its shingles, and the sums per text rule out every
text that shares too few of its shingles with anything. The texts left meet through the
rarest shingles that they hold, so a passage that very many texts quote brings nothing
together by itself. Overlaps are then counted fragment by fragment and summed per pair.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aevault.llm import blocks
from aevault.llm.components import connected_components
from aevault.llm.text import shingle_sets

_WIDTH = 4
_FRAGMENTS = 8


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Component of each of the sorted fingerprint sets; a component is named by its first set.

    A pivot is compared with all other sets at once. Sets in the component that most
    others belong to need no turn as pivot once every set outside it had one, so a group
    of near copies takes about one comparison per set, not one per pair.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, ids = np.unique(np.concatenate(sets), return_inverse=True)
    kinds = int(ids.max()) + 1 if len(ids) else 0
    fragment = ids * _FRAGMENTS // max(1, kinds)
    order = np.argsort(fragment, kind="stable")
    ids, owner, fragment = ids[order], owner[order], fragment[order]
    cuts = np.searchsorted(fragment, np.arange(_FRAGMENTS + 1))
    bounds = [a + np.searchsorted(owner[a:b], np.arange(len(sets) + 1)) for a, b in zip(cuts[:-1], cuts[1:])]
    held = np.zeros(kinds, bool)
    component, waiting = np.arange(len(sets)), np.ones(len(sets), bool)
    while True:
        left = np.flatnonzero(waiting)
        common = np.bincount(component[left]).argmax()
        others = left[component[left] != common]
        if not len(others):
            return component
        pivot = others[0]
        waiting[pivot] = False
        # 100 * overlap >= percent * (both sizes - overlap)
        needed = -(-percent * (sizes + sizes[pivot]) // (100 + percent))
        overlap, rest = np.zeros(len(sets), np.int64), sizes.copy()
        for b, low, high in zip(bounds, cuts[:-1], cuts[1:]):
            own = ids[b[pivot] : b[pivot + 1]]
            held[own] = True
            sums = np.concatenate([[0], np.cumsum(held[ids[low:high]])])
            held[own] = False
            overlap += sums[b[1:] - low] - sums[b[:-1] - low]
            rest -= np.diff(b)
            if ((overlap + np.minimum(rest, rest[pivot]) >= needed).sum()) <= 1:
                break
        else:
            joined = np.unique(component[overlap >= needed])
            component[np.isin(component, joined)] = joined[0]


def _candidates(rows: pa.Table, got: pa.Table, parts: int, percent: int, size: int) -> pa.Table:
    """Texts that may have a partner, each with its shingles and those that it must share one of."""
    sets, ids, _ = _distinct(rows, size)
    keys = np.unique(np.concatenate(sets)) if sets else np.zeros(0, np.uint64)
    texts = blocks.read_answers(got, keys, parts)
    out = []
    for s, i in zip(sets, ids):
        n = texts[np.searchsorted(keys, s)]
        may_differ = len(s) - -(-percent * len(s) // 100)
        first = np.lexsort((s, n))[: may_differ + 1]
        first = first[n[first] > 1]
        if len(first):
            out.append((_name(s), i, s.tobytes(), s[first].view(np.int64)))
    columns = list(zip(*out)) or [[], [], [], []]
    return pa.table(
        {
            "name": pa.array(columns[0], pa.binary()),
            "id": pa.array(columns[1], pa.int64()),
            "shingles": pa.array(columns[2], pa.binary()),
            "shared": pa.array(columns[3], pa.list_(pa.int64())),
        }
    )


def _name(shingles: np.ndarray) -> bytes:
    return hashlib.md5(shingles.tobytes(), usedforsecurity=False).digest()


def _distinct(rows: pa.Table, size: int) -> tuple[list[np.ndarray], list[int], np.ndarray]:
    """The different shingle sets of a block with the smallest id of each, and how many texts hold each shingle."""
    found: dict[bytes, tuple[np.ndarray, int]] = {}
    for s, i in zip(shingle_sets(rows["text"], size), rows["id"].to_pylist()):
        if len(s):
            key = s.tobytes()
            if key not in found or found[key][1] > i:
                found[key] = (s, i)
    sets = [s for s, _ in found.values()]
    return sets, [i for _, i in found.values()], np.concatenate(sets) if sets else np.zeros(0, np.uint64)


def link_similar_texts(
    df: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    size: int = 5,
    percent: int = 75,
    block_bytes: int = 4 << 20,
    group_texts: int = 4096,
) -> DataFrame:
    """Group texts whose sets of ``size``-word shingles overlap by ``percent`` % of their union.

    Words are compared in lower case (A-Z). A text of fewer words has one shingle, its
    whole word sequence. Returns one row per row of ``df``: ``id``, ``n_shingles``, and
    ``component_id``, the smallest id that links lead to, the row's own included. Null or
    wordless texts have no shingles and stand alone; rows with a null id stand alone with
    a null component. Equal texts are one text to the join, however many there are.
    """
    rows = df.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    total = blocks.text_bytes(rows)
    parts = max(1, total // block_bytes)

    def name(batches):
        for table in blocks.slices(batches):
            sets = shingle_sets(table["text"], size)
            yield pa.RecordBatch.from_arrays(
                [
                    table["id"].combine_chunks(),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_name(s) if len(s) else None for s in sets], pa.binary()),
                ],
                ["id", "n_shingles", "name"],
            )

    named = blocks.checkpointed(rows.mapInArrow(name, "id long, n_shingles long, name binary"))
    dealt = blocks.in_blocks(rows.where("id is not null and text is not null"), total, block_bytes)

    def ask(block: int, table: pa.Table) -> pa.Table:
        keys, counts = np.unique(_distinct(table, size)[2], return_counts=True)
        return blocks.ask(block, keys, counts, parts, _WIDTH)

    answered = blocks.answers(blocks.per_block(dealt, ask, blocks.ASK), _WIDTH)
    found = blocks.with_answers(
        dealt,
        answered,
        lambda table, got: _candidates(table, got, parts, percent, size),
        "name binary, id long, shingles binary, shared array<long>",
    )
    texts = blocks.checkpointed(found.groupBy("name").agg(F.min("id").alias("id"), F.first("shingles").alias("shingles"), F.first("shared").alias("shared")))

    # Texts meet in a group if a chain of shared rare shingles leads from one to the other.
    held = texts.select("id", F.explode("shared").alias("shingle"))
    least = held.groupBy("shingle").agg(F.min("id").alias("least"), F.count("*").alias("n")).where("n > 1")
    meetings = connected_components(held.join(least, "shingle").select("id", "least"))
    groups = texts.select("id", "shingles").join(meetings.withColumnRenamed("node", "id"), "id", "left")
    groups = groups.withColumn("root", F.coalesce("root", "id"))
    # Large groups are compared in pairs of pieces of bounded size.
    sizes = groups.groupBy("root").agg(F.count("*").alias("n")).where("n > 1")
    pieces = F.ceil(F.col("n") / group_texts).cast("int")
    groups = groups.join(sizes, "root").withColumn("pieces", pieces)
    groups = groups.withColumn("piece", F.pmod(F.xxhash64("id"), F.col("pieces")).cast("int"))
    groups = groups.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
    groups = groups.select("id", "shingles", "root", F.least("piece", "other").alias("low"), F.greatest("piece", "other").alias("high"))

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
        component = link_sets(sets, percent)
        return pa.table({"id": table["id"], "root": table["id"].take(pa.array(component))})

    links = blocks.spread_groups(groups, "root", "low", "high").applyInArrow(link, "id long, root long")
    linked = connected_components(links)
    least = named.where("name is not null and id is not null").groupBy("name").agg(F.min("id").alias("least"))
    out = named.join(least, "name", "left").join(linked.withColumnRenamed("node", "least"), "least", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("root", "least", "id"))
    return out.select(F.col("id").alias(id), "n_shingles", component.alias("component_id"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group documents that share three quarters of their five-word shingles."""
    return link_similar_texts(spark.read.parquet(f"{root}/documents.parquet"))
