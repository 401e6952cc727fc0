"""Removal of word passages that a document of smaller id holds too, by super-k-mers.

A window is a fixed number of consecutive words; its minimiser is the smallest of the
fingerprints of the short word sequences inside. Neighbouring windows mostly share their
minimiser and travel as one packed string to the bucket that owns it, where all equal
windows of the corpus meet and are sorted by document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aevault.llm import blocks
from aevault.llm.text import LINE_ENDS, U64, fingerprints, split, windows

_SEED_WORDS = 2


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest of each ``size`` consecutive values; the last entries see fewer."""
    out, span = values.copy(), 1
    while span * 2 <= size:
        out[:-span] = np.minimum(out[:-span], out[span:])
        span *= 2
    if size > span:
        out[: span - size] = np.minimum(out[: span - size], out[size - span :])
    return out


class _Block:
    """Windows of a block of texts, the first of each in order of id, and how they are packed."""

    def __init__(self, rows: pa.Table, size: int, parts: int):
        self.rows = rows.sort_by("id")
        texts = [b" ".join((t or "").encode().split()) for t in self.rows["text"].to_pylist()]
        self.words = split(pa.array(texts, pa.binary()).cast(pa.string()))
        marks = fingerprints(self.words)
        keys, inside = windows(marks, self.words.first, size)
        known = np.asarray(self.rows["id"].is_valid())[self.words.text_of]
        self.at = np.flatnonzero(inside & known)
        _, lead, self.kind = np.unique(keys[self.at], return_index=True, return_inverse=True)
        self.ids = np.asarray(self.rows["id"].fill_null(0))[self.words.text_of[self.at]]
        self.lead_ids = self.ids[lead]
        self.lead = lead
        seeds, _ = windows(marks, self.words.first, min(_SEED_WORDS, size))
        least = _sliding_min(seeds, size - min(_SEED_WORDS, size) + 1)[self.at[lead]]
        part = ((least >> U64(32)) * U64(parts) >> U64(32)).astype(np.int64)
        # Windows to send, by bucket and place; a new string begins where either breaks off.
        self.order = np.lexsort((lead, part))
        place, part, least = self.at[lead][self.order], part[self.order], least[self.order]
        breaks = np.ones(len(place), bool)
        breaks[1:] = (np.diff(place) != 1) | (np.diff(part) != 0) | (least[1:] != least[:-1])
        breaks[1:] |= self.words.text_of[place[1:]] != self.words.text_of[place[:-1]]
        self.begin = np.flatnonzero(breaks)
        self.place, self.part, self.size = place, part, size

    def packed(self, block: int) -> pa.Table:
        """One row per bucket: its strings, one a line and compressed, and the id of each."""
        raw = self.words.data.tobytes()
        last = np.append(self.begin[1:], len(self.place))[: len(self.begin)] - 1
        start = self.words.start[self.place[self.begin]].tolist()
        end = self.words.end[self.place[last] + self.size - 1].tolist()
        strings = [raw[a:b] for a, b in zip(start, end)]
        ids = self.ids[self.lead][self.order][self.begin]
        parts, first = np.unique(self.part[self.begin], return_index=True)
        bounds = [*first.tolist(), len(strings)]
        pairs = list(zip(bounds[:-1], bounds[1:]))
        return pa.table(
            {
                "part": pa.array(parts, pa.int32()),
                "block": pa.array(np.full(len(parts), block), pa.int32()),
                "strings": pa.array([zstandard.compress(b"\n".join(strings[a:b])) for a, b in pairs], pa.binary()),
                "ids": pa.array([ids[a:b].tobytes() for a, b in pairs], pa.binary()),
            }
        )

    def removed(self, got: pa.Table) -> np.ndarray:
        """Whether each word lies in a window that a text of smaller id holds."""
        sent = np.zeros(len(self.order), bool)
        bits = dict(zip(got["part"].to_pylist(), got["earlier"].to_pylist()))
        for p, a, b in zip(*_runs(self.part)):
            sent[a:b] = np.unpackbits(np.frombuffer(bits[int(p)], np.uint8), count=b - a)
        earlier = np.zeros(len(self.order), bool)
        earlier[self.order] = sent
        covered = self.at[earlier[self.kind] | (self.ids > self.lead_ids[self.kind])]
        steps = np.zeros(len(self.words.start) + 1, np.int64)
        np.add.at(steps, covered, 1)
        np.add.at(steps, covered + self.size, -1)
        return np.cumsum(steps[:-1]) > 0


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each value of a sorted array, and where it begins and ends."""
    found, first = np.unique(values, return_index=True)
    return found, first, np.append(first[1:], len(values)) if len(first) else first


def _earlier(rows: pa.Table, size: int) -> pa.Table:
    """For each window of a bucket: does a text of smaller id hold the same words?"""
    column = pa.array([zstandard.decompress(s) for s in rows["strings"].to_pylist()], pa.binary()).cast(pa.string())
    strings = split(column, LINE_ENDS)
    ids = np.concatenate([np.frombuffer(i, np.int64) for i in rows["ids"].to_pylist()])
    words = split(column)
    row_ends = words.first[1:]
    words.first = np.append(np.searchsorted(words.start, strings.start), len(words.start))
    keys, inside = windows(fingerprints(words), words.first, size)
    at = np.flatnonzero(inside)
    keys, ids = keys[at], ids[words.text_of[at]]
    order = np.lexsort((ids, keys))
    _, first = np.unique(keys[order], return_index=True)
    least = order[np.repeat(first, np.diff(np.append(first, len(order))))]
    later = np.zeros(len(order), bool)
    later[order] = ids[order] > ids[least]
    lead = np.empty(len(order), np.int64)
    lead[order] = least
    raw, start, end = words.data.tobytes(), words.start[at], words.end[at + size - 1]

    def read(i: int) -> bytes:
        return raw[start[i] : end[i]]

    # Equal fingerprints count only for equal words.
    for i in np.flatnonzero(later).tolist():
        if read(i) != read(lead[i]):
            later[i] = any(ids[j] < ids[i] and read(j) == read(i) for j in np.flatnonzero(keys == keys[i]))
    bits = [np.packbits(x).tobytes() for x in np.split(later, np.searchsorted(at, row_ends[:-1]))]
    return pa.table({"block": rows["block"], "part": rows["part"], "earlier": pa.array(bits, pa.binary())})


def drop_repeated_passages(df: DataFrame, id: str = "doc_id", text: str = "text", size: int = 13, block_bytes: int = 4 << 20) -> DataFrame:
    """Remove each word inside ``size`` consecutive words that a text of smaller id holds too.

    Returns one row per row of ``df``: ``id``, ``n_words``, ``n_removed`` and ``text``, the
    words kept, joined by one space. Windows are judged on the texts as they come. A null text
    counts as empty. Rows that share an id remove nothing from each other; a row with a null
    id is left whole and removes nothing elsewhere.
    """
    rows = df.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    total = blocks.text_bytes(rows)
    parts = max(1, 2 * total // block_bytes)
    dealt = blocks.in_blocks(rows, total, block_bytes)

    def drop(table: pa.Table, got: pa.Table) -> pa.Table:
        block = _Block(table, size, parts)
        gone = block.removed(got)
        raw, words = block.words.data.tobytes(), block.words
        sums = np.concatenate([[0], np.cumsum(gone)])
        removed = sums[words.first[1:]] - sums[words.first[:-1]]
        kept = []
        for a, b, n in zip(words.first[:-1].tolist(), words.first[1:].tolist(), removed.tolist()):
            left = np.arange(a, b) if not n else a + np.flatnonzero(~gone[a:b])
            whole = b"" if not len(left) else raw[words.start[a] : words.end[b - 1]]
            kept.append(whole if not n else b" ".join([raw[s:e] for s, e in zip(words.start[left].tolist(), words.end[left].tolist())]))
        return pa.table(
            {
                "id": block.rows["id"],
                "n_words": pa.array(np.diff(words.first), pa.int64()),
                "n_removed": pa.array(removed, pa.int64()),
                "text": pa.array(kept, pa.binary()).cast(pa.string()),
            }
        )

    packed = blocks.per_block(dealt, lambda block, table: _Block(table, size, parts).packed(block), "part int, block int, strings binary, ids binary")
    answered = packed.groupBy("part").applyInArrow(lambda table: _earlier(table, size), "block int, part int, earlier binary")
    out = blocks.with_answers(dealt, answered, drop, "id long, n_words long, n_removed long, text string")
    return out.select(F.col("id").alias(id), "n_words", "n_removed", F.col("text").alias(text))


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Digests of all documents without the passages of 13 words that earlier documents hold."""
    kept = drop_repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
