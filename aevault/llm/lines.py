"""Removal of runs of lines that occurred before.

A gram is a run of lines that has ``least`` words and would have fewer without its last
line, or without its first. The grams inside any run of that many words cover all its
lines, so a line lies in a repeated run exactly if one of its grams occurred before. Equal
grams meet in the range of fingerprints that owns them, where all but the earliest are
found. Each slice of texts sends only its own earliest occurrence of a gram, so a line
that every text holds loads no task more than others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aevault.llm.blocks import slices, text_bytes
from aevault.llm.text import LINE_ENDS, U64, fingerprints, runs, split

_GRAM = np.dtype([("key", "u8"), ("id", "i8"), ("version", "i8"), ("start", "i4"), ("end", "i4")])
_PART_BYTES = 16 << 20


def grams(words: np.ndarray, first: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """First line and end of each gram, from the words per line; text d has the lines ``first[d]`` to ``first[d + 1]``."""
    total = np.concatenate([[0], np.cumsum(words)])
    line, lengths = np.arange(len(words)), np.diff(first)
    end = np.searchsorted(total, total[:-1] + least)
    start = np.searchsorted(total, total[1:] - least, side="right") - 1
    on, back = end <= np.repeat(first[1:], lengths), start >= np.repeat(first[:-1], lengths)
    starts, ends = np.append(line[on], start[back]), np.append(end[on], line[back] + 1)
    return np.divmod(np.unique(starts * (len(words) + 1) + ends), len(words) + 1)


def earliest_and_later(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The earliest occurrence of each gram, and all occurrences elsewhere."""
    found = found[np.lexsort([found[c] for c in ("start", "version", "id", "key")])]
    new = np.ones(len(found), bool)
    new[1:] = found["key"][1:] != found["key"][:-1]
    earliest = found[new]
    own = earliest[np.cumsum(new) - 1]
    return earliest, found[np.any([found[c] != own[c] for c in ("id", "version", "start")], axis=0)]


def drop_repeated_lines(df: DataFrame, id: str = "doc_id", text: str = "text", least: int = 12) -> DataFrame:
    """Delete all runs of lines that occur before, in a text of smaller ``id`` or earlier in the text.

    Runs of fewer than ``least`` words stay; a run may overlap the one that it repeats. Texts
    are judged as they come. Lines are compared byte by byte. Returns the columns of
    ``df`` with the shortened text, and ``n_lines`` and ``n_removed``, which replace columns
    of these names; empty lines are not counted. A null text stays null. Rows equal in id
    and text count as one text, each with the same result; a null id comes before all others.
    """
    df = df.drop("n_lines", "n_removed")
    rows = df.withColumn("_id", F.coalesce(F.col(id).cast("long"), F.lit(-(1 << 63)))).withColumn("_version", F.xxhash64(text))
    texts = rows.select("_id", "_version", F.col(text).alias("text"))
    parts = max(1, text_bytes(texts) // _PART_BYTES)

    def read(batches):
        for table in slices(batches):
            pieces = split(table["text"], LINE_ENDS)
            words = split(table["text"])
            per_line = np.diff(np.append(np.searchsorted(words.start, pieces.start), len(words.start)))
            start, end = grams(per_line, pieces.first, least)
            owner = pieces.text_of[start]
            found = np.empty(len(start), _GRAM)
            found["key"] = runs(fingerprints(pieces), start, end)
            found["id"], found["version"] = np.asarray(table["_id"])[owner], np.asarray(table["_version"])[owner]
            found["start"], found["end"] = start - pieces.first[owner], end - pieces.first[owner]
            earliest, later = earliest_and_later(found)
            part = ((earliest["key"] >> U64(32)) * U64(parts) >> U64(32)).astype(np.int64)
            full, at = np.unique(part, return_index=True)
            packed = [x.tobytes() for x in np.split(earliest, at[1:])] if len(full) else []
            if len(later):  # known to be repeats: a part of their own, below zero
                full, packed = np.append(full, -1 - (int(later["key"][0]) >> 33)), [*packed, later.tobytes()]
            yield pa.RecordBatch.from_pydict({"part": pa.array(full, pa.int32()), "grams": pa.array(packed, pa.binary())})

    def repeats(key: tuple, table: pa.Table) -> pa.Table:
        found = np.frombuffer(b"".join(table["grams"].to_pylist()), _GRAM)
        later = found if key[0].as_py() < 0 else earliest_and_later(found)[1]
        return pa.table({n: np.ascontiguousarray(later[c]) for n, c in (("_id", "id"), ("_version", "version"), ("start", "start"), ("end", "end"))})

    later = texts.mapInArrow(read, "part int, grams binary").groupBy("part").applyInArrow(repeats, "_id long, _version long, start int, end int")
    gone = later.groupBy("_id", "_version").agg(F.collect_list(F.array("start", "end")).alias("_runs"))

    def cut(batches):
        for table in slices(batches, text):
            kept, counts, removed = [], [], []
            for value, found in zip(table[text].to_pylist(), table["_runs"].to_pylist()):
                parts = (value or "").split("\n")
                full = [i for i, part in enumerate(parts) if part]
                drop = {full[i] for start, end in found or () for i in range(start, end)}
                kept.append("\n".join(part for i, part in enumerate(parts) if i not in drop) if drop else value)
                counts.append(len(full))
                removed.append(len(drop))
            out = table.set_column(table.column_names.index(text), text, pa.array(kept, table[text].type)).drop_columns(["_runs"])
            yield from out.append_column("n_lines", pa.array(counts, pa.int64())).append_column("n_removed", pa.array(removed, pa.int64())).to_batches()

    joined = rows.join(gone, ["_id", "_version"], "left").select(*[F.col(f"`{c}`") for c in df.columns], "_runs")
    result = df.withColumn("n_lines", F.lit(0).cast("long")).withColumn("n_removed", F.lit(0).cast("long")).schema
    return joined.mapInArrow(cut, result)


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the runs of lines that earlier documents hold."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", "text")
