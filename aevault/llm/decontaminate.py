"""Search for short test items inside long documents by size-partitioned MinHash.

Items are partitioned by their number of words. For each partition, documents are seen as
overlapping passages little longer than its items, so that an item inside a document of
any length makes up much of some passage. A passage and an item that share the smallest
shingle under any of the hash functions are compared exactly. An item of few words has too
few shingles for that; its whole word sequence is looked up instead.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aevault.llm.blocks import slices
from aevault.llm.text import U64, fingerprints, mix, split, windows

_FILTER_BITS = 23
_MULTIPLIERS = mix(np.arange(1, 33, dtype=U64)) | U64(1)


def partition_words(words: int) -> int:
    """Upper bound of the size partition of an item: the next power of the square root of two, even."""
    size = 8
    while size < words:
        size = int(size * 1.42) // 2 * 2
    return size


def _marks(least: np.ndarray, function: int, partition: int) -> np.ndarray:
    """One key for each smallest shingle, different for each hash function and partition."""
    return mix(least + U64(function + 64 * partition)).view(np.int64)


def _sequences(hashes: np.ndarray, first: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """A key for the ``words`` words from each word on, and whether they lie within one text."""
    found, inside = windows(hashes, first, words)
    return mix(found + U64(words)), inside


def _copies(key: int, words: int, size: int) -> list[int]:
    """As many numbers as a sequence of so many words has shingles, at least one."""
    return [key ^ i for i in range(max(1, words - size + 1))]


def _short_items(keys: np.ndarray, inside: np.ndarray, ids: np.ndarray, words: int, size: int, table: np.ndarray, shift: int) -> list[dict]:
    """Each text and word sequence in it that may be an item."""
    place = keys >> U64(shift)
    hit = np.flatnonzero(inside & ((table[place >> U64(5)] >> (place & U64(31)).astype(np.uint32)) & 1).astype(bool))
    found = set(zip(ids[hit].tolist(), keys[hit].view(np.int64).tolist()))
    return [{"id": i, "marks": [key], "held": _copies(key, words, size)} for i, key in found]


def _items(items: DataFrame, id: str, text: str, size: int) -> DataFrame:
    def read(batches):
        for table in slices(batches):
            words = split(table["text"], lower=True)
            hashes = fingerprints(words)
            grams, inside = windows(hashes, words.first, size)
            rows = []
            for i, a, b in zip(table["id"].to_pylist(), words.first[:-1], words.first[1:]):
                if 0 < b - a <= size + 1:
                    key = int(_sequences(hashes[a:b], np.array([0, b - a]), int(b - a))[0][:1].view(np.int64)[0])
                    rows.append({"item": i, "partition": int(a - b), "marks": [key], "wanted": _copies(key, int(b - a), size)})
                own = np.unique(grams[a:b][inside[a:b]])
                if len(own):
                    part = partition_words(int(b - a))
                    marks = [int(_marks((own * m).min(keepdims=True), k, part)[0]) for k, m in enumerate(_MULTIPLIERS)]
                    rows.append({"item": i, "partition": part, "marks": marks, "wanted": own.view(np.int64)})
            yield from pa.Table.from_pylist(rows, pa.schema([("item", pa.int64()), ("partition", pa.int32()), ("marks", pa.list_(pa.int64())), ("wanted", pa.list_(pa.int64()))])).to_batches()

    rows = items.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")).dropna()
    return rows.mapInArrow(read, "item long, partition int, marks array<long>, wanted array<long>")


def find_items(
    df: DataFrame,
    items: DataFrame,
    id: str = "doc_id",
    item_id: str = "item_id",
    text: str = "text",
    size: int = 5,
    percent: int = 75,
) -> DataFrame:
    """Pairs of a document and a test item of whose ``size``-word shingles it holds ``percent`` % in one passage.

    Words are compared in lower case (A-Z). Returns ``id``, ``item_id``, ``n_shingles`` of
    the item and ``n_found``, the most that one passage of the document holds; one row per
    pair. An item of fewer words has one shingle, its whole word sequence, so leave out
    items that are common words. Rows with a null id or text on either side, and items without
    words, match nothing. Rows that share an id count as one document or item.
    """
    signed = _items(items, item_id, text, size)
    # A filter of fixed size keeps back most passages; whatever passes it is joined.
    shift = 64 - _FILTER_BITS
    places = signed.select(F.explode("marks").alias("mark")).select(F.shiftrightunsigned("mark", shift).alias("place"))
    cells = places.groupBy(F.expr("int(place div 32)").alias("cell")).agg(F.expr("bit_or(shiftleft(1L, int(place % 32)))").alias("bits")).collect()
    table = np.zeros(1 << (_FILTER_BITS - 5), np.uint32)
    for row in cells:
        table[row["cell"]] = row["bits"]
    partitions = [row["partition"] for row in signed.select("partition").distinct().collect()]
    passes = df.sparkSession.sparkContext.broadcast(table)

    def search(batches):
        for rows in slices(batches):
            words = split(rows["text"], lower=True)
            hashes = fingerprints(words)
            grams, inside = windows(hashes, words.first, size)
            ids = np.asarray(rows["id"])[words.text_of]
            last = np.repeat(words.first[1:], np.diff(words.first))
            scaled = np.where(inside, grams, U64(2**64 - 1))
            out: list[dict] = []
            for partition in partitions:
                if partition < 0:
                    out += _short_items(*_sequences(hashes, words.first, -partition), ids, -partition, size, passes.value, shift)
                    continue
                out += _passages(scaled, inside, words.first, ids, last, partition, passes.value, shift)
            yield from pa.Table.from_pylist(out, pa.schema([("id", pa.int64()), ("marks", pa.list_(pa.int64())), ("held", pa.list_(pa.int64()))])).to_batches()

    rows = df.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")).dropna()
    passages = rows.mapInArrow(search, "id long, marks array<long>, held array<long>")
    wanted = signed.select("item", "wanted", F.explode("marks").alias("mark"))
    met = passages.select("id", "held", F.explode("marks").alias("mark")).join(wanted, "mark")
    common = F.size(F.array_intersect("held", "wanted"))
    found = met.select("id", "item", F.size("wanted").cast("long").alias("n_shingles"), common.cast("long").alias("n_found"))
    found = found.where(F.col("n_found") * 100 >= F.col("n_shingles") * percent)
    best = found.groupBy("id", "item").agg(F.max("n_shingles").alias("n_shingles"), F.max("n_found").alias("n_found"))
    return best.select(F.col("id").alias(id), F.col("item").alias(item_id), "n_shingles", "n_found")


def _passages(grams, inside, first, ids, last, partition: int, table: np.ndarray, shift: int) -> list[dict]:
    """Passages of three half item lengths whose smallest shingle under some hash function may be an item's."""
    step = partition // 2
    lengths = np.diff(first)
    pieces = -(-lengths // step)
    starts = np.repeat(first[:-1], pieces) + step * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    if not len(starts):
        return []
    ends = np.minimum(starts + 3 * step, last[starts])
    same1 = np.append(starts[1:], len(grams)) < ends
    same2 = np.append(starts[2:], [len(grams)] * min(2, len(starts)))[: len(starts)] < ends
    found: dict[int, list[int]] = {}
    for k, m in enumerate(_MULTIPLIERS):
        least = np.minimum.reduceat(np.where(inside, grams * m, grams), starts)
        next1 = np.append(least[1:], U64(2**64 - 1))
        next2 = np.append(next1[1:], U64(2**64 - 1))
        least = np.where(same1, np.minimum(least, next1), least)
        least = np.where(same2, np.minimum(least, next2), least)
        marks = _marks(least, k, partition)
        place = marks.view(U64) >> U64(shift)
        hit = np.flatnonzero((table[place >> U64(5)] >> (place & U64(31)).astype(np.uint32)) & 1)
        for i in hit.tolist():
            found.setdefault(i, []).append(int(marks[i]))
    return [{"id": int(ids[starts[i]]), "marks": marks, "held": np.unique(grams[starts[i] : ends[i]][inside[starts[i] : ends[i]]]).view(np.int64)} for i, marks in found.items()]


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document that quotes a benchmark item, with the item."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return find_items(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
