"""Token counts of texts of any length under a SentencePiece BPE model.

Texts beyond a limit are encoded as overlapping chunks, so that no task has to encode a
huge text alone. Neighbouring chunks are spliced at a place inside their overlap that no
piece of the vocabulary can span: BPE merges never cross it, so both encodings have a
token boundary there, and the tokens on either side do not depend on the other side.
Where an overlap holds no such place, it is widened until it does.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from aevault.llm.blocks import slices


class PieceCounter:
    """Counts the tokens of whole texts and of spliced chunks."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = (self.model.id_to_piece(i).replace("▁", " ") for i in range(self.model.get_piece_size()))
        self.joined = {pair for piece in pieces for pair in zip(piece, piece[1:])}

    def count(self, texts: list[str]) -> list[int]:
        return [len(ids) for ids in self.model.encode(texts, num_threads=1)]

    def splice(self, text: str, at: int, overlap: int) -> tuple[int, int]:
        """The first place after ``at`` that no piece spans, and the end of the overlap in which it was found."""
        start = at + 1
        while start < len(text):
            end = min(len(text), at + overlap)
            for place in range(start, end):
                if (text[place - 1].replace("▁", " "), text[place].replace("▁", " ")) not in self.joined:
                    return place, end
            start, overlap = max(start, end), overlap * 2
        return len(text), len(text)

    def chunks(self, text: str, chunk: int, overlap: int) -> list[tuple[str, int, int]]:
        """Overlapping chunks of a text, each with the bounds of the part whose tokens it counts."""
        out, start, low = [], 0, 0
        while start < len(text) or not out:
            place, end = self.splice(text, start + chunk, overlap) if start + chunk < len(text) else (len(text), len(text))
            out.append((text[start:end], low - start, place - start))
            if place == len(text):
                break
            start, low = max(start + chunk, place - overlap), place
        return out

    def count_chunk(self, text: str, low: int, high: int) -> int:
        """Tokens of a chunk that begin within the given bounds."""
        begins = np.array([o[0] for o in self.model.encode(text, return_type="offset_mapping")["offsets"]], np.int64)
        return int(((begins >= low) & ((begins < high) | (high == len(text)))).sum())


@lru_cache(maxsize=2)
def load(path: str) -> PieceCounter:
    return PieceCounter(path)


def count_tokens(df: DataFrame, model: str, text: str = "text", count: str = "n_tokens", chunk: int = 50_000, overlap: int = 200) -> DataFrame:
    """Replace the column ``text`` by its number of tokens, without begin and end tokens.

    ``model`` is the path of a SentencePiece BPE model that all executors can read. Texts
    of more than ``chunk`` characters are cut into chunks that are dealt to all tasks. A
    null text counts as empty. Other columns stay, but for one named ``count``.
    """
    kept = [c for c in df.columns if c not in (text, count)]
    names = [f"c{i}" for i in range(len(kept))]
    rows = df.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(kept, names)], F.coalesce(text, F.lit("")).alias("text"))
    types = "".join(f"{n} {t}, " for n, (_, t) in zip(names, df.select(*[F.col(f"`{c}`") for c in kept]).dtypes))

    def whole(batches):
        for table in slices(batches):
            counts = pa.array(load(model).count(table["text"].to_pylist()), pa.int64())
            yield from table.drop_columns(["text"]).append_column("n", counts).to_batches()

    def cut(batches):
        for batch in batches:
            for i, value in enumerate(batch["text"].to_pylist()):
                own = batch.slice(i, 1).to_pylist()[0]
                del own["text"]
                for piece, low, high in load(model).chunks(value, chunk, overlap):
                    yield pa.RecordBatch.from_pylist([own | {"piece": piece, "low": low, "high": high}], shape)

    def encode(batches):
        for batch in batches:
            bounds = zip(*(batch[c].to_pylist() for c in ("piece", "low", "high")))
            counts = pa.array([load(model).count_chunk(*b) for b in bounds], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["row"], *(batch[n] for n in names), counts], ["row", *names, "n"])

    huge = rows.where(F.length("text") > chunk).withColumn("row", F.monotonically_increasing_id())
    cut_type = huge.drop("text").withColumns({"piece": F.lit(""), "low": F.lit(0), "high": F.lit(0)}).schema
    shape = to_arrow_schema(cut_type)
    pieces = huge.mapInArrow(cut, cut_type).repartition(F.xxhash64("row", "low", "piece"))
    counted = pieces.mapInArrow(encode, f"row long, {types}n long")
    sums = counted.groupBy("row").agg(*[F.first(n).alias(n) for n in names], F.sum("n").alias("n")).drop("row")
    small = rows.where(F.length("text") <= chunk).mapInArrow(whole, f"{types}n long")
    return small.unionByName(sums).select(*[F.col(n).alias(c) for n, c in zip(names, kept)], F.col("n").alias(count))


def document_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4096 tokens.

    ``tokenizers`` is the folder of tokenizer files, by default that of TOKENIZER_DIR.
    """
    path = f"{tokenizers or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    docs = docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    return count_tokens(docs, path).withColumn("over_limit", F.col("n_tokens") > 4096)
