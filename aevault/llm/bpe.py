"""Byte-level BPE: encode shared chunks once, mend the joins, decode.

Texts are cut where a rolling hash of the last bytes says so, whatever stands before, so
equal passages of different texts give equal chunks. A task keeps the tokens of the
chunks that it met, up to a bound, and encodes none of them twice. A chunk's tokens hold between its first and last safe cut, a place between a letter
and a blank before another letter, which no token or match of the splitting pattern
spans. The text between the last safe cut of one chunk and the first of the next is
encoded anew, across as many chunks as it takes to find one.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aevault.llm.blocks import slices
from aevault.llm.text import U64, utf8

# The pattern by which byte-level BPE vocabularies of this kind split texts into words.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SAFE_CUT = re.compile(rb"(?<=[A-Za-z]) (?=[A-Za-z])")
# White space on which the backtracking of tiktoken's pattern could run out of stack.
_LONG_BLANK = re.compile(r"\s{1000}")
# Bytes of chunks and their tokens that one worker keeps.
_KEPT_BYTES = 8 << 20


def byte_letters() -> dict[str, int]:
    """The letter by which byte-level vocabularies write each byte."""
    printable = [b for b in range(256) if chr(b).isprintable() and b not in (32, 173)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Encoder and decoder for a byte-level BPE vocabulary in the JSON format of the tokenizers library."""

    def __init__(self, path: str, chunk_bytes: int = 1024):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        letters = byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding(path, pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.lengths = np.zeros(max([*ranks.values(), *special.values()]) + 1, np.int64)
        for token, i in [*ranks.items(), *((t.encode(), i) for t, i in special.items())]:
            self.lengths[i] = len(token)
        self.mask = U64((1 << max(1, chunk_bytes.bit_length() - 1)) - 1)
        self.path = path
        self.chunks: dict[bytes, tuple[np.ndarray, int, int]] = {}
        self.joins: dict[bytes, np.ndarray] = {}
        self.kept = 0

    def _tokens(self, text: bytes) -> np.ndarray:
        chars = text.decode()
        if len(chars) >= 1_000 and _LONG_BLANK.search(chars):
            return np.asarray(_plain_encoder(self.path).encode(chars, add_special_tokens=False).ids, np.int32)
        return np.asarray(self.encoding.encode_to_numpy(chars, allowed_special="all"), np.int32)

    def _keep(self, size: int) -> None:
        """Make room for ``size`` bytes more; the tables start anew when they are full."""
        if self.kept + size > _KEPT_BYTES:
            self.forget()
        self.kept += size + 300

    def forget(self) -> None:
        """Drop the tokens of all chunks met so far."""
        self.chunks.clear()
        self.joins.clear()
        self.kept = 0

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Places where the hash of the four bytes before ends a chunk, between characters."""
        if len(data) < 5:
            return np.zeros(0, np.int64)
        wide = data.astype(U64)
        code = wide[:-4] | wide[1:-3] << U64(8) | wide[2:-2] << U64(16) | wide[3:-1] << U64(24)
        chosen = (code * U64(0x9E3779B97F4A7C15) >> U64(40)) & self.mask == 0
        return np.flatnonzero(chosen & (data[4:] & 0xC0 != 0x80)) + 4

    def encode(self, column) -> list[np.ndarray]:
        """Token ids of each text of a string column; a null text has none."""
        data, offsets = utf8(column)
        raw = data.tobytes()
        cuts = self._cuts(data)
        out = []
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            bounds = [start, *cuts[np.searchsorted(cuts, start + 1) : np.searchsorted(cuts, end)].tolist(), end]
            pieces, open_from = [], start
            for a, b in zip(bounds[:-1], bounds[1:]):
                chunk = raw[a:b]
                found = self.chunks.get(chunk)
                if found is None:
                    found = self._inner(chunk)
                    self._keep(len(chunk) + found[0].nbytes)
                    self.chunks[chunk] = found
                tokens, low, high = found
                if high <= low:
                    continue
                pieces += [self._join(raw[open_from : a + low]), tokens]
                open_from = a + high
            pieces.append(self._join(raw[open_from:end]))
            out.append(np.concatenate(pieces))
        return out

    def _join(self, text: bytes) -> np.ndarray:
        found = self.joins.get(text)
        if found is None:
            found = self._tokens(text)
            self._keep(len(text) + found.nbytes)
            self.joins[text] = found
        return found

    def _inner(self, chunk: bytes) -> tuple[np.ndarray, int, int]:
        """A chunk's tokens between its first and last safe cut, and these cuts."""
        safe = [m.start() for m in _SAFE_CUT.finditer(chunk)]
        if len(safe) < 2:
            return np.zeros(0, np.int32), 0, 0
        tokens = self._tokens(chunk)
        ends = np.cumsum(self.lengths[tokens])
        low, high = np.searchsorted(ends, [safe[0], safe[-1]]) + 1
        return tokens[low:high], safe[0], safe[-1]

    def decode(self, ids: Iterable[list[int] | None]) -> list[str | None]:
        """The text of each list of token ids; none for none."""
        return [None if x is None else self.encoding.decode_bytes(x).decode("utf-8", errors="replace") for x in ids]


@lru_cache(maxsize=2)
def _plain_encoder(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


@lru_cache(maxsize=2)
def load(path: str) -> ByteBpe:
    return ByteBpe(path)


def encode_texts(df: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of each text as the column ``ids``; a null text counts as empty.

    ``tokenizer`` is the path of a byte-level BPE file (JSON) that all executors can read.
    Special tokens written out in a text become their ids; none are added. An existing
    column ``ids`` is replaced.
    """
    df = df.drop(ids)

    def add(batches):
        for table in slices(batches, text):
            found = load(tokenizer).encode(table[text])
            flat = np.concatenate(found) if found else np.zeros(0, np.int32)
            ends = np.cumsum([0, *map(len, found)])
            yield from table.append_column(ids, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int32()))).to_batches()
        load(tokenizer).forget()

    return df.mapInArrow(add, df.withColumn(ids, F.array(F.lit(0))).schema)


def decode_texts(df: DataFrame, tokenizer: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text of each list of token ids as the column ``text``; null ids give a null text."""
    df = df.drop(text)

    def add(batches):
        for batch in batches:
            texts = load(tokenizer).decode(x.as_py() for x in batch[ids])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, text])

    return df.mapInArrow(add, df.withColumn(text, F.lit("")).schema)


def encoded_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of the token ids of every document and of the text that they decode to.

    ``tokenizers`` is the folder of tokenizer files, by default that of TOKENIZER_DIR.
    """
    path = f"{tokenizers or default_folder()}/byte_bpe_50k.json"
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    decoded = decode_texts(encode_texts(docs, path).drop("text"), path)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def default_folder() -> str:
    """The folder of tokenizer files that the environment names."""
    return os.environ["TOKENIZER_DIR"]
