"""Token ids in grammar-compressed shards (Re-Pair).

A shard holds the ids of consecutive documents. Frequent pairs of neighbouring ids are
replaced by new symbols, again and again; the shard stores the remaining sequence, the
rules and the number of ids that each symbol stands for, so any span of ids can be read
without expanding the rest.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
import uuid
import zlib
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aevault.llm.blocks import slices
from aevault.llm.bpe import byte_letters
from aevault.llm.text import U64, fingerprints, split
from aevault.session import ensure_checkpoint_dir

_BUCKETS = 20
SHARD = "part int, inside long, n_ids long, first_symbol int, docs binary, lengths binary, rules binary, expansions binary, symbols binary"


def _bucket(pairs: np.ndarray) -> np.ndarray:
    return (pairs.astype(U64) * U64(0x9E3779B97F4A7C15) >> U64(64 - _BUCKETS)).astype(np.int64)


@dataclass
class Grammar:
    """A sequence of symbols: ids below ``first_symbol``, else rules that stand for two symbols each."""

    first_symbol: int
    symbols: np.ndarray
    rules: np.ndarray
    expansions: np.ndarray

    @classmethod
    def compress(cls, ids: np.ndarray, end: int, rounds: int = 4, least: int = 12) -> Grammar:
        """Replace pairs that occur ``least`` times or more, for some rounds; no pair begins with ``end``."""
        first = int(ids.max(initial=0)) + 1
        symbols, rules = ids.astype(np.int64), []
        expansions = np.ones(first, np.int64)
        for _ in range(rounds):
            pairs = symbols[:-1] << 32 | symbols[1:]
            bucket = _bucket(pairs)
            often = np.flatnonzero((np.bincount(bucket, minlength=1 << _BUCKETS) >= least)[bucket] & (symbols[:-1] != end))
            pairs, bucket = pairs[often], bucket[often]
            ranked = np.sort(pairs)
            begins = np.flatnonzero(np.diff(ranked, prepend=-1))
            kinds = ranked[begins[np.diff(np.append(begins, len(ranked))) >= least]]
            if not len(kinds):
                break
            # Of frequent pairs in one bucket the last is replaced now, the others in later rounds.
            holder = np.zeros(1 << _BUCKETS, np.int32)
            holder[_bucket(kinds)] = np.arange(len(kinds))
            rule = holder[bucket]
            own = kinds[rule] == pairs
            at, rule = often[own], rule[own]
            # Of overlapping pairs, every second one from the left is replaced.
            run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            place = np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))
            at, rule = at[place % 2 == 0], rule[place % 2 == 0]
            used = np.bincount(rule, minlength=len(kinds)) > 0
            left, right = kinds[used] >> 32, kinds[used] & 0xFFFFFFFF
            symbols[at] = (len(expansions) + np.cumsum(used) - 1)[rule]
            expansions = np.concatenate([expansions, expansions[left] + expansions[right]])
            rules.append(np.stack([left, right], axis=1))
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            symbols = symbols[keep]
        rules = np.concatenate(rules) if rules else np.zeros((0, 2), np.int64)
        return cls(first, symbols.astype(np.int32), rules.astype(np.int32), expansions[first:].astype(np.int32))

    def _sizes(self, symbols: np.ndarray) -> np.ndarray:
        out = np.ones(len(symbols), np.int64)
        rule = symbols >= self.first_symbol
        out[rule] = self.expansions[symbols[rule] - self.first_symbol]
        return out

    def read(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """The ids from ``start`` up to ``stop``; only symbols that stand for some of them are expanded."""
        begins = np.concatenate([[0], np.cumsum(self._sizes(self.symbols))])
        stop = int(begins[-1]) if stop is None else min(stop, int(begins[-1]))
        if start >= stop:
            return np.zeros(0, np.int32)
        a, b = np.searchsorted(begins, start, side="right") - 1, np.searchsorted(begins, stop)
        symbols = self.symbols[a:b]
        while (rule := symbols >= self.first_symbol).any():
            at = np.cumsum(1 + rule) - 1 - rule
            wide = np.repeat(symbols, 1 + rule)
            pairs = self.rules[symbols[rule] - self.first_symbol]
            wide[at[rule]], wide[at[rule] + 1] = pairs[:, 0], pairs[:, 1]
            symbols = wide
        return symbols[start - begins[a] : stop - begins[a]]


class WordEncoder:
    """Ids of texts under a BPE tokenizer with word ends that drops white space, so that each word stands alone.

    Each different word is encoded once, until ``memory`` words are known. Words of Latin
    letters, digits and signs are split and merged here by the tokenizer's own pattern and
    merges, all new ones in one call; words with other letters or special tokens go through
    the tokenizers library.
    """

    # The pattern by which the tokenizer splits normalised texts.
    PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
    _END = b"\n"  # in no word: stands for the end of a word in the merges

    def __init__(self, path: str, memory: int = 2_000_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        special = {t["content"] for t in spec["added_tokens"]}
        self.foreign = re.compile("|".join(["[\u0250-\U0010ffff]", *map(re.escape, sorted(special))]))
        letters, ranks = byte_letters(), {}
        for token, i in spec["model"]["vocab"].items():
            if token not in special:
                stem = token.removesuffix("</w>") or token
                ranks[bytes(letters[c] for c in stem) + self._END * (stem != token)] = i
        self.merges = tiktoken.Encoding(path, pat_str=r"[^\n]+\n", mergeable_ranks=ranks, special_tokens={})
        self.closes = np.zeros(max(ranks.values()) + 1, bool)
        self.closes[[i for token, i in ranks.items() if token.endswith(self._END)]] = True
        self.memory = memory
        self._forget()

    def _forget(self) -> None:
        self.names, self.ids = np.zeros(0, U64), np.zeros(0, np.int32)
        self.begins, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, names: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        """Remember the ids of new words, given by their sorted fingerprints."""
        at = np.searchsorted(self.names, names)
        self.begins = np.insert(self.begins, at, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, at, sizes)
        self.names = np.insert(self.names, at, names)
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])

    def _merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of Latin words in one array, and how many each has."""
        parts, counts = [], []
        for word in words:
            word = word.lower() if word.isascii() else unicodedata.normalize("NFC", word).lower()
            found = [word] if word.isalpha() else self.PATTERN.findall(word)
            parts += found
            counts.append(len(found))
        ids = self.merges.encode_to_numpy("".join([part + "\n" for part in parts]), disallowed_special=())
        ends = np.concatenate([[0], np.flatnonzero(self.closes[ids]) + 1])
        return ids, np.diff(ends[np.concatenate([[0], np.cumsum(counts)])])

    def encode(self, column) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's begin."""
        words = split(column)
        names, first, which = np.unique(fingerprints(words), return_index=True, return_inverse=True)
        if len(self.names) > self.memory:
            self._forget()
        new = np.flatnonzero(~np.isin(names, self.names, assume_unique=True))
        if len(new):
            raw = words.data.tobytes()
            texts = [raw[a:b].decode() for a, b in zip(words.start[first[new]].tolist(), words.end[first[new]].tolist())]
            foreign = np.array([self.foreign.search(t) is not None for t in texts])
            self._learn(names[new[~foreign]], *self._merge([t for t, f in zip(texts, foreign) if not f]))
            found = [self.tokenizer.encode(t, add_special_tokens=False).ids for t, f in zip(texts, foreign) if f]
            self._learn(names[new[foreign]], np.array(list(chain.from_iterable(found)), np.int32), np.array([len(i) for i in found], np.int64))
        known = np.searchsorted(self.names, names)
        lengths = self.sizes[known][which]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        out = self.ids[np.repeat(self.begins[known][which] - ends[:-1], lengths) + np.arange(ends[-1])]
        return out, ends[words.first]


@lru_cache(maxsize=2)
def load(path: str) -> WordEncoder:
    return WordEncoder(path)


def write_token_shards(df: DataFrame, tokenizer: str, folder: str, id: str = "doc_id", text: str = "text", end: int = 1, shard_bytes: int = 4 << 20) -> None:
    """Write the token ids of all texts, each closed by the id ``end``, in ascending order of ``id``.

    ``folder`` must not exist yet. ``tokenizer`` is the path of a tokenizers file that all
    executors can read. A null text has the end id alone; a null ``id`` comes first; rows of
    equal id follow each other in any order.
    """
    rows = df.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id").withColumn("part", F.spark_partition_id())

    def pack(batches):
        before = 0
        for table in slices(batches, limit=shard_bytes):
            found, first = load(tokenizer).encode(table["text"])
            ids = np.insert(found, first[1:], end)
            inside, before = before, before + len(ids)
            grammar = Grammar.compress(ids, end)
            docs = [x if x is not None else -(1 << 63) for x in table["id"].to_pylist()]
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "part": table["part"][0].as_py(),
                        "inside": inside,
                        "n_ids": len(ids),
                        "first_symbol": grammar.first_symbol,
                        "docs": np.array(docs, np.int64).tobytes(),
                        "lengths": (np.diff(first) + 1).astype(np.int64).tobytes(),
                        "rules": grammar.rules.tobytes(),
                        "expansions": grammar.expansions.tobytes(),
                        "symbols": grammar.symbols.tobytes(),
                    }
                ],
                _SHARD_SCHEMA,
            )

    ordered.mapInArrow(pack, SHARD).write.option("compression", "zstd").parquet(folder)


_SHARD_SCHEMA = pa.schema(
    [("part", pa.int32()), ("inside", pa.int64()), ("n_ids", pa.int64()), ("first_symbol", pa.int32())]
    + [(c, pa.binary()) for c in ("docs", "lengths", "rules", "expansions", "symbols")]
)


def read_token_shards(spark: SparkSession, folder: str, id: str = "doc_id") -> DataFrame:
    """Documents of written shards: ``id``, ``start`` (ids of all documents before), ``ids``."""
    shards = spark.read.parquet(folder)
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))

    def unpack(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                get = {c: batch[c][row].as_py() for c in batch.schema.names}
                grammar = Grammar(
                    get["first_symbol"],
                    np.frombuffer(get["symbols"], np.int32),
                    np.frombuffer(get["rules"], np.int32).reshape(-1, 2),
                    np.frombuffer(get["expansions"], np.int32),
                )
                docs, lengths = np.frombuffer(get["docs"], np.int64), np.frombuffer(get["lengths"], np.int64)
                ends = np.concatenate([[0], np.cumsum(lengths)])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(docs, mask=docs == -(1 << 63)),
                        pa.array(ends[:-1] + get["before"] + get["inside"], pa.int64()),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(grammar.read(), pa.int32())),
                    ],
                    ["id", "start", "ids"],
                )

    found = shards.join(F.broadcast(before), "part").mapInArrow(unpack, "id long, start long, ids array<int>")
    return found.withColumnRenamed("id", id)


def documents_in_shards(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Write the ids of all documents as shards in the shared folder and describe what they hold.

    ``tokenizers`` is the folder of tokenizer files, by default that of TOKENIZER_DIR.
    """
    folder = f"{ensure_checkpoint_dir(spark)}/token-shards-{uuid.uuid4()}"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    write_token_shards(docs, f"{tokenizers or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", folder)

    def describe(batches):
        for batch in batches:
            flat, ends = batch["ids"].values.to_numpy().astype("<u4"), batch["ids"].offsets.to_numpy()
            sums = [zlib.crc32(flat[a:b].tobytes()) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["start"], pa.array(np.diff(ends), pa.int64()), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return read_token_shards(spark, folder).mapInArrow(describe, "doc_id long, start long, n_tokens long, ids_crc32 long")
