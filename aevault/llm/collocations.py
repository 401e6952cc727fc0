"""Word phrases whose words occur together more often than apart, mined from stripes.

A stripe is the counter of the words that follow one prefix, a word or a phrase. Each
block of texts builds the stripes of all its prefixes. They are merged by adding up equal
entries of all blocks; the entries are spread over ranges of hashes, so even the stripe of
the most frequent word loads no task more than others. Each block then gets its stripes
back with the counts of the whole corpus and reads everything from them: an entry is an
extension of its prefix and the count of a phrase, the entry of a prefix in the stripe below
is its total, and the largest entries that extend a phrase say whether they subsume it.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aevault.llm import blocks
from aevault.llm.text import BLANKS, U64, fingerprints, mix, split, windows

PIECE_BREAKS = np.zeros(256, bool)
PIECE_BREAKS[[*b".,;:!?", *range(10, 14)]] = True
_WIDTH = 7
_FOUND = "lang string, phrase string, a long, n long, cuts array<struct<k:int,l:long,r:long>>, longer long"
_FOUND_SCHEMA = pa.schema(
    [("lang", pa.string()), ("phrase", pa.string()), ("a", pa.int64()), ("n", pa.int64())]
    + [("cuts", pa.list_(pa.struct([("k", pa.int32()), ("l", pa.int64()), ("r", pa.int64())]))), ("longer", pa.int64())]
)


class _Stripes:
    """The stripes of a block: for each length, its distinct phrases and where each begins.

    ``phrases[k]`` are the phrases of k + 1 words, each an entry in the stripe of the phrase
    without its last word; ``at[k]`` is the phrase that begins at each word (-1: none) and
    ``place[k]`` a word where each phrase begins.
    """

    def __init__(self, rows: pa.Table, longest: int):
        self.words = split(rows["text"], BLANKS | PIECE_BREAKS, lower=True)
        self.langs, of_text = np.unique(np.asarray(rows["lang"].to_pylist(), object).astype(str), return_inverse=True)
        marks = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in self.langs], U64)
        self.lang = of_text[self.words.text_of].astype(np.int64)
        # Words of one piece have equally many breaks before them.
        breaks = np.cumsum(PIECE_BREAKS[self.words.data])[self.words.start]
        first = np.flatnonzero(np.diff(breaks, prepend=-1) | np.diff(self.words.text_of, prepend=-1))
        hashes = mix(fingerprints(self.words) + marks[self.lang])
        self.phrases, self.at, self.place = [], [], []
        for size in range(1, longest + 1):
            grams, inside = windows(hashes, np.append(first, len(hashes)), size)
            begin = np.flatnonzero(inside)
            keys, one, which = np.unique(grams[begin], return_index=True, return_inverse=True)
            at = np.full(len(hashes), -1)
            at[begin] = which
            self.phrases.append(keys)
            self.at.append(at)
            self.place.append(begin[one])
        counts = [np.bincount(at[at >= 0], minlength=len(keys)) for keys, at in zip(self.phrases, self.at)]
        # The last entries count all words of each language.
        flat = np.concatenate([*self.phrases, mix(~marks)])
        self._order = np.argsort(flat, kind="stable")
        self.keys = flat[self._order]
        self.counts = np.concatenate([*counts, np.bincount(self.lang, minlength=len(marks))])[self._order]

    def by_length(self, values: np.ndarray) -> list[np.ndarray]:
        """Values of the sorted ``keys``, back in the order of the phrases of each length and of the languages."""
        flat = np.empty_like(values)
        flat[self._order] = values
        return np.split(flat, np.cumsum([len(keys) for keys in self.phrases]))

    def text(self, place: int, size: int) -> str:
        """The ``size`` words from ``place`` on, joined by blanks."""
        start, end = self.words.start[place : place + size], self.words.end[place : place + size]
        return b" ".join(self.words.data[a:b].tobytes() for a, b in zip(start, end)).decode()


def _read(stripes: _Stripes, totals: list[np.ndarray], leads: list[np.ndarray], least: int) -> pa.Table:
    """Frequent phrases that this block counted first, and what the longest-held entries above phrases say of them."""
    out = []
    of_lang = totals[-1]
    for size in range(2, len(stripes.phrases) + 1):
        count, place = totals[size - 1], stripes.place[size - 1]
        longer = np.zeros(len(count), np.int64)
        for above in range(size + 1, len(stripes.phrases) + 1):
            frequent = np.flatnonzero((totals[above - 1] >= least) & leads[above - 1])
            for shift in range(above - size + 1):
                inner = stripes.at[size - 1][stripes.place[above - 1][frequent] + shift]
                np.maximum.at(longer, inner, totals[above - 1][frequent])
        lead = (count >= least) & leads[size - 1]
        for i in np.flatnonzero(lead | (longer > 0)).tolist():
            p = place[i]
            lang = stripes.lang[p]
            row = {"lang": stripes.langs[lang], "phrase": stripes.text(p, size), "longer": int(longer[i])}
            if lead[i]:
                cuts = [(k, totals[k - 1][stripes.at[k - 1][p]], totals[size - k - 1][stripes.at[size - k - 1][p + k]]) for k in range(1, size)]
                row |= {"a": int(count[i]), "n": int(of_lang[lang]), "cuts": [{"k": k, "l": int(l), "r": int(r)} for k, l, r in cuts]}
            out.append(row)
    return pa.Table.from_pylist(out, _FOUND_SCHEMA)


def mine_phrases(
    df: DataFrame, text: str = "text", lang: str = "lang", longest: int = 3, least: int = 10, top: int = 2000, subsumed: int = 50, block_bytes: int = 4 << 20
) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language by how strongly their words stick together.

    Texts are lower-cased (A-Z) and parted by punctuation and line ends into pieces, and
    these by blanks and tabs into words. A phrase with ``a`` >= ``least`` occurrences is cut in
    two where floor(1000000 a a / (l r)) is lowest, ``l`` and ``r`` being the occurrences
    of both parts; that is its score. It is left out if a longer frequent phrase around it has
    at least ``subsumed`` percent of its occurrences. Returns ``lang, rank, phrase, a, l, r, n,
    score``, where ``n`` counts all words of the language. Ties in score go by ``a``, then
    by the phrase.

    A null text counts as empty and a null language as ``und``. Repeated rows count as
    often as they occur. The other columns, such as an id, only spread the rows over blocks
    of about ``block_bytes``, which change nothing in the result.
    """
    others = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns if c != text])
    rows = df.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), others.alias("row"), F.col(text).alias("text"))
    total = blocks.text_bytes(rows)
    parts = max(1, total // (2 * block_bytes))
    dealt = blocks.in_blocks(rows, total, block_bytes)

    def ask(block: int, table: pa.Table) -> pa.Table:
        stripes = _Stripes(table, longest)
        return blocks.ask(block, stripes.keys, stripes.counts, parts, _WIDTH)

    def read(table: pa.Table, got: pa.Table) -> pa.Table:
        stripes = _Stripes(table, longest)
        totals = stripes.by_length(blocks.read_answers(got, stripes.keys, parts))
        return _read(stripes, totals, stripes.by_length(blocks.read_lead(got, stripes.keys, parts)), least)

    merged = blocks.answers(blocks.per_block(dealt, ask, blocks.ASK), _WIDTH, lead=True)
    found = blocks.with_answers(dealt, merged, read, _FOUND)
    phrases = found.groupBy("lang", "phrase").agg(F.max("a").alias("a"), F.max("n").alias("n"), F.max("cuts").alias("cuts"), F.max("longer").alias("longer"))
    phrases = phrases.where(F.col("longer") * 100 < F.col("a") * subsumed)
    # Products pass 64 bits; decimals hold them whole.
    product = "1000000BD * CAST(a AS DECIMAL(15, 0)) * CAST(a AS DECIMAL(15, 0))"
    score = f"transform(cuts, c -> struct({product} div (CAST(c.l AS DECIMAL(15, 0)) * CAST(c.r AS DECIMAL(15, 0))) AS score, c.k, c.l, c.r))"
    scored = phrases.withColumn("cut", F.array_min(F.expr(score))).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language in all documents."""
    return mine_phrases(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang"))
