"""Language-model scores: a weighted backoff automaton learnt from the corpus.

The states of the automaton are the word sequences seen in training, shorter than the
model's order. A state has an arc for each next token seen after it and a failure arc to
the state without its first word; a token without an arc takes the failure arc's weight
and tries again from there. Texts are scored in one left-to-right traversal that adds up
the log10 weights of the steps taken.

The whole automaton is never in one place. Each block of texts gets the counts of the
n-grams that it holds. The different next tokens of a state are counted over the corpus:
of all blocks that learnt an n-gram, one counts it for its state. With both, a block builds
the part of the automaton that its texts can reach, and traverses it for all its texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aevault.llm import blocks
from aevault.llm.text import U64, fingerprints, mix, split, windows

_WIDTH = 6
_END = U64(0x5F0E1D2C3B4A5968)
_NEXT = U64(0xA3C59AC2B7F4E1D3)
_SCORES = "n_tokens long, n_known long, base_score double, score double"


def _tokens(column) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of the lower-cased words of each text, each text closed by an end token."""
    words = split(column, lower=True)
    stream = np.insert(fingerprints(words), words.first[1:], _END)
    return stream, words.first + np.arange(len(words.first))


def _levels(stream: np.ndarray, first: np.ndarray, order: int) -> list[tuple]:
    """For each n: the distinct n-grams, each token's own as an index among them (-1: too near the start)."""
    out = []
    for n in range(1, order + 1):
        grams, inside = windows(stream, first, n)
        keys, which = np.unique(grams[inside], return_inverse=True)
        at = np.full(len(stream), -1)
        at[np.flatnonzero(inside) + n - 1] = which
        out.append((keys, at))
    return out


def _states(levels: list[tuple], n: int) -> np.ndarray:
    """The state of each distinct n-gram of level ``n``: its place among those of the level below."""
    grams, at = levels[n]
    here = np.flatnonzero(at >= 0)
    place = np.zeros(len(grams), np.int64)
    place[at[here]] = here
    return levels[n - 1][1][place - 1]


def _questions(rows: pa.Table, order: int) -> tuple[np.ndarray, np.ndarray, list[tuple], np.ndarray]:
    """Sorted n-grams of a block with their training counts, its levels, and the n-grams' order among these."""
    stream, first = _tokens(rows["text"])
    levels = _levels(stream, first, order)
    learn = np.repeat(np.asarray(rows["learn"]).astype(bool), np.diff(first))
    keys = np.concatenate([grams for grams, _ in levels])
    counts = np.concatenate([np.bincount(at[learn & (at >= 0)], minlength=len(grams)) for grams, at in levels])
    order_of = np.argsort(keys, kind="stable")
    return keys[order_of], counts[order_of], levels, order_of


def _by_level(values: np.ndarray, order_of: np.ndarray, levels: list[tuple]) -> list[np.ndarray]:
    """Values of sorted keys, back in the order of each level."""
    flat = np.empty_like(values)
    flat[order_of] = values
    return np.split(flat, np.cumsum([len(grams) for grams, _ in levels])[:-1])


def _state_keys(levels: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys that stand for the next tokens of each state, and their order among the levels."""
    keys = np.concatenate([np.zeros(0, U64), *[mix(grams ^ _NEXT) for grams, _ in levels[:-1]]])
    order_of = np.argsort(keys, kind="stable")
    return keys[order_of], order_of


@dataclass
class Automaton:
    """The part of the model that a block can reach. State 0 has seen nothing; it has an arc for every word.

    ``arcs`` holds ``state * words + word`` in order, with the log10 weight and the next
    state of each arc; the first ``words`` of them leave state 0.
    """

    words: int
    arcs: np.ndarray
    weight: np.ndarray
    to: np.ndarray
    failure: np.ndarray
    fallback: np.ndarray


def _automaton(levels: list[tuple], totals: list[np.ndarray], followers: list[np.ndarray], base: np.ndarray) -> Automaton:
    """States and arcs from the n-grams of a block, the corpus counts of these and of their next tokens.

    A weight mixes the n-gram's share with the weight of the same step one state below.
    """
    words, at = levels[0]
    first_state = 1 + np.cumsum([0, *[len(grams) for grams, _ in levels[:-1]]])
    arcs, weights = [np.arange(len(words))], [base]
    to = [np.where(totals[0] > 0, 1 + arcs[0], 0) if len(levels) > 1 else np.zeros(len(words), np.int64)]
    failure, fallback = [np.zeros(1)], [np.zeros(1, np.int64)]
    lower = base
    for n in range(1, len(levels)):
        grams, ends = levels[n]
        here = np.flatnonzero(ends >= 0)
        place = np.zeros(len(grams), np.int64)
        place[ends[here]] = here
        state, below = _states(levels, n), levels[n - 1][1][place]
        visits, escapes = totals[n - 1][state], followers[n - 1][state]
        seen = totals[n] > 0
        weight = np.zeros(len(grams))
        mixed = totals[n][seen] + escapes[seen] * 10.0 ** lower[below[seen]]
        weight[seen] = np.log10(mixed / (visits + escapes)[seen])
        arcs.append((first_state[n - 1] + state[seen]) * len(words) + at[place[seen]])
        weights.append(weight[seen])
        longest = n + 1 < len(levels)
        to.append(first_state[n] + np.flatnonzero(seen) if longest else first_state[n - 1] + below[seen])
        lower = weight
    for n in range(len(levels) - 1):
        grams, ends = levels[n]
        here = np.flatnonzero(ends >= 0)
        place = np.zeros(len(grams), np.int64)
        place[ends[here]] = here
        failure.append(np.log10(np.maximum(followers[n], 1) / np.maximum(totals[n] + followers[n], 1)))
        fallback.append(first_state[n - 1] + levels[n - 1][1][place] if n else np.zeros(len(grams), np.int64))
    order_of = np.argsort(np.concatenate(arcs), kind="stable")
    joined = [np.concatenate(parts)[order_of] for parts in (arcs, weights, to)]
    return Automaton(len(words), *joined, np.concatenate(failure), np.concatenate(fallback))


def _traverse(model: Automaton, tokens: np.ndarray, first: np.ndarray, order: int, stretch: int = 512) -> np.ndarray:
    """log10 weight of each text, from one left-to-right walk through the automaton.

    Texts are walked side by side, one token a step, long ones in stretches. A state is
    known from the ``order`` - 1 tokens before it, so each stretch starts that much earlier
    and adds weights from its own first token on.
    """
    lengths = np.diff(first)
    pieces = -(-lengths // stretch)
    text = np.repeat(np.arange(len(lengths)), pieces)
    start = first[text] + stretch * (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    end = np.minimum(start + stretch, first[text + 1])
    at = np.maximum(start - (order - 1), first[text])
    by_length = np.argsort(at - end, kind="stable")
    text, start, end, at = text[by_length], start[by_length], end[by_length], at[by_length]
    state, score = np.zeros(len(text), np.int64), np.zeros(len(text))
    walking = len(text)
    while True:
        while walking and at[walking - 1] >= end[walking - 1]:
            walking -= 1
        if not walking:
            return np.bincount(text, weights=score, minlength=len(lengths))
        token = tokens[at[:walking]]
        step = np.zeros(walking)
        arc = token.copy()
        looking = np.flatnonzero(state[:walking])
        while len(looking):
            wanted = state[looking] * model.words + token[looking]
            found = np.minimum(np.searchsorted(model.arcs, wanted), len(model.arcs) - 1)
            hit = model.arcs[found] == wanted
            arc[looking[hit]] = found[hit]
            looking = looking[~hit]
            step[looking] += model.failure[state[looking]]
            state[looking] = model.fallback[state[looking]]
            looking = looking[state[looking] > 0]
        score[:walking] += np.where(at[:walking] >= start[:walking], step + model.weight[arc], 0.0)
        state[:walking] = model.to[arc]
        at[:walking] += 1


def score_texts(df: DataFrame, learn: Column, text: str = "text", order: int = 2, block_bytes: int = 8 << 20) -> DataFrame:
    """Score every text by a backoff model learnt from the rows where ``learn`` holds.

    Tokens are the lower-cased words of a text and one end. Single tokens have add-one
    probabilities in which all unknown words share one place; longer states interpolate
    with the state below by Witten-Bell weights. ``block_bytes`` does not change the scores.
    Returns the other columns of ``df`` with

    * ``n_tokens``, ``n_known``: tokens, and those seen in training;
    * ``train_tokens``: tokens of all training texts;
    * ``base_score``, ``score``: log10 probability by token counts alone and by the model.

    A null text counts as empty and has the end token alone. A null ``learn`` counts as
    false. Repeated rows are scored, and learnt from, as often as they occur. Columns of
    ``df`` named like an output column are replaced.
    """
    made = [s.split()[0] for s in _SCORES.split(", ")] + ["train_tokens"]
    kept = df.select(*[F.col(f"`{c}`") for c in df.columns if c != text and c not in made])
    names = [f"c{i}" for i in range(len(kept.columns))]
    rows = df.select(
        *[F.col(f"`{c}`").alias(n) for c, n in zip(kept.columns, names)],
        F.col(text).alias("text"),
        F.coalesce(learn, F.lit(False)).alias("learn"),
    )
    total = blocks.text_bytes(rows)
    parts = max(1, total // (2 * block_bytes))
    dealt = blocks.in_blocks(rows, total, block_bytes)

    def words(batches):
        for table in blocks.slices(batches):
            stream, first = _tokens(table["text"])
            keys, counts = np.unique(stream, return_counts=True)
            yield from blocks.ask(0, keys, counts, parts, _WIDTH).to_batches()

    kinds, tokens = blocks.owned(rows.where("learn").select("text").mapInArrow(words, blocks.ASK), _WIDTH)

    def ask(block: int, table: pa.Table) -> pa.Table:
        keys, counts, _, _ = _questions(table, order)
        return blocks.ask(block, keys, counts, parts, _WIDTH)

    def ask_states(table: pa.Table, got: pa.Table) -> pa.Table:
        keys, _, levels, order_of = _questions(table, order)
        lead = _by_level(blocks.read_lead(got, keys, parts), order_of, levels)
        counts = [np.bincount(_states(levels, n)[lead[n]], minlength=len(levels[n - 1][0])) for n in range(1, order)]
        states, order_of = _state_keys(levels)
        return blocks.ask(table["block"][0].as_py(), states, np.concatenate([np.zeros(0, np.int64), *counts])[order_of], parts, _WIDTH)

    def score(table: pa.Table, got: pa.Table) -> pa.Table:
        keys, _, levels, order_of = _questions(table, order)
        of_states = np.asarray(got["of_states"]).astype(bool)
        totals = _by_level(blocks.read_answers(got.filter(pa.array(~of_states)), keys, parts), order_of, levels)
        states, order_of = _state_keys(levels)
        followers = _by_level(blocks.read_answers(got.filter(pa.array(of_states)), states, parts), order_of, levels[:-1]) if order > 1 else []
        base = np.log10((totals[0] + 1.0) / (tokens + kinds + 1.0))
        _, first = _tokens(table["text"])
        words = levels[0][1]
        known = (totals[0] > 0)[words]
        out = {n: table[n] for n in names}
        out["n_tokens"] = pa.array(np.diff(first), pa.int64())
        out["n_known"] = pa.array(np.add.reduceat(known.astype(np.int64), first[:-1]), pa.int64())
        out["base_score"] = pa.array(np.add.reduceat(base[words], first[:-1]))
        out["score"] = pa.array(_traverse(_automaton(levels, totals, followers, base), words, first, order))
        return pa.table(out)

    asked = blocks.per_block(dealt, ask, blocks.ASK)
    types = ", ".join(f"{n} {t}" for n, (_, t) in zip(names, kept.dtypes))
    counted = blocks.answers(asked, _WIDTH, lead=True)
    followers = blocks.answers(blocks.with_answers(dealt, counted, ask_states, blocks.ASK), _WIDTH)
    answered = counted.drop("lead").withColumn("of_states", F.lit(False)).union(followers.withColumn("of_states", F.lit(True)))
    scored = blocks.with_answers(dealt, answered, score, f"{types}, {_SCORES}" if types else _SCORES)
    return scored.select(
        *[F.col(n).alias(c) for n, c in zip(names, kept.columns)],
        "n_tokens",
        "n_known",
        F.lit(tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents by a model learnt from six sevenths of them; the rest is held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    docs = docs.withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    return score_texts(docs, ~F.col("held_out"))
