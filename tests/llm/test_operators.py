"""Each operator against a brute-force version or an exact round trip, on small tables with odd rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aevault.llm import blocks, bpe, decontaminate, grammar, jaccard, lines, passages, pieces, scoring, toxicity, vectors

_RANDOM = random.Random(5)
_WORDS = [a + b for a in ("ba", "lo", "ti", "Mu", "é") for b in ("ra", "n", "sto", "x", "li", "ü")]


def _text(n: int) -> str:
    return " ".join(_RANDOM.choice(_WORDS) for _ in range(n))


_BASE = _text(120)
_ITEM = " ".join(f"item{i}" for i in range(20))
TEXTS = [
    _BASE,
    _BASE,
    _BASE.replace(" ", "\n", 3),
    " ".join([*_BASE.split()[:110], *_text(10).split()]),
    _text(60) + " " + _ITEM + " " + _text(300),
    None,
    "",
    " \t\n",
    "one two",
    "One  two",
    _text(4000),
    "x" * 5000,
    "<|endoftext|> and ☃ 漢字 12's \x00 end",
]


def _documents(spark):
    rows = [(i + 1, t, "label", 7) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, _BASE, None, None)], "doc_id long, text string, score string, n_tokens int")


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def _shingles(text: str | None) -> set:
    words = _words(text)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _tokenizer(name: str) -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


def test_similar_texts_are_grouped_as_by_comparing_all_pairs(spark):
    sets = [_shingles(t) for t in TEXTS]
    want = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    want[i] = min(want[i], want[j])
    found = jaccard.link_similar_texts(_documents(spark), block_bytes=2000, group_texts=2).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found if r.doc_id} == {(i + 1, len(s), w + 1) for i, (s, w) in enumerate(zip(sets, want))}
    assert [r.component_id for r in found if r.doc_id is None] == [None]


def test_passages_go_where_a_smaller_id_holds_all_13_words(spark):
    first, want = {}, {}
    for i, text in enumerate(TEXTS, 1):
        words = (text or "").encode().split()
        gone = set()
        for at in range(len(words) - 12):
            if first.setdefault(tuple(words[at : at + 13]), i) < i:
                gone |= set(range(at, at + 13))
        want[i] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode())
    found = passages.drop_repeated_passages(_documents(spark), block_bytes=2000).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found if r.doc_id} == want
    assert [r.n_removed for r in found if r.doc_id is None] == [0]


def test_scores_add_up_and_follow_the_word_counts(spark):
    found = scoring.score_texts(_documents(spark), F.col("doc_id") < 5, block_bytes=2000).collect()
    counts = Counter(w for t in TEXTS[:4] for w in [*_words(t), None])
    total, kinds = sum(counts.values()), len(counts)
    assert len(found) == len(TEXTS) + 1
    for r in (r for r in found if r.doc_id):
        tokens = [*_words(TEXTS[r.doc_id - 1]), None]
        base = sum(np.log10((counts[t] + 1) / (total + kinds + 1)) for t in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), total)
        assert r.base_score == pytest.approx(base)
    learnt = next(r for r in found if r.doc_id == 1)
    assert learnt.score > learnt.base_score


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_are_those_of_the_written_out_model(spark, order):
    texts = {i + 1: [*_words(t), None] for i, t in enumerate(TEXTS)}
    grams = Counter(tuple(t[i - n : i]) for d, t in texts.items() if d < 12 for n in range(1, order + 1) for i in range(n, len(t) + 1))
    followers = Counter(g[:-1] for g in grams)
    total = sum(n for g, n in grams.items() if len(g) == 1)

    def chance(context: tuple, token) -> float:
        if not context:
            return (grams[(token,)] + 1) / (total + followers[()] + 1)
        lower, seen = chance(context[1:], token), followers[context]
        return (grams[(*context, token)] + seen * lower) / (grams[context] + seen) if seen else lower

    found = scoring.score_texts(_documents(spark).where("doc_id is not null"), F.col("doc_id") < 12, order=order, block_bytes=9000)
    want = {d: sum(np.log10(chance(tuple(t[max(0, i - order + 1) : i]), t[i])) for i in range(len(t))) for d, t in texts.items()}
    assert {r.doc_id: r.score for r in found.collect()} == pytest.approx(want)


@pytest.mark.parametrize("order", [2, 3])
def test_scores_are_the_same_for_one_block_and_many(spark, order):
    df = _documents(spark).where("doc_id is not null")
    one, many = ({r.doc_id: r.score for r in scoring.score_texts(df, F.lit(True), order=order, block_bytes=b).collect()} for b in (1 << 20, 500))
    assert many == pytest.approx(one)


def test_counts_above_four_bytes_are_added_up_whole(spark):
    keys = np.array([5, 1 << 40, 1 << 63], np.uint64)
    asked = [blocks.ask(b, keys, np.array([3_000_000_000, 7, n]), 2) for b, n in ((0, 1), (1, 1 << 33))]
    df = spark.createDataFrame([tuple(r.values()) for t in asked for r in t.to_pylist()], blocks.ASK)
    got = blocks.answers(df).where("block = 1").toArrow()
    assert blocks.read_answers(got, keys, 2).tolist() == [6_000_000_000, 14, (1 << 33) + 1]
    assert blocks.owned(df) == (3, 6_000_000_015 + (1 << 33))


def test_byte_bpe_gives_the_ids_and_texts_of_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    path = _tokenizer("byte_bpe_50k.json")
    known = Tokenizer.from_file(path)
    found = bpe.decode_texts(bpe.encode_texts(_documents(spark), path), path).collect()
    for r in found:
        ids = known.encode(r.text or "", add_special_tokens=False).ids
        assert (r.ids, r.decoded) == (ids, known.decode(ids, skip_special_tokens=False))
    small = bpe.ByteBpe(path, chunk_bytes=8).encode(pa.array(TEXTS))
    assert [x.tolist() for x in small] == [known.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def test_chunked_token_counts_equal_those_of_whole_texts(spark):
    path = _tokenizer("piece_bpe_32k.model")
    whole = pieces.load(path).count([t or "" for t in TEXTS])
    for chunk in (100, 50_000):
        found = pieces.count_tokens(_documents(spark), path, chunk=chunk, overlap=4).where("doc_id is not null").collect()
        assert {r.doc_id: r.n_tokens for r in found} == dict(enumerate(whole, 1))


def test_token_shards_hold_every_text_in_order(spark, tmp_path):
    from tokenizers import Tokenizer

    path = _tokenizer("word_bpe_49k.json")
    known = Tokenizer.from_file(path)
    grammar.write_token_shards(_documents(spark), path, str(tmp_path / "shards"), shard_bytes=3000)
    start = 0
    for r in sorted(grammar.read_token_shards(spark, str(tmp_path / "shards")).collect(), key=lambda r: r.doc_id or 0):
        ids = [*known.encode(TEXTS[r.doc_id - 1] or "" if r.doc_id else _BASE, add_special_tokens=False).ids, 1]
        assert (r.start, r.ids) == (start, ids)
        start += len(ids)


def test_any_span_of_a_grammar_can_be_read():
    ids = np.array([_RANDOM.choice([3, 3, 4, 5, 1]) for _ in range(3000)], np.int32)
    packed = grammar.Grammar.compress(ids, end=1)
    assert len(packed.symbols) < len(ids) / 2
    for start, stop in ((0, 3000), (17, 18), (100, 1234), (2990, 4000), (5, 5)):
        assert packed.read(start, stop).tolist() == ids[start:stop].tolist()


def test_test_items_are_found_inside_documents(spark):
    items = spark.createDataFrame([(1, _ITEM.upper()), (2, _text(30)), (3, "one two"), (4, None), (None, _ITEM)], "item_id long, text string")
    found = decontaminate.find_items(_documents(spark), items).collect()
    assert sorted(tuple(r) for r in found) == [(5, 1, 16, 16), (9, 3, 1, 1), (10, 3, 1, 1)]
    assert decontaminate.find_items(_documents(spark), items.limit(0)).count() == 0


def test_later_runs_of_lines_go_and_every_line_is_kept_once(spark):
    block = "\n".join(_text(12) for _ in range(8))
    texts = ["a short line\n" + block, block + "\n\nits own line", "a short line", None, "", block]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in lines.drop_repeated_lines(df).collect()}
    assert found == {0: (texts[0], 9, 0), 1: ("\nits own line", 9, 8), 2: (texts[2], 1, 0), 3: (None, 0, 0), 4: ("", 0, 0), 5: ("", 8, 8)}


def test_a_run_goes_though_an_earlier_text_holds_one_of_its_lines(spark):
    texts, want = [], []
    for _ in range(12):  # whichever line has the smallest fingerprint
        common, before, after = _text(15), _text(20), _text(20)
        passage = "\n".join([before, common, after])
        texts += [common, passage, passage]
        want += [common, f"{before}\n{after}", ""]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: r.text for r in lines.drop_repeated_lines(df).collect()}
    assert found == dict(enumerate(want))


def test_lines_go_exactly_where_a_run_of_12_words_occurred_before(spark):
    stock = [_text(n) for n in (1, 2, 3, 5, 5, 6, 8, 11, 12, 13, 30)] + ["  "]
    texts = ["\n".join(_RANDOM.choice([*stock, _text(4)]) for _ in range(_RANDOM.randrange(1, 9))) for _ in range(60)]
    seen, want = set(), {}
    for i, text in enumerate(texts):
        parts, gone = text.split("\n"), set()
        for a in range(len(parts)):
            for b in range(a + 1, len(parts) + 1):
                run = tuple(parts[a:b])
                if len(" ".join(run).split()) >= 12:
                    gone |= set(range(a, b)) if run in seen else set()
                    seen.add(run)
        want[i] = "\n".join(p for k, p in enumerate(parts) if k not in gone)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert {r.doc_id: r.text for r in lines.drop_repeated_lines(df).collect()} == want


def test_toxicity_of_texts_not_seen_in_training(spark):
    texts = [_text(40) + (" dreadful" if i % 4 == 0 else "") for i in range(240)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(160)] + [(5, None), (None, 1)], "doc_id long, toxic int")
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(df, toxicity.fit_toxicity(df, labels)).collect()}
    assert all((found[i] >= 0.3) == (i % 4 == 0) for i in range(160, 240))
    assert found[900] == found[901] < 0.3
    assert toxicity.fit_toxicity(df, labels.limit(0)).score(pa.array(["x"]))[0] == pytest.approx(0.5)


def test_vector_links_equal_those_of_all_pairs(spark):
    rng = np.random.default_rng(3)
    centre = rng.normal(size=(6, 8))
    points = [(centre[i % 6] + rng.normal(size=8) * 0.12).tolist() for i in range(120)] + [[0.0] * 8, None, [float("nan")] * 8, [None] * 8, []]
    rows = [(i, p, None if i == 7 else i % 2) for i, p in enumerate(points)] + [(500, points[0], 0)]
    found = {r.vec_id: r for r in vectors.link_near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), cell_vectors=16).collect()}
    sound = [(i, np.array(p) / np.linalg.norm(p), label) for i, p, label in rows if label is not None and (i < 120 or i == 500)]
    root = {i: i for i, *_ in rows}
    links = Counter()
    near = [(i, j) for i, p, a in sound for j, q, b in sound if i != j and a == b and p @ q >= 0.98]
    for i, _ in near:
        links[i] += 1
    for _ in rows:
        for i, j in near:
            root[i] = min(root[i], root[j])
    assert {i: (r.n_links, r.component_id, r.kept) for i, r in found.items()} == {i: (links[i], root[i], root[i] == i) for i in root}
    assert near


@pytest.mark.parametrize("recall", [0.999, 1.0])
def test_searches_of_a_fine_grid_find_the_links_that_comparing_all_pairs_finds(spark, recall):
    rng = np.random.default_rng(2)
    points = np.repeat(rng.normal(size=(500, 32)), 4, axis=0) + rng.normal(size=(2000, 32)) * 0.1
    rows = [(i, p.tolist(), "a") for i, p in enumerate(points)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")
    found = {r.vec_id: r.n_links for r in vectors.link_near_vectors(df, recall=recall, cell_mean=1).collect()}
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    want = (points @ points.T >= 0.98).sum(1) - 1
    assert want.sum() > 1000
    assert all(found[i] <= n for i, n in enumerate(want))
    assert sum(found.values()) >= (0.99 if recall < 1 else 1) * want.sum()


def test_the_share_of_vectors_compared_falls_as_the_grid_grows():
    rng = np.random.default_rng(3)
    points = rng.normal(size=(4000, 32))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    shares = []
    for size in (8, 32, 128):
        books = vectors.codebook(points[:, :16], size), vectors.codebook(points[:, 16:], size)
        home, cells = vectors.visits(points, books, vectors.search_radius(points, books, 0.98, 0.999))
        held = np.bincount(home, minlength=size * size)
        shares.append(np.mean([held[c].sum() for c in cells]) / len(points))
    assert shares[0] > 2 * shares[1] > 4 * shares[2]


@pytest.mark.parametrize("work", [jaccard.link_similar_texts, passages.drop_repeated_passages, lines.drop_repeated_lines, lambda d: scoring.score_texts(d, F.lit(True))])
def test_empty_tables_give_empty_results(spark, work):
    assert work(_documents(spark).limit(0)).count() == 0
