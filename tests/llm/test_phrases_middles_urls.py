"""Phrases, fill-in-the-middle texts and URL filters against brute-force versions; all input is made up."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aevault.llm import blocks, bpe, collocations, decontaminate, middle, urls

_RANDOM = random.Random(11)


def _phrases(rows, least, top):
    """Phrases by counting all word sequences of the corpus in one place."""
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(w)
            counts[lang].update(tuple(w[i : i + n]) for n in (1, 2, 3) for i in range(len(w) - n + 1))
    out = []
    for lang, f in counts.items():
        found = []
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        for p, a in frequent.items():
            if any(100 * b >= 50 * a for q, b in frequent.items() if len(q) > len(p) and p in (q[:2], q[1:])):
                continue
            score, _, left, right = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, words[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def test_phrases_equal_counting_in_one_place(spark):
    words = ["New", "york", "CITY", "é", "of", "the", "a.b", "x;y", "\x0b", "—"]
    texts = [" ".join(_RANDOM.choices(words, k=40)) + _RANDOM.choice(["", "\n", "\t", "?"]) for _ in range(60)]
    rows = [(t, _RANDOM.choice(["en", "de", None])) for t in texts] + [("new york city " * 300, "en"), (None, "fr"), ("", None), (" \t", "de")] + [(texts[0], "en")] * 20
    df = spark.createDataFrame([(i, t, lang, 0) for i, (t, lang) in enumerate(rows)], "doc_id long, text string, lang string, rank int")
    want = _phrases(rows, 10, 10)
    assert len(want) == 30
    for block in (1000, 1 << 20):
        got = collocations.mine_phrases(df, top=10, block_bytes=block)
        assert sorted(tuple(r) for r in got.collect()) == want
    assert collocations.mine_phrases(df.limit(0)).count() == 0


def test_scores_stay_exact_beyond_64_bits(spark):
    words = pa.table({"text": ["a b"], "lang": ["en"]})
    stripes = collocations._Stripes(words, 3)
    assert [len(p) for p in stripes.phrases] == [2, 1, 0]
    row = spark.createDataFrame([(3_000_000_007, 3_000_000_009, 3_000_000_011)], "a long, l long, r long")
    product = "1000000BD * CAST(a AS DECIMAL(15, 0)) * CAST(a AS DECIMAL(15, 0))"
    got = row.selectExpr(f"{product} div (CAST(l AS DECIMAL(15, 0)) * CAST(r AS DECIMAL(15, 0))) AS s").first().s
    assert got == 1000000 * 3_000_000_007**2 // (3_000_000_009 * 3_000_000_011)


MIDDLES = [None, "", "\n", "a", "a\n", "ä\n€uro\n𝄞 clef\nlast", "\n\n\n", "holds <S> a mark\nx", "é" * 5000 + "\n" + "z" * 5000, "x\r\ny\n" * 50]


@pytest.mark.parametrize("unit", ["line", "char"])
def test_middles_are_cut_between_units_and_restored(spark, unit):
    rows = [(None if i == 3 else i * 7, t, "old") for i, t in enumerate(MIDDLES * 6)]
    df = spark.createDataFrame(rows, "doc_id long, text string, form string")
    moved = middle.move_middles(df, unit=unit, percent=80).withColumn("again", middle.restored())
    forms = set()
    for r in moved.collect():
        text = r.text or ""
        units = re.findall(r"[^\n]*\n|[^\n]+", text) if unit == "line" else list(text)
        digest = hashlib.sha256(f"7:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
        a, b = sorted(x % (len(units) + 1) for x in h[:2])
        p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        form = "plain" if not text or "<S>" in text or h[2] % 100 >= 80 else "spm" if h[3] % 100 < 50 else "psm"
        output = {"plain": text, "psm": f"<P>{p}<S>{s}<M>{m}", "spm": f"<S>{s}<P>{p}<M>{m}"}[form]
        lengths = (None, None) if form == "plain" else (len(p), len(m))
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.again) == (len(units), form, *lengths, output, text)
        forms.add(form)
    assert forms == {"plain", "psm", "spm"}
    assert middle.move_middles(df.limit(0)).count() == 0


def test_cuts_convert_between_characters_and_bytes():
    text = "".join(_RANDOM.choice("aé€𝄞 ") for _ in range(500))
    wide = middle.WideCharacters(np.frombuffer(text.encode(), np.uint8))
    cuts = np.arange(len(text) + 1)
    places = np.array([len(text[:c].encode()) for c in cuts])
    assert (wide.bytes(cuts) == places).all() and (wide.characters(places) == cuts).all()


def _pages(spark, rows):
    return spark.createDataFrame([(i, u, "kept") for i, u in enumerate(rows)], "page_id long, url string, extra string")


def test_written_rules_decide_by_host_and_path(spark):
    cases = {
        "https://A.Example.NET/en/x?q=/fr/": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://net": ("net", "", None, None),
        "net/": ("", "", None, None),
        "x://www.example.com/de/#a": ("www.example.com", "/de/", "example.com/de/", "block"),
        "http://a.org/fr/http://b.net/": ("a.org", "/fr/http://b.net/", "org/fr/", "allow"),
        "http://planet/": ("planet", "/", None, None),
        "://?x": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    got = {r.url: r for r in urls.judge_urls(_pages(spark, [*cases, *cases])).collect()}
    for url, (host, path, rule, verdict) in cases.items():
        assert tuple(got[url])[3:6] == (host, path, rule), url
        assert got[url].verdict == verdict if verdict else got[url].verdict in ("allow", "block")
    assert got[None].extra == "kept"


def test_learnt_rules_decide_the_rest(spark):
    # Pages on pills are always blocked where rules decide, pages on news always allowed.
    hosts = [f"http://s{i}.{h}" for i in range(40) for h in ("net/buy/pills/{}", "example.net/en/news/{}")]
    known = [h.format(i) for i, h in enumerate(hosts)]
    new = ["http://one.example.info/pills/1", "http://two.example.info/news/2", "http://three.info/other"]
    out = urls.judge_urls(_pages(spark, known + new))
    assert [r.verdict for r in out.where(F.col("url").isin(new)).orderBy("page_id").collect()] == ["block", "allow", "allow"]
    assert out.count() == len(known + new)
    assert urls.judge_urls(_pages(spark, new)).where("verdict = 'allow'").count() == 3
    assert urls.judge_urls(_pages(spark, new).limit(0)).count() == 0


def test_long_white_space_encodes_as_the_library_does():
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    library, own = Tokenizer.from_file(path), bpe.load(path)
    n = 3_000_000
    mixed = "".join(_RANDOM.choices(" \n\t\r", k=n))
    for text in (" " * n, "\n" * n, f"word{' ' * n}b c", f"a b c\n{mixed}", mixed + "end of it"):
        assert own.encode(pa.array([text]))[0].tolist() == library.encode(text, add_special_tokens=False).ids


def test_chunks_are_kept_across_calls_within_a_bound(monkeypatch):
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    monkeypatch.setattr(bpe, "_KEPT_BYTES", 20_000)
    own = bpe.ByteBpe(path, chunk_bytes=64)
    texts = [" ".join(_RANDOM.choices(["alpha", "beta's", "12", "ü", "gamma", "."], k=400)) for _ in range(30)]
    for text in texts + texts:
        assert own.encode(pa.array([text]))[0].tolist() == library.encode(text, add_special_tokens=False).ids
        assert own.kept <= 20_000 + 300


def test_pieces_of_a_large_group_are_spread_by_all_keys(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.range(100).selectExpr("id % 2 AS g", "id % 7 AS piece")
        joined = rows.join(spark.range(2).withColumnRenamed("id", "g"), "g")
        plan = blocks.spread_groups(joined, "g", "piece").applyInArrow(lambda t: t, "g long, piece long")._jdf.queryExecution().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert re.search(r"hashpartitioning\(g#\d+L?, piece#\d+L?", plan)


def test_short_items_are_found_by_their_whole_word_sequence(spark):
    words = [f"w{i}" for i in range(40)]
    texts = [" ".join(_RANDOM.choices(words, k=n)) for n in (3, 30, 200, 2000)] + [None, ""]
    long = texts[3].split()
    items = [" ".join(long[i : i + n]).upper() for n in range(1, 7) for i in _RANDOM.sample(range(1900), 20)] + ["w1 unseen", "", None]
    found = decontaminate.find_items(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    )
    got = {(r.doc_id, r.item_id): (r.n_shingles, r.n_found) for r in found.collect()}
    want = {
        (d, i): (2, 2) if len(item.split()) == 6 else (1, 1)
        for d, text in enumerate(texts) for i, item in enumerate(items) if text and item and f" {item.lower()} " in f" {text} "
    }
    assert got == want
