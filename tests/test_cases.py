"""Analyses of drug cases on rows written by hand, made up for the tests."""

from __future__ import annotations

import math
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from aevault.operators.compare import commonest
from aevault.operators.pairs import pairs_within
from aevault.plans import cases
from tests.builders import raw
from tests.helpers import rows_of

EVENT = {"event_dt": 20180302, "age": 40, "age_cod": "YR", "sex": "F", "occr_country": "US"}


def _demo(spark, rows):
    """One version per case unless ``primaryid`` is given; each row twice."""
    full = [{"caseversion": 1, "primaryid": r["caseid"] * 10 + 1, **r} for r in rows]
    return raw(spark, "drug_demo", full + full)


def _lines(spark, rows):
    return raw(spark, "drug_lines", [dict(zip(("primaryid", "drug_seq", "role_cod", "prod_ai"), r)) for r in [*rows, *rows]])


def _reactions(spark, rows):
    return raw(spark, "drug_reactions", [{"primaryid": p, "pt": t} for p, t in [*rows, *rows]])


def test_duplicate_cases_agree_in_all_columns_and_share_a_drug_and_a_reaction(spark):
    demo = _demo(spark, [
        {"caseid": 3, **EVENT}, {"caseid": 1, **EVENT}, {"caseid": 2, **EVENT},
        {"caseid": 4, **EVENT, "age": None}, {"caseid": 5, **EVENT, "event_dt": 201803}, {"caseid": 6, **EVENT, "sex": "UNK"},
        {"caseid": 7, **EVENT, "event_dt": 201803}, {"caseid": 8, **EVENT, "age": None}, {"caseid": 9, **EVENT, "sex": "UNK"},
        # An older version that matches does not count.
        {"caseid": 10, **EVENT}, {"caseid": 10, "primaryid": 102, "caseversion": 2, **EVENT, "age": 41},
    ])
    ids = [*range(11, 101, 10), 101, 102]
    lines = _lines(spark, [(i, 1, "PS", "A") for i in ids] + [(i, 2, "SS", "B") for i in (11, 21)] + [(31, 3, "C", "B")])
    reactions = _reactions(spark, [(i, "Rash") for i in ids if i != 21] + [(11, "Pain"), (21, "Pain"), (31, "Pain")])
    assert rows_of(cases.duplicate_cases(demo, lines, reactions)) == [(1, 2, 2, 1), (1, 3, 1, 2), (2, 3, 1, 1)]


def test_a_block_with_a_third_of_the_rows_is_split_and_keeps_every_pair(spark):
    blocks = [7 if i % 3 == 0 else i for i in range(120)] + [None, None]
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(blocks)], "id long, block long")
    want = sorted((i, j) for i, j in combinations(range(120), 2) if blocks[i] == blocks[j])
    pairs = pairs_within(rows, ["block"], "id", slice_rows=5)
    assert sorted(tuple(sorted((r.a.id, r.b.id))) for r in pairs.collect()) == want
    plan = pairs._jdf.queryExecution().toString()
    assert "i#" in plan and "j#" in plan


def test_interaction_of_two_ingredients(spark):
    # A and B alone seldom come with Rash; together they always do.
    named = {i: "AB" for i in range(1, 5)} | {i: "A" for i in range(5, 15)} | {i: "B" for i in range(15, 25)} | {i: "C" for i in range(25, 45)}
    demo = _demo(spark, [{"caseid": i, **EVENT} for i in named])
    lines = _lines(spark, [(i * 10 + 1, n, "C", a) for i, drugs in named.items() for n, a in enumerate(drugs)])
    rash = [1, 2, 3, 4, 5, 15, 16, 25]
    reactions = _reactions(spark, [(i * 10 + 1, "Rash") for i in rash] + [(11, "Pain"), (21, "Pain")])
    row, = cases.interaction_signal(demo, lines, reactions).collect()
    o0, oa, ob = (p / (1 - p) for p in (1 / 20, 1 / 10, 2 / 10))
    expected = 4 * (1 - 1 / (max(o0, oa) + max(o0, ob) - o0 + 1))
    omega = math.log2(4.5 / (expected + 0.5))
    assert tuple(row)[:4] == ("A", "B", "Rash", 4)
    assert tuple(row)[4:7] == pytest.approx((expected, omega, omega - 1.96 / (math.log(2) * 2)))
    assert row.signal
    # Where one ingredient alone always comes with the reaction, all joint reports are expected.
    always = _reactions(spark, [(i * 10 + 1, "Rash") for i in range(1, 15)])
    assert cases.interaction_signal(demo, lines, always).first().expected == 4.0


def test_pairs_of_ingredients_are_counted_as_numbers(spark):
    demo = _demo(spark, [{"caseid": 1, **EVENT}])
    signal = cases.interaction_signal(demo, _lines(spark, [(11, 1, "C", "A"), (11, 2, "C", "B")]), _reactions(spark, [(11, "Rash")]), min_reports=1)
    assert [tuple(r)[:4] for r in signal.collect()] == [("A", "B", "Rash", 1)]
    assert "hashpartitioning(ingredient" not in signal._jdf.queryExecution().executedPlan().toString()


def test_drug_names_are_standardized_until_nothing_changes(spark):
    spellings = {
        "Zelamab®": "ZELAMAB", " zelamab.": "ZELAMAB", "ZELAMAB 20 MG": "ZELAMAB", "Zelamab 2.5 mg. 20 mg .": "ZELAMAB",
        "zela \t mab": "ZELA MAB", "20 MG": "20 MG", "x20 mg": "X20 MG", "X.5 MG": "X.5 MG", "™.": "", "é 5 MG": "É",
    }
    rows = [(1, 1, "PS", "B"), (1, 1, "PS", "A"), (1, 1, "PS", None)]
    lines = raw(spark, "drug_lines", [{"drugname": n, "prod_ai": r[3]} for n in spellings for r in rows] + [{"drugname": None}, {"drugname": "none known"}])
    got = {r.drugname: (r.rows, r.standard_name, r.ingredient) for r in cases.match_names(lines).collect()}
    assert got == {n: (3, s, "A") for n, s in spellings.items()} | {"none known": (1, "NONE KNOWN", None)}
    again = spark.createDataFrame([(s,) for s in spellings.values()], "s string")
    assert again.where(cases.standard_name("s") != F.col("s")).count() == 0


def test_safety_profile_counts_cases_and_breaks_ties_by_name(spark):
    demo = _demo(spark, [{"caseid": i} for i in (1, 2, 3)])
    lines = _lines(spark, [(11, 1, "PS", "A"), (11, 2, "SS", "A"), (11, 3, "C", "B"), (21, 1, "PS", "A"), (31, 1, "PS", None), (99, 1, "PS", "A")])
    reactions = _reactions(spark, [(11, "Rash"), (21, "Pain"), (99, "Fever")])
    outcomes = raw(spark, "drug_outcomes", [{"primaryid": p, "outc_cod": o} for p, o in [(11, "DE"), (11, "DE"), (11, "HO"), (21, "HO"), (31, "OT")]])
    uses = [(11, 3, "Cough"), (11, 1, "Gout"), (11, 2, "Gout"), (21, 1, "Acne"), (21, 1, cases.UNKNOWN_INDICATION), (31, 1, cases.UNKNOWN_INDICATION)]
    indications = raw(spark, "drug_indications", [dict(zip(("primaryid", "indi_drug_seq", "indi_pt"), u)) for u in uses])
    got = rows_of(cases.safety_profile(demo, lines, reactions, outcomes, indications))
    assert got == [("A", 2, 1, 2, 0, 0, "Pain", "Acne"), ("UNKNOWN", 1, 0, 0, 0, 0, None, None)]


def test_commonest_value_ignores_nulls(spark):
    df = spark.createDataFrame([(1, "b"), (1, "b"), (1, "a"), (1, None), (1, None), (1, None), (2, None)], "g int, v string")
    assert rows_of(commonest(df, ["g"], "v", "top")) == [(1, "b")]
