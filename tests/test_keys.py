"""Surrogate keys: exactly 1..N in the declared order under any partitioning."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from aevault.operators import keys
from aevault.operators.keys import add_surrogate_key, attach_key, build_dimension, rows_listed, sized_for_broadcast
from tests.helpers import bag


def _numbered(df, order):
    w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return df.withColumn("k", F.row_number().over(w).cast("bigint"))


def test_keys_equal_a_global_row_number(spark):
    base = spark.range(0, 3000).select(
        (F.col("id") % 13).alias("a"),
        F.when(F.col("id") % 7 == 0, None).otherwise(F.col("id") % 5).alias("b"),
        F.when(F.col("id") % 11 == 0, None).otherwise(F.concat(F.lit("s"), (F.col("id") % 3).cast("string"))).alias("c"),
    )
    nulls = spark.createDataFrame([(None, None, None)] * 4, "a long, b long, c string")
    df = base.unionByName(nulls)
    expected = bag(_numbered(df, ["a", "b", "c"]).select("k", "a", "b", "c").collect())
    for parts in (1, 3, 17):
        keyed = add_surrogate_key(df.repartition(parts), "k", ["a"])
        assert keyed.columns == ["k", "a", "b", "c"]
        assert bag(keyed.collect()) == expected


def test_hot_value_and_copies_are_numbered_exactly(spark):
    hot = spark.range(0, 5000).select(F.lit(1).alias("a"), F.lit("same").alias("b"))
    rest = spark.range(0, 500).select(F.col("id").alias("a"), F.lit("x").alias("b"))
    df = hot.unionByName(rest)
    keys = sorted(r.k for r in add_surrogate_key(df, "k", ["a"]).collect())
    assert keys == list(range(1, 5501))


def test_empty_input_gives_no_keys(spark):
    df = spark.createDataFrame([], "a long")
    assert add_surrogate_key(df, "k", ["a"]).count() == 0


def test_dimension_counts_null_as_a_value_and_lookup_never_matches_it(spark):
    facts = spark.createDataFrame([("b",), (None,), ("a",), ("b",)], "name string")
    dim = build_dimension(facts, ["name"], "id")
    assert [tuple(r) for r in dim.orderBy("id").collect()] == [(1, None), (2, "a"), (3, "b")]
    joined = attach_key(facts, dim, {"name": "name"}, "id").orderBy(F.col("name").asc_nulls_first()).collect()
    assert [(r.name, r.id) for r in joined] == [(None, None), ("a", 2), ("b", 3), ("b", 3)]


def test_key_plan_numbers_checkpointed_rows_and_ranks_only_partition_sizes(spark):
    df = spark.range(0, 1000).select((F.col("id") % 10).alias("a"), F.col("id").alias("b"))
    keyed = add_surrogate_key(df, "k", ["a"])
    keyed.collect()
    plan = keyed._jdf.queryExecution().executedPlan().toString()
    rows_side, _, sizes_side = plan.partition("BroadcastExchange")
    assert "Scan ExistingRDD" in rows_side and "Window" not in rows_side
    assert "Window" in sizes_side


def test_lookup_beyond_the_broadcast_bound_gives_the_same_rows(spark):
    facts = spark.createDataFrame([("b", 1), (None, 2), ("a", 3), ("b", 4), ("c", 5)], "name string, v long")
    dim = build_dimension(facts.select("name"), ["name"], "id")
    small = attach_key(facts, dim, {"name": "name"}, "id", max_broadcast_rows=100)
    large = attach_key(facts, dim, {"name": "name"}, "id", max_broadcast_rows=1)
    assert bag(small.collect()) == bag(large.collect())
    # The dimension's own plan broadcasts its partition offsets; only the checked path
    # adds a broadcast of the dimension itself.
    def hints(df):
        return df._jdf.queryExecution().logical().toString().count("strategy=broadcast")

    assert hints(small) == hints(large) + 1


def test_a_table_beyond_the_broadcast_bound_is_not_broadcast_for_its_small_files(spark):
    ids = spark.range(0, 100)
    joined = spark.range(0, 50).join(sized_for_broadcast(ids, max_rows=10), "id", "left_semi")
    assert joined.count() == 50
    assert "BroadcastHashJoin" not in joined._jdf.queryExecution().executedPlan().toString()


def test_wide_rows_are_counted_whole_only_if_one_has_very_many_copies(spark, monkeypatch):
    values = [F.when(F.col("id") % 7 != i, F.col("id") % (i + 2)).alias(f"c{i}") for i in range(8)]
    df = spark.range(0, 400).select(*values).union(spark.range(0, 30).select(*[F.lit(1)] * 8))
    expected = bag(_numbered(df, df.columns).select("k", *df.columns).collect())
    counted = []
    numbered = keys._numbered_copies
    monkeypatch.setattr(keys, "_numbered_copies", lambda rows: counted.append(rows) or numbered(rows))
    assert bag(add_surrogate_key(df, "k", ["c0"]).collect()) == expected
    assert not counted
    monkeypatch.setattr(keys, "_CHUNK", 20)
    assert bag(add_surrogate_key(df, "k", ["c0"]).collect()) == expected
    assert len(counted) == 1


def test_listed_rows_stay_where_they_are_if_few_others_are_left_out(spark):
    rows = spark.createDataFrame([(i, "x") for i in (1, 1, 2, 3, None)], "id long, text string")
    listed = spark.createDataFrame([(1,), (3,), (9,), (None,)], "id long")
    for most in (0, 1):
        assert bag(rows_listed(rows, listed, "id", max_ids=most).collect()) == [(1, "x"), (1, "x"), (3, "x")]
    assert "hashpartitioning" not in rows_listed(rows, listed, "id")._jdf.queryExecution().executedPlan().toString()


def test_sizes_are_measured_without_gathering_rows(spark, monkeypatch):
    df = spark.range(10)
    limit, taken = type(df).limit, []
    monkeypatch.setattr(type(df), "limit", lambda self, n: taken.append(n) or limit(self, n))
    assert "broadcast" in sized_for_broadcast(df, max_rows=10)._jdf.queryExecution().logical().toString()
    assert "broadcast" not in sized_for_broadcast(df, max_rows=9)._jdf.queryExecution().logical().toString()
    assert set(taken) == {1}
