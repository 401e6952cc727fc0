"""Properties: keys are exactly 1..N in order for any input, the join size computed
from per-key counts equals the real join, and repairs and cleansing are idempotent."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from aevault.operators.checks import relationship
from aevault.operators.cleanse import cleanse_events
from aevault.operators.keys import add_surrogate_key
from aevault.plans import drug, vaccine
from aevault.sources.raw import read_raw
from tests.helpers import bag, rows_of

ROWS = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(-3, 3)), st.one_of(st.none(), st.sampled_from(["a", "b", "", "B"]))),
    max_size=60,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, parts=st.integers(1, 5))
def test_keys_equal_row_number_for_any_rows(spark, rows, parts):
    df = spark.createDataFrame(rows, "a int, b string").repartition(parts)
    keyed = add_surrogate_key(df, "k", ["a"])
    w = Window.orderBy(F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first())
    expected = df.withColumn("k", F.row_number().over(w).cast("bigint")).select("k", "a", "b")
    assert bag(keyed.collect()) == bag(expected.collect())


def test_join_size_equals_the_real_join(spark, small_root):
    symptoms = read_raw(spark, small_root, "vax_symptoms").select("vaers_id")
    doses = read_raw(spark, small_root, "vax_doses").select("vaers_id")
    computed = relationship(symptoms, doses, "vaers_id").first().join_rows
    assert computed == symptoms.join(doses, "vaers_id").count()


def test_repairs_and_cleansing_are_idempotent_on_real_tables(spark, small_root):
    demo = read_raw(spark, small_root, "drug_demo")
    once = drug.repaired_demo(demo)
    assert rows_of(drug.repaired_demo(once)) == rows_of(once)
    clean = vaccine.clean_events(read_raw(spark, small_root, "vax_reports"))
    assert rows_of(cleanse_events(clean)) == rows_of(clean)
