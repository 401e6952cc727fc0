"""The screening flag on report counts made up for the test."""

from __future__ import annotations

from aevault.operators.signal import disproportionality


def test_an_event_reported_only_with_one_exposure_is_a_signal(spark):
    exposures = spark.createDataFrame([(i, "A" if i < 40 else "B") for i in range(800)], "report long, drug string")
    events = spark.createDataFrame([(i, "rash" if i < 40 else "fever") for i in range(800)], "report long, term string")
    found = {(r.drug, r.term): r for r in disproportionality(exposures, events, "drug", "term").collect()}
    assert found["A", "rash"].prr is None and found["A", "rash"].chi_square == 800
    assert found["A", "rash"].signal
