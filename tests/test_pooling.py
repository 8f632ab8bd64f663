"""Pooled group means against integration over mu, tau and theta.  All scores are made up for the test."""

from __future__ import annotations

import math

import pytest

from statemood.operators.pooling import pooled_means


def group(name: str, mean: float, error: float) -> list[tuple[str, float]]:
    """Two scores with this mean and standard error."""
    return [(name, mean - error), (name, mean + error)]


def test_three_groups_with_equal_errors(spark):
    rows = group("A", 0.0, 0.1) + group("B", 0.1, 0.1) + group("C", 0.3, 0.1) + [("ONE", 5.0), ("NONE", None), ("SAME", 1.0), ("SAME", 1.0)]
    found = {r["state"]: r for r in pooled_means(spark.createDataFrame(rows, "state string, score double")).collect()}
    assert [found[s]["pooled_mean"] for s in "ABC"] == pytest.approx([0.0332, 0.1083, 0.2585], abs=2e-4)
    assert [found[s]["rank"] for s in "ABC"] == [3, 2, 1]
    for name, n, mean in (("ONE", 1, 5.0), ("NONE", 0, None), ("SAME", 2, 1.0)):
        assert tuple(found[name]) == (name, n, mean, None, None, None)
    few = pooled_means(spark.createDataFrame(rows[:4], "state string, score double")).collect()
    assert len(few) == 2 and all(r["pooled_mean"] is r["rank"] is None for r in few)


def test_means_far_apart_stay_and_uncertain_ones_move(spark):
    rows = [row for i in range(8) for row in group(f"G{i}", i / 10, 0.001)] + group("LOOSE", 9.0, 3.0)
    found = {r["state"]: r for r in pooled_means(spark.createDataFrame(rows, "state string, score double")).collect()}
    assert all(found[f"G{i}"]["pooled_mean"] == pytest.approx(i / 10, abs=1e-4) for i in range(8))
    assert found["G3"]["pooled_sd"] == pytest.approx(0.001, rel=0.01)
    assert 0.35 < found["LOOSE"]["pooled_mean"] < 0.6 and not math.isnan(found["LOOSE"]["pooled_sd"])
