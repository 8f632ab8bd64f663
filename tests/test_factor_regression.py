"""Least squares on several factors against a direct solution.  All rows are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from statemood.operators.factors import least_squares
from statemood.plans import scores


def test_as_by_direct_solution(spark):
    rng = np.random.default_rng(3)
    x = np.stack([rng.normal(2000, 300, 40), rng.normal(0.1, 0.02, 40)], axis=1)
    y = 3 + 0.002 * x[:, 0] - 5 * x[:, 1] + rng.normal(0, 0.3, 40)
    rows = [(float(c), float(a), float(b)) for c, (a, b) in zip(y, x, strict=True)] + [(None, 1.0, 2.0), (1.0, None, 2.0)]
    table = spark.createDataFrame(rows, "y double, a double, b double")
    found = {r["term"]: r for r in least_squares(table, "y", ["a", "b"]).collect()}
    design = np.column_stack([np.ones(40), x])
    beta, (left,), *_ = np.linalg.lstsq(design, y, rcond=None)
    errors = np.sqrt(left / 37 * np.diag(np.linalg.inv(design.T @ design)))
    for term, coefficient, error in zip(("intercept", "a", "b"), beta, errors, strict=True):
        r = found[term]
        assert (r["n"], r["coefficient"], r["std_error"]) == (40, pytest.approx(coefficient, rel=1e-6), pytest.approx(error, rel=1e-6))
        assert r["t_value"] == pytest.approx(coefficient / error, rel=1e-6)
        assert r["r_squared"] == pytest.approx(1 - left / ((y - y.mean()) ** 2).sum(), rel=1e-6)
        t = np.abs(rng.standard_t(37, 200_000))
        assert r["p_value"] == pytest.approx((t > abs(r["t_value"])).mean(), abs=0.005)


def test_without_an_answer(spark):
    dependent = [(float(i % 5), float(i), 2.0 * i + 1) for i in range(10)]
    for rows in (dependent, dependent[:3], []):
        found = least_squares(spark.createDataFrame(rows, "y double, a double, b double"), "y", ["a", "b"]).collect()
        assert [(r["term"], r["n"], r["coefficient"], r["p_value"]) for r in found] == [
            (term, len(rows), None, None) for term in ("intercept", "a", "b")]
    equal = spark.createDataFrame([(1.0, float(i), float(i * i)) for i in range(9)], "y double, a double, b double")
    assert all(r["t_value"] is r["p_value"] is r["r_squared"] is None for r in least_squares(equal, "y", ["a", "b"]).collect())


def test_job_has_a_row_per_term(spark, medium):
    rows = scores.factor_regression(spark, medium).collect()
    assert len(rows) == 7 and len({r["n_states"] for r in rows}) == 1 and all(0 <= r["p_value"] <= 1 for r in rows)
