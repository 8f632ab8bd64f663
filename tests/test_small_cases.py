"""Hand-computed cases for the edge rules of the statistics operators."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from statemood.functions.formatting import signif
from statemood.operators import chains, factors, inference
from statemood.operators.charts import choropleth_classes
from statemood.operators.order_stats import hdi, quantile_columns

THREE_GROUPS = [("A", 1.0), ("A", 2.0), ("A", 3.0), ("B", 4.0), ("B", 5.0), ("B", 6.0),
                ("C", 7.0), ("C", 8.0), ("C", 9.0)]


def frame(spark, rows, schema="state string, score double"):
    return spark.createDataFrame(rows, schema)


def test_kruskal_wallis_three_groups(spark):
    r = inference.kruskal_wallis(frame(spark, THREE_GROUPS)).first()
    assert r.h == pytest.approx(7.2)
    assert r.df == 2 and r.k == 3 and r.n == 9
    assert r.p_value == pytest.approx(0.027324, abs=1e-6)


def test_kruskal_wallis_ties(spark):
    rows = [("A", 0.0), ("A", 0.0), ("A", 1.0), ("B", 0.0), ("B", 1.0), ("B", 2.0)]
    assert inference.kruskal_wallis(frame(spark, rows)).first().h == pytest.approx(0.888889, abs=1e-6)


def test_kruskal_wallis_all_tied_is_null(spark):
    rows = [("A", 1.0), ("A", 1.0), ("B", 1.0)]
    r = inference.kruskal_wallis(frame(spark, rows)).first()
    assert r.h is None and r.p_value is None


def test_kruskal_unchanged_by_monotone_transform(spark):
    df = frame(spark, THREE_GROUPS + [("C", 2.0), ("A", 8.0)])
    h1 = inference.kruskal_wallis(df).first().h
    h2 = inference.kruskal_wallis(df.withColumn("score", F.exp("score") * 3 + 1)).first().h
    assert h1 == pytest.approx(h2)


def test_kruskal_pairwise_critical_gap(spark):
    rows = {(r.state_a, r.state_b): r for r in inference.kruskal_pairwise(frame(spark, THREE_GROUPS)).collect()}
    assert rows[("A", "C")].critical_diff == pytest.approx(5.353102, abs=1e-6)
    assert rows[("A", "C")].obs_diff == pytest.approx(6.0)
    assert [k for k, r in rows.items() if r.different] == [("A", "C")]


def test_anova_and_tukey(spark):
    a = inference.anova_oneway(frame(spark, THREE_GROUPS)).first()
    assert a.f == pytest.approx(27.0) and a.df_between == 2 and a.df_within == 6
    t = {(r.state_a, r.state_b): r for r in inference.tukey_pairwise(frame(spark, THREE_GROUPS)).collect()}
    assert t[("A", "C")].q == pytest.approx(10.392305, abs=1e-6)
    assert t[("A", "C")].diff == pytest.approx(6.0)
    assert 0.0 < t[("A", "C")].p_adj < 0.01


def _hdi(spark, values, mass):
    df = spark.createDataFrame([("g", float(v)) for v in values], "g string, v double")
    return hdi(df, ["g"], "v", mass).first()


def test_hdi_cases(spark):
    r = _hdi(spark, list(range(1, 10)) + [100], 0.8)
    assert (r.hdi_low, r.hdi_high) == (1.0, 9.0)
    r = _hdi(spark, range(1, 11), 0.5)
    assert (r.hdi_low, r.hdi_high) == (1.0, 6.0)
    r = _hdi(spark, range(19), 0.95)
    assert r.hdi_low is None and r.hdi_high is None


def test_hdi_survives_few_buckets_and_repartition(spark):
    vals = [((i * 7919) % 1000) / 10.0 for i in range(3000)]
    df = spark.createDataFrame([("g", v) for v in vals], "g string, v double")
    a = hdi(df, ["g"], "v", 0.9, buckets=1).first()
    b = hdi(df.repartition(7), ["g"], "v", 0.9, buckets=64).first()
    xs = sorted(vals)
    k = math.ceil(0.9 * len(xs))
    i = min(range(len(xs) - k), key=lambda j: (xs[j + k] - xs[j], j))
    assert (a.hdi_low, a.hdi_high) == (b.hdi_low, b.hdi_high) == (xs[i], xs[i + k])


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([("g", v) for v in (1.0, 2.0, 4.0, 8.0)], "g string, v double")
    r = quantile_columns(df, ["g"], "v", {"q1": 0.25, "median": 0.5, "q3": 0.75}).first()
    assert (r.q1, r.median, r.q3) == (1.75, 3.0, 5.0)


def _chain(spark, values, chain=1, fit=1, param="mu"):
    return spark.createDataFrame([(fit, "S", param, chain, i + 1, float(v)) for i, v in enumerate(values)],
                                 "fit_id long, state string, param string, chain int, iter long, value double")


def test_autocorrelation_one_to_five(spark):
    acf = chains.autocorrelation(_chain(spark, [1, 2, 3, 4, 5])).orderBy("lag").collect()
    # n = 5 allows lags up to min(n - 1, floor(10 log10 n)) = 4.
    assert [r.lag for r in acf] == [0, 1, 2, 3, 4]
    assert [r.acf for r in acf][:3] == pytest.approx([1.0, 0.4, -0.1])


def test_autocorrelation_blocks_match_single_pass(spark):
    vals = [math.sin(i / 3.0) + ((i * 7) % 5) / 10.0 for i in range(500)]
    d = chains.with_positions(_chain(spark, vals))
    a = chains.autocovariances(d, chains.CHAIN, block=64).first().acov
    b = chains.autocovariances(d, chains.CHAIN, block=100000).first().acov
    assert a == pytest.approx(b, rel=1e-9)


def test_ess_ar1(spark):
    import random
    rng = random.Random(3)
    x, vals = 0.0, []
    for _ in range(20000):
        x = 0.5 * x + rng.gauss(0, 1)
        vals.append(x)
    e = chains.effective_sample_size(_chain(spark, vals)).first()
    assert e.ess == pytest.approx(20000 / 3, rel=0.1)


def test_gelman_rubin_one_chain_or_constant_is_null(spark):
    assert chains.gelman_rubin(_chain(spark, range(100))).first().psrf is None
    const = _chain(spark, [1.0] * 60).unionByName(_chain(spark, [1.0] * 60, chain=2))
    assert chains.gelman_rubin(const).first().psrf is None


def test_gelman_rubin_matches_numpy(spark):
    import numpy as np
    rng = np.random.default_rng(5)
    m, n = 4, 300
    x = rng.normal(size=(m, n)) + np.arange(m)[:, None] * 0.05
    df = None
    for c in range(m):
        part = _chain(spark, x[c].tolist(), chain=c + 1)
        df = part if df is None else df.unionByName(part)
    r = chains.gelman_rubin(df).first()
    s2 = x.var(axis=1, ddof=1)
    xbar = x.mean(axis=1)
    W, B = s2.mean(), n * xbar.var(ddof=1)
    var_w = s2.var(ddof=1) / m
    var_b = 2 * B ** 2 / (m - 1)
    cov_wb = (n / m) * (np.cov(s2, xbar ** 2)[0, 1] - 2 * xbar.mean() * np.cov(s2, xbar)[0, 1])
    V = (n - 1) / n * W + (1 + 1 / m) * B / n
    var_v = ((n - 1) ** 2 * var_w + (1 + 1 / m) ** 2 * var_b + 2 * (n - 1) * (1 + 1 / m) * cov_wb) / n ** 2
    d = 2 * V ** 2 / var_v
    want = math.sqrt((d + 3) / (d + 1) * ((n - 1) / n + (1 + 1 / m) * B / (n * W)))
    assert r.psrf == pytest.approx(want, rel=1e-9)


def test_signif_and_rounding(spark):
    df = spark.createDataFrame([(0.012345,), (98765.0,), (-0.0,)], "x double")
    got = [r[0] for r in df.select(signif(F.col("x"), 3)).collect()]
    assert got[:2] == [0.0123, 98800.0]


def test_correlation_example(spark):
    df = spark.createDataFrame([(1.0, 1.0, 5.0), (2.0, 3.0, 5.0), (4.0, 4.0, 5.0)], "a double, b double, c double")
    m = {(r.var_a, r.var_b): r for r in factors.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert m[("a", "b")].r == pytest.approx(0.928571, abs=1e-6)
    assert m[("a", "a")].r == 1.0 and m[("a", "c")].r is None and m[("a", "b")].n == 3


def test_impute_laws(spark, medium):
    from statemood.plans.scores import impute_pmm, read_quality_factors
    from statemood.sources.tables import FACTOR_COLUMNS
    before = {r.code: r for r in read_quality_factors(spark, medium).collect()}
    after = {r.code: r for r in impute_pmm(spark, medium).collect()}
    assert set(before) == set(after)
    for c in FACTOR_COLUMNS:
        observed = {getattr(r, c) for r in before.values() if getattr(r, c) is not None}
        for code, r in after.items():
            assert getattr(r, c) is not None
            if getattr(before[code], c) is not None:
                assert getattr(r, c) == getattr(before[code], c)
            else:
                assert getattr(r, c) in observed
    again = {r.code: r for r in impute_pmm(spark, medium).collect()}
    assert again == after


def test_imputed_values_come_from_near_predictions(spark, monkeypatch):
    """A made-up table in which y follows x, with so many rows that donors are looked up in ranges."""
    monkeypatch.setattr(factors, "RANGE_ROWS", 50)
    rows = [(i, float(i), None if i % 7 == 3 else 2.0 * i) for i in range(2000)]
    filled = factors.impute_pmm(spark.createDataFrame(rows, "id int, x double, y double"), "id", ["x", "y"], sweeps=1).collect()
    assert len(filled) == 2000
    assert all(r["y"] == 2.0 * r["id"] if r["id"] % 7 != 3 else 0 < abs(r["y"] - 2.0 * r["id"]) <= 8 for r in filled)


def test_choropleth_needs_columns(spark):
    with pytest.raises(ValueError, match="value"):
        choropleth_classes(spark.createDataFrame([("x",)], "region string"))
