"""Draw summaries checked against direct NumPy computations on the same draws."""

from __future__ import annotations

import math

import numpy as np
import pytest

from statemood.operators import chains
from statemood.plans import draws as jobs
from statemood.sources.tables import read_table


def _chains(spark, tables_dir):
    rows = chains.dedupe_draws(read_table(spark, tables_dir, "mcmc_draws")).collect()
    out = {}
    for r in rows:
        out.setdefault((r.fit_id, r.param, r.chain), []).append((r.iter, r.value))
    return {k: np.array([v for _, v in sorted(xs)]) for k, xs in out.items()}


def _ess_direct(x: np.ndarray) -> float:
    """Yule-Walker by solving each order's Toeplitz system; AIC order; spectrum at 0."""
    n = len(x)
    if n < 2 or x.var() == 0:
        return 0.0
    xc = x - x.mean()
    kmax = min(n - 1, int(math.floor(10 * math.log10(n))))
    r = np.array([np.dot(xc[: n - k], xc[k:]) / n for k in range(kmax + 1)])
    best = (n * math.log(r[0]), 0, np.zeros(0), r[0])
    for p in range(1, kmax + 1):
        toe = np.array([[r[abs(i - j)] for j in range(p)] for i in range(p)])
        phi = np.linalg.solve(toe, r[1: p + 1])
        v = r[0] - np.dot(phi, r[1: p + 1])
        if v <= 0:
            break
        aic = n * math.log(v) + 2 * p
        if aic < best[0]:
            best = (aic, p, phi, v)
    _, p, phi, v = best
    v = v * n / (n - (p + 1))
    spec = v / (1 - phi.sum()) ** 2
    return n * x.var(ddof=1) / spec


def test_ess_and_mcse_match_direct(spark, medium):
    ch = _chains(spark, medium)
    got = {(r.fit_id, r.param): r for r in jobs.mcse(spark, medium).collect()}
    fits = {}
    for (fit, param, _), x in ch.items():
        fits.setdefault((fit, param), []).append(x)
    for k, xs in fits.items():
        ess = sum(_ess_direct(x) for x in xs)
        sd = np.concatenate(xs).std(ddof=1)
        assert got[k].ess == pytest.approx(ess, rel=1e-6)
        assert got[k].sd == pytest.approx(sd, rel=1e-9)
        assert got[k].mcse == pytest.approx(sd / math.sqrt(ess), rel=1e-6)


def test_kde_matches_direct_sum(spark, medium):
    ch = _chains(spark, medium)
    curve = jobs.chain_kde(spark, medium).collect()
    key = sorted(ch)[0]
    x = ch[key]
    pts = sorted((r.point, r.x, r.density) for r in curve if (r.fit_id, r.param, r.chain) == key)
    assert len(pts) == 512
    q1, q3 = np.quantile(x, [0.25, 0.75])
    lo = min(x.std(ddof=1), (q3 - q1) / 1.34)
    bw = 0.9 * lo * len(x) ** -0.2
    grid = np.linspace(x.min() - 3 * bw, x.max() + 3 * bw, 512)
    dens = np.exp(-0.5 * ((grid[:, None] - x[None, :]) / bw) ** 2).sum(axis=1) / (len(x) * bw * math.sqrt(2 * math.pi))
    assert [p[1] for p in pts] == pytest.approx(list(grid), rel=1e-9, abs=1e-12)
    assert [p[2] for p in pts] == pytest.approx(list(dens), rel=1e-6, abs=1e-12)


def test_chain_diagnostics_consistent(spark, medium):
    diag = {(r.fit_id, r.param): r for r in jobs.chain_diagnostics(spark, medium).collect()}
    hd = jobs.chain_hdis(spark, medium).collect()
    gr = {(r.fit_id, r.param): r.psrf for r in jobs.gelman_rubin(spark, medium).collect()}
    for k, r in diag.items():
        assert r.psrf == gr[k]
        lims = [x for h in hd if (h.fit_id, h.param) == k for x in (h.hdi_low, h.hdi_high)]
        if r.hdi_mean is not None:
            assert r.hdi_mean == pytest.approx(sum(lims) / len(lims))


def test_posterior_summary_agrees_with_single_statistics(spark, small):
    summary = {(r.fit_id, r.param): r for r in jobs.posterior_summary(spark, small, comp_val=0.0).collect()}
    ranges = {(r.fit_id, r.param): r for r in jobs.hdi(spark, small).collect()}
    assert summary and set(summary) == set(ranges)
    for key, values in _pooled(spark, small).items():
        r = summary[key]
        assert (r.hdi_low, r.hdi_high) == (ranges[key].hdi_low, ranges[key].hdi_high)
        assert [r.mean, r.median] == pytest.approx([np.mean(values), np.median(values)])
        assert r.p_gt_comp_val == pytest.approx(np.mean(np.array(values) > 0))
        assert r.rope_low is None and r.p_in_rope is None


def _pooled(spark, tables_dir):
    pooled = {}
    for (fit, param, _), values in _chains(spark, tables_dir).items():
        pooled.setdefault((fit, param), []).extend(values)
    return pooled
