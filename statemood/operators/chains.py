"""Diagnostics of MCMC draws held as a long table ``(fit_id, param, chain, iter, value)``.

Ordered-series statistics need windows, but a chain can be long, so nothing
here sorts a whole chain in one task:

* positions within a chain come from the bucketed running counts of
  :func:`statemood.operators.order_stats.positions`;
* autocovariances use windows over fixed-size *blocks* of positions, each
  block carrying a halo of the ``K`` draws before it, so every lag product
  is formed exactly once and the blocks run in parallel;
* shrink factors over growing prefixes use per-segment sums between
  checkpoint positions and running sums over at most ~100 segments a chain.

Only per-chain summaries (one row per chain: its autocovariance array) reach
Python, for the small Yule-Walker fit behind the effective sample size.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statemood.functions.special import f_ppf_udf
from statemood.operators.order_stats import positions
from statemood.session import saved

FIT = ["fit_id", "param"]
CHAIN = ["fit_id", "param", "chain"]
BLOCK = 65_536


def dedupe_draws(draws: DataFrame) -> DataFrame:
    """Exact repeated rows once (rows equal in fit, param, chain and iter are copies)."""
    return draws.dropDuplicates(CHAIN + ["iter"])


def with_positions(draws: DataFrame) -> DataFrame:
    """Attach ``pos`` (1-based within the chain) and the chain length ``n``, unless the draws have both."""
    return draws if {"pos", "n"} <= set(draws.columns) else positions(draws, CHAIN, "iter")


def saved_positions(draws: DataFrame) -> DataFrame:
    """The draws with their positions as a saved table, for reports that read them several times."""
    return draws if {"pos", "n"} <= set(draws.columns) else saved(with_positions(draws), "chain_positions")


def pooled_positions(draws: DataFrame) -> DataFrame:
    """Attach ``pos`` within the chain and ``pooled`` = position with chains end to end."""
    d = with_positions(draws)
    lengths = d.groupBy(*CHAIN).agg(F.max("n").alias("_len"))
    w = Window.partitionBy(*FIT).orderBy("chain").rowsBetween(Window.unboundedPreceding, -1)
    offsets = lengths.withColumn("_off", F.coalesce(F.sum("_len").over(w), F.lit(0))).drop("_len")
    return d.join(offsets, CHAIN).withColumn("pooled", F.col("_off") + F.col("pos")).drop("_off")


def long_draws(wide: DataFrame, keys: tuple[str, ...] = ("fit_id", "chain", "iter")) -> DataFrame:
    """``fit_id, param, chain, iter, value`` from draws with a column per parameter, as samplers write them.

    Every column beside the keys is a parameter, named as it is: columns are
    taken by position, so a name may hold any character and differ from another in
    case alone.  Cells without a value give no row.
    """
    at = {name: wide.columns.index(name) for name in keys}
    params = [(i, name) for i, name in enumerate(wide.columns) if i not in at.values()]
    numbered = wide.toDF(*[f"c{i}" for i in range(len(wide.columns))])
    cells = [F.struct(F.lit(name).alias("param"), F.col(f"c{i}").cast("double").alias("value")) for i, name in params]
    if not cells:
        cells = [F.struct(F.lit("").alias("param"), F.lit(None).cast("double").alias("value"))]
    rows = numbered.select(*[F.col(f"c{i}").alias(name) for name, i in at.items()], F.inline(F.array(*cells)))
    return rows.where("value is not null").select(keys[0], "param", *keys[1:], "value")


def all_traces(draws: DataFrame) -> DataFrame:
    """``fit_id, param, chain, iter, pos, value`` of every parameter, ``pos`` counting a fit's chains end to end."""
    return pooled_positions(draws).select("fit_id", "param", "chain", "iter", F.col("pooled").cast("bigint").alias("pos"), "value")


def chain_trace(draws: DataFrame, param: str = "mu") -> DataFrame:
    """``fit_id, chain, iter, pos, value`` of one parameter, pos counting chains end to end."""
    d = pooled_positions(draws.where(F.col("param") == param))
    return d.select("fit_id", "chain", "iter", F.col("pooled").cast("bigint").alias("pos"), "value")


def max_lag(n: int) -> int:
    """Largest lag used for a series of length n: min(n-1, floor(10 log10 n))."""
    return 0 if n <= 1 else min(n - 1, int(math.floor(10 * math.log10(n))))


def _max_lag_col(n):
    return F.least(n - 1, F.floor(10 * F.log10(n.cast("double")))).cast("int")


def autocovariances(series: DataFrame, keys: list[str], pos: str = "pos", value: str = "value",
                    block: int = BLOCK) -> DataFrame:
    """Per series ``keys``: ``n, mean, var, acov`` (array of biased autocovariances).

    ``acov[k] = sum_{t<=n-k} (x_t - m)(x_{t+k} - m) / n`` for k up to the
    series' own maximum lag.  ``series`` holds one row per draw with ``pos``
    numbered 1..n within its keys.
    """
    stats = series.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"),
                                      F.var_samp(value).alias("var"))
    top = stats.agg(F.max("n")).first()[0] or 1
    K = max_lag(int(top))
    c = series.join(stats.select(*keys, "mean"), keys).select(
        *keys, F.col(pos).alias("_t"), (F.col(value) - F.col("mean")).alias("_xc"))
    b = F.floor((F.col("_t") - 1) / block)
    own = c.withColumns({"_blk": b, "_halo": F.lit(False)})
    halo = (c.where(((F.col("_t") - 1) % block) >= block - K)
            .withColumns({"_blk": b + 1, "_halo": F.lit(True)})) if K > 0 else None
    rows = own.unionByName(halo) if halo is not None else own
    w = Window.partitionBy(*keys, "_blk").orderBy("_t")
    lagged = rows.select(*keys, "_halo", "_xc",
                         *[F.lag("_xc", k).over(w).alias(f"_l{k}") for k in range(1, K + 1)])
    prods = lagged.where(~F.col("_halo")).groupBy(*keys).agg(
        F.sum(F.col("_xc") * F.col("_xc")).alias("_p0"),
        *[F.sum(F.col("_xc") * F.col(f"_l{k}")).alias(f"_p{k}") for k in range(1, K + 1)])
    out = prods.join(stats, keys)
    kmax = _max_lag_col(F.col("n"))
    arr = F.array(*[F.coalesce(F.col(f"_p{k}"), F.lit(0.0)) / F.col("n") for k in range(K + 1)])
    return out.select(*keys, "n", "mean", "var", F.slice(arr, 1, kmax + 1).alias("acov"))


def autocorrelation(draws: DataFrame) -> DataFrame:
    """``fit_id, param, chain, lag, acf``; a constant chain gives NULL acf."""
    d = with_positions(draws)
    ac = autocovariances(d, CHAIN)
    return ac.select(*CHAIN, F.posexplode("acov").alias("lag", "_g"), F.col("acov")[0].alias("_g0")) \
        .select(*CHAIN, F.col("lag").cast("int").alias("lag"),
                F.when(F.col("_g0") > 0, F.col("_g") / F.col("_g0")).alias("acf"))


def spectrum0_ess(acov: list[float], n: int, var: float) -> float:
    """Effective size of one series from its autocovariances (Yule-Walker AR, AIC order).

    Levinson-Durbin gives the innovation variance of every order; the order
    minimising ``n log(v_p) + 2p`` is kept, its variance is scaled by
    ``n / (n - p - 1)``, the spectral density at zero is ``v / (1 - sum phi)^2``
    and the effective size ``n * var / spectrum``.
    """
    r = np.asarray(acov, dtype=float)
    if n is None or n < 2 or r.size == 0 or not (r[0] > 0):
        return 0.0
    order_max = r.size - 1
    phi = np.zeros(0)
    v = r[0]
    best = (n * math.log(v), 0, phi.copy(), v)
    for p in range(1, order_max + 1):
        k = (r[p] - np.dot(phi, r[p - 1:0:-1])) / v if phi.size else r[1] / v
        phi = np.append(phi - k * phi[::-1], k)
        v = v * (1.0 - k * k)
        if not (v > 0):
            break
        aic = n * math.log(v) + 2 * p
        if aic < best[0]:
            best = (aic, p, phi.copy(), v)
    _, p, coef, vp = best
    vp = vp * n / (n - (p + 1)) if n > p + 1 else vp
    spec = vp / (1.0 - float(np.sum(coef))) ** 2
    return 0.0 if spec == 0 else n * var / spec


@F.pandas_udf(T.DoubleType())
def ess_udf(acov: pd.Series, n: pd.Series, var: pd.Series) -> pd.Series:
    out = []
    for a, nn, vv in zip(acov, n, var):
        if a is None or nn is None or vv is None or pd.isna(vv):
            out.append(0.0 if (nn is not None and vv is not None and not pd.isna(vv)) else None)
        else:
            out.append(spectrum0_ess(list(a), int(nn), float(vv)))
    return pd.Series(out, dtype="float64")


def chain_ess(draws: DataFrame) -> DataFrame:
    """``fit_id, param, chain, n, ess`` per chain."""
    ac = autocovariances(with_positions(draws), CHAIN)
    return ac.select(*CHAIN, "n", F.when(F.coalesce(F.col("var"), F.lit(0.0)) > 0,
                                          ess_udf("acov", "n", "var")).otherwise(F.lit(0.0)).alias("ess"))


def effective_sample_size(draws: DataFrame) -> DataFrame:
    """``fit_id, param, n_draws, ess``: per-chain effective sizes summed over chains."""
    return chain_ess(draws).groupBy(*FIT).agg(F.sum("n").cast("bigint").alias("n_draws"),
                                              F.sum("ess").alias("ess"))


def pooled_ess(draws: DataFrame) -> DataFrame:
    """``fit_id, param, ess`` treating the chains, end to end, as one series."""
    d = pooled_positions(draws).select(*FIT, F.col("pooled").alias("pos"), "value")
    ac = autocovariances(d, FIT)
    return ac.select(*FIT, F.when(F.coalesce(F.col("var"), F.lit(0.0)) > 0,
                                   ess_udf("acov", "n", "var")).otherwise(F.lit(0.0)).alias("ess"))


def mcse(draws: DataFrame) -> DataFrame:
    """``fit_id, param, sd, ess, mcse``: pooled sd over sqrt(ESS)."""
    sd = draws.groupBy(*FIT).agg(F.stddev_samp("value").alias("sd"))
    e = effective_sample_size(draws).select(*FIT, "ess")
    return sd.join(e, FIT).select(*FIT, "sd", "ess",
                                  F.when(F.col("ess") > 0, F.col("sd") / F.sqrt("ess")).alias("mcse"))


def psrf_from_chain_stats(cs: DataFrame, keys: list[str], confidence: float = 0.95) -> DataFrame:
    """Shrink factor from per-chain ``len, mean, var`` rows (chains cut to a common length).

    The pooled variance is ``V = a * W + b * D``, with W the mean variance within
    chains and D the variance of the chains' means.  Its own sampling variance
    gives the degrees of freedom ``d`` of a t distribution, and the factor is
    ``sqrt((d + 3) / (d + 1) * V / W)`` (Brooks and Gelman, 1998).  If that
    variance is zero, as for identical chains, ``d`` is infinite.
    """
    chains = cs.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("double").alias("m"), F.min("len").cast("double").alias("n"),
        F.avg("var").alias("within"), F.var_samp("mean").alias("between"),
        F.var_samp("var").alias("spread"), F.avg("mean").alias("centre"),
        F.covar_samp("var", F.pow("mean", F.lit(2))).alias("with_square"),
        F.covar_samp("var", "mean").alias("with_mean"))
    m, n, within, between = (F.col(name) for name in ("m", "n", "within", "between"))
    a, b = (n - 1) / n, (m + 1) / m
    within_variance = F.col("spread") / m
    shared = (F.col("with_square") - 2 * F.col("centre") * F.col("with_mean")) / m
    variance = (a * a * within_variance + b * b * 2 * F.try_divide(between * between, m - 1) + 2 * a * b * shared)
    pooled = a * within + b * between
    freedom = F.try_divide(2 * pooled * pooled, variance)
    correction = F.coalesce((freedom + 3) / (freedom + 1), F.lit(1.0))
    usable = (m >= 2) & (within > 0)
    within_freedom = F.coalesce(F.try_divide(2 * within * within, within_variance), F.lit(float("inf")))
    parts = chains.select(
        *keys, m.cast("int").alias("n_chains"), n.cast("bigint").alias("n_iter"),
        F.when(usable, correction).alias("_correction"), F.when(usable, a).alias("_fixed"),
        F.when(usable, F.try_divide(b * between, within)).alias("_random"), (m - 1).alias("_between_freedom"),
        F.when(usable, within_freedom).alias("_within_freedom"))
    quantile = f_ppf_udf(F.lit((1 + confidence) / 2), F.col("_between_freedom"), F.col("_within_freedom"))
    factor = lambda weight: F.sqrt(F.col("_correction") * (F.col("_fixed") + weight * F.col("_random")))
    return parts.select(*keys, "n_chains", "n_iter", factor(F.lit(1.0)).alias("psrf"),
                        factor(quantile).alias("psrf_upper"))


def _cut_to_shortest(draws: DataFrame) -> DataFrame:
    d = with_positions(draws)
    shortest = d.groupBy(*FIT).agg(F.min("n").alias("_L"))
    return d.join(shortest, FIT).where(F.col("pos") <= F.col("_L"))


def gelman_rubin(draws: DataFrame, confidence: float = 0.95) -> DataFrame:
    """``fit_id, param, n_chains, n_iter, psrf, psrf_upper`` over chains cut to the shortest."""
    d = _cut_to_shortest(saved_positions(draws))
    cs = d.groupBy(*CHAIN).agg(F.count(F.lit(1)).alias("len"), F.avg("value").alias("mean"),
                               F.var_samp("value").alias("var"))
    return psrf_from_chain_stats(cs, FIT, confidence)


def gelman_rubin_prefixes(draws: DataFrame, confidence: float = 0.95, max_bins: int = 50) -> DataFrame:
    """Shrink factor at growing checkpoints ``e``, each over iterations floor(e/2)+1..e.

    Positions and running sums are written to the session's scratch space, since several steps read them.
    """
    d = saved(_cut_to_shortest(draws), "chain_positions")
    lens = d.groupBy(*FIT).agg(F.max("_L").alias("L")).where(F.col("L") > 50)
    nbin = F.least(F.col("L") - 50, F.lit(max_bins))
    width = F.floor((F.col("L") - 50) / nbin)
    ends = lens.withColumn("_j", F.explode(F.sequence(F.lit(0), nbin - 1))) \
        .select(*FIT, "L", (50 + F.col("_j") * width).alias("end_iter"))
    ends = ends.unionByName(lens.select(*FIT, "L", F.col("L").alias("end_iter"))).drop("L")
    ends = ends.withColumn("start", F.floor(F.col("end_iter") / 2))
    # Segment boundaries: every start and end position; sums per segment, then running sums.
    cuts = (ends.select(*FIT, F.col("start").alias("c")).unionByName(ends.select(*FIT, F.col("end_iter").alias("c")))
            .distinct())
    cut_arr = cuts.groupBy(*FIT).agg(F.array_sort(F.collect_list("c")).alias("_cuts"))
    ref = d.groupBy(*CHAIN).agg(F.avg("value").alias("_ref"))
    seg = (d.join(cut_arr, FIT).join(ref, CHAIN)
           .withColumn("_seg", F.size(F.filter("_cuts", lambda c: c < F.col("pos"))))
           .withColumn("_x", F.col("value") - F.col("_ref"))
           .groupBy(*CHAIN, "_seg").agg(F.count(F.lit(1)).alias("_c"), F.sum("_x").alias("_s1"),
                                        F.sum(F.col("_x") * F.col("_x")).alias("_s2"),
                                        F.first("_cuts").alias("_cuts"), F.first("_ref").alias("_ref")))
    w = Window.partitionBy(*CHAIN).orderBy("_seg").rowsBetween(Window.unboundedPreceding, 0)
    cum = saved(seg.select(*CHAIN, "_ref", F.get(F.col("_cuts"), F.col("_seg")).alias("upto"),
                           F.sum("_c").over(w).alias("C"), F.sum("_s1").over(w).alias("S1"),
                           F.sum("_s2").over(w).alias("S2")), "running_sums")
    chains = d.select(*CHAIN).distinct()
    per = ends.join(chains, FIT)
    hi = cum.select(*CHAIN, F.col("upto").alias("end_iter"), F.col("C").alias("_ch"),
                    F.col("S1").alias("_h1"), F.col("S2").alias("_h2"), "_ref")
    lo = cum.select(*CHAIN, F.col("upto").alias("start"), F.col("C").alias("_cl"),
                    F.col("S1").alias("_l1"), F.col("S2").alias("_l2"))
    j = per.join(hi, CHAIN + ["end_iter"]).join(lo, CHAIN + ["start"], "left")
    cnt = F.col("_ch") - F.coalesce(F.col("_cl"), F.lit(0))
    s1 = F.col("_h1") - F.coalesce(F.col("_l1"), F.lit(0.0))
    s2 = F.col("_h2") - F.coalesce(F.col("_l2"), F.lit(0.0))
    cs = j.select(*FIT, "end_iter", "chain", cnt.alias("len"), (s1 / cnt + F.col("_ref")).alias("mean"),
                  F.when(cnt > 1, (s2 - s1 * s1 / cnt) / (cnt - 1)).alias("var"))
    # The upper bound's quantile is the costly part: a stated number of partitions keeps these few rows on many cores.
    tasks = int(draws.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    out = psrf_from_chain_stats(cs.repartition(tasks, *FIT, "end_iter"), FIT + ["end_iter"], confidence)
    return out.select(*FIT, F.col("end_iter").cast("bigint").alias("end_iter"), "psrf", "psrf_upper")
