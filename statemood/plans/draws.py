"""Jobs over posterior draws ``(fit_id, state, param, chain, iter, value)``.

Exact repeated rows are collapsed first.  Summaries pool a fit's chains
unless they are per chain; groups are (fit_id, param).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statemood.functions.formatting import percent_label, round_half_away, signif
from statemood.operators import chains, distribution
from statemood.operators.chains import CHAIN, FIT
from statemood.operators.order_stats import hdi as hdi_op
from statemood.operators.order_stats import value_runs
from statemood.session import saved
from statemood.sources.tables import read_table


def _draws(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chains.dedupe_draws(read_table(spark, tables_dir, "mcmc_draws"))


def chain_trace(spark: SparkSession, tables_dir: str, param: str = "mu") -> DataFrame:
    """One parameter's draws per chain with the pooled position."""
    return chains.chain_trace(_draws(spark, tables_dir), param)


def autocorrelation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Autocorrelation of each chain by lag."""
    return chains.autocorrelation(_draws(spark, tables_dir))


def effective_sample_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Effective sample size per fit and parameter, summed over chains."""
    return chains.effective_sample_size(_draws(spark, tables_dir))


def mcse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monte Carlo standard error of each posterior mean."""
    return chains.mcse(_draws(spark, tables_dir))


def gelman_rubin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shrink factor per fit and parameter."""
    return chains.gelman_rubin(_draws(spark, tables_dir))


def gelman_rubin_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shrink factor over growing prefixes of the chains."""
    return chains.gelman_rubin_prefixes(_draws(spark, tables_dir))


def _chain_hdis(d: DataFrame, mass: float = 0.95) -> DataFrame:
    h = hdi_op(d, CHAIN, "value", mass)
    agg = h.groupBy(*FIT).agg(
        F.count_if(F.col("hdi_low").isNull() | F.col("hdi_high").isNull()).alias("_nulls"),
        ((F.sum("hdi_low") + F.sum("hdi_high")) / (2 * F.count(F.lit(1)))).alias("_hm"))
    return (h.join(agg, FIT)
            .select(*CHAIN, "hdi_low", "hdi_high",
                    F.when(F.col("_nulls") == 0, F.col("_hm")).alias("hdi_mean")))


def chain_hdis(spark: SparkSession, tables_dir: str, mass: float = 0.95) -> DataFrame:
    """Per chain 95% HDI and the mean of all chains' HDI limits."""
    return _chain_hdis(_draws(spark, tables_dir), mass)


def chain_kde(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kernel density curve of each chain separately."""
    curve = distribution.kde(_draws(spark, tables_dir), CHAIN, "value")
    return curve.select(*CHAIN, "point", "x", "density")


def hdi(spark: SparkSession, tables_dir: str, mass: float = 0.95) -> DataFrame:
    """HDI of each parameter's pooled draws."""
    h = hdi_op(_draws(spark, tables_dir), FIT, "value", mass)
    return h.select(*FIT, "n", F.lit(float(mass)).alias("mass"), "hdi_low", "hdi_high")


def kde(spark: SparkSession, tables_dir: str, adjust: float = 1.0) -> DataFrame:
    """Gaussian KDE of each parameter's pooled draws on 512 points."""
    return distribution.kde(_draws(spark, tables_dir), FIT, "value", adjust)


def central_tendency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, median and density mode of each parameter's pooled draws."""
    return distribution.central_tendency(_draws(spark, tables_dir), FIT, "value").select(
        *FIT, "mean", "median", "mode")


def histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Density histogram of each parameter's pooled draws (bins of HDI width / 18)."""
    return distribution.histogram(_draws(spark, tables_dir), FIT, "value")


def histogram_sturges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Density histogram of each parameter's pooled draws with Sturges' number of equal bins."""
    return distribution.histogram(_draws(spark, tables_dir), FIT, "value", bins_per_hdi=None)


def comparison_share(spark: SparkSession, tables_dir: str, comp_val: float = 0.0) -> DataFrame:
    """Share of draws above a comparison value and its complement."""
    return distribution.comparison_share(_draws(spark, tables_dir), FIT, "value", comp_val)


def rope_shares(spark: SparkSession, tables_dir: str, rope_low: float = -0.01,
                rope_high: float = 0.01) -> DataFrame:
    """Shares of draws below, inside and above the ROPE."""
    return distribution.rope_shares(_draws(spark, tables_dir), FIT, "value", rope_low, rope_high)


def posterior_summary(spark: SparkSession, tables_dir: str, cred_mass: float = 0.95,
                      comp_val: float | None = None, rope: tuple[float, float] | None = None) -> DataFrame:
    """The fourteen-field summary record per fit and parameter; unrequested fields NULL."""
    d = saved(_draws(spark, tables_dir), "draws")
    runs = saved(value_runs(d, FIT, "value"), "ranked_draws")
    ess = chains.pooled_ess(d)
    ct = distribution.central_tendency(d, FIT, "value", runs=runs).select(*FIT, "mean", "median", "mode")
    h = hdi_op(d, FIT, "value", cred_mass, runs=runs).select(*FIT, "hdi_low", "hdi_high")
    out = ess.join(ct, FIT).join(h, FIT).withColumn("hdi_mass", F.lit(float(cred_mass)))
    null = F.lit(None).cast("double")
    if comp_val is not None:
        cs = distribution.comparison_share(d, FIT, "value", comp_val).select(
            *FIT, F.col("comp_val"), F.col("p_gt").alias("p_gt_comp_val"))
        out = out.join(cs, FIT)
    else:
        out = out.withColumns({"comp_val": null, "p_gt_comp_val": null})
    if rope is not None:
        rs = distribution.rope_shares(d, FIT, "value", rope[0], rope[1]).select(
            *FIT, F.col("p_below").alias("p_lt_rope"), F.col("p_inside").alias("p_in_rope"),
            F.col("p_above").alias("p_gt_rope"))
        out = out.join(rs, FIT).withColumns({"rope_low": F.lit(float(rope[0])),
                                             "rope_high": F.lit(float(rope[1]))})
    else:
        out = out.withColumns({c: null for c in ("rope_low", "rope_high", "p_lt_rope",
                                                 "p_in_rope", "p_gt_rope")})
    return out.select(*FIT, "ess", "mean", "median", "mode", "hdi_mass", "hdi_low", "hdi_high",
                      "comp_val", "p_gt_comp_val", "rope_low", "rope_high", "p_lt_rope",
                      "p_in_rope", "p_gt_rope")


def chain_diagnostics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convergence report: shrink factor, ESS, MCSE, chain count, mean chain HDI limit."""
    d = chains.saved_positions(_draws(spark, tables_dir))
    counts = d.groupBy(*FIT).agg(F.count_distinct("chain").cast("int").alias("n_chains"),
                                 F.count(F.lit(1)).cast("bigint").alias("n_draws"))
    psrf = chains.gelman_rubin(d).select(*FIT, "psrf")
    m = chains.mcse(d).select(*FIT, "ess", "mcse")
    hm = _chain_hdis(d.select(*CHAIN, "value")).groupBy(*FIT).agg(F.first("hdi_mean").alias("hdi_mean"))
    return (counts.join(psrf, FIT, "left").join(m, FIT, "left").join(hm, FIT, "left")
            .select(*FIT, "n_chains", "n_draws", "psrf", "ess", "mcse", "hdi_mean"))


def format_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display rounding of each parameter's mean and its share-above-zero label."""
    d = _draws(spark, tables_dir)
    s = d.groupBy(*FIT).agg(F.avg("value").alias("_m"),
                            (F.count_if(F.col("value") > 0) / F.count(F.lit(1))).alias("_gt"))
    return s.select(*FIT, round_half_away(F.col("_m"), 1).alias("mean_1dp"),
                    signif(F.col("_m"), 3).alias("mean_3sig"),
                    percent_label(1 - F.col("_gt"), F.col("_gt"), 0.0).alias("p_gt_zero_label"))


# DuckDB SQL stating the result of the queries above, where SQL can state it.

_DRAWS = "(SELECT DISTINCT fit_id, param, chain, iter, value FROM mcmc_draws)"

CHAIN_TRACE_SQL = f"""
WITH d AS (SELECT * FROM {_DRAWS} WHERE param = 'mu'),
len AS (SELECT fit_id, chain, count(*) AS l FROM d GROUP BY fit_id, chain),
off AS (SELECT fit_id, chain,
               coalesce(sum(l) OVER (PARTITION BY fit_id ORDER BY chain
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS o
        FROM len)
SELECT d.fit_id, d.chain, d.iter,
       CAST(off.o + row_number() OVER (PARTITION BY d.fit_id, d.chain ORDER BY d.iter) AS BIGINT) AS pos,
       d.value
FROM d JOIN off USING (fit_id, chain)
"""

HDI_SQL = f"""
WITH s AS (
  SELECT fit_id, param, value AS x,
         row_number() OVER (PARTITION BY fit_id, param ORDER BY value) AS i,
         count(*) OVER (PARTITION BY fit_id, param) AS n
  FROM {_DRAWS}),
k AS (SELECT DISTINCT fit_id, param, n, CAST(ceil(0.95 * n) AS BIGINT) AS k FROM s),
c AS (
  SELECT a.fit_id, a.param, a.i, a.x AS lo, b.x AS hi
  FROM s a JOIN k USING (fit_id, param)
  JOIN s b ON b.fit_id = a.fit_id AND b.param = a.param AND b.i = a.i + k.k
  WHERE a.i <= k.n - k.k),
best AS (SELECT fit_id, param, arg_min(lo, (hi - lo, i)) AS hdi_low, arg_min(hi, (hi - lo, i)) AS hdi_high
         FROM c GROUP BY fit_id, param)
SELECT k.fit_id, k.param, k.n, 0.95::DOUBLE AS mass, best.hdi_low, best.hdi_high
FROM k LEFT JOIN best USING (fit_id, param)
"""

COMPARISON_SHARE_SQL = f"""
SELECT fit_id, param, count(*) AS n, 0.0::DOUBLE AS comp_val,
       count(*) FILTER (WHERE value > 0) / count(*) AS p_gt,
       1 - count(*) FILTER (WHERE value > 0) / count(*) AS p_le
FROM {_DRAWS} GROUP BY fit_id, param
"""

ROPE_SHARES_SQL = f"""
SELECT fit_id, param, count(*) AS n,
       count(*) FILTER (WHERE value <= -0.01) / count(*) AS p_below,
       count(*) FILTER (WHERE value > -0.01 AND value < 0.01) / count(*) AS p_inside,
       count(*) FILTER (WHERE value >= 0.01) / count(*) AS p_above
FROM {_DRAWS} GROUP BY fit_id, param
"""

AUTOCORRELATION_SQL = f"""
WITH d AS (
  SELECT fit_id, param, chain, value,
         row_number() OVER (PARTITION BY fit_id, param, chain ORDER BY iter) AS t,
         avg(value) OVER (PARTITION BY fit_id, param, chain) AS m,
         count(*) OVER (PARTITION BY fit_id, param, chain) AS n
  FROM {_DRAWS}),
lags AS (
  SELECT DISTINCT fit_id, param, chain, n, unnest(range(0, CAST(least(n - 1, floor(10 * log10(n))) AS BIGINT) + 1)) AS lag
  FROM d),
den AS (SELECT fit_id, param, chain, sum((value - m) * (value - m)) AS s0 FROM d GROUP BY ALL),
num AS (
  SELECT l.fit_id, l.param, l.chain, l.lag, sum((a.value - a.m) * (b.value - b.m)) AS s
  FROM lags l JOIN d a USING (fit_id, param, chain)
  JOIN d b ON b.fit_id = a.fit_id AND b.param = a.param AND b.chain = a.chain AND b.t = a.t + l.lag
  GROUP BY ALL)
SELECT num.fit_id, num.param, num.chain, CAST(num.lag AS INTEGER) AS lag,
       CASE WHEN den.s0 > 0 THEN num.s / den.s0 END AS acf
FROM num JOIN den USING (fit_id, param, chain)
"""
