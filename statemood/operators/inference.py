"""Rank and variance tests across groups, and their pairwise follow-ups.

Mid-ranks over all N values come from the bucketed global running counts of
:mod:`statemood.operators.order_stats` (never a single-task global window).
Each group's rank sum is then ``sum(count(group, value) * midrank(value))``,
a join of two value-count tables.  The test statistics are aggregates over
the k-row group table; only their tail probabilities are computed in Python,
on the one result row (or one row per pair).

Pairwise tables are a theta self-join (``a < b``) of the k-row group table:
the output is the k(k-1)/2 pairs themselves, never pairs of fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statemood.functions.special import chi2_sf_udf, f_sf_udf, norm_ppf_udf, ptukey_sf_udf
from statemood.operators.order_stats import DEFAULT_BUCKETS, value_runs


def rank_sums(df: DataFrame, key: str, value: str, buckets: int | None = DEFAULT_BUCKETS):
    """(groups, ties): per group ``n, rank_sum, mean_rank``; per value ``cnt``.

    NULL values are dropped; repeated rows count each time.
    """
    clean = df.where(F.col(value).isNotNull()).select(key, value)
    runs = value_runs(clean, [], value, buckets)
    mid = runs.select(value, "cnt", (F.col("lo") + (F.col("cnt") + 1) / 2.0).alias("_mid"))
    per_gv = clean.groupBy(key, value).agg(F.count(F.lit(1)).alias("_c"))
    groups = (per_gv.join(mid.select(value, "_mid"), value)
              .groupBy(key).agg(F.sum("_c").alias("n"),
                                F.sum(F.col("_c") * F.col("_mid")).alias("rank_sum"))
              .withColumn("mean_rank", F.col("rank_sum") / F.col("n")))
    return groups, mid.select(value, "cnt")


def kruskal_wallis(df: DataFrame, key: str = "state", value: str = "score",
                   buckets: int | None = DEFAULT_BUCKETS) -> DataFrame:
    """One row ``h, df, p_value, n, k``: the tie-corrected Kruskal-Wallis test."""
    groups, ties = rank_sums(df, key, value, buckets)
    g = groups.agg(F.sum("n").alias("N"), F.count(F.lit(1)).alias("k"),
                   F.sum(F.col("rank_sum") * F.col("rank_sum") / F.col("n")).alias("_s"))
    t = ties.agg(F.sum(F.pow(F.col("cnt").cast("double"), 3) - F.col("cnt")).alias("_t"))
    return kruskal_from_sums(g, t)


def kruskal_from_sums(g: DataFrame, t: DataFrame) -> DataFrame:
    n = F.col("N").cast("double")
    raw = F.lit(12.0) / (n * (n + 1)) * F.col("_s") - 3 * (n + 1)
    corr = 1 - F.try_divide(F.col("_t"), n * n * n - n)
    h = F.when(corr > 0, raw / corr)
    out = (g.join(t, F.lit(True))
           .select(h.alias("h"), (F.col("k") - 1).cast("int").alias("df"),
                   F.col("N").cast("bigint").alias("n"), F.col("k").cast("int").alias("k")))
    return out.select("h", "df", chi2_sf_udf(F.col("h"), F.col("df").cast("double")).alias("p_value"),
                      "n", "k")


def _pairs(groups: DataFrame, key: str, cols: list[str]) -> DataFrame:
    a = groups.select(F.col(key).alias("state_a"), *[F.col(c).alias(f"{c}_a") for c in cols])
    b = groups.select(F.col(key).alias("state_b"), *[F.col(c).alias(f"{c}_b") for c in cols])
    return a.join(b, F.col("state_a") < F.col("state_b"))


def kruskal_pairwise(df: DataFrame, key: str = "state", value: str = "score",
                     alpha: float = 0.05, buckets: int | None = DEFAULT_BUCKETS,
                     with_ranks: bool = False) -> DataFrame:
    """Every pair of groups: mean-rank gap, critical gap and verdict (no tie correction)."""
    groups, _ = rank_sums(df, key, value, buckets)
    tot = groups.agg(F.sum("n").alias("_N"), F.count(F.lit(1)).alias("_k"))
    pairs = _pairs(groups, key, ["n", "mean_rank"]).join(tot, F.lit(True))
    n = F.col("_N").cast("double")
    z = norm_ppf_udf(1 - F.lit(alpha) / (F.col("_k") * (F.col("_k") - 1)).cast("double"))
    obs = F.abs(F.col("mean_rank_a") - F.col("mean_rank_b"))
    crit = z * F.sqrt(n * (n + 1) / 12.0 * (1.0 / F.col("n_a") + 1.0 / F.col("n_b")))
    out = pairs.select("state_a", "state_b", "mean_rank_a", "mean_rank_b",
                       obs.alias("obs_diff"), crit.alias("critical_diff"))
    out = out.withColumn("different", F.col("obs_diff") > F.col("critical_diff"))
    cols = ["state_a", "state_b"] + (["mean_rank_a", "mean_rank_b"] if with_ranks else []) + \
        ["obs_diff", "critical_diff", "different"]
    return out.select(*cols)


def filter_pairs(pairs: DataFrame, pattern: str) -> DataFrame:
    """Pairs whose ``state_a`` or ``state_b`` matches a (case-sensitive) regex anywhere."""
    return pairs.where(F.col("state_a").rlike(pattern) | F.col("state_b").rlike(pattern))


def group_variance_stats(df: DataFrame, key: str, value: str) -> DataFrame:
    """Per group ``n, mean, ssw`` (sum of squared deviations from the group mean)."""
    return (df.where(F.col(value).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"),
                 F.coalesce(F.var_samp(value), F.lit(0.0)).alias("_v"))
            .withColumn("ssw", (F.col("n") - 1) * F.col("_v")).drop("_v"))


def anova_oneway(df: DataFrame, key: str = "state", value: str = "score") -> DataFrame:
    """One row ``f, df_between, df_within, mse, p_value`` of the one-way F test."""
    g = group_variance_stats(df, key, value)
    tot = g.agg(F.sum("n").alias("N"), F.count(F.lit(1)).alias("k"),
                (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("grand"),
                F.sum("ssw").alias("SSW"))
    ssb = g.join(tot.select("grand"), F.lit(True)).agg(
        F.sum(F.col("n") * (F.col("mean") - F.col("grand")) * (F.col("mean") - F.col("grand"))).alias("SSB"))
    row = tot.join(ssb, F.lit(True))
    dfb = (F.col("k") - 1).cast("int")
    dfw = (F.col("N") - F.col("k")).cast("bigint")
    mse = F.try_divide(F.col("SSW"), dfw.cast("double"))
    f = F.when(F.col("SSW") > 0, F.try_divide(F.col("SSB") / dfb.cast("double"), mse))
    out = row.select(f.alias("f"), dfb.alias("df_between"), dfw.alias("df_within"), mse.alias("mse"))
    return out.select("f", "df_between", "df_within", "mse",
                      f_sf_udf(F.col("f"), F.col("df_between").cast("double"),
                               F.col("df_within").cast("double")).alias("p_value"))


def tukey_pairwise(df: DataFrame, key: str = "state", value: str = "score") -> DataFrame:
    """Tukey-Kramer comparison of every pair: ``diff, q, p_adj``."""
    g = group_variance_stats(df, key, value)
    tot = g.agg(F.sum("n").alias("_N"), F.count(F.lit(1)).alias("_k"), F.sum("ssw").alias("_ssw"))
    tot = tot.withColumn("_mse", F.try_divide(F.col("_ssw"), (F.col("_N") - F.col("_k")).cast("double")))
    pairs = _pairs(g, key, ["n", "mean"]).join(tot, F.lit(True))
    diff = F.col("mean_b") - F.col("mean_a")
    q = F.try_divide(F.abs(diff), F.sqrt(F.col("_mse") / 2.0 * (1.0 / F.col("n_a") + 1.0 / F.col("n_b"))))
    out = pairs.select("state_a", "state_b", diff.alias("diff"), q.alias("q"), "_k", "_N")
    return out.select("state_a", "state_b", "diff", "q",
                      ptukey_sf_udf(F.col("q"), F.col("_k").cast("double"),
                                    (F.col("_N") - F.col("_k")).cast("double")).alias("p_adj"))
