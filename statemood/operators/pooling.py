"""Group means estimated together: means from few rows are pulled towards the others.

The model: a group's mean ``m`` is ``Normal(theta, sd s / sqrt(n))`` and its
``theta`` is ``Normal(mu, sd tau)``, with flat priors of ``mu`` and of
``tau >= 0``.  Given ``tau`` all is normal, so what is left is an integral over
``tau`` alone.  Its nodes are few; Spark sums up all groups for each of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statemood.operators.groups import group_moments, rank_desc

NODES = 1500


def _tau_posterior(groups: DataFrame, tau: np.ndarray, centre: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each ``tau`` its weight, and mean (less ``centre``) and variance of ``mu`` given it."""
    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            total = np.zeros((4, len(tau)))
            for mean, variance in zip(rows["mean"] - centre, rows["variance"], strict=True):
                spread = variance + tau ** 2
                total += np.stack([1 / spread, mean / spread, mean ** 2 / spread, np.log(spread)])
            yield pd.DataFrame({"node": np.arange(len(tau)), "a": total[0], "b": total[1], "c": total[2], "d": total[3]})
    found = (groups.select("mean", "variance").mapInPandas(sums, "node int, a double, b double, c double, d double")
             .groupBy("node").agg(*[F.sum(c).alias(c) for c in "abcd"]).orderBy("node").toPandas())  # a row per node
    a, b, c, d = (found[name].to_numpy() for name in "abcd")
    log_density = -0.5 * (np.log(a) + d + c - b * b / a)
    gaps = np.diff(tau, prepend=tau[0], append=tau[-1])
    weight = np.exp(log_density - log_density.max()) * (gaps[1:] + gaps[:-1])
    return weight / weight.sum(), b / a, 1 / a


def pooled_means(df: DataFrame, key: str = "state", value: str = "score") -> DataFrame:
    """``key, n, avg_score, pooled_mean, pooled_sd, rank``: each group's mean in the light of all.

    ``rank`` 1 is the highest pooled mean.  Groups with fewer than two values or equal
    ones take no part and have NULLs, as have all groups if fewer than three take part.
    """
    moments = group_moments(df, key, value)
    groups = moments.where((F.col("n") >= 2) & (F.col("sd") > 0)).select(
        key, "mean", (F.col("sd") * F.col("sd") / F.col("n")).alias("variance"))
    known = groups.agg(F.count(F.lit(1)).alias("n"), F.avg("mean").alias("centre"), F.min("variance").alias("least"),
                       (F.max("mean") - F.min("mean") + F.sqrt(F.max("variance"))).alias("reach")).first()
    schema = T.StructType([moments.schema[key], T.StructField("pooled_mean", T.DoubleType()), T.StructField("pooled_sd", T.DoubleType())])
    if known["n"] < 3:
        found = df.sparkSession.createDataFrame([], schema)
    else:
        tau = np.append(0.0, np.geomspace(np.sqrt(known["least"]) / 1000, 1e5 * known["reach"], NODES))
        weight, centre, variance_of_mu = _tau_posterior(groups, tau, known["centre"])

        def shrink(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in batches:
                out = []
                for name, mean, variance in rows.itertuples(index=False):
                    pull = variance / (variance + tau ** 2)
                    means = (1 - pull) * (mean - known["centre"]) + pull * centre
                    pooled = weight @ means
                    spread = weight @ ((1 - pull) * variance + pull ** 2 * variance_of_mu + (means - pooled) ** 2)
                    out.append((name, known["centre"] + pooled, np.sqrt(spread)))
                yield pd.DataFrame(out, columns=[key, "pooled_mean", "pooled_sd"])
        found = groups.mapInPandas(shrink, schema)
    ranked = rank_desc(found, "pooled_mean", key)
    return (moments.select(key, "n", F.col("mean").alias("avg_score")).join(ranked, key, "left")
            .select(key, "n", "avg_score", "pooled_mean", "pooled_sd", F.col("rank").cast("int").alias("rank")))
