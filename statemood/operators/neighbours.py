"""Areas that share a boundary, and whether their values are alike."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statemood.functions.special import norm_two_sided_udf
from statemood.operators.groups import fold_name


def neighbouring_areas(parts: DataFrame) -> DataFrame:
    """``a, b``: folded names of areas sharing a boundary segment, each pair in both orders.

    A segment is two consecutive points of a ring, in either order.  ``parts`` is the
    output of :func:`statemood.sources.boundaries.polygon_parts`.
    """
    rings = parts.select(fold_name(F.col("name")).alias("area"), F.explode("rings").alias("ring"))
    segments = rings.select("area", F.explode(F.arrays_zip(
        F.slice("ring", 1, F.size("ring") - 1).alias("p"), F.slice("ring", 2, F.size("ring") - 1).alias("q"))).alias("s"))
    ends = segments.where("s.p <> s.q").select(
        "area", F.least("s.p", "s.q").alias("p"), F.greatest("s.p", "s.q").alias("q"))
    # Most segments lie between two areas, so a segment's set of areas is tiny.
    shared = ends.groupBy("p", "q").agg(F.collect_set("area").alias("areas")).where(F.size("areas") > 1)
    return (shared.select("areas", F.explode("areas").alias("a")).select("a", F.explode("areas").alias("b"))
            .where("a <> b").distinct())


def morans_i(values: DataFrame, pairs: DataFrame, key: str, value: str) -> DataFrame:
    """``key, value, n_neighbours, neighbour_avg, moran_i, p_value`` per area with a neighbour.

    ``pairs`` holds neighbours ``a, b`` in both orders.  Areas without a value, and then those without a
    remaining neighbour, are left out.  ``moran_i`` and its two-sided p-value, by the normal approximation,
    are the same on every row, and NULL when all values are equal.
    """
    own = values.select(F.col(key).alias("a"), F.col(value).alias("_own"))
    near = values.select(F.col(key).alias("b"), F.col(value).alias("_near"))
    rows = pairs.join(own, "a").join(near, "b").groupBy("a", "_own").agg(
        F.count(F.lit(1)).cast("int").alias("n_neighbours"), F.avg("_near").alias("neighbour_avg"))
    k, w, d, mean = (F.col(c) for c in ("k", "w", "d", "mean"))
    totals = rows.agg(F.count(F.lit(1)).cast("double").alias("k"), F.sum("n_neighbours").cast("double").alias("w"),
                      F.sum(F.col("n_neighbours") * F.col("n_neighbours")).cast("double").alias("d"),
                      F.avg("_own").alias("mean"), (F.min("_own") < F.max("_own")).alias("differ"))
    z = F.col("_own") - mean
    sums = rows.join(totals, F.lit(True)).groupBy("k", "w", "d", "differ").agg(
        F.sum(z * F.col("n_neighbours") * (F.col("neighbour_avg") - mean)).alias("together"), F.sum(z * z).alias("apart"))
    index = F.when(F.col("differ"), k / w * F.try_divide("together", "apart"))
    variance = (2 * k * k * w - 4 * k * d + 3 * w * w) / ((k * k - 1) * w * w) - 1 / ((k - 1) * (k - 1))
    test = sums.select(index.alias("moran_i"), F.try_divide(
        index + 1 / (k - 1), F.when(variance > 0, F.sqrt(variance))).alias("z"))
    test = test.select("moran_i", norm_two_sided_udf("z").alias("p_value"))
    return rows.join(test, F.lit(True)).select(
        F.col("a").alias(key), F.col("_own").alias(value), "n_neighbours", "neighbour_avg", "moran_i", "p_value")
