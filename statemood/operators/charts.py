"""Map data: codes for states, choropleth tables and quantile colour classes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statemood.functions.formatting import signif
from statemood.operators.groups import fold_name
from statemood.sources.boundaries import area_code


def area_codes(areas: DataFrame) -> DataFrame:
    """``name_key, code``: each area's folded name and its two-capital-letter alias."""
    return areas.select(fold_name(F.col("name_1")).alias("_name_key"),
                        area_code(F.col("varname_1")).alias("code"))


AREA_BROADCAST_LIMIT = 1_000_000


def attach_codes(groups: DataFrame, areas: DataFrame, key: str = "state") -> DataFrame:
    """Add ``region`` (lower-case key) and ``code`` by name; unknown names get NULL.

    The area table is a small dimension (first-level areas); it is broadcast
    when its row count is within ``AREA_BROADCAST_LIMIT``.
    """
    codes = area_codes(areas)
    if areas.count() <= AREA_BROADCAST_LIMIT:
        codes = F.broadcast(codes)
    return (groups.withColumn("_name_key", fold_name(F.col(key)))
            .join(codes, "_name_key", "left")
            .withColumn("region", F.lower(F.col(key)))
            .drop("_name_key"))


def format_signif(x, digits: int = 3):
    """Text of ``x`` rounded to ``digits`` significant digits, without trailing zeros."""
    return F.regexp_replace(F.regexp_replace(F.format_string("%.20f", signif(x, digits)),
                                             r"(\.\d*?)0+$", "$1"), r"\.$", "")


def choropleth_table(means: DataFrame, key: str = "state") -> DataFrame:
    """``region, code, value, hover, scaled`` for states with a mean and a code.

    ``means`` carries ``key, avg_score, code``.  ``scaled`` maps values onto
    [0, 1] by min-max over the output rows (0.5 for all when they are equal);
    the min and max come from one global aggregate over the k-row table.
    """
    rows = means.where(F.col("avg_score").isNotNull() & F.col("code").isNotNull()).select(
        F.lower(F.col(key)).alias("region"), "code", F.col("avg_score").alias("value"))
    rng = rows.agg(F.min("value").alias("_mn"), F.max("value").alias("_mx"))
    scaled = F.when(F.col("_mx") == F.col("_mn"), F.lit(0.5)).otherwise(
        (F.col("value") - F.col("_mn")) / (F.col("_mx") - F.col("_mn")))
    return (rows.join(rng, F.lit(True))
            .select("region", "code", "value",
                    F.concat(F.col("region"), F.lit("<br>"), format_signif(F.col("value"))).alias("hover"),
                    scaled.alias("scaled")))


def choropleth_classes(map_input: DataFrame, classes: int = 9) -> DataFrame:
    """``region, value, class``: 1 + number of the 1/9..8/9 quantile breaks at or below value.

    Fails with ``ValueError`` when ``region`` or ``value`` is missing.  The
    breaks are exact linearly interpolated quantiles over the (small)
    per-state table; equal values always share a class.
    """
    missing = [c for c in ("region", "value") if c not in map_input.columns]
    if missing:
        raise ValueError(f"choropleth input lacks required column(s): {', '.join(missing)}")
    rows = map_input.where(F.col("value").isNotNull()).select("region", "value")
    probs = [i / classes for i in range(1, classes)]
    breaks = rows.agg(F.percentile(F.col("value"), F.lit(probs)).alias("_b"))
    cls = 1 + F.size(F.filter(F.col("_b"), lambda b: b <= F.col("value")))
    return rows.join(breaks, F.lit(True)).select("region", "value", cls.cast("int").alias("class"))
