"""Exact order statistics at scale: ranks, quantiles, HDIs, positions.

A plain ``Window.partitionBy(group).orderBy(value)`` sorts a whole group in
one task, and ``percentile`` keeps a group's distinct values in one buffer;
either fails when one group holds a third of all rows.  Instead:

1. reduce to value counts per (group, value) -- partial aggregation, so ties
   (75% zeros, say) collapse before the shuffle;
2. split each group's values into ``buckets`` value ranges from approximate
   quantiles (a bounded sketch per group);
3. count rows per (group, bucket), and turn these small totals into bucket
   offsets with a window over at most ``buckets`` rows per group;
4. inside each (group, bucket) take running counts -- these windows run in
   parallel, one task per bucket, and add the bucket offset.

The result ("runs") gives every distinct value its exact 0-based position
range ``[lo, lo + cnt)`` in the group's sorted order.  Lookups of the value
at arbitrary positions (quantiles, the far end of an HDI) locate the bucket
holding the position and run a last-non-null window inside that bucket, so
they are linear and equally parallel.  With no group keys the same code
ranks one global table across ``buckets`` tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = None
MIN_BUCKETS = 32
_ALL = "_all"


def _resolve_buckets(df: DataFrame, buckets: int | None) -> int:
    """Explicit bucket count, else one per shuffle partition (at least 32).

    Each bucket is one window task, so the count follows the cluster's
    configured parallelism rather than a constant.
    """
    if buckets is not None:
        return max(1, int(buckets))
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(MIN_BUCKETS, parts)


def _keys_or_all(df: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str]]:
    if keys:
        return df, list(keys)
    return df.withColumn(_ALL, F.lit(0)), [_ALL]


def value_runs(df: DataFrame, keys: list[str], value: str,
               buckets: int | None = DEFAULT_BUCKETS) -> DataFrame:
    """Per (keys, value) of non-null values: ``cnt``, ``lo`` (rows below it) and ``n``.

    Also carries ``_bucket`` for :func:`value_at`.  Without keys a constant
    ``_all`` key is added and kept.
    """
    buckets = _resolve_buckets(df, buckets)
    df, keys = _keys_or_all(df, keys)
    vc = (df.where(F.col(value).isNotNull())
          .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("cnt")))
    fracs = [i / buckets for i in range(1, buckets)]
    if fracs:
        bounds = vc.groupBy(*keys).agg(
            F.percentile_approx(value, fracs, max(10_000, 10 * buckets)).alias("_bounds"))
        vcb = (vc.join(bounds, keys)
               .withColumn("_bucket", F.size(F.filter("_bounds", lambda b: b < F.col(value))))
               .drop("_bounds"))
    else:
        vcb = vc.withColumn("_bucket", F.lit(0))
    totals = vcb.groupBy(*keys, "_bucket").agg(F.sum("cnt").alias("_bc"))
    by_group = Window.partitionBy(*keys)
    totals = totals.withColumns({
        "_boff": F.coalesce(F.sum("_bc").over(
            by_group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "n": F.sum("_bc").over(by_group),
    }).drop("_bc")
    within = Window.partitionBy(*keys, "_bucket").orderBy(value).rowsBetween(
        Window.unboundedPreceding, -1)
    return (vcb.join(totals, keys + ["_bucket"])
            .withColumn("lo", F.col("_boff") + F.coalesce(F.sum("cnt").over(within), F.lit(0)))
            .drop("_boff"))


def value_at(runs: DataFrame, targets: DataFrame, keys: list[str], value: str,
             pos: str = "pos", out: str = "x") -> DataFrame:
    """Attach ``out`` = the value at 1-based sorted position ``pos`` of each target row.

    ``runs`` comes from :func:`value_runs` with the same ``keys`` (``[]`` means
    the global ``_all`` key, which ``targets`` must then carry too).
    """
    keys = list(keys) or [_ALL]
    starts = (runs.groupBy(*keys, "_bucket").agg((F.min("lo") + 1).alias("_start"))
              .groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("_start", "_bucket")))
                                  .alias("_starts")))
    payload_cols = [c for c in targets.columns if c not in keys]
    located = (targets.join(starts, keys)
               .withColumn("_bucket", F.try_element_at(
                   F.filter("_starts", lambda s: s["_start"] <= F.col(pos)), F.lit(-1))["_bucket"])
               .drop("_starts"))
    tgt = located.select(*keys, "_bucket", F.col(pos).cast("long").alias("_p"),
                         F.lit(None).cast("double").alias("_v"), F.lit(1).alias("_kind"),
                         F.struct(*payload_cols).alias("_payload"))
    src = runs.select(*keys, "_bucket", (F.col("lo") + 1).cast("long").alias("_p"),
                      F.col(value).cast("double").alias("_v"), F.lit(0).alias("_kind"),
                      F.lit(None).cast(tgt.schema["_payload"].dataType).alias("_payload"))
    w = (Window.partitionBy(*keys, "_bucket").orderBy("_p", "_kind")
         .rowsBetween(Window.unboundedPreceding, 0))
    found = (src.unionByName(tgt)
             .withColumn(out, F.last("_v", ignorenulls=True).over(w))
             .where(F.col("_kind") == 1))
    return found.select(*keys, "_payload.*", out)


def group_sizes(runs: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, n`` from runs (groups with at least one non-null value)."""
    keys = list(keys) or [_ALL]
    return runs.groupBy(*keys).agg(F.max("n").alias("n"))


def quantiles(df: DataFrame, keys: list[str], value: str, probs: list[float],
              buckets: int | None = DEFAULT_BUCKETS, runs: DataFrame | None = None) -> DataFrame:
    """Exact quantiles ``keys, p, q``: linear interpolation at position p*(n-1) (0-based)."""
    runs = runs if runs is not None else value_runs(df, keys, value, buckets)
    k = list(keys) or [_ALL]
    sizes = group_sizes(runs, keys)
    h = F.col("p") * (F.col("n") - 1).cast("double")
    targets = (sizes.withColumn("p", F.explode(F.array(*[F.lit(float(p)) for p in probs])))
               .withColumn("_h", h)
               .withColumn("_side", F.explode(F.array(F.lit(0), F.lit(1))))
               .withColumn("pos", F.when(F.col("_side") == 0, F.floor("_h")).otherwise(F.ceil("_h")) + 1))
    looked = value_at(runs, targets, k, value, "pos", "_x")
    out = looked.groupBy(*k, "p", "n", "_h").agg(
        F.max(F.when(F.col("_side") == 0, F.col("_x"))).alias("_lo"),
        F.max(F.when(F.col("_side") == 1, F.col("_x"))).alias("_hi"))
    out = out.withColumn("q", F.col("_lo") + (F.col("_h") - F.floor("_h")) * (F.col("_hi") - F.col("_lo")))
    cols = list(keys) + ["p", "n", "q"]
    return out.select(*cols)


def quantile_columns(df: DataFrame, keys: list[str], value: str, named: dict[str, float],
                     buckets: int | None = DEFAULT_BUCKETS, runs: DataFrame | None = None) -> DataFrame:
    """One row per group with a column per named quantile (e.g. ``{"median": 0.5}``)."""
    q = quantiles(df, keys, value, sorted(set(named.values())), buckets, runs)
    k = list(keys) or [_ALL]
    if not keys:
        q = q.withColumn(_ALL, F.lit(0))
    aggs = [F.max(F.when(F.col("p") == F.lit(float(p)), F.col("q"))).alias(name)
            for name, p in named.items()]
    wide = q.groupBy(*k).agg(F.max("n").alias("n"), *aggs)
    return wide.drop(_ALL) if not keys else wide


def hdi(df: DataFrame, keys: list[str], value: str, mass: float = 0.95,
        buckets: int | None = DEFAULT_BUCKETS, runs: DataFrame | None = None) -> DataFrame:
    """Narrowest interval holding ``mass``: ``keys, n, hdi_low, hdi_high``.

    With the n values sorted, ``k = ceil(mass * n)`` (double precision) and the
    interval is the first ``i`` in 1..n-k minimising ``x[i+k] - x[i]``; it spans
    k+1 values.  Only the first position of each distinct value can be that
    first minimum, so candidates are run starts and their partners are found
    with one positional lookup.  Groups with ``k >= n`` get NULL bounds.
    """
    runs = runs if runs is not None else value_runs(df, keys, value, buckets)
    k = list(keys) or [_ALL]
    width_k = F.ceil(F.lit(float(mass)) * F.col("n").cast("double"))
    cands = (runs.withColumn("_k", width_k)
             .where(F.col("lo") + 1 + F.col("_k") <= F.col("n"))
             .select(*k, (F.col("lo") + 1).alias("_a"), (F.col("lo") + 1 + F.col("_k")).alias("pos"),
                     F.col(value).alias("_start")))
    ends = value_at(runs, cands, k, value, "pos", "_end")
    best = ends.groupBy(*k).agg(F.min_by(F.struct("_start", "_end"),
                                         F.struct(F.col("_end") - F.col("_start"), F.col("_a"))).alias("_b"))
    out = (group_sizes(runs, keys).join(best, k, "left")
           .select(*k, "n", F.col("_b._start").alias("hdi_low"), F.col("_b._end").alias("hdi_high")))
    return out.drop(_ALL) if not keys else out


def positions(df: DataFrame, keys: list[str], order: str, buckets: int | None = DEFAULT_BUCKETS) -> DataFrame:
    """Attach ``pos``, the 1-based rank of each row by ``order`` within its group.

    ``order`` must be unique within a group (e.g. an iteration number).  Uses
    the bucketed running counts, so a very long group is ranked in parallel.
    """
    runs = value_runs(df.select(*keys, order), keys, order, buckets)
    k = list(keys) or [_ALL]
    ranked = runs.select(*k, order, (F.col("lo") + 1).alias("pos"), "n")
    if not keys:
        return df.join(ranked.drop(_ALL), order)
    return df.join(ranked, list(keys) + [order])
