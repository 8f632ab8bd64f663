"""Per-group aggregates, rankings and simple group selections.

All of these reduce the fact table with partial (map-side) aggregation before
the shuffle, so a state holding a third of all rows costs one partial
aggregate per task, not one hot task.  Windows only ever run over the
aggregated one-row-per-group tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold_name(c: Column) -> Column:
    """Case-fold a name and trim all white space, so spellings that differ only there match."""
    return F.upper(F.regexp_replace(c.cast("string"), r"(?U)^\s+|\s+$", ""))


def group_means(df: DataFrame, key: str = "state", value: str = "score",
                skip_nulls: bool = True) -> DataFrame:
    """``key, avg_score, n, n_scored``: mean of non-null values, all rows, scored rows.

    With ``skip_nulls=False`` a group holding any NULL gets a NULL mean.
    """
    mean = F.avg(value)
    if not skip_nulls:
        mean = F.when(F.count(F.lit(1)) == F.count(value), mean)
    return df.groupBy(key).agg(mean.alias("avg_score"), F.count(F.lit(1)).alias("n"),
                               F.count(value).alias("n_scored"))


def rank_desc(df: DataFrame, value: str, key: str, rank_col: str = "rank") -> DataFrame:
    """Rank 1.. by ``value`` descending (NULLs last), ties by ``key`` ascending."""
    w = Window.orderBy(F.col(value).desc_nulls_last(), F.col(key).asc())
    return df.withColumn(rank_col, F.row_number().over(w))


def rank_asc(df: DataFrame, value: str, key: str, rank_col: str = "order") -> DataFrame:
    """Position 1.. by ``value`` ascending (NULLs last), ties by ``key`` ascending."""
    w = Window.orderBy(F.col(value).asc_nulls_last(), F.col(key).asc())
    return df.withColumn(rank_col, F.row_number().over(w))


def happiest(df: DataFrame, key: str = "state", value: str = "score") -> DataFrame:
    """``key, avg_score, n, n_scored, rank`` with rank 1 for the highest mean."""
    return rank_desc(group_means(df, key, value), "avg_score", key)


def group_counts(df: DataFrame, key: str = "state") -> DataFrame:
    """Rows per group, and its position when sorted by count ascending."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return rank_asc(counts, "n", key, "order")


def distinct_groups(df: DataFrame, key: str = "state") -> DataFrame:
    """The distinct keys, compared exactly."""
    return df.select(key).distinct()


def groups_with_nulls(df: DataFrame, key: str = "state", value: str = "score") -> DataFrame:
    """Groups with at least one NULL value: ``key, n_null, n``."""
    return (df.groupBy(key)
            .agg(F.count_if(F.col(value).isNull()).alias("n_null"), F.count(F.lit(1)).alias("n"))
            .where(F.col("n_null") > 0))


def filter_group(df: DataFrame, names: list[str], key: str = "state") -> DataFrame:
    """Rows whose key equals one of ``names`` ignoring case and surrounding space."""
    wanted = sorted({n.strip().upper() for n in names})
    return df.where(fold_name(F.col(key)).isin(wanted))


def group_moments(df: DataFrame, key: str = "state", value: str = "score") -> DataFrame:
    """``key, n, mean, sd`` over non-null values; sd (n-1 divisor) NULL when n < 2."""
    return df.groupBy(key).agg(
        F.count(value).alias("n"), F.avg(value).alias("mean"),
        F.when(F.count(value) >= 2, F.stddev_samp(value)).alias("sd"))


def encode_levels(df: DataFrame, key: str = "state") -> DataFrame:
    """1-based alphabetical (byte order) level of each distinct key."""
    keys = df.select(key).distinct()
    return keys.withColumn("level", F.row_number().over(Window.orderBy(F.col(key))))


def seeded_uniform(seed: int, *cols: Column) -> Column:
    """A reproducible uniform in [0, 1) from the hash of ``cols`` and ``seed``.

    Built from ``xxhash64`` so it needs no random state and is the same after a
    task retry or on any executor.
    """
    h = F.xxhash64(F.lit(seed), *cols)
    return (F.shiftrightunsigned(h, 11).cast("double")) / F.lit(float(1 << 53))


COPIES_PER_TASK_ROW = 100_000


def numbered_copies(df: DataFrame) -> DataFrame:
    """The rows of ``df`` with ``_copy``, which numbers equal rows from 1.

    Rows are counted by content and written out again, so the numbers depend on
    the content alone and not on files or partitions.
    """
    block = F.explode(F.sequence(F.lit(0), F.floor((F.col("_n") - 1) / COPIES_PER_TASK_ROW)))
    first = F.col("_block") * COPIES_PER_TASK_ROW + 1
    last = F.least(F.col("_n"), first + COPIES_PER_TASK_ROW - 1)
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")).withColumn("_block", block)
            .select(*df.columns, F.explode(F.sequence(first, last)).alias("_copy")))


def sample_rows(df: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` rows, uniformly without replacement, reproducible per seed.

    Each row gets a random key hashed from the seed, its content and its number
    among equal rows; the ``n`` smallest keys are kept.  ``orderBy().limit()``
    is planned as a distributed top-k (each task keeps at most ``n`` rows).
    """
    copies = numbered_copies(df)
    keyed = copies.withColumn("_u", seeded_uniform(seed, *[F.col(c) for c in copies.columns]))
    return keyed.orderBy("_u", *copies.columns).limit(n).select(*df.columns)


def bootstrap_means(df: DataFrame, key: str = "state", value: str = "score",
                    replicates: int = 200, seed: int = 7) -> DataFrame:
    """Poisson bootstrap of each group's mean: ``key, n, boot_mean, boot_se``.

    Every row is drawn ``Poisson(1)`` times in each replicate, which approximates
    a resample of size n.  ``c`` equal values of a group are drawn together, which
    makes one draw from ``Poisson(c)``, so the work is distinct values x replicates.
    Each value has its own random stream, named by the seed, the group and the
    value: the result does not depend on how rows are partitioned.
    """
    stats = df.groupBy(key).agg(F.count(value).alias("n"))
    counts = (df.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("c"))
              .select(F.col(key).alias("group"), F.col(value).cast("double").alias("x"), "c", F.xxhash64(key, value).alias("stream")))

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for group, part in rows.groupby("group", dropna=False):
                times = np.array([np.random.Generator(np.random.Philox(key=[seed % 2**64, stream % 2**64])).poisson(c, replicates)
                                  for stream, c in zip(part["stream"].tolist(), part["c"], strict=True)])
                yield pd.DataFrame({"group": group, "replicate": np.arange(replicates),
                                    "drawn": times.sum(axis=0), "total": part["x"].to_numpy() @ times})
    group_type = df.schema[key].dataType.simpleString()
    means = (counts.mapInPandas(draw, f"group {group_type}, replicate int, drawn bigint, total double")
             .groupBy("group", "replicate").agg(F.try_divide(F.sum("total"), F.sum("drawn")).alias("mean")))
    boot = means.groupBy(F.col("group").alias(key)).agg(F.avg("mean").alias("boot_mean"), F.stddev_samp("mean").alias("boot_se"))
    return (stats.join(boot, key, "left")
            .select(key, "n",
                    F.when(F.col("n") >= 2, F.col("boot_mean")).alias("boot_mean"),
                    F.when(F.col("n") >= 2, F.col("boot_se")).alias("boot_se")))
