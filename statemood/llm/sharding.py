"""Cut a corpus into shards of bounded size by extendible hashing.

Rows are bucketed by the leading bits of a 64-bit hash.  Only a bucket that is
over the byte limit is split on one more bit, again and again, until each fits.
A directory indexed by the bits that all buckets share leads to the buckets.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statemood.llm.scratch import saved

HASH_BITS = 64
PARTS_PER_BLOCK = 8  # so many shards of equal rows are filled by one task


def leading_bits(bits: Column, depth: Column | int) -> Column:
    """The first ``depth`` (0 to 63) bits of a 64-bit hash, as a number."""
    rest = F.lit(HASH_BITS - 1) - (F.lit(depth) if isinstance(depth, int) else depth)
    return F.call_function("shiftrightunsigned", F.shiftrightunsigned(bits, 1), rest.cast("int"))


def split_buckets(sizes: DataFrame, limit: int) -> tuple[DataFrame, int]:
    """The final buckets (``depth, prefix, bytes, rows, copies, blocks``) and the depth that all of them reach.

    ``sizes`` has one row per hash: ``shard_hash, bytes, rows, longest`` (the
    bytes of the longest text).  Where equal rows, which no bit can part, exceed
    the limit together, ``copies`` is how many of them fit in one shard, and
    ``blocks`` how many blocks of several shards they need; else both are null.
    """
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    first = max(0, math.floor(math.log2(max(total, 1) / limit))) if total > limit else 0
    found, oversized, depth = [], None, first
    while True:
        inside = sizes
        if oversized is not None:
            inside = sizes.join(oversized, leading_bits(F.col("shard_hash"), depth - 1) == F.col("parent"), "left_semi")
        buckets = saved(inside.groupBy(leading_bits(F.col("shard_hash"), depth).alias("prefix")).agg(
            F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows"), F.max("longest").alias("longest"),
            (F.min("shard_hash") == F.max("shard_hash")).alias("one_hash")), "shard_buckets")
        fits = (F.col("bytes") <= limit) | F.col("one_hash") | F.lit(depth == HASH_BITS - 1)
        copies = F.when((F.col("bytes") > limit) & (F.col("rows") > 1),
                        F.greatest(F.floor(F.lit(limit) / F.col("longest")), F.lit(1)))
        found.append(buckets.where(fits).select(F.lit(depth).alias("depth"), "prefix", "bytes", "rows", copies.alias("copies"),
                                                F.ceil(F.col("rows") / (copies * PARTS_PER_BLOCK)).alias("blocks")))
        oversized = buckets.where(~fits).select(F.col("prefix").alias("parent"))
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, found), first
        depth += 1


def assign_shards(docs: DataFrame, limit: int = 64 << 20, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add the column ``shard``, so that no shard's texts exceed ``limit`` bytes.

    A shard is named ``s`` and the hash bits that lead to it, so names sort in
    hash order.  Only a single longer text goes over the limit, alone in its
    shard.  Rows equal in key and text hash alike; when such rows exceed the
    limit together they fill numbered parts (``s0110-2``) one after another, in
    blocks of about ``PARTS_PER_BLOCK`` parts.  Null texts count no bytes; a column of ``docs``
    named ``shard`` is replaced; an empty table stays empty.
    """
    kept = [c for c in docs.columns if c != "shard"]
    hashed = docs.withColumn("shard_hash", F.xxhash64(F.col(key), F.col(text)))
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint")
    sizes = saved(hashed.groupBy("shard_hash").agg(
        F.sum(size).alias("bytes"), F.count(F.lit(1)).alias("rows"), F.max(size).alias("longest")), "shard_sizes")
    buckets, shared = split_buckets(sizes, limit)
    slot = leading_bits(F.shiftleft("prefix", 0), 0) if shared == 0 else F.call_function(
        "shiftrightunsigned", F.col("prefix"), (F.col("depth") - shared).cast("int"))
    directory = saved(buckets.groupBy(slot.alias("shard_slot")).agg(
        F.collect_list(F.struct("depth", "prefix", "copies", "blocks")).alias("shard_buckets")), "shard_directory")
    own = F.filter("shard_buckets", lambda b: leading_bits(F.col("shard_hash"), b["depth"]) == b["prefix"])[0]
    bits = F.when(F.col("shard_own.depth") == 0, F.lit("")).otherwise(
        F.lpad(F.bin("shard_own.prefix"), F.col("shard_own.depth"), F.lit("0")))
    placed = (hashed.withColumn("shard_slot", leading_bits(F.col("shard_hash"), shared))
              .join(directory, "shard_slot")
              .withColumn("shard_own", own)
              .withColumn("shard", F.concat(F.lit("s"), bits)))
    columns = [F.col(f"`{c}`") for c in kept]
    if buckets.where("copies is not null").isEmpty():
        return placed.select(*columns, "shard")
    dealt = placed.where("shard_own.copies is not null").withColumn(
        "shard_block", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.col("shard_own.blocks")))
    number = F.row_number().over(Window.partitionBy("shard", "shard_block").orderBy("shard_hash")) - 1
    part = F.floor(number / F.col("shard_own.copies")) * F.col("shard_own.blocks") + F.col("shard_block")
    return placed.where("shard_own.copies is null").select(*columns, "shard").union(
        dealt.select(*columns, F.concat("shard", F.lit("-"), part.cast("string")).alias("shard")))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to its own folder ``shard=...`` below ``path``, by one task per shard."""
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)
