"""Structured Streaming jobs over the raw feed.

The feed is read with a declared schema as a file stream.  Every job is
restartable: progress lives in a checkpoint folder, each micro-batch's output
is written to its own ``batch=<id>`` folder (overwritten on a replay, so a
retried batch is never counted twice), and the result does not depend on how
the feed is cut into batches.

* Tracked posts (``tracked_posts``): one streaming aggregate per post id holds
  its first delivery and the numbers of the micro-batches that first posted and
  first deleted it.  Spark keeps these numbers when it repeats a batch, so they tell what a batch
  changed whatever the clock does and in whatever order lines arrive.
* Posts are located and scored inside each micro-batch, as ordinary tables.  So
  the gazetteer and the lexicon may have any size.
* Live posts (``live_posts_stream``): each batch appends ``upsert`` for posts
  that became live and ``remove`` for live posts that a delete named, and folds
  both into per-state running totals, so a batch costs no look at older posts.
* Hourly windows (``windowed_sentiment_stream``): a post counts when its
  ``created_at`` is no more than the watermark delay behind the largest
  ``created_at`` of all earlier lines.  That running maximum is computed
  exactly per line, in parallel over offset-range buckets, and carried across
  batches in a one-row table.  A batch writes only what it adds to the windows,
  and those windows whose end the watermark has passed since the last one.
* Quarantine (``quarantine_stream``): unparsable lines appended to a Parquet
  file sink (exactly-once) while the stream keeps running.
"""

from __future__ import annotations

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statemood.operators.geo import nearest_place
from statemood.operators.posts import has_text
from statemood.operators.sentiment import score_texts
from statemood.session import fresh_path, written
from statemood.sources.feed import bad_lines, classify_lines
from statemood.sources.tables import SCHEMAS, read_table

WATERMARK_DELAY = "6 hours"
# How much of the feed's files one micro-batch reads.  Each batch has a fixed cost, so a feed of many small files needs few batches.
BATCH_BYTES = 256 * 2**20


def feed_stream(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None,
                name: str = "tweet_stream") -> DataFrame:
    """The feed table, one file or a folder of parts, read as a file stream with its declared schema.

    A micro-batch takes ``files_per_batch`` files or, by default, as many as ``BATCH_BYTES`` holds.
    """
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return (spark.readStream.schema(SCHEMAS["tweet_stream"]).option(*limit)
            # A file stream takes a single file only by a pattern.
            .parquet(f"{tables_dir}/{name}.parque[t]"))


def kept_posts(posts: DataFrame, places: DataFrame, lexicon: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The posts with text and a point whose nearest place is in the US: ``offset, tweet_id, created_at, state, score`` and ``extra``."""
    usable = posts.where(has_text() & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    us = nearest_place(usable.select("offset", "tweet_id", "created_at", "text", "lat", "lon", *extra), places).where(F.col("cc") == "US")
    return score_texts(us, lexicon).select("offset", "tweet_id", "created_at", F.upper("admin1").alias("state"), "score", *extra)


# ------------------------------------------------------------ tracked posts

@F.pandas_udf(T.LongType())
def _batch_number(offset: pd.Series) -> pd.Series:
    """The number of the micro-batch that a line belongs to, which Spark gives to every task of a stream."""
    return pd.Series(int(TaskContext.get().getLocalProperty("streaming.sql.batchId")), index=offset.index)


def tracked_posts(classified: DataFrame) -> DataFrame:
    """Per post id named by a batch: its first delivery, and which batches posted and deleted it.

    For a stream in update mode.  ``offset``, ``created_at``, ``text``, ``lat`` and
    ``lon`` are those of the first delivery that has text and a point, or else of the
    first; ``posted`` is the first batch with such a delivery and ``deleted`` the
    first with a delete notice.
    """
    is_post = F.col("kind") == "post"
    usable = is_post & has_text() & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    events = classified.where(F.col("kind").isin("post", "delete")).select(
        F.when(is_post, F.col("tweet_id")).otherwise(F.col("deleted_id")).alias("tweet_id"),
        is_post.alias("is_post"), F.coalesce(usable, F.lit(False)).alias("usable"), _batch_number("offset").alias("batch"),
        F.struct("offset", "created_at", "text", "lat", "lon").alias("post"))
    first = F.min_by("post", F.when(F.col("is_post"), F.struct(~F.col("usable"), F.col("post.offset"))))
    return events.groupBy("tweet_id").agg(
        first.alias("post"), F.min(F.when(F.col("usable"), F.col("batch"))).alias("posted"),
        F.min(F.when(~F.col("is_post"), F.col("batch"))).alias("deleted"),
    ).select("tweet_id", "post.*", "posted", "deleted")


def _batch_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """What the batch before wrote under ``path``; batches are numbered without gaps."""
    return written(spark, f"{path}/batch={batch_id - 1}")


def _latest_batch(spark: SparkSession, path: str, before: int) -> DataFrame | None:
    t = written(spark, path)
    if t is None:
        return None
    prev = t.where(F.col("batch") < before).agg(F.max("batch")).first()[0]
    return None if prev is None else t.where(F.col("batch") == prev).drop("batch")


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def _run_to_end(changes: DataFrame, sink_batch, sink: str) -> None:
    """Pass every batch of changes to ``sink_batch`` until the available feed ends."""
    (changes.writeStream.outputMode("update").foreachBatch(sink_batch)
     .option("checkpointLocation", f"{sink}/_checkpoint")
     .trigger(availableNow=True).start().awaitTermination())


# ------------------------------------------------------------ live posts

def live_posts_stream(spark: SparkSession, tables_dir: str, sink: str | None = None,
                      files_per_batch: int | None = None) -> str:
    """Run the live-post job to the end of the available feed; returns the sink folder."""
    sink = sink or fresh_path(spark, "live_posts")
    places, lexicon = read_table(spark, tables_dir, "places"), read_table(spark, tables_dir, "lexicon")

    def sink_batch(batch: DataFrame, batch_id: int) -> None:
        posted_now, deleted_now = F.col("posted") == batch_id, F.col("deleted") == batch_id
        action = (F.when(posted_now & F.col("deleted").isNull(), "upsert")
                  .when(~posted_now & deleted_now, "remove"))
        changes = batch.withColumn("action", action).where(F.col("action").isNotNull())
        _write_batch(kept_posts(changes, places, lexicon, ("action",)), f"{sink}/actions", batch_id)
        sign = F.when(F.col("action") == "upsert", 1).otherwise(-1)
        delta = spark.read.parquet(f"{sink}/actions/batch={batch_id}").groupBy("state").agg(
            F.sum(sign * F.col("score")).alias("sum_score"), F.sum(sign).cast("bigint").alias("n"))
        prev = _batch_before(spark, f"{sink}/state_totals", batch_id)
        totals = delta if prev is None else prev.unionByName(delta)
        totals = totals.groupBy("state").agg(F.sum("sum_score").alias("sum_score"),
                                             F.sum("n").cast("bigint").alias("n"))
        _write_batch(totals, f"{sink}/state_totals", batch_id)

    _run_to_end(tracked_posts(classify_lines(feed_stream(spark, tables_dir, files_per_batch))), sink_batch, sink)
    quarantine_stream(spark, tables_dir, f"{sink}/quarantine", files_per_batch).awaitTermination()
    return sink


def live_posts_table(spark: SparkSession, sink: str) -> DataFrame:
    """The live table from the action log: upserted ids without a removal."""
    acts = spark.read.parquet(f"{sink}/actions")
    ups = acts.where(F.col("action") == "upsert")
    rem = acts.where(F.col("action") == "remove").select("tweet_id")
    return ups.join(rem, "tweet_id", "left_anti").select("tweet_id", "created_at", "state", "score")


def state_totals_table(spark: SparkSession, sink: str) -> DataFrame:
    """Current per-state totals: ``state, n, avg_score`` (states with live posts)."""
    latest = _latest_batch(spark, f"{sink}/state_totals", 1 << 62)
    if latest is None:
        return spark.createDataFrame([], "state string, n bigint, avg_score double")
    return latest.where(F.col("n") > 0).select("state", "n", (F.col("sum_score") / F.col("n")).alias("avg_score"))


# ------------------------------------------------------------ quarantine

def quarantine_stream(spark: SparkSession, tables_dir: str, path: str, files_per_batch: int | None = None):
    """Start appending unparsable lines to a Parquet table at ``path``."""
    bad = bad_lines(feed_stream(spark, tables_dir, files_per_batch)).select("offset", "arrived_at", "line")
    return (bad.writeStream.format("parquet").option("path", path)
            .option("checkpointLocation", f"{path}/_checkpoint").outputMode("append")
            .trigger(availableNow=True).start())


# ------------------------------------------------------------ hourly windows

def _exclusive_prefix_max(df: DataFrame, order: str, value: str, buckets: int = 16) -> DataFrame:
    """Attach ``_prev_max``: max of ``value`` over rows with a smaller ``order``, exactly.

    Rows are split into ``order``-range buckets (approximate quantiles) so the
    running maximum is a window per bucket plus a prefix over bucket maxima.
    """
    fr = [i / buckets for i in range(1, buckets)]
    bounds = df.agg(F.percentile_approx(order, fr, 10_000).alias("_b"))
    b = df.join(bounds, F.lit(True)).withColumn("_bk", F.size(F.filter("_b", lambda x: x < F.col(order)))).drop("_b")
    per = b.groupBy("_bk").agg(F.max(value).alias("_bm"))
    per = per.withColumn("_before", F.max("_bm").over(
        Window.orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1))).drop("_bm")
    w = Window.partitionBy("_bk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    out = b.join(per, "_bk").withColumn("_in", F.max(value).over(w))
    return out.withColumn("_prev_max", F.greatest("_before", "_in")).drop("_bk", "_before", "_in")


def windowed_sentiment_stream(spark: SparkSession, tables_dir: str, sink: str | None = None,
                              files_per_batch: int | None = None, delay: str = WATERMARK_DELAY) -> str:
    """Hourly (window, state) counts and means with late posts dropped; returns the sink.

    Under the sink, ``windows`` holds what each batch added, ``emitted`` every
    window once the watermark has passed its end, and ``dropped_late`` the
    number of late posts per hour.
    """
    sink = sink or fresh_path(spark, "hourly_sentiment")
    places, lexicon = read_table(spark, tables_dir, "places"), read_table(spark, tables_dir, "lexicon")
    wait = F.expr(f"INTERVAL {delay}")

    def sink_batch(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.where(F.col("created_at").isNotNull()), f"{sink}/posts", batch_id)
        posts = spark.read.parquet(f"{sink}/posts/batch={batch_id}")
        carried = _batch_before(spark, f"{sink}/max_seen", batch_id)
        before = None if carried is None else carried.first()["m"]
        # A post delivered again brings its first offset and time, which change no maximum.
        marked = _exclusive_prefix_max(posts, "offset", "created_at")
        seen = F.greatest(F.col("_prev_max"), F.lit(before).cast("timestamp"))
        new = marked.withColumn("late", F.coalesce(F.col("created_at") < seen - wait, F.lit(False))).where(F.col("posted") == batch_id)
        scored = kept_posts(new, places, lexicon, ("late",))
        hour = F.date_trunc("hour", F.col("created_at"))
        _write_batch(scored.groupBy(hour.alias("window_start"), "state").agg(
            F.count_if(~F.col("late")).alias("n"), F.sum(F.when(~F.col("late"), F.col("score"))).alias("sum_score"),
            F.count_if("late").alias("late")), f"{sink}/hours", batch_id)
        hours = spark.read.parquet(f"{sink}/hours/batch={batch_id}")
        _write_batch(hours.where("n > 0").drop("late"), f"{sink}/windows", batch_id)
        _write_batch(hours.where("late > 0").groupBy(F.col("window_start").alias("hour")).agg(
            F.sum("late").alias("dropped")), f"{sink}/dropped_late", batch_id)
        top = posts.agg(F.greatest(F.max("created_at"), F.lit(before).cast("timestamp")).alias("m"))
        _write_batch(top, f"{sink}/max_seen", batch_id)
        top = spark.read.parquet(f"{sink}/max_seen/batch={batch_id}").first()["m"]
        if top is not None:
            end = F.col("window_start") + F.expr("INTERVAL 1 HOUR")
            passed = end <= F.lit(top).cast("timestamp") - wait
            if before is not None:
                passed &= end > F.lit(before).cast("timestamp") - wait
            so_far = spark.read.parquet(f"{sink}/windows").where(F.col("batch") <= batch_id)
            _write_batch(_summed_windows(so_far.where(passed)), f"{sink}/emitted", batch_id)

    _run_to_end(tracked_posts(classify_lines(feed_stream(spark, tables_dir, files_per_batch))), sink_batch, sink)
    return sink


def _summed_windows(added: DataFrame) -> DataFrame:
    """``window_start, state, n, avg_score`` from what batches added."""
    return added.groupBy("window_start", "state").agg(
        F.sum("n").cast("bigint").alias("n"), (F.sum("sum_score") / F.sum("n")).alias("avg_score"))


def windows_table(spark: SparkSession, sink: str) -> DataFrame:
    """All hourly windows so far: ``window_start, state, n, avg_score``."""
    added = written(spark, f"{sink}/windows")
    if added is None:
        return spark.createDataFrame([], "window_start timestamp, state string, n bigint, avg_score double")
    return _summed_windows(added)
