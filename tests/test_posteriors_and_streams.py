"""Posterior, resampling and streaming jobs checked against independent results."""

from __future__ import annotations

import math
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from statemood.operators import groups
from statemood.plans import feed as feed_jobs
from statemood.plans import scores
from statemood.sources import feed
from statemood.sources.tables import read_table


def test_normal_posterior_matches_student_t_limit(spark, medium):
    df = read_table(spark, medium, "state_scores")
    mom = {r.state: r for r in groups.group_moments(df).collect()}
    for r in scores.posterior_normal(spark, medium).where(F.col("param") == "mu").collect():
        m = mom[r.state]
        if m.n is None or m.n < 50 or not m.sd:
            continue
        sd_t = m.sd * math.sqrt((m.n - 1) / (m.n * (m.n - 4)))
        assert r.post_mean == pytest.approx(m.mean, abs=1e-3 * sd_t)
        assert r.post_median == pytest.approx(m.mean, abs=1e-3 * sd_t)
        assert r.post_sd == pytest.approx(sd_t, rel=0.01)


def test_posterior_report_nulls_and_shares(spark, medium):
    rows = scores.state_posterior_report(spark, medium).collect()
    for r in rows:
        if r.n < 2:
            assert r.post_mean is None and r.hdi_low is None
        elif r.post_mean is not None:
            assert r.hdi_low < r.post_mean < r.hdi_high
            assert 0.0 <= r.p_gt_zero <= 1.0


def test_bootstrap_within_tolerance(spark, medium):
    b = {r.state: r for r in scores.bootstrap_means(spark, medium).collect()}
    mom = {r.state: r for r in groups.group_moments(read_table(spark, medium, "state_scores")).collect()}
    for k, r in b.items():
        m = mom[k]
        if m.n < 30 or not m.sd:
            continue
        assert abs(r.boot_mean - m.mean) <= 4 * m.sd / math.sqrt(m.n * 200)
        assert r.boot_se == pytest.approx(m.sd / math.sqrt(m.n), rel=0.25)
    again = {r.state: r for r in scores.bootstrap_means(spark, medium).collect()}
    assert again == b


def test_sample_rows_exact_size_and_membership(spark, small):
    df = read_table(spark, small, "state_scores")
    got = groups.sample_rows(df, 1000, seed=3).collect()
    assert len(got) == 1000
    counts = {}
    for r in df.collect():
        counts[tuple(r)] = counts.get(tuple(r), 0) + 1
    drawn = {}
    for r in got:
        drawn[tuple(r)] = drawn.get(tuple(r), 0) + 1
    assert all(drawn[k] <= counts[k] for k in drawn)
    assert groups.sample_rows(df, 10 ** 6).count() == df.count()
    assert sorted(map(str, groups.sample_rows(df, 1000, seed=3).collect())) == sorted(map(str, got))


def _brute_live(spark, tables_dir):
    """Live kept posts computed in one batch pass, as the streaming job must end up."""
    from statemood.streaming.feed_jobs import kept_posts
    c = feed.classify_lines(read_table(spark, tables_dir, "tweet_stream"))
    kept = kept_posts(c.where("kind = 'post'"), read_table(spark, tables_dir, "places"), read_table(spark, tables_dir, "lexicon"))
    deleted = c.where(F.col("kind") == "delete").select(F.col("deleted_id").alias("tweet_id"))
    first = kept.groupBy("tweet_id").agg(F.min_by(F.struct("created_at", "state", "score"), "offset").alias("r"))
    return {r.tweet_id: (r.r.created_at, r.r.state, r.r.score)
            for r in first.join(deleted, "tweet_id", "left_anti").collect()}


def _split_feed(spark, tables_dir, pieces):
    """Copy the feed as several files (offset ranges) so a stream reads it in several batches."""
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("places", "lexicon"):
        shutil.copy(os.path.join(tables_dir, f"{name}.parquet"), os.path.join(src, f"{name}.parquet"))
    lines = read_table(spark, tables_dir, "tweet_stream")
    parts = os.path.join(src, "parts")
    lines.repartitionByRange(pieces, "offset").write.parquet(parts)
    feed_dir = os.path.join(src, "feed")
    os.makedirs(feed_dir)
    for i, f in enumerate(sorted(p for p in os.listdir(parts) if p.endswith(".parquet"))):
        target = os.path.join(feed_dir, f"part_{i:03d}.parquet")
        shutil.copy(os.path.join(parts, f), target)
        # A file stream takes files in modification order: make it the offset order.
        os.utime(target, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))

    def stream(spark_, _tables_dir, files_per_batch=1, name="tweet_stream"):
        return spark_.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1).parquet(feed_dir)

    return src, stream


def test_stream_matches_batch_and_is_batch_size_independent(spark, medium):
    want = _brute_live(spark, medium)
    # Split the feed into several files so the stream sees several micro-batches.
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = read_table(spark, medium, "tweet_stream")
    for name in ("places", "lexicon"):
        shutil.copy(os.path.join(medium, f"{name}.parquet"), os.path.join(src, f"{name}.parquet"))
    parts = os.path.join(src, "parts")
    lines.repartitionByRange(5, "offset").write.parquet(parts)
    split_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, f in enumerate(sorted(p for p in os.listdir(parts) if p.endswith(".parquet"))):
        os.makedirs(os.path.join(split_dir, "feed"), exist_ok=True)
        shutil.copy(os.path.join(parts, f), os.path.join(split_dir, "feed", f"tweet_stream_{i}.parquet"))
    from statemood.streaming import feed_jobs as fj
    orig = fj.feed_stream

    def split_stream(spark_, tables_dir, files_per_batch=1, name="tweet_stream"):
        return (spark_.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1)
                .parquet(os.path.join(split_dir, "feed")))

    fj.feed_stream = split_stream
    try:
        sink = fj.live_posts_stream(spark, src)
    finally:
        fj.feed_stream = orig
    got_split = {r.tweet_id: (r.created_at, r.state, r.score) for r in fj.live_posts_table(spark, sink).collect()}
    got_whole = {r.tweet_id: (r.created_at, r.state, r.score)
                 for r in feed_jobs.stream_tweet_scores(spark, medium).collect()}
    assert got_whole == want
    assert got_split == want
    totals = {r.state: r for r in fj.state_totals_table(spark, sink).collect()}
    by_state = {}
    for _, st, sc in want.values():
        by_state.setdefault(st, []).append(sc)
    assert set(totals) == set(by_state)
    for st, v in by_state.items():
        assert totals[st].n == len(v)
        assert totals[st].avg_score == pytest.approx(sum(v) / len(v))


def _feed_of_small_files(spark, tables_dir):
    """The tables that streams read, the feed in six files."""
    from statemood.session import fresh_path
    folder = fresh_path(spark, "small_files")
    for name, files in (("tweet_stream", 6), ("places", 1), ("lexicon", 1)):
        read_table(spark, tables_dir, name).repartition(files).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_small_files_share_a_batch_of_live_posts(spark, small):
    from statemood.streaming import feed_jobs as fj
    sink = fj.live_posts_stream(spark, _feed_of_small_files(spark, small))
    assert [r.batch for r in spark.read.parquet(f"{sink}/state_totals").select("batch").distinct().collect()] == [0]
    assert {r.tweet_id: (r.created_at, r.state, r.score) for r in fj.live_posts_table(spark, sink).collect()} == _brute_live(spark, small)


def test_stream_with_a_lexicon_too_large_for_the_plan(spark, small):
    """60,000 made-up words beside the lexicon change no score, but make scoring a join."""
    from statemood.session import fresh_path
    folder = fresh_path(spark, "large_lexicon")
    for name in ("tweet_stream", "places"):
        read_table(spark, small, name).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    lexicon = read_table(spark, small, "lexicon")
    more = spark.range(60_000).select(F.concat(F.lit("zq"), "id").alias("word"), F.lit(0.5).alias("polarity"), F.lit(False).alias("is_modifier"))
    lexicon.unionByName(more, allowMissingColumns=True).write.parquet(f"{folder}/lexicon.parquet")
    found = {r.tweet_id: (r.created_at, r.state, r.score) for r in feed_jobs.stream_tweet_scores(spark, folder).collect()}
    assert found == _brute_live(spark, small)


def test_ingest_partitions_every_line(spark, medium):
    c = feed.classify_lines(read_table(spark, medium, "tweet_stream"))
    kinds = {r.kind: r["count"] for r in c.groupBy("kind").count().collect()}
    assert sum(kinds.values()) == read_table(spark, medium, "tweet_stream").count()
    assert kinds.get("bad", 0) > 0 and kinds.get("delete", 0) > 0
    posts = feed_jobs.ingest_tweet_lines(spark, medium)
    assert posts.count() == kinds["post"]
    q = feed_jobs.stream_quarantine(spark, medium)
    assert q.count() == kinds["bad"]


def test_windowed_matches_per_line_rule(spark, medium):
    from datetime import timedelta

    from statemood.streaming.feed_jobs import kept_posts
    c = feed.classify_lines(read_table(spark, medium, "tweet_stream"))
    posts = c.where((F.col("kind") == "post") & F.col("created_at").isNotNull()) \
        .select("offset", "created_at").orderBy("offset").collect()
    late, top = {}, None
    for r in posts:
        late[r.offset] = top is not None and r.created_at < top - timedelta(hours=6)
        top = r.created_at if top is None else max(top, r.created_at)
    kept = kept_posts(c.where("kind = 'post'"), read_table(spark, medium, "places"), read_table(spark, medium, "lexicon")).collect()
    first = {}
    for r in sorted(kept, key=lambda r: r.offset):
        first.setdefault(r.tweet_id, r)
    want = {}
    for r in first.values():
        if late.get(r.offset):
            continue
        k = (r.created_at.replace(minute=0, second=0, microsecond=0), r.state)
        want.setdefault(k, []).append(r.score)
    from statemood.streaming import feed_jobs as fj
    whole = feed_jobs.windowed_state_sentiment(spark, medium).collect()
    split_src, stream = _split_feed(spark, medium, 4)
    orig = fj.feed_stream
    fj.feed_stream = stream
    try:
        parts = fj.windows_table(spark, fj.windowed_sentiment_stream(spark, split_src)).collect()
    finally:
        fj.feed_stream = orig
    for rows in (whole, parts):
        got = {(r.window_start, r.state): r for r in rows}
        assert set(got) == set(want)
        for k, v in want.items():
            assert got[k].n == len(v)
            assert got[k].avg_score == pytest.approx(sum(v) / len(v))


def test_small_files_share_a_batch_of_windows(spark, small):
    from statemood.streaming import feed_jobs as fj
    sink = fj.windowed_sentiment_stream(spark, _feed_of_small_files(spark, small))
    assert [r.batch for r in spark.read.parquet(f"{sink}/max_seen").select("batch").distinct().collect()] == [0]
    want = {(r.window_start, r.state): r.n for r in feed_jobs.windowed_state_sentiment(spark, small).collect()}
    assert {(r.window_start, r.state): r.n for r in fj.windows_table(spark, sink).collect()} == want


def test_windows_are_emitted_once_and_late_posts_counted(spark, small):
    from statemood.streaming import feed_jobs as fj
    src, stream = _split_feed(spark, small, 3)
    orig = fj.feed_stream
    fj.feed_stream = stream
    try:
        sink = fj.windowed_sentiment_stream(spark, src)
    finally:
        fj.feed_stream = orig
    windows = {(r.window_start, r.state): r.n for r in fj.windows_table(spark, sink).collect()}
    emitted = spark.read.parquet(f"{sink}/emitted").collect()
    assert len({(r.window_start, r.state) for r in emitted}) == len(emitted) > 0
    assert all(windows[r.window_start, r.state] == r.n for r in emitted)
    top = spark.read.parquet(f"{sink}/max_seen").agg(F.max("m")).first()[0]
    final = {k for k in windows if (top - k[0]).total_seconds() >= 7 * 3600}
    assert {(r.window_start, r.state) for r in emitted} == final
    c = feed.classify_lines(read_table(spark, small, "tweet_stream"))
    kept = fj.kept_posts(c.where("kind = 'post'"), read_table(spark, small, "places"), read_table(spark, small, "lexicon"))
    dropped = spark.read.parquet(f"{sink}/dropped_late").agg(F.sum("dropped")).first()[0] or 0
    assert sum(windows.values()) + dropped == kept.select("tweet_id").distinct().count()


def test_gelman_prefixes_match_direct_windows(spark, medium):
    from statemood.operators import chains
    d = chains.dedupe_draws(read_table(spark, medium, "mcmc_draws"))
    pre = {(r.fit_id, r.param, r.end_iter): r.psrf for r in chains.gelman_rubin_prefixes(d).collect()}
    assert pre
    pos = chains._cut_to_shortest(d)
    for (fit, param, end), psrf in list(pre.items())[:6]:
        window = pos.where((F.col("fit_id") == fit) & (F.col("param") == param)
                           & (F.col("pos") > end // 2) & (F.col("pos") <= end)).drop("_L", "n", "pos")
        direct = chains.gelman_rubin(window).first().psrf
        assert psrf == pytest.approx(direct, rel=1e-9)
