"""Physical plans: pruned scans, pushed filters, no row-at-a-time Python."""

from __future__ import annotations

import contextlib
import io

import pytest

from statemood.plans import draws, scores, tweets

QUERIES = [tweets.happiest_states_from_tweets, tweets.nearest_place_of_posts, tweets.area_of_posts,
           scores.kruskal_wallis, scores.score_hdi_by_state, scores.happiest_states,
           draws.effective_sample_size, draws.hdi]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_row_at_a_time_python(spark, small, query):
    plan = _plan(query(spark, small))
    assert "BatchEvalPython" not in plan


def test_tweet_scan_is_pruned_and_filtered(spark, small):
    plan = _plan(tweets.happiest_states_from_tweets(spark, small))
    scan = [line for line in plan.splitlines() if "tweets.parquet" in line or "FileScan parquet" in line]
    text = "\n".join(scan)
    assert "IsNotNull(text)" in text and "IsNotNull(coordinates)" in text
    assert "ingested_at" not in text and "user_id" not in text


def test_global_ranks_are_bucketed(spark, small):
    # Ranking all scores together must not collapse into one window partition.
    plan = _plan(scores.kruskal_wallis(spark, small))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("_bucket" in line for line in windows if "sum(cnt" in line)
