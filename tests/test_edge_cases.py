"""Cases at the edges: odd white space, identical chains, tiny values, feeds in parts, and seeds."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from statemood.operators import chains, charts, groups
from statemood.plans import feed
from statemood.session import fresh_path
from statemood.sources.tables import read_table


def test_names_match_whatever_white_space_surrounds_them(spark):
    row = spark.range(1).select(groups.fold_name(F.lit("\t new york\n "))).first()
    assert row[0] == "NEW YORK"


def test_identical_chains_have_converged(spark):
    rng = np.random.default_rng(1)
    values = rng.normal(size=200).tolist()
    rows = [(1, "S", "mu", chain, i, v) for chain in (1, 2, 3) for i, v in enumerate(values, 1)]
    draws = spark.createDataFrame(rows, "fit_id bigint, state string, param string, chain int, iter bigint, value double")
    found = chains.gelman_rubin(draws).first()
    assert found["psrf"] == pytest.approx(math.sqrt(199 / 200)) and found["psrf_upper"] == pytest.approx(found["psrf"])


def test_small_numbers_are_written_out(spark):
    numbers = [0.0000123456, 98765.4, 0.1, -0.25, 0.0]
    table = spark.createDataFrame([(x,) for x in numbers], "x double")
    assert [r[0] for r in table.select(charts.format_signif(F.col("x"))).collect()] == [
        "0.0000123", "98800", "0.1", "-0.25", "0"]


def test_samples_depend_on_rows_and_seed_alone(spark, medium):
    scores = read_table(spark, medium, "state_scores")
    other = scores.repartition(5, "score")
    first, second = groups.sample_rows(scores, 500), groups.sample_rows(other, 500)
    assert first.count() == 500 and first.exceptAll(second).isEmpty()
    means = {r["state"]: r for r in groups.bootstrap_means(scores).collect()}
    assert all(means[r["state"]]["boot_mean"] == pytest.approx(r["boot_mean"], nan_ok=True)
               for r in groups.bootstrap_means(other).collect() if r["boot_mean"] is not None)


def test_feed_in_parts_gives_the_same_rows(spark, small):
    lines = read_table(spark, small, "tweet_stream")
    folder = fresh_path(spark, "feed")
    lines.repartitionByRange(3, "offset").write.parquet(f"{folder}/tweet_stream.parquet")
    whole, parts = feed.stream_quarantine(spark, small), feed.stream_quarantine(spark, folder)
    assert whole.count() > 0 and whole.exceptAll(parts).isEmpty() and parts.exceptAll(whole).isEmpty()
