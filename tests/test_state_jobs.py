"""Jobs on states and posts against brute force and hand-made cases."""

from __future__ import annotations

import json
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from statemood.operators import  neighbours
from statemood.plans import scores, tweets
from statemood.session import fresh_path
from statemood.sources.boundaries import polygon_parts
from statemood.sources.tables import read_table


def test_morans_i_of_a_row_of_squares(spark):
    def square(x):
        return [[[x, 0.0], [x + 1.0, 0.0], [x + 1.0, 1.0], [x, 1.0], [x, 0.0]]]
    areas = spark.createDataFrame([(i, f"Sq {i} ", None, "Polygon", json.dumps(square(float(i)))) for i in range(6)],
                                  "id_1 int, name_1 string, varname_1 string, geom_type string, coordinates string")
    pairs = neighbours.neighbouring_areas(polygon_parts(areas))
    assert {tuple(r) for r in pairs.collect()} == {
        (f"SQ {i}", f"SQ {j}") for i in range(6) for j in range(6) if abs(i - j) == 1}
    # Without a value for square 4, square 5 has no neighbour left.
    x = np.array([0.1, 0.3, 0.2, 0.7])
    values = spark.createDataFrame([(f"SQ {i}", float(v)) for i, v in enumerate(x)] + [("SQ 5", 0.5)], "state string, v double")
    rows = neighbours.morans_i(values, pairs, "state", "v").orderBy("state").collect()
    assert [(r["state"], r["n_neighbours"]) for r in rows] == [("SQ 0", 1), ("SQ 1", 2), ("SQ 2", 2), ("SQ 3", 1)]
    k, w, d, z = 4, 6, 10, x - x.mean()
    index = k / w * 2 * (z[:-1] @ z[1:]) / (z @ z)
    variance = (2 * k * k * w - 4 * k * d + 3 * w * w) / ((k * k - 1) * w * w) - 1 / (k - 1) ** 2
    assert rows[0]["moran_i"] == pytest.approx(index)
    assert rows[0]["p_value"] == pytest.approx(math.erfc(abs(index + 1 / (k - 1)) / math.sqrt(2 * variance)))
    same = neighbours.morans_i(values.withColumn("v", F.lit(0.1)), pairs, "state", "v").first()
    assert same["moran_i"] is None and same["p_value"] is None


def test_words_explain_each_states_mean(spark, small):
    total = defaultdict(float)
    for r in tweets.state_word_drivers(spark, small).collect():
        total[r["state"]] += r["contribution"]
        assert r["n_posts"] > 0
    for r in tweets.happiest_states_from_tweets(spark, small).collect():
        assert total[r["state"]] == pytest.approx(r["avg_score"], abs=1e-12)


def test_every_author_weighs_the_same(spark, small):
    by_author = defaultdict(lambda: defaultdict(list))
    for r in tweets.located_us_scores(spark, small, ("user_id",)).collect():
        by_author[r["state"]][r["user_id"]].append(r["score"])
    rows = tweets.author_balanced_ranking(spark, small).collect()
    assert {r["state"] for r in rows} == set(by_author)
    for r in rows:
        authors = by_author[r["state"]]
        assert r["n_authors"] == len(authors) and r["n_posts"] == sum(map(len, authors.values()))
        assert r["avg_score"] == pytest.approx(np.mean([np.mean(v) for v in authors.values()]))
        assert r["top_author_share"] == pytest.approx(max(map(len, authors.values())) / r["n_posts"])
    assert [r["rank"] for r in sorted(rows, key=lambda r: (-r["avg_score"], r["state"]))] == list(range(1, len(rows) + 1))


def test_factors_come_from_their_file(spark, small, tmp_path):
    codes = [r["code"] for r in scores.attach_codes(spark, small).where("code is not null").orderBy("code").collect()]
    file = tmp_path / "factors.csv"
    file.write_text("code,cost.of.life,crime.rate,unemployment,sun%,hours.of.sun,clear.days\n"
                    f"{codes[0]},113.51,5.7,,58,2641,99\nNA,1,2,3,4,5,6\n{codes[1]},many,2,3,4,5,6\n")
    rejected = str(tmp_path / "rejected")
    rows = scores.state_factor_table(spark, small, str(file), rejected).collect()
    assert [(r["code"], r["cost_of_life"], r["unemployment"], r["sun_pct"]) for r in rows] == [(codes[0], 113.51, None, 58.0)]
    assert [r["code"] for r in spark.read.parquet(rejected).collect()] == [codes[1]]
    assert "NA" in [r["code"] for r in scores.read_factors(spark, str(file)).collect()]


def test_posts_from_json_files(spark, small, tmp_path):
    place = read_table(spark, small, "places").where("cc = 'US'").first()
    def line(number, text="so good", **more):
        return json.dumps({"id": number, "created_at": "Sun Mar 01 01:19:24 +0000 2026", "text": text,
                           "coordinates": {"type": "Point", "coordinates": [place["lon"], place["lat"]]}} | more)
    # Made-up lines, two of them damaged on purpose.
    (tmp_path / "a.json").write_text("\n".join([line(1), line(2, " "), line(3, ""), line(4)[:40], "no record"]) + "\n")
    (tmp_path / "b.json").write_text("\n".join([line(1), line(1, lang="en"), line(5, coordinates=None),
                                                '{"delete": {"status": {"id": 1, "user_id": 2}}}']))
    out = fresh_path(spark, "json_scores")
    rows = tweets.score_json_files(spark, str(tmp_path), small, out).collect()
    assert sorted(r["tweet_id"] for r in rows) == [1, 1, 2] and {r["state"] for r in rows} == {place["admin1"].upper()}
    bad = spark.read.parquet(f"{out}/lines").where("kind = 'bad'").collect()
    assert sorted(r["line"] for r in bad) == sorted([line(4)[:40], "no record"])


def test_scores_kept_up_to_date(spark, small):
    posts, places, lexicon = (read_table(spark, small, name) for name in ("tweets", "places", "lexicon"))
    whole = {tuple(r) for r in tweets.located_us_scores(spark, small).collect()}
    cuts = [r["ingested_at"] for r in posts.select("ingested_at").distinct().orderBy("ingested_at").collect()]
    store = fresh_path(spark, "kept_scores")
    first = tweets.update_scores(spark, posts.where(F.col("ingested_at") <= F.lit(cuts[len(cuts) // 3])), places, lexicon, store)
    early = {tuple(r) for r in first.collect()}
    assert early and early < whole
    # A run that wrote its rows and then failed: the next one replaces them.
    spark.createDataFrame([(1, "X", 0.5)], tweets.SCORED_SCHEMA).write.parquet(f"{store}/scores/run=1")
    found = tweets.update_scores(spark, posts, places, lexicon, store).collect()
    assert len(found) == len(whole) and {tuple(r) for r in found} == whole
    # The same posts delivered again later, with another lexicon, change nothing.
    again = posts.withColumn("ingested_at", F.col("ingested_at") + F.expr("INTERVAL 900 DAYS"))
    found = tweets.update_scores(spark, again, places, lexicon.withColumn("polarity", F.lit(0.1)), store).collect()
    assert len(found) == len(whole) and {tuple(r) for r in found} == whole
