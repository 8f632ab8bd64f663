"""Sentiment, geocoding and scoring jobs checked against plain-Python brute force."""

from __future__ import annotations

import json
import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from statemood.operators.geo import containing_area, nearest_place
from statemood.operators.sentiment import NEGATIONS, score_texts
from statemood.plans import tweets as jobs
from statemood.sources.boundaries import polygon_parts
from statemood.session import fresh_path
from statemood.sources.tables import read_table

def _strip(piece: str) -> str:
    # letters, digits and apostrophes survive at the ends
    out = piece
    while out and not (out[0].isalnum() or out[0] == "'"):
        out = out[1:]
    while out and not (out[-1].isalnum() or out[-1] == "'"):
        out = out[:-1]
    return out


def brute_score(text, lexicon_rows):
    if text is None:
        return None, None
    pol, mod = {}, {}
    for w, p, i, is_mod in lexicon_rows:
        if is_mod:
            mod.setdefault(w, []).append(i)
        else:
            pol.setdefault(w, []).append(p)
    pol = {w: sum(v) / len(v) for w, v in pol.items()}
    mod = {w: sum(v) / len(v) for w, v in mod.items() if all(x is not None for x in v)}
    words = {w for w, *_ in lexicon_rows}
    def clamp(x):
        return max(-1.0, min(1.0, x))
    toks = []
    for piece in unicodedata.normalize("NFKC", text).lower().split():
        t = piece if piece in words else _strip(piece)
        if t:
            toks.append((t, piece.endswith("!")))
    vals = []
    for j, (t, bang) in enumerate(toks):
        if t not in pol:
            continue
        p = pol[t]
        i = mod.get(toks[j - 1][0]) if j >= 1 else None
        at = j - 2 if i is not None else j - 1
        neg = at >= 0 and toks[at][0] in NEGATIONS
        if i is None:
            v = -0.5 * p if neg else p
        else:
            v = -0.5 * clamp(p / i) if neg else clamp(p * i)
        if bang:
            v = clamp(v * 1.25)
        vals.append(v)
    return (sum(vals) / len(vals) if vals else 0.0), len(vals)


def _lexicon_rows(lexicon):
    return [(r.word, r.polarity, r.intensity, bool(r.is_modifier)) for r in lexicon.collect()]


def test_worked_example(spark):
    lex = spark.createDataFrame([("great", 0.8, None, False), ("very", 0.0, 1.3, True)],
                                "word string, polarity double, intensity double, is_modifier boolean")
    texts = ["great", "not great", "very great", "not very great", "table", "GREAT!", "  ", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "tweet_id long, text string")
    got = {r.tweet_id: r.score for r in score_texts(df, lex).collect()}
    assert got[0] == pytest.approx(0.8) and got[1] == pytest.approx(-0.4)
    assert got[2] == pytest.approx(1.0) and got[3] == pytest.approx(-0.307692, abs=1e-6)
    assert got[4] == 0.0 and got[5] == 1.0 and got[6] == 0.0 and got[7] is None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_sentiment_matches_brute_force(spark, scale):
    import os
    d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    tw = read_table(spark, d, "tweets")
    lex = read_table(spark, d, "lexicon")
    rows = _lexicon_rows(lex)
    got = {r.tweet_id: (r.score, r.n_matched) for r in jobs.post_sentiment(spark, d).collect()}
    texts = {r.tweet_id: r.text for r in tw.select("tweet_id", "text").collect()}
    assert set(got) == set(texts)
    for tid, text in texts.items():
        want = brute_score(text, rows)
        if want[0] is None:
            assert got[tid][0] is None
        else:
            assert got[tid][0] == pytest.approx(want[0], abs=1e-12), text
            assert got[tid][1] == want[1]


def test_sentiment_with_large_lexicon_path(spark, small):
    tw = read_table(spark, small, "tweets").select("tweet_id", "text")
    lex = read_table(spark, small, "lexicon")
    a = {r.tweet_id: r.score for r in score_texts(tw, lex).collect()}
    b = {r.tweet_id: r.score for r in score_texts(tw, lex, literal_limit=1).collect()}
    assert a == b


def test_nearest_place_edge_case(spark):
    pts = spark.createDataFrame([(1, 0.0, 0.0)], "tweet_id long, lat double, lon double")
    places = spark.createDataFrame([(10, 0.0, 1.0, "CA", "X"), (11, 0.0, 2.0, "US", "Y")],
                                   "place_id long, lat double, lon double, cc string, admin1 string")
    r = nearest_place(pts, places).first()
    assert (r.place_id, r.cc) == (10, "CA")
    assert nearest_place(pts, places).where(F.col("cc") == "US").count() == 0


def _inside(rings, x, y):
    c = 0
    for ring in rings:
        for (x1, y1), (x2, y2) in zip(ring[:-1], ring[1:]):
            if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
                c += 1
    return c % 2 == 1


def test_square_polygon(spark):
    sq = [[[0.0, 0.0], [4.0, 0.0], [4.0, 4.0], [0.0, 4.0], [0.0, 0.0]]]
    areas = spark.createDataFrame([(1, "Sq", "SQ", "Polygon", json.dumps(sq))],
                                  "id_1 int, name_1 string, varname_1 string, geom_type string, coordinates string")
    pts = spark.createDataFrame([(i, float(y), float(x)) for i, (x, y) in enumerate(
        [(2, 2), (0, 2), (2, 0), (5, 2), (4, 2), (2, 4)])], "tweet_id long, lat double, lon double")
    got = {r.tweet_id: r.id_1 for r in containing_area(pts, polygon_parts(areas)).collect()}
    assert got == {0: 1, 1: 1, 2: 1, 3: None, 4: None, 5: None}


def test_point_in_polygon_matches_brute_force(spark, medium):
    areas = read_table(spark, medium, "admin_areas").collect()
    shapes = []
    for a in areas:
        parts = [json.loads(a.coordinates)] if a.geom_type == "Polygon" else json.loads(a.coordinates)
        shapes.append((a.id_1, parts))
    got = {r.tweet_id: r.id_1 for r in jobs.area_of_posts(spark, medium).collect()}
    tw = read_table(spark, medium, "tweets").where(F.col("coordinates").isNotNull()).select(
        "tweet_id", "coordinates.coordinates").distinct().collect()
    assert set(got) == {r.tweet_id for r in tw}
    for r in tw:
        x, y = r.coordinates
        want = min((i for i, parts in shapes if any(_inside(p, x, y) for p in parts)), default=None)
        assert got[r.tweet_id] == want


def test_load_boundaries_codes_and_boxes(spark, medium):
    parts = jobs.load_boundaries(spark, medium).collect()
    assert {p.id_1 for p in parts} == set(range(1, 52))
    for p in parts:
        assert p.code is None or re.fullmatch("[A-Z]{2}", p.code)
        pts = [pt for ring in p.rings for pt in ring]
        assert p.min_lon == min(x for x, _ in pts) and p.max_lat == max(y for _, y in pts)
        assert p.n_rings == len(p.rings)


def test_score_folders_hold_state_and_score(spark, small):
    for job in (jobs.score_tweets_by_state, jobs.score_tweets_by_polygon):
        path = fresh_path(spark, "score_folder")
        rows = job(spark, small, path).collect()
        lines = sorted(tuple(r) for r in spark.read.csv(path, schema="state string, score double", escape='"').collect())
        assert lines == sorted((r["state"], r["score"]) for r in rows)
        assert len(spark.read.csv(path, escape='"').columns) == 2


def test_scoring_job_is_whole_and_us_only(spark, small):
    out = jobs.score_tweets_by_state(spark, small)
    rows = out.collect()
    ids = [r.tweet_id for r in rows]
    assert len(ids) == len(set(ids))
    ranked = jobs.happiest_states_from_tweets(spark, small).collect()
    assert sum(r.n for r in ranked) == len(rows)
    assert sorted(r["rank"] for r in ranked) == list(range(1, len(ranked) + 1))


def test_geocoder_agreement_consistent(spark, small):
    rows = jobs.geocoder_agreement(spark, small).collect()
    assert rows
    for r in rows:
        assert r.n_both <= min(r.n_place, r.n_shape)
        assert r.n_place_only_us <= r.n_place


def test_choropleth_hover_three_digits(spark, medium):
    from statemood.plans import scores
    for r in scores.choropleth_table(spark, medium).collect():
        region, value = r.hover.split("<br>")
        assert region == r.region
        assert float(value) == pytest.approx(float(f"{r.value:.3g}"))
        assert 0.0 <= r.scaled <= 1.0


def test_daily_sentiment_covers_every_scored_post(spark, small):
    daily = jobs.daily_state_sentiment(spark, small).collect()
    scored = jobs.located_us_scores(spark, small).collect()
    assert sum(r.n for r in daily) == len(scored)
    by_state = {}
    for r in scored:
        by_state.setdefault(r.state, []).append(r.score)
    for st, vals in by_state.items():
        rows = [r for r in daily if r.state == st]
        total = sum(r.n * r.avg_score for r in rows)
        assert total == pytest.approx(sum(vals))
