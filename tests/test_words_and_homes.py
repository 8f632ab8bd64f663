"""Word polarity learned from emoticons, and posts placed by their author's home state."""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict

import pytest

from statemood.operators.emoticons import HAPPY, SAD, word_polarity
from statemood.plans import tweets as jobs
from statemood.sources.tables import read_table
from tests.test_tweets import _strip


def brute_polarity(posts: dict) -> dict:
    """word -> (happy posts, sad posts, polarity), post by post."""
    counts, totals = defaultdict(Counter), Counter()
    for text in posts.values():
        pieces = unicodedata.normalize("NFKC", text or "").lower().split()
        happy, sad = any(p in HAPPY for p in pieces), any(p in SAD for p in pieces)
        if happy != sad:
            totals[happy] += 1
            for word in {_strip(p) for p in pieces if p not in HAPPY + SAD} - {""}:
                counts[word][happy] += 1
    found = {}
    for word, n in counts.items():
        polarity = None
        if totals[True] and totals[False]:
            h, s = n[True] / totals[True], n[False] / totals[False]
            polarity = (h - s) / (h + s)
        found[word] = (n[True], n[False], polarity)
    return found


def same(rows, expected) -> None:
    assert sorted(r["word"] for r in rows) == sorted(expected)
    for r in rows:
        happy, sad, polarity = expected[r["word"]]
        assert (r["n_happy"], r["n_sad"]) == (happy, sad)
        assert r["learned_polarity"] == (None if polarity is None else pytest.approx(polarity, abs=1e-12))


def test_word_polarity_of_odd_posts(spark):
    # Made-up posts: a repeated delivery, full-width emoticons, both kinds in one post, emoticons inside a word.
    texts = {1: "Sun sun SUN! :)", 2: "rain :(", 3: "rain :) and sun :-(", 4: None, 5: "", 6: "sun：) :)", 7: "ｓｕｎ ：）",
             8: "it's <3 ... 3", 9: "gone:( today", 10: ":-(", 11: "sun :( :-("}
    rows = [*texts.items(), (1, texts[1])]
    same(word_polarity(spark.createDataFrame(rows, "tweet_id bigint, text string")).collect(), brute_polarity(texts))
    happy = {k: v for k, v in texts.items() if k in (1, 7, 8)}
    only = word_polarity(spark.createDataFrame(list(happy.items()), "tweet_id bigint, text string")).collect()
    same(only, brute_polarity(happy))
    assert all(r["learned_polarity"] is None for r in only)
    assert word_polarity(spark.createDataFrame([], "tweet_id bigint, text string")).collect() == []


def test_word_polarity_job(spark, medium):
    posts = {r["tweet_id"]: r["text"] for r in read_table(spark, medium, "tweets").select("tweet_id", "text").collect()}
    rows = jobs.learn_word_polarity(spark, medium).collect()
    same(rows, brute_polarity(posts))
    senses = defaultdict(list)
    for r in read_table(spark, medium, "lexicon").where("not is_modifier").collect():
        senses[unicodedata.normalize("NFKC", r["word"]).lower()].append(r["polarity"])
    for r in rows:
        values = senses.get(r["word"])
        assert r["lexicon_polarity"] == (pytest.approx(sum(values) / len(values)) if values else None)
    assert any(r["lexicon_polarity"] is not None for r in rows)


def test_home_state_of_ties_and_unknown_authors(spark):
    rows = [(1, "B"), (1, "A"), (1, "B"), (2, "b"), (2, "C"), (None, "A"), (3, None)]
    found = jobs.home_states(spark.createDataFrame(rows, "user_id bigint, state string")).collect()
    assert sorted(tuple(r) for r in found) == [(1, "B", 2), (2, "C", 1)]


def test_untagged_posts_get_their_authors_home(spark, medium):
    tweets = {r["tweet_id"]: r for r in read_table(spark, medium, "tweets").collect()}
    located = {r["tweet_id"]: r["state"] for r in jobs.score_tweets_by_state(spark, medium).collect()}
    score = {r["tweet_id"]: r["score"] for r in jobs.post_sentiment(spark, medium).collect()}
    by_author = defaultdict(Counter)
    for tweet, state in located.items():
        by_author[tweets[tweet]["user_id"]][state] += 1
    expected = set()
    for tweet, r in tweets.items():
        point = r["coordinates"] and r["coordinates"]["coordinates"]
        if r["text"] and not (point and len(point) == 2 and None not in point) and r["user_id"] in by_author:
            posts, state = min((-n, s) for s, n in by_author[r["user_id"]].items())
            expected.add((tweet, r["user_id"], state, score[tweet], -posts))
    found = [tuple(r) for r in jobs.score_untagged_posts(spark, medium).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and expected
    assert not {r[0] for r in found} & set(located)
