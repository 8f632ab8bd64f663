"""Which feed lines count as posts, notices or bad lines, in every job that reads the feed.

The lines are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from statemood.plans import feed as feed_jobs
from statemood.plans import tweets
from statemood.session import fresh_path
from statemood.sources.feed import bad_lines, classify_lines

POST = {"created_at": "Sun Mar 01 01:19:24 +0000 2026", "id": 7, "text": "so happy \n é", "lang": "en",
        "user": {"id": 70}, "coordinates": {"type": "Point", "coordinates": [-100.5, 40]}}
WHOLE = json.dumps(POST)


def changed(**fields) -> str:
    return json.dumps(POST | fields)


LINES = [
    # The post itself, and posts with an odd optional field.
    ("post", WHOLE), ("post", f"\t {WHOLE} \r"), ("post", changed(user="someone")), ("post", changed(user=None)),
    ("post", changed(coordinates=[1, 2])), ("post", changed(coordinates={"coordinates": ["1", "2"]})),
    ("post", changed(lang=5, extra={"deep": [1]})), ("post", changed(delete=None)),
    # Not one JSON value from the first to the last character.
    ("bad", f"{WHOLE} and more"), ("bad", f"{WHOLE} {WHOLE}"), ("bad", f"{WHOLE}, {WHOLE}"), ("bad", f"{WHOLE}]"),
    ("bad", f"{WHOLE}}}"), ("bad", f"{WHOLE}], 0] x"), ("bad", f"[{WHOLE}]"), ("bad", WHOLE.replace('"', "'")), ("bad", WHOLE[:-9]),
    ("bad", ""), ("bad", "null"), ("bad", '{"id": 7, "id": 8, "created_at": "x"}'),
    # Valid, but no record of the feed.
    ("bad", changed(created_at=12345)), ("bad", changed(id="7")), ("bad", changed(id=7.5)), ("bad", changed(id=None)), ("bad", "{}"),
    ("delete", '{"delete": {"status": {"id": 9, "user_id": 1}}}'), ("delete", '{"delete": {}}'),
    ("limit", '{"limit": {"track": 3}}'), ("bad", '{"limit": null}'),
]


@pytest.fixture(scope="module")
def folder(spark, small):
    """A folder of tables whose feed holds the lines above."""
    path = fresh_path(spark, "feed_lines")
    rows = [(i, dt.datetime(2026, 3, 1), line) for i, (_, line) in enumerate(LINES)]
    spark.createDataFrame(rows, "offset bigint, arrived_at timestamp, line string").coalesce(1).write.parquet(f"{path}/tweet_stream.parquet")
    for name in ("places", "lexicon"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{path}/{name}.parquet")
    return path


def numbers(kind: str) -> list[int]:
    return [i for i, (expected, _) in enumerate(LINES) if expected == kind]


def test_every_line_has_its_kind(spark, folder):
    found = classify_lines(spark.read.parquet(f"{folder}/tweet_stream.parquet")).collect()
    assert {r["offset"]: r["kind"] for r in found} == {i: kind for i, (kind, _) in enumerate(LINES)}
    fields = {r["offset"]: (r["tweet_id"], r["user_id"], r["text"], r["lon"], r["lat"], r["lang"]) for r in found}
    assert fields[0] == fields[1] == (7, 70, "so happy \n é", -100.5, 40.0, "en")
    assert [fields[i][1] for i in (2, 3)] == [None, None] and fields[6][5] is None
    assert all(fields[i][3:5] == (None, None) for i in (4, 5))


def test_bad_lines_are_found_by_the_fields_that_tell_the_kind(spark, folder, capsys):
    bad = bad_lines(spark.read.parquet(f"{folder}/tweet_stream.parquet"))
    assert sorted(r["offset"] for r in bad.collect()) == numbers("bad")
    bad.explain()
    plan = capsys.readouterr().out
    assert "$.r.created_at" in plan and "$.r.coordinates" not in plan


def test_batch_and_stream_agree(spark, folder):
    assert sorted(r["offset"] for r in feed_jobs.ingest_tweet_lines(spark, folder).collect()) == numbers("post")
    assert sorted(r["offset"] for r in feed_jobs.stream_quarantine(spark, folder).collect()) == numbers("bad")


def test_files_agree(spark, folder):
    path, out = fresh_path(spark, "json_lines"), fresh_path(spark, "json_scores")
    spark.read.parquet(f"{folder}/tweet_stream.parquet").select("line").write.text(path)
    scored = tweets.score_json_files(spark, path, folder, out)
    lines = spark.read.parquet(f"{out}/lines")
    assert lines.where("kind = 'post'").count() == len(numbers("post"))
    assert lines.where("kind = 'bad'").count() == len(numbers("bad"))
    located = [i for i in numbers("post") if i not in (4, 5)]
    assert scored.count() in (0, len(located))  # all stand at one place, in the country or not
    assert scored.where(F.col("tweet_id") != 7).isEmpty()
