"""Jobs over the raw feed: batch ingestion and the streaming tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statemood.session import fresh_path
from statemood.sources import feed
from statemood.sources.tables import read_table
from statemood.streaming import feed_jobs


def ingest_tweet_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse feed lines into posts; deletes and unparsable lines go to their own tables.

    Writes one table for each kind of line under ``out_dir`` (see
    :func:`statemood.sources.feed.write_by_kind`) and returns the posts.
    """
    out = out_dir or fresh_path(spark, "ingest_tweet_lines")
    classified = feed.classify_lines(read_table(spark, tables_dir, "tweet_stream"))
    feed.write_by_kind(classified, out)
    return spark.read.schema(classified.schema).parquet(out).where("kind = 'post'").select(*feed.POST_COLUMNS)


def stream_tweet_scores(spark: SparkSession, tables_dir: str, sink: str | None = None) -> DataFrame:
    """Live geotagged US posts with state and score after streaming the whole feed."""
    path = feed_jobs.live_posts_stream(spark, tables_dir, sink)
    return feed_jobs.live_posts_table(spark, path)


def stream_state_means(spark: SparkSession, tables_dir: str, sink: str | None = None) -> DataFrame:
    """Per-state running post count and mean score over the live posts of the feed."""
    path = feed_jobs.live_posts_stream(spark, tables_dir, sink)
    return feed_jobs.state_totals_table(spark, path)


def windowed_state_sentiment(spark: SparkSession, tables_dir: str, sink: str | None = None) -> DataFrame:
    """Hourly mean sentiment per state by post time, late posts beyond 6 hours dropped."""
    path = feed_jobs.windowed_sentiment_stream(spark, tables_dir, sink)
    return feed_jobs.windows_table(spark, path)


def stream_quarantine(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Unparsable feed lines collected by a streaming query into a table."""
    target = path or fresh_path(spark, "quarantine")
    feed_jobs.quarantine_stream(spark, tables_dir, target).awaitTermination()
    return spark.read.parquet(target).select("offset", "arrived_at", "line")




# DuckDB SQL stating the result of the queries above, where SQL can state it.

INGEST_POSTS_SQL = """
WITH l AS (
  SELECT "offset", arrived_at, line FROM tweet_stream
  WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END)
SELECT "offset", arrived_at,
       CAST(json_extract(line, '$.id') AS BIGINT) AS tweet_id,
       CAST(json_extract(line, '$.user.id') AS BIGINT) AS user_id,
       CAST(strptime(substr(json_extract_string(line, '$.created_at'), 5), '%b %d %H:%M:%S %z %Y')
            AS TIMESTAMPTZ) AS created_at,
       json_extract_string(line, '$.text') AS text,
       CAST(json_extract(line, '$.coordinates.coordinates[0]') AS DOUBLE) AS lon,
       CAST(json_extract(line, '$.coordinates.coordinates[1]') AS DOUBLE) AS lat,
       json_extract_string(line, '$.lang') AS lang
FROM l
WHERE json_type(line, '$.id') IN ('UBIGINT', 'BIGINT') AND json_type(line, '$.created_at') = 'VARCHAR'
"""

QUARANTINE_LINES_SQL = """
SELECT "offset", arrived_at, line FROM tweet_stream
WHERE NOT CASE WHEN NOT json_valid(line) THEN false
               WHEN json_type(line) <> 'OBJECT' THEN false
               ELSE coalesce((json_type(line, '$.id') IN ('UBIGINT', 'BIGINT')
                              AND json_type(line, '$.created_at') = 'VARCHAR')
                             OR json_type(line, '$.delete') = 'OBJECT'
                             OR coalesce(json_type(line, '$.limit'), 'NULL') <> 'NULL', false) END
"""
