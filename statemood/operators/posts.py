"""Post-level projections and filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def has_point(coordinates: str = "coordinates"):
    """True for a GeoJSON point holding exactly two non-null numbers."""
    arr = F.col(coordinates)["coordinates"]
    return (F.col(coordinates).isNotNull() & (F.size(arr) == 2)
            & F.get(arr, 0).isNotNull() & F.get(arr, 1).isNotNull())


def has_text(text: str = "text"):
    """Non-null, non-empty text; text of only white space counts as text."""
    return F.col(text).isNotNull() & (F.col(text) != F.lit(""))


def project_lat_lon(df: DataFrame, coordinates: str = "coordinates") -> DataFrame:
    """Split a GeoJSON ``[lon, lat]`` point into ``lat`` and ``lon`` columns."""
    arr = F.col(coordinates)["coordinates"]
    return df.withColumns({"lat": F.get(arr, 1), "lon": F.get(arr, 0)})


def filter_geotagged(tweets: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Posts with text and a point, as ``tweet_id, lat, lon, text`` (one row per input row).

    ``extra`` names further columns to keep.
    """
    kept = tweets.where(has_text() & has_point())
    return project_lat_lon(kept).select("tweet_id", "lat", "lon", "text", *extra)


def geotagged_points(tweets: DataFrame) -> DataFrame:
    """Posts with a point (text not required), as ``tweet_id, lat, lon``."""
    return project_lat_lon(tweets.where(has_point())).select("tweet_id", "lat", "lon")


def dedupe_tweets(tweets: DataFrame) -> DataFrame:
    """One row per tweet_id: its first-arriving copy, plus the number of copies."""
    cols = ["created_at", "user_id", "lang", "text", "ingested_at"]
    # Copies are exact, so the earliest copy's values equal any copy's; min_by
    # keeps the rule explicit and merges map-side before the shuffle.
    first = F.min_by(F.struct(*cols), F.col("ingested_at"))
    return (tweets.groupBy("tweet_id")
            .agg(first.alias("_first"), F.count(F.lit(1)).alias("copies"))
            .select("tweet_id", *[F.col("_first")[c].alias(c) for c in cols], "copies"))
