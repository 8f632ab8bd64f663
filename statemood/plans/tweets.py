"""Jobs from raw posts to (state, score) facts and the happiest-states ranking.

``score_tweets_by_state`` is the scoring job: geotagged posts are located at
their nearest gazetteer place, kept when that place is in the US, scored for
sentiment and written as a quoted CSV folder of (state, score).
Everything runs as one narrow pipeline (scan, filter, broadcast lookups,
array expressions); the only shuffle is the final de-duplication by post id
over three narrow columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statemood.functions.text import nfkc_lower
from statemood.operators.charts import AREA_BROADCAST_LIMIT
from statemood.operators.emoticons import word_polarity
from statemood.operators.geo import containing_area, nearest_place
from statemood.operators.groups import rank_desc
from statemood.operators.posts import dedupe_tweets, filter_geotagged, geotagged_points, has_point, has_text
from statemood.operators.sentiment import score_texts, sentiment_polarity
from statemood.session import fresh_path, saved, written
from statemood.sources.boundaries import polygon_parts
from statemood.sources.csv_io import check_scores, write_scores
from statemood.sources.feed import classify_lines, write_by_kind
from statemood.sources.tables import read_table

SCORED_SCHEMA = T.StructType([
    T.StructField("tweet_id", T.LongType()),
    T.StructField("state", T.StringType()),
    T.StructField("score", T.DoubleType()),
])


def _area_lookup(areas: DataFrame, *cols) -> DataFrame:
    """A small per-area lookup table, broadcast when the area count is bounded."""
    table = areas.select(*cols)
    return F.broadcast(table) if areas.count() <= AREA_BROADCAST_LIMIT else table


def located_us_scores(spark: SparkSession, tables_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """``tweet_id, state, score`` for geotagged US posts (nearest place), one row per post.

    ``extra`` names further post columns to carry along (e.g. ``created_at``).
    """
    tweets = read_table(spark, tables_dir, "tweets")
    places = read_table(spark, tables_dir, "places")
    lexicon = read_table(spark, tables_dir, "lexicon")
    return scored_us_posts(filter_geotagged(tweets, extra), places, lexicon, extra).dropDuplicates(["tweet_id"])


def scored_us_posts(posts: DataFrame, places: DataFrame, lexicon: DataFrame,
                    extra: tuple[str, ...] = ()) -> DataFrame:
    """``tweet_id, state, score`` and ``extra`` of the posts whose nearest place is in the US.

    ``extra`` may name ``matches``: the scored words of the text with their values.
    """
    us = nearest_place(posts, places).where(F.col("cc") == "US")
    scored = score_texts(us, lexicon, matches_col="matches")
    return scored.select("tweet_id", F.upper("admin1").alias("state"), "score", *extra)


def _written_scores(scored: DataFrame, path: str) -> DataFrame:
    """Write ``state`` and ``score`` as a CSV folder, replacing it, and return the rows with their ``tweet_id``."""
    rows = saved(scored.select(*SCORED_SCHEMA.names), "scored_posts")
    write_scores(rows, path, overwrite=True)
    check_scores(rows.sparkSession, path)
    return rows


def score_tweets_by_state(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """The scoring job; writes the score folder (replacing it) and returns its rows with their ``tweet_id``."""
    return _written_scores(located_us_scores(spark, tables_dir), out_path or fresh_path(spark, "state_scores_csv"))


def happiest_states_from_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``state, avg_score, n, rank`` from raw posts; rank 1 is the happiest state."""
    scores = located_us_scores(spark, tables_dir)
    means = scores.groupBy("state").agg(F.avg("score").alias("avg_score"),
                                        F.count(F.lit(1)).alias("n"))
    return rank_desc(means, "avg_score", "state").select("state", "avg_score", "n", "rank")


def author_balanced_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """States ranked by the mean of their authors' mean scores, so that heavy posters weigh no more than others.

    ``top_author_share`` is the share of a state's posts written by its most
    active author.  Posts without an author count in ``n_posts`` alone.
    """
    authors = located_us_scores(spark, tables_dir, ("user_id",)).groupBy("state", "user_id").agg(
        F.count(F.lit(1)).alias("posts"), F.avg("score").alias("mean"))
    known = F.col("user_id").isNotNull()
    states = authors.groupBy("state").agg(
        F.sum("posts").alias("n_posts"), F.count("user_id").alias("n_authors"),
        F.avg(F.when(known, F.col("mean"))).alias("avg_score"),
        (F.max(F.when(known, F.col("posts"))) / F.sum("posts")).alias("top_author_share"))
    return rank_desc(states, "avg_score", "state").select(
        "state", "n_posts", "n_authors", "avg_score", "top_author_share", "rank")


def state_word_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each lexicon word adds to a state's mean score: ``state, word, n_posts, contribution``.

    A word's part of a post is the sum of its values there over the number of
    scored words; a state's contributions sum to its mean score.
    """
    posts = scored_us_posts(filter_geotagged(read_table(spark, tables_dir, "tweets")),
                            read_table(spark, tables_dir, "places"), read_table(spark, tables_dir, "lexicon"),
                            ("matches",)).dropDuplicates(["tweet_id"])
    # One more entry without a word per post counts the state's posts in the same pass.
    post = F.expr("array(named_struct('word', cast(null as string), 'value', 0D))")
    words = posts.select("state", "tweet_id", F.size("matches").alias("scored"),
                         F.explode(F.concat("matches", post)).alias("m"))
    parts = words.groupBy("state", "tweet_id", "m.word").agg(
        F.try_divide(F.sum("m.value"), F.first("scored")).alias("part"))
    sums = parts.groupBy("state", "word").agg(F.count(F.lit(1)).alias("n_posts"), F.sum("part").alias("total"))
    in_state = F.max(F.when(F.col("word").isNull(), F.col("n_posts"))).over(Window.partitionBy("state"))
    return sums.withColumn("posts", in_state).where("word is not null").select(
        "state", "word", "n_posts", (F.col("total") / F.col("posts")).alias("contribution"))


def learn_word_polarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words with the polarity learned from emoticons, beside the lexicon's: most posts match no lexicon word.

    ``word, n_happy, n_sad, learned_polarity, lexicon_polarity``; the last is the mean of the
    word's senses, null for words that the lexicon lacks.
    """
    senses = read_table(spark, tables_dir, "lexicon").where("not coalesce(is_modifier, false)")
    known = (senses.select(nfkc_lower(F.col("word")).alias("word"), "polarity")
             .groupBy("word").agg(F.avg("polarity").alias("lexicon_polarity")))
    return word_polarity(read_table(spark, tables_dir, "tweets")).join(known, "word", "left")


def home_states(scored: DataFrame) -> DataFrame:
    """``user_id, state, home_posts``: where each author has most posts; on a tie, the first state in byte order."""
    counts = scored.where("user_id is not null and state is not null").groupBy("user_id", "state").count()
    most = F.min(F.struct((-F.col("count")).alias("less"), "state"))
    return counts.groupBy("user_id").agg(most.alias("home")).select(
        "user_id", "home.state", (-F.col("home.less")).alias("home_posts"))


def score_untagged_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of posts without a point, placed in the state their author usually posts from.

    ``tweet_id, user_id, state, score, home_posts``; ``home_posts`` is the number of the
    author's located posts in that state, to judge the guess by.  Posts of authors
    without a located post are left out.
    """
    homes = home_states(located_us_scores(spark, tables_dir, ("user_id",)))
    untagged = read_table(spark, tables_dir, "tweets").where(~has_point() & has_text()).select("tweet_id", "user_id", "text")
    # Scored before any shuffle, so that the texts are not moved.
    scored = (score_texts(untagged, read_table(spark, tables_dir, "lexicon"))
              .select("tweet_id", "user_id", "score").dropDuplicates(["tweet_id"]))
    return scored.join(homes, "user_id").select("tweet_id", "user_id", "state", "score", "home_posts")


def score_json_files(spark: SparkSession, posts_path: str, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """The scoring job from a folder of JSON-lines files: ``tweet_id, state, score`` per distinct post line.

    Under ``out_path``, ``lines`` holds the parsed lines by kind, with
    ``kind=bad`` for those that are not valid records, and ``scores`` the quoted
    CSV folder of ``state`` and ``score``.
    """
    out = out_path or fresh_path(spark, "json_scores")
    lines = spark.read.option("lineSep", "\n").text(posts_path).withColumnRenamed("value", "line")
    classified = classify_lines(lines).withColumn("line_hash", F.sha2("line", 256))
    write_by_kind(classified, f"{out}/lines")
    posts = (spark.read.schema(classified.schema).parquet(f"{out}/lines").where("kind = 'post'")
             .where(has_text() & F.col("lat").isNotNull() & F.col("lon").isNotNull())
             .select("line_hash", "tweet_id", "lat", "lon", "text").dropDuplicates(["line_hash"]))
    scored = scored_us_posts(posts, read_table(spark, tables_dir, "places"), read_table(spark, tables_dir, "lexicon"))
    return _written_scores(scored, f"{out}/scores")


def update_scores(spark: SparkSession, tweets: DataFrame, places: DataFrame, lexicon: DataFrame,
                  store: str) -> DataFrame:
    """Score the posts that arrived since the last run, add them to the table in ``store`` and return it.

    Each run writes its rows to ``scores/run=<n>`` and then, to finish, the
    latest arrival that it covered to ``covered/run=<n>``.  A run that fails
    before that is repeated under the same number and replaces its own rows.
    Posts scored by earlier runs keep their rows.  One run at a time may write.
    """
    covered = written(spark, f"{store}/covered")
    last = covered.agg(F.max("run").alias("run"), F.max("until").alias("until")).first() if covered is not None else None
    until = tweets.agg(F.max("ingested_at").alias("until")).where("until is not null")
    if last is not None:
        until = until.where(F.col("until") > F.lit(last["until"]))
    run = 0 if last is None else last["run"] + 1
    newest = until.first()
    if newest is not None:
        new = F.col("ingested_at") <= F.lit(newest["until"])
        if last is not None:
            new &= F.col("ingested_at") > F.lit(last["until"])
        scored = scored_us_posts(filter_geotagged(tweets.where(new)), places, lexicon).dropDuplicates(["tweet_id"])
        if last is not None:
            earlier = spark.read.parquet(f"{store}/scores").where(F.col("run") < run)
            scored = scored.join(earlier, "tweet_id", "left_anti")
        scored.write.mode("overwrite").parquet(f"{store}/scores/run={run}")
        spark.createDataFrame([newest]).write.mode("overwrite").parquet(f"{store}/covered/run={run}")
    elif last is None:
        return spark.createDataFrame([], SCORED_SCHEMA)
    done = run if newest is not None else last["run"]
    return spark.read.parquet(f"{store}/scores").where(F.col("run") <= done).select("tweet_id", "state", "score")


def load_boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area shapes: one row per polygon part with code, rings and bounding box."""
    return polygon_parts(read_table(spark, tables_dir, "admin_areas"))


def daily_state_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and state: posts and mean sentiment of geotagged US posts.

    The same posts as the scoring job (one row per post id, nearest place in
    the US), grouped by the day they were written, to follow mood over time.
    """
    scored = located_us_scores(spark, tables_dir, ("created_at",))
    return (scored.groupBy(F.to_date("created_at").alias("day"), "state")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("score").alias("avg_score")))


def filter_geotagged_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts with text and a point: ``tweet_id, lat, lon, text``."""
    return filter_geotagged(read_table(spark, tables_dir, "tweets"))


def nearest_place_of_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each geotagged post's nearest place: ``tweet_id, place_id, cc, admin1, dist_deg``."""
    tweets = read_table(spark, tables_dir, "tweets")
    places = read_table(spark, tables_dir, "places")
    pts = geotagged_points(tweets).dropDuplicates(["tweet_id"])
    return nearest_place(pts, places).select("tweet_id", "place_id", "cc", "admin1", "dist_deg")


def post_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment of every post: ``tweet_id, score, n_matched``."""
    return sentiment_polarity(read_table(spark, tables_dir, "tweets"),
                              read_table(spark, tables_dir, "lexicon"))


def dedupe_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per post id with its first-arriving copy and the copy count."""
    return dedupe_tweets(read_table(spark, tables_dir, "tweets"))


def area_of_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each geotagged post's containing area: ``tweet_id, id_1, name_1`` (NULL outside all)."""
    tweets = read_table(spark, tables_dir, "tweets")
    areas = read_table(spark, tables_dir, "admin_areas")
    pts = geotagged_points(tweets).dropDuplicates(["tweet_id"])
    names = _area_lookup(areas, "id_1", "name_1")
    return (containing_area(pts, polygon_parts(areas))
            .join(names, "id_1", "left")
            .select("tweet_id", "id_1", "name_1"))


def score_tweets_by_polygon(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Scoring job locating posts by area shape; writes the quoted CSV folder of ``state`` and ``score``."""
    tweets = read_table(spark, tables_dir, "tweets")
    areas = read_table(spark, tables_dir, "admin_areas")
    lexicon = read_table(spark, tables_dir, "lexicon")
    names = _area_lookup(areas, "id_1", F.upper("name_1").alias("state"))
    located = (containing_area(filter_geotagged(tweets), polygon_parts(areas))
               .where(F.col("id_1").isNotNull())
               .join(names, "id_1"))
    scored = (score_texts(located, lexicon).select("tweet_id", "state", "score")
              .dropDuplicates(["tweet_id"]))
    return _written_scores(scored, out_path or fresh_path(spark, "polygon_scores_csv"))


def geocoder_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state: posts placed there by nearest place, by shape, by both, and by place only."""
    tweets = read_table(spark, tables_dir, "tweets")
    places = read_table(spark, tables_dir, "places")
    areas = read_table(spark, tables_dir, "admin_areas")
    pts = geotagged_points(tweets).dropDuplicates(["tweet_id"])
    by_place = nearest_place(pts, places)
    both = containing_area(by_place, polygon_parts(areas))
    names = _area_lookup(areas, "id_1", F.upper("name_1").alias("state_shape"))
    labelled = (both.join(names, "id_1", "left")
                .select(F.when(F.col("cc") == "US", F.upper("admin1")).alias("state_place"),
                        "state_shape"))
    # Each post contributes to at most two states; stack both labels and count.
    stacked = labelled.select(F.explode(F.array(
        F.struct(F.col("state_place").alias("state"), F.lit("place").alias("side"),
                 "state_place", "state_shape"),
        F.struct(F.col("state_shape").alias("state"), F.lit("shape").alias("side"),
                 "state_place", "state_shape"))).alias("r")).select("r.*")
    stacked = stacked.where(F.col("state").isNotNull())
    return (stacked.groupBy("state").agg(
        F.count_if(F.col("side") == "place").alias("n_place"),
        F.count_if(F.col("side") == "shape").alias("n_shape"),
        F.count_if((F.col("side") == "place") & (F.col("state_shape") == F.col("state"))).alias("n_both"),
        F.count_if((F.col("side") == "place") & F.col("state_shape").isNull()).alias("n_place_only_us"))
        .select("state", *[F.col(c).cast("bigint") for c in
                           ("n_place", "n_shape", "n_both", "n_place_only_us")]))



# DuckDB SQL stating the result of the queries above, where SQL can state it.

GEOTAGGED_POSTS_SQL = """
SELECT tweet_id, coordinates.coordinates[2] AS lat, coordinates.coordinates[1] AS lon, text
FROM tweets
WHERE text IS NOT NULL AND text <> '' AND coordinates IS NOT NULL
  AND len(coordinates.coordinates) = 2
  AND coordinates.coordinates[1] IS NOT NULL AND coordinates.coordinates[2] IS NOT NULL
"""

# Brute force: every post against every place.
NEAREST_PLACE_SQL = """
WITH pts AS (
  SELECT DISTINCT tweet_id, coordinates.coordinates[2] AS lat, coordinates.coordinates[1] AS lon
  FROM tweets
  WHERE coordinates IS NOT NULL AND len(coordinates.coordinates) = 2
    AND coordinates.coordinates[1] IS NOT NULL AND coordinates.coordinates[2] IS NOT NULL
), d AS (
  SELECT p.tweet_id, g.place_id, g.cc, g.admin1,
         (p.lat - g.lat) * (p.lat - g.lat) + (p.lon - g.lon) * (p.lon - g.lon) AS d2
  FROM pts p, places g
)
SELECT tweet_id, arg_min(place_id, (d2, place_id)) AS place_id,
       arg_min(cc, (d2, place_id)) AS cc, arg_min(admin1, (d2, place_id)) AS admin1,
       sqrt(min(d2)) AS dist_deg
FROM d GROUP BY tweet_id
"""

DEDUPE_TWEETS_SQL = """
SELECT tweet_id, arg_min(created_at, ingested_at) AS created_at, arg_min(user_id, ingested_at) AS user_id,
       arg_min(lang, ingested_at) AS lang, arg_min(text, ingested_at) AS text,
       min(ingested_at) AS ingested_at, count(*) AS copies
FROM tweets GROUP BY tweet_id
"""

AREA_PARTS_SQL = """
WITH a AS (
  SELECT id_1, name_1, varname_1,
         CASE WHEN geom_type = 'Polygon' THEN [CAST(coordinates AS JSON)::DOUBLE[][][]]
              WHEN geom_type = 'MultiPolygon' THEN CAST(coordinates AS JSON)::DOUBLE[][][][] END AS parts
  FROM admin_areas),
p AS (
  SELECT id_1, name_1, varname_1, parts[i] AS rings, CAST(i - 1 AS INTEGER) AS part
  FROM a, generate_series(1, len(parts)) AS g(i))
SELECT id_1, part, name_1 AS name,
       list_filter(list_transform(string_split(varname_1, '|'), lambda x: trim(x)),
                   lambda x: regexp_full_match(x, '[A-Z]{2}'))[1] AS code,
       rings, CAST(len(rings) AS INTEGER) AS n_rings,
       list_min(list_transform(flatten(rings), lambda q: q[1])) AS min_lon,
       list_max(list_transform(flatten(rings), lambda q: q[1])) AS max_lon,
       list_min(list_transform(flatten(rings), lambda q: q[2])) AS min_lat,
       list_max(list_transform(flatten(rings), lambda q: q[2])) AS max_lat
FROM p
"""

# Brute force: every post against every edge of every ring.
CONTAINING_AREA_SQL = """
WITH a AS (
  SELECT id_1, name_1,
         CASE WHEN geom_type = 'Polygon' THEN [CAST(coordinates AS JSON)::DOUBLE[][][]]
              WHEN geom_type = 'MultiPolygon' THEN CAST(coordinates AS JSON)::DOUBLE[][][][] END AS parts
  FROM admin_areas),
r AS (
  SELECT id_1, i AS part, parts[i][j] AS ring, j AS ring_no
  FROM a, generate_series(1, len(parts)) AS g(i), generate_series(1, len(parts[i])) AS h(j)),
e AS (
  SELECT id_1, part, ring[k][1] AS x1, ring[k][2] AS y1, ring[k + 1][1] AS x2, ring[k + 1][2] AS y2
  FROM r, generate_series(1, len(ring) - 1) AS s(k)),
pts AS (
  SELECT DISTINCT tweet_id, coordinates.coordinates[1] AS x, coordinates.coordinates[2] AS y
  FROM tweets
  WHERE coordinates IS NOT NULL AND len(coordinates.coordinates) = 2
    AND coordinates.coordinates[1] IS NOT NULL AND coordinates.coordinates[2] IS NOT NULL),
hits AS (
  SELECT p.tweet_id, e.id_1, e.part, count(*) AS crossings
  FROM pts p JOIN e ON (e.y1 > p.y) <> (e.y2 > p.y)
  WHERE p.x < e.x1 + (p.y - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)
  GROUP BY ALL),
inside AS (SELECT tweet_id, min(id_1) AS id_1 FROM hits WHERE crossings % 2 = 1 GROUP BY tweet_id)
SELECT p.tweet_id, i.id_1, a.name_1
FROM (SELECT DISTINCT tweet_id FROM pts) p LEFT JOIN inside i USING (tweet_id)
LEFT JOIN (SELECT id_1, name_1 FROM admin_areas) a USING (id_1)
"""

GEOCODER_AGREEMENT_SQL = f"""
WITH np AS ({NEAREST_PLACE_SQL}),
pip AS ({CONTAINING_AREA_SQL}),
l AS (
  SELECT CASE WHEN np.cc = 'US' THEN upper(np.admin1) END AS state_place, upper(pip.name_1) AS state_shape
  FROM np JOIN pip USING (tweet_id)),
s AS (SELECT state_place AS state FROM l WHERE state_place IS NOT NULL
      UNION SELECT state_shape FROM l WHERE state_shape IS NOT NULL)
SELECT s.state,
       count(*) FILTER (WHERE l.state_place = s.state) AS n_place,
       count(*) FILTER (WHERE l.state_shape = s.state) AS n_shape,
       count(*) FILTER (WHERE l.state_place = s.state AND l.state_shape = s.state) AS n_both,
       count(*) FILTER (WHERE l.state_place = s.state AND l.state_shape IS NULL) AS n_place_only_us
FROM s JOIN l ON l.state_place = s.state OR l.state_shape = s.state
GROUP BY s.state
"""
