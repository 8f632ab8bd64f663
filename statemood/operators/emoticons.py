"""Which words go with happy and which with sad posts, learned from the emoticons in them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statemood.functions.text import nfkc_lower, split_pieces, strip_edges
from statemood.session import saved

HAPPY = (":)", ":-)", ";)", "<3")
SAD = (":(", ":-(")


def word_polarity(posts: DataFrame, happy: tuple[str, ...] = HAPPY, sad: tuple[str, ...] = SAD) -> DataFrame:
    """``word, n_happy, n_sad, learned_polarity`` of every word in posts with emoticons of one kind only.

    A post is happy or sad by its white-space pieces that equal an emoticon; posts with
    both kinds or neither don't count.  ``n_happy`` and ``n_sad`` are the posts
    that hold the word.  With ``h`` and ``s`` their shares of all posts of each
    kind, the polarity is ``(h - s) / (h + s)``, from -1 to 1, and null if one kind
    has no posts.  Repeated deliveries of a ``tweet_id`` are one post.
    """
    pieces = posts.select("tweet_id", nfkc_lower(F.col("text")).alias("norm")).select(
        "tweet_id", split_pieces(F.col("norm")).alias("pieces"))
    has = lambda marks: F.arrays_overlap("pieces", F.lit(list(marks)))
    # Only posts with emoticons are shuffled to find repeated deliveries.
    marked = pieces.where(has(happy) != has(sad)).withColumn("happy", has(happy)).dropDuplicates(["tweet_id"])
    plain = F.filter("pieces", lambda piece: ~piece.isin(*happy, *sad))
    words = F.filter(F.array_distinct(F.transform(plain, strip_edges)), lambda word: word != "")
    # One more entry without a word per post counts all posts of each kind in the same pass.
    entries = marked.select("happy", F.explode(F.concat(words, F.array(F.lit(None).cast("string")))).alias("word"))
    counts = saved(entries.groupBy("word").agg(
        F.count_if("happy").alias("n_happy"), F.count_if(~F.col("happy")).alias("n_sad")), "emoticon_words")
    totals = counts.where("word is null").first() or {"n_happy": 0, "n_sad": 0}
    h, s = (F.try_divide(F.col(kind), F.lit(totals[kind])) for kind in ("n_happy", "n_sad"))
    return counts.where("word is not null").select("word", "n_happy", "n_sad", ((h - s) / (h + s)).alias("learned_polarity"))
