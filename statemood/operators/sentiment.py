"""Lexicon sentiment polarity of post texts.

Rules, per post:

* normalise to NFKC and lower case, split on white space;
* strip each piece's leading/trailing characters that are not letters,
  digits or apostrophes -- unless the whole piece is a lexicon entry, so
  emoticons such as ``:)`` survive;
* a token that is a (non-modifier) lexicon word scores ``p``, the mean
  polarity of its non-modifier rows;
* a modifier (``very``) right before the word multiplies ``p`` by its
  intensity ``i`` (clamped to [-1, 1]);
* a negation right before the word, or right before its modifier, turns the
  value into ``-0.5 * p`` -- with ``p / i`` in place of ``p * i`` when a
  modifier intervenes;
* a piece ending in ``!`` multiplies its value by 1.25 (clamped);
* the post's score is the mean over its scored tokens, 0.0 when none.

The lexicon is reduced to one row per word in Spark.  With at most
``literal_limit`` words it becomes part of the plan, so scoring is a narrow
projection with no join and no shuffle.  A larger one is joined with the words
of the distinct texts, by whatever join its size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statemood.functions.text import nfkc_lower, split_pieces, strip_edges

# Words that negate the sentiment word after them (or after its modifier).
NEGATIONS = ("not", "no", "never", "don't", "isn't", "can't", "won't", "ain't")

EXCLAMATION_BOOST = 1.25
NEGATION_FACTOR = -0.5
LITERAL_LIMIT = 50_000


def _clamp(x: Column) -> Column:
    return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), x))


def lexicon_by_word(lexicon: DataFrame) -> DataFrame:
    """One row per word: mean polarity of its sentiment rows, mean modifier intensity."""
    return lexicon.groupBy("word").agg(
        F.avg(F.when(~F.coalesce(F.col("is_modifier"), F.lit(False)), F.col("polarity")))
        .alias("polarity"),
        F.avg(F.when(F.col("is_modifier"), F.col("intensity"))).alias("intensity"),
    )


def _token(piece: Column, known: Column) -> Column:
    """A piece as looked up in the lexicon, with whether it ends in ``!``."""
    return F.struct(F.when(known, piece).otherwise(strip_edges(piece)).alias("t"), piece.endswith("!").alias("bang"))


def _matches(tokens: Column, polarity, intensity, negations: tuple[str, ...]) -> Column:
    """The scored tokens, each with its final value, given lookups that take a token."""

    def value(x: Column, i: Column) -> Column:
        p = polarity(x)
        mod = intensity(F.get(tokens, i - 1))
        neg_at = F.when(mod.isNull(), i - 1).otherwise(i - 2)
        negated = F.coalesce(F.get(tokens, neg_at)["t"].isin(list(negations)), F.lit(False))
        base = (F.when(mod.isNull() & negated, p * NEGATION_FACTOR)
                .when(mod.isNull(), p)
                .when(negated, _clamp(F.try_divide(p, mod)) * NEGATION_FACTOR)
                .otherwise(_clamp(p * mod)))
        return F.when(p.isNull(), F.lit(None).cast("double")).when(
            x["bang"], _clamp(base * EXCLAMATION_BOOST)).otherwise(base)

    valued = F.transform(tokens, lambda x, i: F.struct(x["t"].alias("word"), value(x, i).alias("value")))
    return F.filter(valued, lambda v: v["value"].isNotNull())


def _literal_lookups(rows):
    """Lookups word -> polarity / intensity and a word test, from collected rows.

    A map literal is searched linearly, so every lookup is guarded by an
    ``isin`` test, which the optimizer turns into a hash-set probe: the
    linear search only runs for the few tokens that are lexicon words.
    """
    pol = {r["word"]: r["polarity"] for r in rows if r["polarity"] is not None}
    inten = {r["word"]: r["intensity"] for r in rows if r["intensity"] is not None}
    words = sorted({r["word"] for r in rows})

    def lookup(d: dict):
        keys = sorted(d)
        if not keys:
            return lambda c: F.lit(None).cast("double")
        m = F.map_from_arrays(F.lit(keys), F.lit([float(d[k]) for k in keys]).cast("array<double>"))
        return lambda c: F.when(c.isin(keys), F.try_element_at(m, c))

    def is_word(c):
        return c.isin(words) if words else F.lit(False)

    return lookup(pol), lookup(inten), is_word


def _joined_matches(df: DataFrame, by_word: DataFrame, text_col: str, negations: tuple[str, ...]) -> DataFrame:
    """Add ``_matches`` by joining the words of the distinct texts with the lexicon."""
    pieces = (df.select(F.col(text_col).alias("_text")).where("_text is not null").distinct()
              .withColumn("_norm", nfkc_lower(F.col("_text")))
              .select("_text", F.posexplode(split_pieces(F.col("_norm"))).alias("at", "piece")))
    words = by_word.select(F.col("word").alias("piece"), F.lit(True).alias("known"))
    tokens = (pieces.join(words, "piece", "left")
              .select("_text", "at", _token(F.col("piece"), F.col("known")).alias("token"))
              .select("_text", "at", "token.*").where("t <> ''")
              .join(by_word.withColumnRenamed("word", "t"), "t", "left"))
    texts = tokens.groupBy("_text").agg(F.array_sort(F.collect_list(
        F.struct("at", "t", "bang", "polarity", "intensity"))).alias("_tok"))
    matches = _matches(F.col("_tok"), lambda x: x["polarity"], lambda x: x["intensity"], negations)
    return (df.join(texts.select("_text", matches.alias("_matches")), F.col(text_col) == F.col("_text"), "left")
            .withColumn("_matches", F.coalesce("_matches", F.expr("cast(array() as array<struct<word:string,value:double>>)")))
            .drop("_text"))


def score_texts(df: DataFrame, lexicon: DataFrame, text_col: str = "text",
                score_col: str = "score", matched_col: str = "n_matched",
                negations: tuple[str, ...] = NEGATIONS,
                literal_limit: int = LITERAL_LIMIT, matches_col: str | None = None) -> DataFrame:
    """Append ``score`` (mean polarity, 0.0 without matches) and ``n_matched``.

    ``matches_col`` names a further column for the scored tokens, each a
    ``word`` of the lexicon with its final ``value``.  A stream needs a lexicon
    of at most ``literal_limit`` words.
    """
    by_word = lexicon_by_word(lexicon.where(F.col("word").isNotNull()))
    rows = by_word.limit(literal_limit + 1).collect()
    if len(rows) <= literal_limit:
        pol, inten, is_word = _literal_lookups(rows)
        # The NFKC step is a pandas UDF, which may not sit inside a lambda, so the
        # normalised text and its tokens are materialised as columns first.
        tokens = F.filter(F.transform(split_pieces(F.col("_norm")), lambda p: _token(p, is_word(p))),
                          lambda x: x["t"] != F.lit(""))
        found = (df.withColumn("_norm", nfkc_lower(F.col(text_col))).withColumn("_tok", tokens)
                 .withColumn("_matches", _matches(F.col("_tok"), lambda x: pol(x["t"]), lambda x: inten(x["t"]), negations))
                 .drop("_norm", "_tok"))
    else:
        found = _joined_matches(df, by_word, text_col, negations)
    # One struct holds the match count and the sum, so the token scan runs once.
    stats = F.aggregate("_matches", F.struct(F.lit(0).alias("n"), F.lit(0.0).alias("s")),
                        lambda acc, v: F.struct((acc["n"] + 1).alias("n"), (acc["s"] + v["value"]).alias("s")))
    n, has_text = F.col("_st")["n"], F.col(text_col).isNotNull()
    scored = found.withColumn("_st", stats).withColumns({
        score_col: F.when(has_text, F.when(n == 0, F.lit(0.0)).otherwise(F.col("_st")["s"] / n)),
        matched_col: F.when(has_text, n)}).drop("_st")
    return scored.withColumnRenamed("_matches", matches_col) if matches_col else scored.drop("_matches")


def sentiment_polarity(tweets: DataFrame, lexicon: DataFrame) -> DataFrame:
    """One row per tweet_id: ``tweet_id, score, n_matched`` (null text gives null)."""
    # Copies of a post are identical, so scoring before de-duplicating gives the
    # same rows and lets the shuffle carry three narrow columns instead of text.
    scored = score_texts(tweets.select("tweet_id", "text"), lexicon)
    return scored.select("tweet_id", "score", "n_matched").dropDuplicates(["tweet_id"])
