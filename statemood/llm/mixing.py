"""Mix the sources of a corpus to target weights by Poisson replication.

A source that holds ``b`` of the corpus's ``B`` bytes and should fill the share
``w`` of the mix is repeated ``w * B * size / b`` times on average.  Each
document draws its own number of copies from the Poisson distribution with that
mean, by inverting the distribution at a hash of the document and the seed:
the same corpus and seed always give the same mix, whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statemood.llm.scratch import saved


def repetition_rates(docs: DataFrame, weights: DataFrame | None = None, exponent: float = 0.5,
                     size: float = 1.0, source: str = "source", text: str = "text") -> DataFrame:
    """Mean number of copies per document, by source: ``mix_source, bytes, rate``.

    ``weights`` has the columns ``source`` and ``weight`` (any positive scale);
    a source it does not name is left out of the mix.  Without it a source
    weighs its bytes to the power ``exponent``, which lifts small sources.
    ``size`` is the size of the mix relative to the corpus.  A document counts
    its text's bytes and one more, so a source of empty texts has a rate too.
    """
    sizes = docs.groupBy(F.col(source).alias("mix_source")).agg(
        F.sum(F.coalesce(F.octet_length(text), F.lit(0)).cast("double") + 1).alias("bytes"))
    if weights is None:
        weighed = sizes.withColumn("weight", F.pow("bytes", F.lit(exponent)))
    else:
        named = weights.select(F.col("source").alias("named"), F.col("weight").cast("double").alias("weight"))
        weighed = sizes.join(named, F.col("mix_source").eqNullSafe(F.col("named"))).drop("named")
    weighed = saved(weighed.where(F.col("weight") > 0), "mix_sizes")
    total = weighed.agg(F.sum("bytes").alias("bytes"), F.sum("weight").alias("weight")).first()
    scale = size * (total["bytes"] or 0.0) / (total["weight"] or 1.0)
    return weighed.select("mix_source", "bytes", (F.col("weight") * scale / F.col("bytes")).alias("rate"))


def poisson_steps(rates: DataFrame) -> DataFrame:
    """The cumulative Poisson distribution of each source's rate, as an array from 0 copies up.

    The array ends where the remaining probability is below double precision.
    """
    last = F.ceil(F.col("rate") + 12 * F.sqrt("rate") + 20).cast("int")
    upward = Window.partitionBy("mix_source").orderBy("copies")
    log_share = (F.col("copies") * F.log("rate") - F.col("rate")
                 - F.sum(F.log(F.greatest("copies", F.lit(1)))).over(upward))
    return (rates.select("mix_source", "rate", F.explode(F.sequence(F.lit(0), last)).alias("copies"))
            .withColumn("share", F.exp(log_share))
            .withColumn("up_to", F.sum("share").over(upward))
            .groupBy("mix_source").agg(F.sort_array(F.collect_list("up_to")).alias("mix_steps")))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, exponent: float = 0.5, size: float = 1.0,
                seed: int = 17, key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """Repeat each document by its Poisson draw and shuffle the copies over the whole mix.

    Returns rows of ``docs`` with all of its columns and no others; a document
    occurs zero or more times.  Rows without a source form a source of their
    own, null or empty texts are mixed like others, and rows that are equal in
    key and text draw the same number.  An empty table stays empty.
    """
    columns = docs.columns
    steps = saved(poisson_steps(repetition_rates(docs, weights, exponent, size, source, text)), "mix_steps")
    drawn = docs.withColumn("mix_hash", F.xxhash64(F.lit(seed), F.col(key), F.col(text)))
    uniform = F.shiftrightunsigned("mix_hash", 11) / F.lit(float(2**53))
    copies = F.size(F.filter("mix_steps", lambda up_to: up_to <= uniform))
    return (drawn.join(steps, F.col(source).eqNullSafe(F.col("mix_source")))
            .withColumn("mix_copies", copies).where(F.col("mix_copies") > 0)
            .withColumn("mix_copy", F.explode(F.sequence(F.lit(1), F.col("mix_copies"))))
            .withColumn("mix_place", F.xxhash64("mix_hash", "mix_copy"))
            .repartition("mix_place").sortWithinPartitions("mix_place")
            .select(*[F.col(f"`{c}`") for c in columns]))
