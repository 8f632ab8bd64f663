"""Jobs of ``(spark, tables_dir)`` that apply the corpus operators to whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statemood.llm import (
    archives,
    decontamination,
    infilling,
    languages,
    mixing,
    near_duplicates,
    repeated_passages,
    sharding,
    token_counts,
    url_trust,
    vector_codes,
    vector_search,
)
from statemood.llm.scratch import saved
from statemood.session import fresh_path

URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]
HELD_OUT = "pmod(crc32(cast(cast(doc_id as string) as binary)), 4) = 2"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus with its sources mixed by the square root of their sizes, in shuffled order."""
    return mixing.mix_sources(table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Archive all pages as WARC, equal ones as revisits, and list the records as read back."""
    path = path or fresh_path(spark, "archives")
    archives.write_archives(table(spark, tables_dir, "pages"), path)
    return archives.page_records(archives.read_archives(spark, path, with_payload=False))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by the address rules, and by link trust where none fits."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_trust.judge_pages(table(spark, tables_dir, "pages"), rules)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = table(spark, tables_dir, "documents")
    model = languages.fit_centroids(docs.where(~F.expr(HELD_OUT)).select("doc_id", "text", "lang"))
    return (docs.select("doc_id", F.expr(HELD_OUT).alias("held_out"),
                        languages.identify_language(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.accepted"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark passage that a document holds, with its place and edits."""
    return decontamination.leaked_passages(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def document_tokens(spark: SparkSession, tables_dir: str, model_path: str | None = None, limit: int = 4096) -> DataFrame:
    """Token count of every document, and whether it exceeds the context limit."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        counted = token_counts.prefix_counts(F.col("text"), file.read())
    return (table(spark, tables_dir, "documents")
            .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
                    counted.alias("counted"))
            .select("doc_id", "n_bytes", "counted.n_tokens", (F.col("counted.n_tokens") > limit).alias("over_limit")))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the shard it belongs to."""
    return sharding.assign_shards(table(spark, tables_dir, "documents"))


def embedding_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every fiftieth vector its five best matches among all others."""
    vectors = table(spark, tables_dir, "embeddings").select(
        F.col("vec_id").alias("id"), vector_search.scaled_integers(F.col("embedding")).alias("vector"))
    return vector_search.top_matches(vectors, F.col("id") % 50 == 0)


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate component of every document, by shingles of four words."""
    return near_duplicates.near_duplicates(table(spark, tables_dir, "documents"), words=4)


def compressed_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short codes of all embeddings, with their errors and those of their labels."""
    rows = table(spark, tables_dir, "embeddings").select(
        F.col("vec_id").alias("id"), "label", vector_search.scaled_integers(F.col("embedding")).alias("vector"))
    vectors = saved(rows.where("vector is not null"), "vectors")
    books = vector_codes.fit_codebooks(vectors)
    coded = saved(vectors.select(F.col("id").alias("vec_id"), "label", vector_codes.encoded(F.col("vector"), books).alias("found"))
                  .select("vec_id", "label", "found.code", "found.error"), "vector_codes")
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.books_digest(books)).alias("codebooks_sha256"))


def unrepeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document repeat earlier passages, and a digest of the others."""
    kept = repeated_passages.without_repeats(table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "unrepeated.n_words", "unrepeated.n_removed",
                       F.sha2(F.col("unrepeated.kept"), 256).alias("kept_sha256"))


def infilling_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example: where it was cut, and digests of the new and the restored text."""
    docs = table(spark, tables_dir, "documents")
    made = docs.select("doc_id", infilling.fill_in_middle(F.col("doc_id"), F.col("text")).alias("made"))
    return made.select("doc_id", "made.n", "made.form", "made.prefix_chars", "made.middle_chars",
                       "made.output_sha256", "made.restored_sha256")
