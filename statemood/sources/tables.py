"""Declared schemas and readers for the project's tables.

Every source is read with an explicit ``StructType`` so a changed file fails
loudly instead of being re-inferred, and so Catalyst can prune columns and
push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POINT = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("coordinates", T.ArrayType(T.DoubleType())),
])

SCHEMAS: dict[str, T.StructType] = {
    "tweets": T.StructType([
        T.StructField("tweet_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("lang", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("coordinates", POINT),
        T.StructField("ingested_at", T.TimestampType()),
    ]),
    "tweet_stream": T.StructType([
        T.StructField("offset", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]),
    "state_scores": T.StructType([
        T.StructField("state", T.StringType()),
        T.StructField("score", T.DoubleType()),
    ]),
    "mcmc_draws": T.StructType([
        T.StructField("fit_id", T.LongType()),
        T.StructField("state", T.StringType()),
        T.StructField("param", T.StringType()),
        T.StructField("chain", T.IntegerType()),
        T.StructField("iter", T.LongType()),
        T.StructField("value", T.DoubleType()),
    ]),
    "places": T.StructType([
        T.StructField("place_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("cc", T.StringType()),
        T.StructField("admin1", T.StringType()),
        T.StructField("admin2", T.StringType()),
        T.StructField("population", T.LongType()),
    ]),
    "admin_areas": T.StructType([
        T.StructField("pid", T.LongType()),
        T.StructField("id_0", T.IntegerType()),
        T.StructField("iso", T.StringType()),
        T.StructField("name_0", T.StringType()),
        T.StructField("id_1", T.IntegerType()),
        T.StructField("name_1", T.StringType()),
        T.StructField("nl_name_1", T.StringType()),
        T.StructField("varname_1", T.StringType()),
        T.StructField("type_1", T.StringType()),
        T.StructField("engtype_1", T.StringType()),
        T.StructField("geom_type", T.StringType()),
        T.StructField("coordinates", T.StringType()),
    ]),
    "lexicon": T.StructType([
        T.StructField("word", T.StringType()),
        T.StructField("polarity", T.DoubleType()),
        T.StructField("subjectivity", T.DoubleType()),
        T.StructField("intensity", T.DoubleType()),
        T.StructField("is_modifier", T.BooleanType()),
    ]),
    "quality_factors": T.StructType([
        T.StructField("code", T.StringType()),
        T.StructField("cost_of_life", T.DoubleType()),
        T.StructField("crime_rate", T.DoubleType()),
        T.StructField("unemployment", T.DoubleType()),
        T.StructField("sun_pct", T.DoubleType()),
        T.StructField("hours_of_sun", T.DoubleType()),
        T.StructField("clear_days", T.DoubleType()),
    ]),
}

FACTOR_COLUMNS = ["cost_of_life", "crime_rate", "unemployment", "sun_pct",
                  "hours_of_sun", "clear_days"]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet`` with its schema."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)
