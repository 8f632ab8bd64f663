"""Intermediate tables in the session's shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from statemood.session import fresh_path


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to shared storage and return the table read back.

    This cuts the lineage, survives lost executors, and gives Spark the true
    size of the table, so that it broadcasts a small one and shuffles a large one.
    """
    path = fresh_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
