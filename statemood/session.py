"""Session helpers: a sensibly configured SparkSession and shared scratch space.

Jobs that write intermediate results (lineage cuts, streaming checkpoints,
exported CSV folders) put them under the folder the cluster names in
``spark.checkpoint.dir``.  Only a local session may lack that setting; its files
go to a folder inside the warehouse directory.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "statemood", **conf: str) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and UTC time."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for this session's intermediate files.

    Uses ``spark.checkpoint.dir`` when the cluster sets it, else the
    checkpoint directory already set on the context, else, in a local session, a
    folder under the warehouse directory; on a cluster it fails.  The RDD checkpoint directory is set to the same
    place when it is unset, so ``DataFrame.checkpoint()`` works.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not root:
        root = current
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_statemood_scratch"
    if not current:
        sc.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the scratch root for one run's output."""
    return f"{scratch_root(spark)}/{label}/{uuid.uuid4().hex}"


def written(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None while nothing was written there; other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so that later steps share one result."""
    path = fresh_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
