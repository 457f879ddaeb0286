"""Spark session settings the jobs rely on, and the shared work folder.

Every job works in UTC with ANSI casts and adaptive query execution. The
work folder for written state comes from the session's
``spark.checkpoint.dir``: on a cluster that setting must name a shared
folder, because executors and later runs read what is written there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job needs; they are applied to a session that does not set them.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # JSON objects with a repeated key resolve to the key's last value, as
    # Python's json module does; without this a variant parse rejects them.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(master: str | None = None, app_name: str = "crmforge",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs need."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the UTC, JSON and AQE settings to an existing session.

    ANSI mode is left as the session has it: the jobs never rely on a cast
    raising, they test validity explicitly.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Stored records are read whole, so taking them apart into columns on writing costs more than it saves.
    spark.conf.set("spark.sql.variant.writeShredding.enabled", "false")
    if spark.conf.get("spark.sql.adaptive.enabled", "true") != "true":
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, where jobs keep written tables.

    Executors, restarted drivers and later runs all read what is written
    there, so the jobs never choose a folder of their own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new path under the checkpoint root, one per call; Spark creates the folder on writing."""
    return f"{checkpoint_root(spark)}/crmforge/{purpose}-{uuid.uuid4().hex[:12]}"


def written(spark: SparkSession, df: DataFrame, purpose: str, *partitions: str) -> DataFrame:
    """``df`` stored as a table in the shared folder and read back, which cuts its lineage.

    Readers that filter by the columns ``partitions`` read only the rows they need.
    """
    path = new_work_dir(spark, purpose)
    df.write.partitionBy(*partitions).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    sc = spark.sparkContext
    jpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(sc._jsc.hadoopConfiguration()).exists(jpath)
