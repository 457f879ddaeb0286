"""The sync run log and the incremental cursor read from it.

``sync_log(source, last_synced_at, status, error_message)`` gets one row
per run, holding the run's start clock. The cursor of a writer is its
latest ``ok`` row; error rows never move it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crmforge.functions.clock import changed_since

LOG_COLS = ["source", "last_synced_at", "status", "error_message"]
WORKER = "worker"
BACKFILL = "backfill"


def last_successful_sync(log: DataFrame) -> DataFrame:
    """Per source: the latest ``last_synced_at`` whose status is exactly ``ok``."""
    return log.groupBy("source").agg(
        F.max(F.when(F.col("status") == "ok", F.col("last_synced_at"))).alias("last_ok"))


def worker_cursor(log: DataFrame, source: str = WORKER) -> DataFrame:
    """One-row frame: ``last_ok`` of one source and the derived ``since`` bound."""
    ok = log.filter((F.col("source") == source) & (F.col("status") == "ok"))
    return ok.agg(F.max("last_synced_at").alias("last_ok")).select(
        "last_ok", changed_since(F.col("last_ok")).alias("since"))


def cursor_as_of(runs: DataFrame, log: DataFrame, source: str = WORKER) -> DataFrame:
    """For each run, the source's latest ``ok`` time at or before the run.

    One ordered pass over both time lists together. They hold one short row
    per run, so the pass stays small however much the runs received.
    """
    ok = log.filter((F.col("source") == source) & (F.col("status") == "ok")).select(
        F.col("last_synced_at").alias("at"), F.col("last_synced_at").alias("ok_at"), F.lit(False).alias("is_run"))
    both = ok.unionByName(runs.select(
        F.col("run_at").alias("at"), F.lit(None).cast("timestamp").alias("ok_at"), F.lit(True).alias("is_run")).distinct())
    # Rows of equal time belong to each other's frame, so a log row at the run's own time counts.
    latest = F.max("ok_at").over(Window.orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return both.select(F.col("at").alias("run_at"), latest.alias("last_ok"), "is_run").where("is_run").drop("is_run")
