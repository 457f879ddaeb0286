"""The periodic sync as a Structured Streaming query over landed pages.

Pages arrive as files in a landing folder, in any order and possibly days
late for their run. Each micro-batch (``foreachBatch``):

1. copies its pages into the store's own landing area, one folder per
   batch attempt (a replayed batch only adds identical copies of pages,
   which chain checks count once);
2. finds the earliest run whose chain outcomes the batch changed (or that
   was never applied), and
3. re-applies every run from that one on, in clock order, on top of the
   state published before it, or all runs at once if there is none.

Runs are therefore applied exactly once in their final form: a late page
re-decides its run and the runs after it, and the journal's effective row
per run (highest epoch) matches a batch replay of the whole table. The
streaming checkpoint records which files were read, so a restarted query
neither loses nor repeats input.

``RawDealStream`` keeps only the raw deal table current in the same way,
re-deriving the deal records of the runs a batch touches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from crmforge.operators import raw
from crmforge.plans.landing import PAGE_COLUMNS, Landing
from crmforge.plans.replay import Replay
from crmforge.plans.store import RAW_SCHEMA, Store, run_key
from crmforge.plans.sync import MetricsDefinition, chain_digest, deals_per_stage
from crmforge.session import path_exists
from crmforge.sources.pages import DEAL_FEEDS
from crmforge.sources.runlog import WORKER

API_PAGES_SCHEMA = T.StructType([
    T.StructField("run_at", T.TimestampType()),
    T.StructField("resource", T.StringType()),
    T.StructField("scope_id", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])


def page_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed page files of ``source_dir`` as a stream."""
    reader = spark.readStream.schema(API_PAGES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(source_dir)


class _LandingCopy:
    """The store's own copy of every page received so far."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.path = spark, f"{root}/landed"

    def add(self, batch: DataFrame, batch_id: int) -> None:
        attempt = f"{self.path}/batch={batch_id:012d}-{uuid.uuid4().hex[:8]}"
        batch.select(*PAGE_COLUMNS).write.parquet(attempt)

    def pages(self) -> DataFrame:
        return self.spark.read.schema(API_PAGES_SCHEMA).parquet(self.path).select(*PAGE_COLUMNS)

    def digests(self, runs: list) -> dict:
        """What the chains of some runs amount to, as received so far (one value per run)."""
        chains = Landing(self.pages().filter(F.col("run_at").isin(*runs))).chains
        return {r.run_at: r.chains for r in chains.groupBy("run_at").agg(chain_digest(chains).alias("chains")).collect()}


class SyncStream:
    """``foreachBatch`` handler applying landed runs to a store."""

    def __init__(self, spark: SparkSession, store_root: str, seed_log: DataFrame | None = None,
                 metrics: MetricsDefinition = deals_per_stage):
        self.spark = spark
        self.metrics = metrics
        self.store = Store(spark, store_root)
        self.landed = _LandingCopy(spark, store_root)
        if seed_log is not None:
            self.store.seed(seed_log)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        touched = [r[0] for r in batch.select("run_at").distinct().collect()]
        if not touched:
            return
        self.landed.add(batch, batch_id)
        # A run is applied again when its chains differ from those it was last
        # applied with, or when a stopped attempt had applied an earlier run
        # again but not this one. Copies and pages past a chain's end change nothing.
        redo, newest, applied = set(), -1, {}
        for row in (r for r in self.store.applied() if r["source"] == WORKER):
            applied[row["run_at"]] = row["chains"]
            if row["epoch"] < newest:
                redo.add(row["run_at"])
            newest = max(newest, row["epoch"])
        redo |= {run for run, chains in self.landed.digests(touched).items() if applied.get(run) != chains}
        if not redo:
            return
        runs = Replay(self.store, Landing(self.landed.pages()), self.metrics)
        runs.apply_pending(since=min(redo), at_once=runs.apply_all)

    def start(self, pages: DataFrame, checkpoint: str, available_now: bool = True,
              interval: str = "5 minutes") -> StreamingQuery:
        writer = pages.writeStream.foreachBatch(self).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else \
            writer.trigger(processingTime=interval)
        return writer.start()


class RawDealStream:
    """``foreachBatch`` handler keeping the raw deal table current.

    Only pages of the deal feeds are kept. Deal records are kept per run; a batch
    re-derives the records of the runs it touches (a chain counts once all its pages have landed) and the
    raw table is the last arrival over the newest records of every run.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.landed = _LandingCopy(spark, root)

    def _manifest(self) -> DataFrame:
        schema = "run_key string, batch string"
        if not path_exists(self.spark, f"{self.root}/manifest"):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).json(f"{self.root}/manifest")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.where(F.col("resource").isin(*DEAL_FEEDS))
        touched = [r[0] for r in batch.select("run_at").distinct().collect()]
        if not touched:
            return
        self.landed.add(batch, batch_id)
        tag = f"{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        pages = self.landed.pages().filter(F.col("run_at").isin(*touched))
        arrivals = raw.deal_arrivals(Landing(pages).records).withColumn(
            "run_key", F.format_string("%017d", F.unix_micros("run_at")))
        arrivals.drop("run_at").write.parquet(f"{self.root}/arrivals/batch={tag}")
        manifest = self.spark.createDataFrame([(run_key(t), tag) for t in touched],
                                              "run_key string, batch string")
        # The manifest row publishes the batch's records (written just before).
        manifest.coalesce(1).write.mode("append").json(f"{self.root}/manifest")
        latest = self._manifest().groupBy("run_key").agg(F.max("batch").alias("batch"))
        recs = self.spark.read.parquet(f"{self.root}/arrivals")
        current = recs.join(latest, ["run_key", "batch"], "left_semi").withColumn("run_at", F.col("synced_at"))
        table = raw.latest(current, ["id"], raw.DEAL_ORDER, raw.RAW_DEAL_COLS)
        table.write.parquet(f"{self.root}/raw_deals/batch={tag}")
        self.spark.createDataFrame([(tag,)], "batch string").coalesce(1).write.mode("append") \
            .json(f"{self.root}/published")

    def raw_deals(self) -> DataFrame:
        if not path_exists(self.spark, f"{self.root}/published"):
            return self.spark.createDataFrame([], RAW_SCHEMA).select(*raw.RAW_DEAL_COLS)
        pub = self.spark.read.schema("batch string").json(f"{self.root}/published")
        last = pub.agg(F.max("batch")).first()[0]
        return self.spark.read.parquet(f"{self.root}/raw_deals/batch={last}").select(*raw.RAW_DEAL_COLS)

    def start(self, pages: DataFrame, checkpoint: str) -> StreamingQuery:
        return (pages.writeStream.foreachBatch(self).option("checkpointLocation", checkpoint)
                .trigger(availableNow=True).start())
