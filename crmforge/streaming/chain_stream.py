"""Progress of every request chain, kept up to date while its pages land.

``ChainStream`` is a stateful aggregation: Spark's state store holds, for each chain, a
few numbers about each page received so far, and never a body. A micro-batch parses its
own pages, updates the chains they belong to and writes those chains' new status, so
its cost does not grow with the history. A page that lands days late changes its chain
like any other, which is why no watermark drops old chains; with many of them, choose
the RocksDB state store (``spark.sql.streaming.stateStore.providerClass``).

The state of one chain is bounded by the pages of one API request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crmforge.session import path_exists
from crmforge.sources.pages import CHAIN, parse_pages

CHAIN_SCHEMA = "run_at timestamp, resource string, scope_id string, last_page int, status string, n_records bigint, batch bigint"


def chain_status(pages: str | Column, last_page: str | Column) -> tuple[Column, Column]:
    """Status and number of records of a chain, from the set of facts about its pages up to ``last_page``."""
    numbers = F.array_distinct(F.transform(pages, lambda p: p.page_no))
    status = (F.when(F.exists(pages, lambda p: p.has_error), "error")
              .when(F.exists(pages, lambda p: p.malformed), "malformed")
              .when(F.size(pages) > F.size(numbers), "conflict")  # equal copies are one element of the set
              .when(F.size(F.filter(numbers, lambda n: n >= 1)) < F.col(last_page), "gap")
              .when(F.isnull(last_page), "no_last_page").otherwise("complete"))
    return status, F.aggregate(pages, F.lit(0).cast("bigint"), lambda total, p: total + p.n_items)


def chain_progress(pages: DataFrame) -> DataFrame:
    """Status of every chain of landed pages, a table or a stream, in one aggregation."""
    facts = F.struct("page_no", "version", "has_error", (F.col("kind") == "malformed").alias("malformed"), "is_last", "n_items")
    chains = parse_pages(pages).groupBy(*CHAIN).agg(F.collect_set(facts).alias("pages"))
    ended = chains.withColumn("last_page", F.array_min(F.transform(F.filter("pages", lambda p: p.is_last), lambda p: p.page_no)))
    used = ended.withColumn("pages", F.filter("pages", lambda p: F.isnull("last_page") | (p.page_no <= F.col("last_page"))))
    status, n_records = chain_status("pages", "last_page")
    return used.select(*CHAIN, "last_page", status.alias("status"), n_records.alias("n")).select(
        *CHAIN, "last_page", "status", F.when(F.col("status") == "complete", F.col("n")).alias("n_records"))


class ChainStream:
    """Writes the chains that each micro-batch changed; ``chains`` reads the newest status of all."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.path = spark, f"{root}/chain_progress"

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        # A batch that runs again after a stop adds equal rows, of which ``chains`` takes one.
        changed.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(self.path)

    def chains(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], CHAIN_SCHEMA).drop("batch")
        written = self.spark.read.schema(CHAIN_SCHEMA).parquet(self.path)
        newest = F.max_by(F.struct("last_page", "status", "n_records"), "batch").alias("newest")
        return written.groupBy(*CHAIN).agg(newest).select(*CHAIN, "newest.*")

    def start(self, pages: DataFrame, checkpoint: str, available_now: bool = True, interval: str = "5 minutes") -> StreamingQuery:
        writer = chain_progress(pages).writeStream.outputMode("update").foreachBatch(self).option("checkpointLocation", checkpoint)
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()
