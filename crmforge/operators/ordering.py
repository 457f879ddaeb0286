"""Ordered numbering without a single-task window.

``row_number()`` over a window with few or no partition keys sends a whole
feed to one task. ``global_rank`` numbers rows in a total order with a
range-partitioned sort instead: each range partition numbers its own rows,
and a small table of per-partition row counts turns local numbers into
global ranks. The only non-distributed step works on one row per
partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmforge.functions import jsonx
from crmforge.session import written
from crmforge.sources import export as X

FEEDS = ("won", "ongoing")


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank",
                n_partitions: int | None = None) -> DataFrame:
    """Add the 1-based rank of each row in ``order``, which must be a total order."""
    spark = df.sparkSession
    n = n_partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ranged.select("*", F.spark_partition_id().alias("_pid"),
                           F.monotonically_increasing_id().alias("_mid"))
    # monotonically_increasing_id puts the partition id in the upper 31 bits
    # and the row's index within the (sorted) partition in the lower 33.
    tagged = tagged.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    # Range limits are sampled anew by each evaluation, so local numbers and counts must come from one.
    tagged = written(spark, tagged, "ranked")
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    out = tagged.join(F.broadcast(offsets), "_pid", "inner")
    return out.select(*df.columns, (F.col("_off") + F.col("_local") + 1).alias(name))


def change_order(export: DataFrame, page_size: int = X.PAGE_SIZE) -> DataFrame:
    """Won and ongoing export deals ranked oldest change first (NULL times
    last, ties by id) within their feed, and cut into pages."""
    deals = X.export_deals(export)
    feeds = deals.select(
        jsonx.as_text(jsonx.field("item", "status")).alias("feed"), "id",
        X.deal_time("item", "updated_at").alias("updated_at")).filter(F.col("feed").isin(*FEEDS))
    ranked = global_rank(feeds, [F.col("feed").asc(), F.col("updated_at").asc_nulls_last(),
                                 F.col("id").asc()], "_g")
    starts = ranked.groupBy("feed").agg(F.min("_g").alias("_start"))
    out = ranked.join(F.broadcast(starts), "feed", "inner")
    rank = (F.col("_g") - F.col("_start") + 1).cast("long")
    return out.select("feed", "id", "updated_at", rank.alias("rank"),
                      (F.floor((rank - 1) / page_size) + 1).cast("int").alias("page_no"))


class OrderedFeeds:
    """The change order stored under ``path``, for callers that ask for one page at a time.

    Pages lie in numbered blocks, one folder each, so the number of a page tells where
    it is and reading it opens that block alone.
    """

    def __init__(self, spark: SparkSession, path: str, pages_per_block: int = 500):
        self.spark, self.path, self.pages_per_block = spark, path, pages_per_block

    def write(self, export: DataFrame, page_size: int = X.PAGE_SIZE) -> None:
        """Order the deals of an export and store them; ``path`` must be new."""
        block = F.floor((F.col("page_no") - 1) / self.pages_per_block).cast("int")
        ordered = change_order(export, page_size).withColumn("block", block)
        ordered.repartition("feed", "block").write.partitionBy("feed", "block").parquet(self.path)

    def page(self, feed: str, page_no: int) -> DataFrame:
        """The deals of one page with their ranks; none past the last page."""
        schema = "id string, updated_at timestamp, rank long, page_no int, feed string, block int"
        stored = self.spark.read.schema(schema).parquet(self.path)
        wanted = (F.col("feed") == feed) & (F.col("block") == (page_no - 1) // self.pages_per_block) & (F.col("page_no") == page_no)
        return stored.where(wanted).select("feed", "id", "updated_at", "rank", "page_no")
