"""How many different records the API showed over spans of runs.

A distinct count cannot be added up from the counts of single runs. What can be
merged are sketches of the ids each run showed, so ``SeenRecords`` stores one small
sketch per run and resource and never needs a page again once it is counted. Only a
run that receives late pages is read anew, and only the resources they belong to.

A sketch takes 16 KB at most, whatever number of ids it stands for. The windows merge
the sketches of one resource in one task, which is bounded by the number of runs in a
week and not by the number of records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmforge.plans.landing import Landing
from crmforge.session import path_exists

#: 2 ** 14 registers: the standard error is under 1 %.
LOG_REGISTERS = 14
SKETCH_SCHEMA = "run_at timestamp, resource string, n_pages bigint, ids binary, update int"
_DAY = 24 * 3600 * 1_000_000


class SeenRecords:
    """Sketches of the record ids that each run showed, stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _all(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], SKETCH_SCHEMA)
        return self.spark.read.schema(SKETCH_SCHEMA).parquet(self.path)

    def sketches(self) -> DataFrame:
        """The newest sketch of each run and resource; ``ids`` is NULL if no complete chain had an id."""
        newest = F.max_by(F.struct("n_pages", "ids"), "update").alias("newest")
        return self._all().groupBy("run_at", "resource").agg(newest).select("run_at", "resource", "newest.*")

    def update(self, pages: DataFrame) -> None:
        """Count the runs and resources of ``pages`` that have received pages since the last update.

        ``pages`` is the whole landing table; the bodies of pages already counted are
        skipped by their run's clock.
        """
        keys = ["run_at", "resource"]
        landed = pages.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_pages"))
        changed = landed.join(self.sketches().select(*keys, "n_pages"), [*keys, "n_pages"], "left_anti")
        first, last, update = changed.agg(F.min("run_at"), F.max("run_at")).crossJoin(
            self._all().agg(F.coalesce(F.max("update") + 1, F.lit(0)))).first()
        if first is None:
            return
        touched = pages.where(F.col("run_at").between(first, last)).join(changed, keys, "left_semi")
        shown = Landing(touched).records.where("id is not null").groupBy(*keys).agg(F.hll_sketch_agg("id", LOG_REGISTERS).alias("ids"))
        changed.join(shown, keys, "left").withColumn("update", F.lit(update)).select(
            "run_at", "resource", "n_pages", "ids", "update").write.mode("append").parquet(self.path)

    def over_spans(self) -> DataFrame:
        """Per run and resource seen so far: estimated distinct ids of the last day, the last week and all runs.

        Both spans end with the run itself and begin after the same clock time a day
        or a week before it. A resource that a run did not bring keeps its row.
        """
        stored = self.sketches()
        resources = stored.where("ids is not null").agg(F.collect_set("resource").alias("resources"))
        grid = stored.select("run_at").distinct().crossJoin(resources).select("run_at", F.explode("resources").alias("resource"))
        rows = grid.join(stored, ["run_at", "resource"], "left").withColumn("clock", F.unix_micros("run_at"))
        until_now = Window.partitionBy("resource").orderBy("clock")
        spans = {"last_day": 1 - _DAY, "last_week": 1 - 7 * _DAY, "total": Window.unboundedPreceding}
        return rows.select("run_at", "resource", *(
            F.hll_sketch_estimate(F.hll_union_agg("ids").over(until_now.rangeBetween(begin, 0))).cast("double").alias(name)
            for name, begin in spans.items())).where("total > 0")
