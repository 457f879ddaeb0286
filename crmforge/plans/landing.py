"""Reading the project tables and deriving the shared page-level frames."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from crmforge.functions import jsonx
from crmforge.operators import extract
from crmforge.session import prepare
from crmforge.sources import pages as P

PAGE_COLUMNS = ["run_at", "resource", "scope_id", "page_no", "body", "error", "landed_at"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of a data folder, stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Landing:
    """Frames derived from a set of landed pages, built lazily once each.

    With a ``work_dir``, the records of all landed pages are written there the
    first time they are needed, told apart by resource, and everything else is
    derived from them. A job that derives many tables then parses each landed body
    once, no body or record is shuffled, and a table that needs one resource reads
    that resource only.
    """

    def __init__(self, pages: DataFrame, work_dir: str | None = None):
        prepare(pages.sparkSession)
        self.pages = pages.select(*PAGE_COLUMNS)
        self.work_dir = work_dir

    @classmethod
    def read(cls, spark: SparkSession, folder: str, work_dir: str | None = None) -> Landing:
        return cls(read_table(spark, folder, "api_pages"), work_dir)

    def _kept(self, df: DataFrame, name: str, *partitions: str) -> DataFrame:
        if self.work_dir is None:
            return df
        path = f"{self.work_dir}/{name}"
        df.write.partitionBy(*partitions).parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    @cached_property
    def parsed(self) -> DataFrame:
        return P.parse_pages(self.pages)

    @cached_property
    def _stored(self) -> DataFrame:
        """The records of every landed row, with what is known of the row."""
        return self._kept(P.landed_records(self.parsed), "records", "resource")

    @cached_property
    def _rows(self) -> DataFrame:
        """What is known of every landed row, gathered from its records once."""
        return self._kept(P.landed_rows(self._stored), "rows")

    @cached_property
    def summary(self) -> DataFrame:
        return P.page_summary(self.parsed if self.work_dir is None else self._rows)

    @cached_property
    def chains(self) -> DataFrame:
        return self._kept(P.page_chains(self.parsed, self.summary), "chains")

    @cached_property
    def records(self) -> DataFrame:
        """Records of complete chains. ``record``, their JSON text, costs more to write than
        the rest to parse, so it is derived only where a table keeps it."""
        if self.work_dir is None:
            records = P.complete_records(self.parsed, self.chains)
        else:
            used = self._kept(P.used_rows(self._rows, self.chains), "used-rows")
            records = P.records_of(self._stored, used)
        return records.withColumn("record", jsonx.record_text("item"))

    @cached_property
    def stage_fanout(self) -> DataFrame:
        return extract.stage_fanout(self.records, self.chains)
