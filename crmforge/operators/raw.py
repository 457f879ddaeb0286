"""Raw tables: the last received payload per key, stamped with its run.

Each raw table keeps the whole record as JSON text (unknown fields and
explicit nulls included) plus a few promoted columns. The row of a key is
the one that arrived last, ordered by run, then the order the run fetched
things in (won feed before ongoing feed; stages in their parent's order),
then page and position. ``updated_at`` never decides.

The ``*_arrivals`` functions give one row per received record with its
order columns; ``latest`` reduces arrivals to one row per key and derives the
columns of the raw table from the records that are left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmforge.functions import casts, jsonx
from crmforge.operators.merge import last_arrival
from crmforge.sources.pages import DEAL_FEEDS

ORDER = ["run_at", "page_no", "position"]
DEAL_ORDER = ["run_at", "feed_rank", "page_no", "position"]
STAGE_ORDER = ["run_at", "parent_page_no", "parent_position", "page_no", "position"]

RAW_DEAL_COLS = ["id", "payload", "synced_at", "updated_at", "status",
                 "pipeline_id", "stage_id", "owner_id"]
RAW_TIMED_COLS = ["id", "payload", "synced_at", "updated_at"]
RAW_STAGE_COLS = RAW_TIMED_COLS + ["pipeline_id"]
RAW_SIMPLE_COLS = ["resource", "id", "payload", "synced_at"]
RAW_PAIR_COLS = ["deal_id", "product_id", "synced_at"]

# The four resources kept in plain raw tables (id, payload, run stamp).
SIMPLE_RESOURCES = ("sources", "campaigns", "organizations", "contacts")


def timestamp_of(item: Column | str, name: str) -> Column:
    """A payload time field as a UTC instant; NULL when missing, null or invalid."""
    value, _ = casts.cast_timestamp(jsonx.field_text(item, name))
    return value


def promoted_pipeline_id(item: Column | str) -> Column:
    return jsonx.first_truthy(jsonx.field(item, "pipeline_id"), jsonx.nested(item, "deal_pipeline"),
                              jsonx.nested(item, "pipeline"))


def promoted_stage_id(item: Column | str) -> Column:
    return jsonx.first_truthy(jsonx.field(item, "stage_id"), jsonx.nested(item, "deal_stage"),
                              jsonx.field(item, "deal_stage_id"))


def promoted_owner_id(item: Column | str) -> Column:
    """The raw owner: ``user_id``, ``user.id``, ``owner.id``; ``owner_id`` is not read."""
    return jsonx.first_truthy(jsonx.field(item, "user_id"), jsonx.nested(item, "user"),
                              jsonx.nested(item, "owner"))


def feed_rank() -> Column:
    """Within a run the won feed is fetched before the ongoing feed."""
    return F.when(F.col("resource") == "deals_won", F.lit(0)).otherwise(F.lit(1))


def deal_arrivals(records: DataFrame) -> DataFrame:
    """Every received deal with id, with its arrival order."""
    d = records.filter(F.col("resource").isin(*DEAL_FEEDS) & F.col("id").isNotNull())
    return d.select("id", "item", F.col("run_at").alias("synced_at"), "run_at", "resource",
                    feed_rank().alias("feed_rank"), "page_no", "position")


def timed_arrivals(records: DataFrame, resource: str) -> DataFrame:
    """Received records with id of one resource, with run stamp."""
    r = records.filter((F.col("resource") == resource) & F.col("id").isNotNull())
    return r.select("id", "item", F.col("run_at").alias("synced_at"), "run_at", "page_no", "position")


def simple_arrivals(records: DataFrame) -> DataFrame:
    """Received sources, campaigns, organizations and contacts with id."""
    r = records.filter(F.col("resource").isin(*SIMPLE_RESOURCES) & F.col("id").isNotNull())
    return r.select("resource", "id", "item", F.col("run_at").alias("synced_at"), "run_at", "page_no", "position")


def stage_arrivals(fanout: DataFrame) -> DataFrame:
    """Stage records of the stage fan-out, tagged with the requested parent."""
    return fanout.select("id", "item", F.col("run_at").alias("synced_at"), "pipeline_id", "run_at",
                         "parent_page_no", "parent_position", "page_no", "position")


def promoted() -> dict[str, Column]:
    """The columns that raw tables derive from a received record ``item``."""
    return {"payload": jsonx.record_text("item"), "updated_at": timestamp_of("item", "updated_at"),
            "status": jsonx.field_text("item", "status"), "pipeline_id": promoted_pipeline_id("item"),
            "stage_id": promoted_stage_id("item"), "owner_id": promoted_owner_id("item")}


def raw_columns(arrivals: DataFrame, cols: list[str]) -> DataFrame:
    """``cols`` of received records; those that ``arrivals`` lack are derived from the record."""
    derived = {c: value for c, value in promoted().items() if c not in arrivals.columns}
    return arrivals.select(*(derived[c].alias(c) if c in derived else F.col(c) for c in cols))


def latest(arrivals: DataFrame, keys: list[str], order: list[str], cols: list[str]) -> DataFrame:
    """Reduce arrivals to the last one per key, with ``cols``; only these rows derive columns from their record."""
    kept = [c for c in arrivals.columns if c not in keys and (c in cols or c == "item")]
    return raw_columns(last_arrival(arrivals, keys, order, kept), cols)


def raw_deals(records: DataFrame) -> DataFrame:
    return latest(deal_arrivals(records), ["id"], DEAL_ORDER, RAW_DEAL_COLS)


def raw_timed(records: DataFrame, resource: str) -> DataFrame:
    return latest(timed_arrivals(records, resource), ["id"], ORDER, RAW_TIMED_COLS)


def raw_simple(records: DataFrame) -> DataFrame:
    return latest(simple_arrivals(records), ["resource", "id"], ORDER, RAW_SIMPLE_COLS)


def raw_stages(fanout: DataFrame) -> DataFrame:
    return latest(stage_arrivals(fanout), ["id"], STAGE_ORDER, RAW_STAGE_COLS)


def stage_moves(fanout: DataFrame) -> DataFrame:
    """Each change of a stage's parent pipeline between two runs that list the stage."""
    parents = last_arrival(fanout, ["id", "run_at"], STAGE_ORDER[1:], ["pipeline_id"])
    earlier = Window.partitionBy("id").orderBy("run_at")
    return parents.select(
        "id", "run_at", F.lag("run_at").over(earlier).alias("from_run_at"),
        F.lag("pipeline_id").over(earlier).alias("from_pipeline_id"),
        F.col("pipeline_id").alias("to_pipeline_id")).where(F.col("from_pipeline_id") != F.col("to_pipeline_id"))
