"""Folder layout of a sync deployment's stored state.

Parquet folders are never updated in place. Every applied run writes its
tables to a new folder, and a row appended to the journal publishes it::

    <root>/seed_log/                    run log rows found before the first run
    <root>/journal/                     one row per run application (append only)
    <root>/state/<run>-e<epoch>/raw/    the raw tables, partitioned by table
    <root>/state/<run>-e<epoch>/dims/   the dimensions, partitioned by table
    <root>/state/<run>-e<epoch>/deals/, deal_contacts/, deal_products/, deal_metrics/
    <root>/state/<run>-e<epoch>/deal_versions/   the deals that this run added or changed
    <root>/state/<run>-e<epoch>/table_changes/   what this run changed in the normalized tables
    <root>/state/<run>-e<epoch>/deal_totals/     number and value of deals per pipeline, stage and status
    <root>/state/<run>-e<epoch>/waiting_deals/   missing records, with the deals that name them
    <root>/state/<run>-e<epoch>/child_records/   records received per pipeline and per product

The current state is the folder of the latest run whose effective journal
row (the row with the highest epoch for that run) names one. Runs applied at
once leave one state, named by the last of them that succeeded. A failed run
leaves an unreferenced folder and an ``error`` row, so readers never see
partial results. Re-applying a run (after late pages) appends a row with a
higher epoch; nothing is deleted.

Every table of a run is rewritten whole, which is the price of plain Parquet
folders. A catalog that supports ``MERGE INTO`` would take the same batches
as merges instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crmforge.functions.clock import changed_since, won_cutoff
from crmforge.session import path_exists
from crmforge.sources.runlog import BACKFILL, WORKER, worker_cursor

RAW_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("synced_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("pipeline_id", T.StringType()),
    T.StructField("stage_id", T.StringType()),
    T.StructField("owner_id", T.StringType()),
    T.StructField("deal_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("table", T.StringType()),
])

DIM_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("job_title", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("pipeline_id", T.StringType()),
    T.StructField("bad_values", T.IntegerType()),
    T.StructField("table", T.StringType()),
])

DEAL_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("pipeline_id", T.StringType()),
    T.StructField("stage_id", T.StringType()),
    T.StructField("owner_id", T.StringType()),
    T.StructField("won_at", T.TimestampType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("amount", T.DecimalType(38, 6)),
    T.StructField("source_id", T.StringType()),
    T.StructField("campaign_id", T.StringType()),
    T.StructField("organization_id", T.StringType()),
    T.StructField("bad_values", T.IntegerType()),
])

VERSION_SCHEMA = T.StructType([*DEAL_SCHEMA.fields, T.StructField("valid_from", T.TimestampType())])

#: Columns of all normalized tables besides their keys.
CHANGE_VALUES = T.StructType(list({f.name: f for f in (*DIM_SCHEMA.fields, *DEAL_SCHEMA.fields)
                                   if f.name not in ("id", "table", "bad_values")}.values()))

CHANGE_SCHEMA = T.StructType([
    T.StructField("run_at", T.TimestampType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("other_id", T.StringType()),
    T.StructField("change", T.StringType()),
    T.StructField("fields", T.ArrayType(T.StringType())),
    T.StructField("values", CHANGE_VALUES),
    T.StructField("previous", CHANGE_VALUES),
])

PAIR_SCHEMAS = {
    "child_records": "resource string, parent_id string, n_records bigint",
    "deal_contacts": "deal_id string, contact_id string",
    "deal_products": "deal_id string, product_id string",
    "waiting_deals": "resource string, id string, pipeline_id string, deal_id string",
    "deal_totals": "pipeline_id string, stage_id string, status string, n_deals bigint, n_amounts bigint, "
                   "total_amount decimal(38,6)",
    "deal_metrics": "pipeline_id string, stage_id string, status string, n_deals bigint, "
                    "total_amount decimal(38,6)",
}

JOURNAL_SCHEMA = T.StructType([
    T.StructField("run_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("epoch", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("failed_top", T.ArrayType(T.StringType())),
    T.StructField("bad_values", T.LongType()),
    T.StructField("failed_children", T.LongType()),
    T.StructField("n_records", T.LongType()),
    T.StructField("chains", T.StringType()),
    T.StructField("received", T.MapType(T.StringType(), T.LongType())),
    T.StructField("cutoff", T.TimestampType()),
    T.StructField("since", T.TimestampType()),
    T.StructField("next_since", T.TimestampType()),
])

LOG_SCHEMA = "source string, last_synced_at timestamp, status string, error_message string"

# Tables of the raw partition set, with the columns each one carries.
RAW_TABLES = {
    "raw_deals": ["id", "payload", "synced_at", "updated_at", "status", "pipeline_id", "stage_id",
                  "owner_id"],
    "raw_users": ["id", "payload", "synced_at", "updated_at"],
    "raw_products": ["id", "payload", "synced_at", "updated_at"],
    "raw_pipelines": ["id", "payload", "synced_at", "updated_at"],
    "raw_pipeline_stages": ["id", "payload", "synced_at", "updated_at", "pipeline_id"],
    "raw_sources": ["id", "payload", "synced_at"],
    "raw_campaigns": ["id", "payload", "synced_at"],
    "raw_organizations": ["id", "payload", "synced_at"],
    "raw_contacts": ["id", "payload", "synced_at"],
    "raw_deal_products": ["deal_id", "product_id", "synced_at"],
}

DIM_TABLES = {
    "users": ["id", "name", "is_active"],
    "products": ["id", "name"],
    "pipelines": ["id", "name", "position"],
    "pipeline_stages": ["id", "pipeline_id", "name", "position"],
    "sources": ["id", "name"],
    "campaigns": ["id", "name"],
    "organizations": ["id", "name"],
    "contacts": ["id", "name", "job_title"],
}

DEAL_COLS = [f.name for f in DEAL_SCHEMA.fields if f.name != "bad_values"]


def run_key(run_at) -> str:
    """Folder-safe name of a run clock reading (microseconds since the epoch)."""
    import datetime as _dt
    if run_at.tzinfo is None:
        run_at = run_at.replace(tzinfo=_dt.timezone.utc)
    micros = int(round(run_at.timestamp() * 1_000_000))
    return f"{micros:017d}"


def conform(df: DataFrame, schema: T.StructType, table: str | None = None) -> DataFrame:
    """Select ``df`` into ``schema``; absent columns become NULL."""
    cols = []
    for f in schema.fields:
        if f.name == "table" and table is not None:
            cols.append(F.lit(table).alias("table"))
        elif f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


@dataclass
class Store:
    """A sync deployment's state folder."""

    spark: SparkSession
    root: str

    @property
    def journal_path(self) -> str:
        return f"{self.root}/journal"

    @property
    def seed_path(self) -> str:
        return f"{self.root}/seed_log"

    def state_path(self, run_at, epoch: int) -> str:
        return f"{self.root}/state/{run_key(run_at)}-e{epoch}"

    # ------------------------------------------------------------ journal
    def _read_optional(self, path: str, schema) -> DataFrame:
        """A folder's table, or an empty one when nothing was written there yet."""
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def journal(self) -> DataFrame:
        return self._read_optional(self.journal_path, JOURNAL_SCHEMA)

    def effective_journal(self) -> DataFrame:
        """The latest application of every run and load."""
        j = self.journal().fillna(WORKER, ["source"])
        keys = ["run_at", "source"]
        return j.groupBy(*keys).agg(F.max_by(F.struct(*[c for c in j.columns if c not in keys]),
                                             F.col("epoch")).alias("_r")).select(*keys, "_r.*")

    def append_journal(self, rows: list[dict]) -> None:
        df = self.spark.createDataFrame(rows, JOURNAL_SCHEMA)
        df.coalesce(1).write.mode("append").parquet(self.journal_path)

    def seed(self, log: DataFrame) -> None:
        """Record the run log found before the first run (once)."""
        log.select("source", "last_synced_at", "status", "error_message") \
           .write.mode("ignore").parquet(self.seed_path)

    def seed_log(self) -> DataFrame:
        """The run log found before the first run."""
        return self._read_optional(self.seed_path, LOG_SCHEMA)

    def sync_log(self) -> DataFrame:
        """The run log: seed rows unchanged, then one row per applied run or load."""
        runs = self.effective_journal().select(
            "source", F.col("run_at").alias("last_synced_at"), "status", "error_message")
        return self.seed_log().unionByName(runs)

    def request_bounds(self, run_at) -> dict:
        """What a run starting at ``run_at`` has to request: won deals closed
        after ``cutoff`` and changed after ``since`` (NULL before the first ok
        run); ``next_since`` is the bound that follows once this run is ok."""
        at = F.lit(run_at).cast("timestamp")
        seed = self.seed_log().where(F.col("last_synced_at") <= at)
        runs = self.effective_journal().where(F.col("run_at") < at).select(
            "source", F.col("run_at").alias("last_synced_at"), "status", "error_message")
        return worker_cursor(seed.unionByName(runs)).select(
            won_cutoff(at).alias("cutoff"), "since", changed_since(at).alias("next_since")).first().asDict()

    def applied(self) -> list[dict]:
        """Effective journal rows, oldest first (one small row per run or load).

        A load built on runs that were applied again since has lost its state; the
        export can be loaded again.
        """
        rows, newest = [r.asDict() for r in self.effective_journal().orderBy("run_at", "epoch").collect()], -1
        for row in rows:
            if row["source"] == BACKFILL and row["epoch"] < newest:
                row["state"] = None
            newest = max(newest, row["epoch"])
        return rows

    def next_epoch(self) -> int:
        got = self.journal().agg(F.max("epoch")).first()[0]
        return 0 if got is None else int(got) + 1

    # ------------------------------------------------------------ tables
    def _partitioned(self, path: str, schema: T.StructType) -> DataFrame:
        """One reader per written folder, so its file listing is done once."""
        cache = self.__dict__.setdefault("_readers", {})
        if path not in cache:
            cache[path] = self.spark.read.schema(schema).parquet(path)
        return cache[path]

    def raw_all(self, state: str | None) -> DataFrame:
        """Every raw table of a state, with its ``table`` column."""
        if state is None:
            return self.spark.createDataFrame([], RAW_SCHEMA)
        return self._partitioned(f"{state}/raw", RAW_SCHEMA)

    def dims_all(self, state: str | None) -> DataFrame:
        """Every dimension of a state, with its ``table`` column."""
        if state is None:
            return self.spark.createDataFrame([], DIM_SCHEMA)
        return self._partitioned(f"{state}/dims", DIM_SCHEMA)

    def raw(self, state: str | None, table: str) -> DataFrame:
        cols = RAW_TABLES[table]
        if state is None:
            return self.spark.createDataFrame([], RAW_SCHEMA).select(*cols)
        return (self._partitioned(f"{state}/raw", RAW_SCHEMA)
                .filter(F.col("table") == table).select(*cols))

    def dim(self, state: str | None, table: str, with_bad: bool = False) -> DataFrame:
        cols = DIM_TABLES[table] + (["bad_values"] if with_bad else [])
        if state is None:
            return self.spark.createDataFrame([], DIM_SCHEMA).select(*cols)
        return (self._partitioned(f"{state}/dims", DIM_SCHEMA)
                .filter(F.col("table") == table).select(*cols))

    def deals(self, state: str | None, with_bad: bool = False) -> DataFrame:
        cols = DEAL_COLS + (["bad_values"] if with_bad else [])
        if state is None:
            return self.spark.createDataFrame([], DEAL_SCHEMA).select(*cols)
        return self.spark.read.schema(DEAL_SCHEMA).parquet(f"{state}/deals").select(*cols)

    def table(self, state: str | None, name: str) -> DataFrame:
        schema = PAIR_SCHEMAS[name]
        if state is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{state}/{name}")

    def tables(self, state: str) -> dict[str, DataFrame]:
        """Every stored table of a state by name, but for the metrics derived from them."""
        return {
            **{name: self.raw(state, name) for name in RAW_TABLES},
            **{name: self.dim(state, name) for name in DIM_TABLES},
            "deals": self.deals(state),
            **{name: self.table(state, name) for name in (
                "deal_contacts", "deal_products", "deal_totals", "waiting_deals", "child_records")}}

    def metrics(self) -> DataFrame:
        """The derived metrics of the current state, with the columns of their definition."""
        state = self.current_state()
        if state is None:
            raise ValueError("no run has succeeded yet, so there are no metrics")
        return self.spark.read.parquet(f"{state}/deal_metrics")

    def deal_history(self) -> DataFrame:
        """Every version of each deal with the span of ok runs over which it held.

        Each run stores only the deals it changed, so the history grows with
        the changes and not with runs times deals.
        """
        versions = self._over_states("deal_versions", VERSION_SCHEMA, self._states())
        following = F.lead("valid_from").over(Window.partitionBy("id").orderBy("valid_from"))
        return versions.select(*DEAL_COLS, "valid_from", following.alias("valid_to"))

    def table_changes(self) -> DataFrame:
        """What each ok run inserted, updated or deleted in the normalized tables.

        ``values`` holds the columns after the change and ``previous`` those before it.
        Following all changes in run order from empty tables gives the current ones.
        """
        return self.changes_of(self._states())

    def changes_of(self, states: list[str]) -> DataFrame:
        """The changes that the given states made to the ones they build on."""
        return self._over_states("table_changes", CHANGE_SCHEMA, states)

    def deal_versions(self, state: str) -> DataFrame:
        """The deals that a state added or changed, as they are in it."""
        return self._over_states("deal_versions", VERSION_SCHEMA, [state])

    def _over_states(self, name: str, schema: T.StructType, states: list[str]) -> DataFrame:
        """A table of which every state stores its own part."""
        if not states:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{state}/{name}" for state in states))

    def _states(self) -> list[str]:
        return [r["state"] for r in self.applied() if r["state"]]

    def current_state(self) -> str | None:
        """Folder of the latest successfully applied run, if any."""
        states = self._states()
        return states[-1] if states else None
