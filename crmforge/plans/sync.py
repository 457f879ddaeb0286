"""Sync runs applied one by one over stored state.

A run takes the records of its complete chains and

1. upserts them into the raw tables (last arrival per key; the raw deal
   batch is the won feed followed by the ongoing feed);
2. renormalizes the whole raw tables into the dimensions, so a deal
   rejected earlier can enter once its stage arrives;
3. upserts every admitted deal into the fact (a stored deal whose newest
   raw record is not admitted keeps its previous row);
4. rebuilds the deal-contact bridge, grows the deal-product bridge (never
   shrinks) and rewrites the deal metrics;
5. appends its log row, which publishes the run.

A run fails when one of its top-level chains is not complete or holds a
record without id, when a value the normalizers must cast does not cast, or
when the definition of the derived metrics fails.
A failed run publishes nothing and only leaves an ``error`` log row. Failed
child chains (stages of one pipeline, deals of one product) are skipped
and do not fail the run.

The work of one run is a handful of Spark jobs over the run's records and
the stored tables; runs are applied in clock order because each run's
outcome depends on the state the previous ones left. Records of all runs
are extracted from the landed pages once, partitioned by run, so a run
reads only its own partition.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crmforge.operators import extract, merge, normalize, raw
from crmforge.plans.changes import write_changes, write_deal_totals
from crmforge.plans.landing import Landing
from crmforge.plans.store import DEAL_SCHEMA, DIM_SCHEMA, RAW_SCHEMA, RAW_TABLES, VERSION_SCHEMA, Store, conform, run_key
from crmforge.plans.waiting import completed_deals, write_waiting_deals
from crmforge.sources.pages import TOP_LEVEL_RESOURCES
from crmforge.sources.runlog import WORKER

ARRIVAL_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("run_at", T.TimestampType()),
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
    T.StructField("feed_rank", T.IntegerType()),
    T.StructField("parent_page_no", T.IntegerType()),
    T.StructField("parent_position", T.IntegerType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("run_key", T.StringType()),
])

#: Arrivals whose raw columns are not derived yet, but for the parent pipeline of stages.
RECEIVED_SCHEMA = T.StructType([
    *(f for f in ARRIVAL_SCHEMA if f.name not in ("payload", "updated_at", "status", "stage_id", "owner_id", "run_key")),
    T.StructField("item", T.VariantType())])

# Order of arrivals within a run, most significant first (the run itself is
# the same for every arrival of a batch).
ARRIVAL_ORDER = ["feed_rank", "parent_page_no", "parent_position", "page_no", "position"]

# Raw table fed by each snapshot resource.
SNAPSHOT_TABLES = {
    "users": "raw_users", "products": "raw_products", "pipelines": "raw_pipelines",
    "sources": "raw_sources", "campaigns": "raw_campaigns",
    "organizations": "raw_organizations", "contacts": "raw_contacts",
}


#: Derives the metrics table from the stored tables, given by name.
MetricsDefinition = Callable[[dict[str, DataFrame]], DataFrame]


def deals_per_stage(tables: dict[str, DataFrame]) -> DataFrame:
    """The metrics kept unless the caller supplies a definition."""
    return tables["deal_totals"].select(
        "pipeline_id", "stage_id", "status", "n_deals", F.when(F.col("n_amounts") > 0, F.col("total_amount")).alias("total_amount"))


@dataclass
class RunInfo:
    """What is known about a run before it is applied."""

    run_at: object
    failed_top: list[str]
    failed_children: int
    n_records: int
    chains: str
    received: dict[str, int]


def _run_key_col(ts: str = "run_at"):
    return F.format_string("%017d", F.unix_micros(F.col(ts)))


def received_records(landing: Landing) -> DataFrame:
    """Every usable received record of every run, in one frame.

    ``kind`` names the raw table it feeds (or ``pairs`` for product fan-out
    records); order columns travel with each record.
    """
    rec = landing.records
    parts = [
        raw.deal_arrivals(rec).withColumn("kind", F.lit("raw_deals")),
        raw.stage_arrivals(landing.stage_fanout).withColumn("kind", F.lit("raw_pipeline_stages")),
        (rec.filter((F.col("resource") == "product_deals") & F.col("id").isNotNull())
         .select("run_at", F.col("scope_id").alias("product_id"), F.col("id").alias("deal_id"),
                 F.col("run_at").alias("synced_at"), "page_no", "position")
         .withColumn("kind", F.lit("pairs"))),
    ]
    for resource in ("users", "products", "pipelines"):
        parts.append(raw.timed_arrivals(rec, resource).withColumn("kind", F.lit(SNAPSHOT_TABLES[resource])))
    simple = raw.simple_arrivals(rec)
    parts.append(simple.withColumn("kind", F.concat(F.lit("raw_"), F.col("resource"))).drop("resource"))
    return reduce(DataFrame.unionByName, (conform(p, RECEIVED_SCHEMA) for p in parts))


def with_raw_columns(received: DataFrame) -> DataFrame:
    """Received records of all kinds with the columns that their raw tables derive from them."""
    derived, kind = raw.promoted(), F.col("kind")
    is_deal, is_simple = kind == "raw_deals", kind.isin(*(f"raw_{r}" for r in raw.SIMPLE_RESOURCES))
    return received.withColumns({
        "payload": derived["payload"], "updated_at": F.when(~is_simple, derived["updated_at"]),
        "pipeline_id": F.when(is_deal, derived["pipeline_id"]).otherwise(F.col("pipeline_id")),
        **{c: F.when(is_deal, derived[c]) for c in ("status", "stage_id", "owner_id")}}).drop("item")


def extract_arrivals(landing: Landing) -> DataFrame:
    """``received_records`` with their raw columns and the key of their run's partition."""
    return conform(with_raw_columns(received_records(landing)).withColumn("run_key", _run_key_col()), ARRIVAL_SCHEMA)


def run_infos(landing: Landing) -> list[RunInfo]:
    """Per run: failed top-level resources, failed child chains, record volume.

    One small row per run is brought to the driver; the runs are then
    applied in clock order.
    """
    chains = landing.chains
    grid = extract.runs(chains).select(
        "run_at", F.explode(F.array(*[F.lit(r) for r in TOP_LEVEL_RESOURCES])).alias("resource"))
    top = chains.filter(F.col("scope_id").isNull())
    usable = ((F.col("status") == "complete") & (F.col("n_missing_id") == 0))
    per_res = top.groupBy("run_at", "resource").agg(F.max(usable).alias("ok"))
    failed = (grid.join(per_res, ["run_at", "resource"], "left")
              .filter(F.col("ok").isNull() | ~F.col("ok"))
              .groupBy("run_at").agg(F.sort_array(F.collect_list("resource")).alias("failed_top")))
    children = (extract.fanout_isolation(landing.records, chains)
                .groupBy("run_at").agg(F.count(F.lit(1)).alias("failed_children")))
    volume = chains.groupBy("run_at").agg(
        chain_digest(chains).alias("chains"),
        F.sum(F.when(F.col("status") == "complete", F.col("n_records"))).alias("n_records"),
        *(F.sum(F.when(F.col("scope_id").isNull() & (F.col("resource") == r), F.col("n_records"))).alias(r)
          for r in TOP_LEVEL_RESOURCES))
    info = (extract.runs(chains).join(failed, "run_at", "left").join(children, "run_at", "left")
            .join(volume, "run_at", "left").orderBy("run_at"))
    return [RunInfo(r["run_at"], list(r["failed_top"] or []), int(r["failed_children"] or 0),
                    int(r["n_records"] or 0), r["chains"], {name: r[name] or 0 for name in TOP_LEVEL_RESOURCES})
            for r in info.collect()]


def chain_digest(chains: DataFrame) -> Column:
    """One value per group of chains that changes with any of their outcomes."""
    return F.sum(F.xxhash64(*(F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in chains.columns)).cast(
        "decimal(38,0)")).cast("string")


def dimensions(r: dict[str, DataFrame]) -> DataFrame:
    """All dimensions over the whole raw tables ``r``, told apart by ``table``."""
    pipelines = normalize.pipelines(r["raw_pipelines"])
    dims = {
        "users": normalize.users(r["raw_users"]),
        "products": normalize.named(r["raw_products"]),
        "pipelines": pipelines,
        "pipeline_stages": normalize.stages(r["raw_pipeline_stages"], pipelines),
        "sources": normalize.named(r["raw_sources"]),
        "campaigns": normalize.named(r["raw_campaigns"]),
        "organizations": normalize.named(r["raw_organizations"]),
        "contacts": normalize.contacts(r["raw_contacts"]),
    }
    return reduce(DataFrame.unionByName, (conform(df, DIM_SCHEMA, table) for table, df in dims.items()))


def failure_message(failed_top: list[str], bad_values: int) -> str | None:
    """What a run's log row says about its failure; None for a run without one."""
    if failed_top:
        return "incomplete chains or records without id: " + ", ".join(failed_top)
    return f"{bad_values} value(s) do not cast" if bad_values else None


def write_derived_tables(store: Store, state: str, metrics: MetricsDefinition, prev: str | None = None, received_at=None) -> dict:
    """Write the waiting deals, the contact bridge, the changes and the metrics of a state whose other tables are written.

    ``prev`` is the state it builds on and ``received_at`` the clock of the deals that
    are new since; without it, the changes must be written already. Returns what a failing metrics definition changes in the run's journal row.
    """
    write_waiting_deals(store, state, prev, received_at)
    normalize.deal_contacts(store.raw(state, "raw_deals"), store.deals(state), store.dim(state, "contacts")) \
        .write.parquet(f"{state}/deal_contacts")
    if received_at is not None:
        write_changes(store, state, prev, received_at)
    write_deal_totals(store, state, prev)
    try:
        table = metrics(store.tables(state))
    except (AnalysisException, ArithmeticError, AttributeError, LookupError, TypeError, ValueError) as problem:
        # The definition itself is at fault, so trying again cannot help; a fault while writing stops the sync instead.
        return {"status": "error", "state": None, "error_message": f"metrics: {problem}"}
    table.write.parquet(f"{state}/deal_metrics")
    return {}


def _stage_keys(raw_stages: DataFrame, raw_pipelines: DataFrame) -> DataFrame:
    """(id, pipeline_id) of stored stages whose pipeline is stored."""
    return raw_stages.filter(F.col("pipeline_id").isNotNull()).join(
        raw_pipelines.select(F.col("id").alias("pipeline_id")), "pipeline_id", "left_semi")


class SyncRunner:
    """Applies landed runs to a store, oldest first."""

    def __init__(self, store: Store, landing: Landing, metrics: MetricsDefinition = deals_per_stage):
        self.store = store
        self.metrics = metrics
        self.spark: SparkSession = store.spark
        if landing.work_dir is None:
            landing = Landing(landing.pages, f"{store.root}/landing-{uuid.uuid4().hex[:8]}")
        self.landing = landing
        self.arrivals_path: str | None = None
        # Folders of an attempt that was stopped are never written again.
        self.attempt = uuid.uuid4().hex[:8]

    def _arrivals(self) -> DataFrame:
        return self.spark.read.schema(ARRIVAL_SCHEMA).parquet(self.arrivals_path)

    def _landing_since(self, first) -> Landing:
        """What the runs from ``first`` on depend on.

        That is their own pages and the earlier product lists, which tell the
        products whose deals a run has to ask for.
        """
        needed = (F.col("run_at") >= F.lit(first)) | (F.col("resource") == "products")
        return Landing(self.landing.pages.where(needed), f"{self.store.root}/landing-{uuid.uuid4().hex[:8]}")

    def _extract(self, epoch: int, landing: Landing, first) -> None:
        """Write the records of every run from ``first`` on once, partitioned by run."""
        self.arrivals_path = f"{self.store.root}/arrivals-e{epoch}-{self.attempt}"
        (extract_arrivals(landing).where(F.col("run_at") >= F.lit(first)).repartition("run_key", "kind")
         .write.partitionBy("run_key").parquet(self.arrivals_path))

    # ------------------------------------------------------------------
    def apply_pending(self, only_first: bool = False, since=None, epoch: int | None = None,
                      at_once: Callable[[int], list[dict]] | None = None) -> list[dict]:
        """Apply every landed run not yet in the journal (or, with ``since``,
        every run at or after it again), oldest first.

        Several runs with no earlier state to build on are left to ``at_once``, if
        given; it takes the epoch and applies the whole history."""
        if only_first:
            # A run's records depend on its own pages (and products seen no
            # later), so the earliest run needs nothing else.
            first = self.landing.pages.agg(F.min("run_at")).first()[0]
            self.landing = Landing(self.landing.pages.filter(F.col("run_at") == F.lit(first)),
                                   f"{self.store.root}/landing-first-{self.attempt}")
        applied = self.store.applied()
        landed = {r.run_at for r in self.landing.pages.select("run_at").distinct().collect()}
        if since is not None:
            base = [r for r in applied if r["run_at"] < since and r["state"]]
            # Runs applied at once share the last one's state; going back into them means applying them from the first.
            since = min([since, *(r["run_at"] for r in applied if r["status"] == "ok" and not r["state"]
                                  and (not base or r["run_at"] > base[-1]["run_at"]))])
            pending = {run for run in landed if run >= since}
        else:
            pending = landed - {r["run_at"] for r in applied if r["source"] == WORKER}
            base = [r for r in applied if r["state"]]
        if not pending:
            return []
        if at_once and not base and len(landed) > 1:
            return at_once(self.store.next_epoch() if epoch is None else epoch)
        first = min(pending)
        landing = self.landing if pending == landed else self._landing_since(first)
        todo = [info for info in run_infos(landing) if info.run_at in pending]
        state = base[-1]["state"] if base else None
        epoch = self.store.next_epoch() if epoch is None else epoch
        rows = []
        self._extract(epoch, landing, first)
        for info in todo:
            row = self.apply_run(state, info, epoch) | self.store.request_bounds(info.run_at)
            if row["status"] == "ok":
                row |= self.finish_state(row["state"], state, info.run_at)
            if row["status"] == "ok":
                state = row["state"]
                row["received"] = info.received | self._child_totals(state)
            else:
                row["next_since"] = row["since"]
            # The journal row is written last: it publishes the run before the next one starts.
            self.store.append_journal([row])
            rows.append(row)
        return rows

    def _affected_deals(self, prev: str, out: str, stage_keys: DataFrame, deal_batch: DataFrame) -> DataFrame:
        """Raw deals whose fact row this run can change.

        Keys are never removed from raw tables, so a stored deal's row only
        changes when its raw record arrives again or when a stage, owner,
        source, campaign or organization that it waits for becomes known.
        Every other deal keeps its row, exactly as if all raw deals were
        normalized again.
        """
        affected = deal_batch.select("id").union(completed_deals(self.store, prev, out, stage_keys))
        return self.store.raw(out, "raw_deals").join(affected, "id", "left_semi")

    def _child_totals(self, state: str) -> dict[str, int]:
        """Records received for all pipelines and for all products of a run."""
        sums = self.store.table(state, "child_records").groupBy("resource").agg(F.sum("n_records").alias("n"))
        return {"stages": 0, "product_deals": 0} | {r["resource"]: r["n"] for r in sums.collect()}

    def finish_state(self, state: str, prev: str | None = None, received_at=None) -> dict:
        """Write the tables that follow from the others; see ``write_derived_tables``."""
        return write_derived_tables(self.store, state, self.metrics, prev, received_at)

    # ------------------------------------------------------------------
    def apply_run(self, prev: str | None, info: RunInfo, epoch: int) -> dict:
        store, spark = self.store, self.spark
        out = f"{store.state_path(info.run_at, epoch)}-{self.attempt}"
        arr = self._arrivals().filter(F.col("run_key") == run_key(info.run_at))
        usable = set(TOP_LEVEL_RESOURCES) - set(info.failed_top)

        # Upserting a batch into a table keeps, per key, the batch's last
        # arrival over the stored row; all keyed raw tables are merged in one
        # aggregation, stored rows ranking below every arrival of the run.
        kinds = [SNAPSHOT_TABLES[r] for r in SNAPSHOT_TABLES if r in usable]
        if {"deals_won", "deals_ongoing"} <= usable:
            kinds.append("raw_deals")
        if "pipelines" in usable:
            kinds.append("raw_pipeline_stages")
        raw_cols = [f.name for f in RAW_SCHEMA.fields]
        stored = store.raw_all(prev).filter(F.col("table") != "raw_deal_products").select(
            *raw_cols, F.lit(0).alias("_new"), *[F.lit(None).cast("int").alias(c) for c in ARRIVAL_ORDER])
        fresh = arr.filter(F.col("kind").isin(*kinds)).select(
            *[F.col("kind").alias("table") if c == "table" else F.col(c) for c in raw_cols],
            F.lit(1).alias("_new"), *ARRIVAL_ORDER)
        merged = merge.last_arrival(stored.unionByName(fresh), ["table", "id"],
                                    ["_new", *ARRIVAL_ORDER], raw_cols)
        # The raw pair table holds this run's listings of stored products only.
        products_now = merged.filter(F.col("table") == "raw_products").select(
            F.col("id").alias("product_id"))
        pairs = (arr.filter(F.col("kind") == "pairs")
                 .join(products_now, "product_id", "left_semi")
                 .select("deal_id", "product_id").distinct()
                 .withColumn("synced_at", F.lit(info.run_at).cast("timestamp")))
        raw_all = merged.select(*raw_cols).unionByName(conform(pairs, RAW_SCHEMA, "raw_deal_products"))
        cols = RAW_TABLES
        raw_all.write.partitionBy("table").parquet(f"{out}/raw")

        # Dimensions over the whole (re-read) raw tables.
        r = {t: store.raw(out, t) for t in cols}
        dims_check = Observation("dims")
        dims_all = dimensions(r).observe(dims_check, F.sum("bad_values").alias("bad"))

        # Dimension keys are the raw keys, so the fact needs only the raw tables.
        stage_keys = _stage_keys(r["raw_pipeline_stages"], r["raw_pipelines"])
        candidates = r["raw_deals"] if prev is None else self._affected_deals(
            prev, out, stage_keys, fresh.filter(F.col("table") == "raw_deals"))
        fields = normalize.deal_fields(candidates)
        fresh = normalize.deals(normalize.admitted(fields, stage_keys), r["raw_users"],
                                r["raw_sources"], r["raw_campaigns"], r["raw_organizations"])
        # Only deals that differ from their stored row are a new version.
        # Stored rows passed their checks, so a bad value always differs and
        # the sum over the new table is the sum over this run's admitted deals.
        stored_deals = store.deals(prev, with_bad=True)
        changed = conform(fresh, DEAL_SCHEMA)
        if prev is not None:
            changed = changed.subtract(stored_deals.select(changed.columns))
        changed.withColumn("valid_from", F.lit(info.run_at).cast("timestamp")).write.parquet(f"{out}/deal_versions")
        changed = spark.read.schema(VERSION_SCHEMA).parquet(f"{out}/deal_versions")
        deals_check = Observation("deals")
        deals = merge.upsert(stored_deals, changed, ["id"]).observe(
            deals_check, F.sum("bad_values").alias("bad"))
        dims_all.write.partitionBy("table").parquet(f"{out}/dims")
        deals.write.parquet(f"{out}/deals")
        bad = int(dims_check.get.get("bad") or 0) + int(deals_check.get.get("bad") or 0)
        message = failure_message(info.failed_top, bad)
        status = "error" if message else "ok"

        if status == "ok":
            # The product bridge only grows, so every published state keeps its own copy.
            grown = merge.insert_if_absent(
                store.table(prev, "deal_products"),
                normalize.bridge_pairs(r["raw_deal_products"], store.deals(out), r["raw_products"]),
                ["deal_id", "product_id"])
            grown.write.parquet(f"{out}/deal_products")
            listed = arr.filter(F.col("kind") == "pairs").join(
                r["raw_products"].select(F.col("id").alias("product_id")), "product_id", "left_semi")
            per_product = listed.groupBy(F.lit("product_deals").alias("resource"), F.col("product_id").alias("parent_id"))
            per_pipeline = arr.filter(F.col("kind") == "raw_pipeline_stages").groupBy(
                F.lit("stages").alias("resource"), F.col("pipeline_id").alias("parent_id"))
            per_product.agg(F.count(F.lit(1)).alias("n_records")).unionByName(
                per_pipeline.agg(F.count(F.lit(1)).alias("n_records"))).write.parquet(f"{out}/child_records")

        row = {"run_at": info.run_at, "source": WORKER, "epoch": epoch, "status": status, "error_message": message,
               "state": out if status == "ok" else None, "failed_top": info.failed_top,
               "bad_values": int(bad), "failed_children": info.failed_children,
               "n_records": info.n_records, "chains": info.chains}
        return row
