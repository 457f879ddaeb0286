"""Bulk load of a deal export on top of the synced state.

The API's feeds never list lost deals, and a sync only sees what changed since it
began. A load takes every deal of an export as the newest arrival of that deal and
derives the deal tables anew, by the rules of a sync run. It publishes all tables with
one log row, or none: a value that does not cast leaves the state as it was and an
``error`` row. Log rows carry the source ``backfill``, so the next sync run asks the
API for the same changes as if nothing had been loaded.

Only the export's deals are normalized. The stored dimensions do not change in a
load, so every other deal would come out as it already is.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmforge.operators import merge, normalize, raw
from crmforge.plans.store import DEAL_SCHEMA, RAW_SCHEMA, VERSION_SCHEMA, Store, conform
from crmforge.plans.sync import MetricsDefinition, deals_per_stage, failure_message, write_derived_tables
from crmforge.session import written
from crmforge.sources import export as X
from crmforge.sources.runlog import BACKFILL


def load_export(store: Store, export: DataFrame, loaded_at=None, metrics: MetricsDefinition = deals_per_stage) -> dict | None:
    """Load the deals of ``export``; returns the journal row, or None if there is nothing to do.

    ``loaded_at`` is the clock of the load, by default the time of the export or of
    the latest applied run, whichever is later. A load that is in force is not
    repeated. Unusable lines are kept with the state as ``rejected_lines``.
    """
    applied = store.applied()
    if loaded_at is None:
        loaded_at = max(filter(None, (export.agg(F.max("exported_at")).first()[0], *(r["run_at"] for r in applied))), default=None)
    if loaded_at is None or any(r["source"] == BACKFILL and r["run_at"] == loaded_at and r["state"] for r in applied):
        return None
    prev, epoch = store.current_state(), store.next_epoch()
    out = f"{store.state_path(loaded_at, epoch)}-load-{uuid.uuid4().hex[:8]}"

    lines = written(store.spark, X.parse_lines(export).select("file_name", "line_no", "problem", "id", "item"), "export-lines")
    deals = X.deals_of(lines).select(
        F.lit("deals_ongoing").alias("resource"), "id", "item",
        F.lit(loaded_at).cast("timestamp").alias("run_at"), F.lit(1).alias("page_no"), F.lit(0).alias("position"))
    # Raw rows are stored together with the fields that the fact reads, so no payload is parsed again.
    received = raw.raw_columns(raw.deal_arrivals(deals), [*raw.RAW_DEAL_COLS, "item"])
    stored = written(store.spark, normalize.deal_fields(received.select(F.struct(*raw.RAW_DEAL_COLS).alias("id"), "item")), "export-deals")
    batch = conform(stored.select("id.*"), RAW_SCHEMA, "raw_deals")
    admitted = normalize.admitted(stored.withColumn("id", F.col("id.id")), store.dim(prev, "pipeline_stages"))
    rows = written(store.spark, conform(normalize.deals(admitted, *(
        store.dim(prev, t) for t in ("users", "sources", "campaigns", "organizations"))), DEAL_SCHEMA), "export-rows")
    bad = rows.agg(F.sum("bad_values")).first()[0] or 0
    row = {"run_at": loaded_at, "epoch": epoch, "source": BACKFILL, "status": "ok", "state": out, "bad_values": bad,
           "n_records": batch.count(), "received": {}}
    if not bad:
        _write_state(store, prev, out, lines, batch, rows)
        problem = write_derived_tables(store, out, metrics, prev, loaded_at)
    else:
        problem = {"status": "error", "state": None, "error_message": failure_message([], bad)}
    row |= problem
    store.append_journal([row])
    return row


def _write_state(store: Store, prev: str | None, out: str, lines: DataFrame, batch: DataFrame, rows: DataFrame) -> None:
    """Write the tables that a load changes, and carry the others over."""
    valid_from = batch.agg(F.max("synced_at").alias("valid_from"))
    raw_all = store.raw_all(prev)
    others = raw_all.where("table <> 'raw_deals'")
    raw_deals = merge.upsert(raw_all.where("table = 'raw_deals'"), batch, ["id"])
    others.unionByName(raw_deals).write.partitionBy("table").parquet(f"{out}/raw")
    store.dims_all(prev).write.partitionBy("table").parquet(f"{out}/dims")

    stored = store.deals(prev, with_bad=True)
    rows.subtract(stored.select(rows.columns)).join(valid_from).select(VERSION_SCHEMA.names).write.parquet(f"{out}/deal_versions")
    merge.upsert(stored, rows, ["id"]).write.parquet(f"{out}/deals")
    pairs = normalize.bridge_pairs(store.raw(out, "raw_deal_products"), store.deals(out), store.raw(out, "raw_products"))
    merge.insert_if_absent(store.table(prev, "deal_products"), pairs, ["deal_id", "product_id"]).write.parquet(f"{out}/deal_products")
    store.table(prev, "child_records").write.parquet(f"{out}/child_records")
    X.unusable_lines(lines).write.parquet(f"{out}/rejected_lines")
