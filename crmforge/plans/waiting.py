"""Deals that wait for records they name but the sync has not stored.

A deal stays out of the fact until its stage is known, and a reference stays NULL until
its record is. ``waiting_deals`` turns this around: it lists, for each missing record,
the deals that name it. A run then finds the deals that a new user or stage completes
by looking up the new record, and it updates the list from the deals it received,
without reading the other raw deals.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmforge.functions import jsonx
from crmforge.operators import normalize
from crmforge.plans.store import Store

#: Deal field that names a record of each resource.
REFERENCES = {"users": "owner_any", "sources": "source_id", "campaigns": "campaign_id", "organizations": "organization_id"}


def _record(resource: str, ident: Column, pipeline: Column | None = None) -> Column:
    return F.struct(F.lit(resource).alias("resource"), ident.alias("id"),
                    (F.lit(None) if pipeline is None else pipeline).cast("string").alias("pipeline_id"))


def named_records(raw_deals: DataFrame) -> DataFrame:
    """Every record that a deal with all required fields names, once per deal."""
    parsed = raw_deals.select("id", jsonx.parse_variant("payload").alias("item"))
    contacts = jsonx.text_array(jsonx.field("item", "contact_ids"))
    fields = normalize.deal_fields(parsed.withColumn("id", F.struct("id", contacts.alias("contacts"))))
    one_each = F.array(_record("stages", F.col("stage_id"), F.col("pipeline_id")), *(_record(r, F.col(c)) for r, c in REFERENCES.items()))
    named = F.array_distinct(F.concat(one_each, F.transform("id.contacts", lambda c: _record("contacts", c))))
    # A filter on the required fields would move before the parsing and parse every payload again.
    return fields.select(F.col("id.id").alias("deal_id"), F.explode_outer(F.when(normalize.has_required_fields(), named)).alias("record")).select(
        "record.*", "deal_id").where("id is not null")


def _stored_records(store: Store, state: str, stage_keys: DataFrame) -> DataFrame:
    known = [stage_keys.select(_record("stages", F.col("id"), F.col("pipeline_id")).alias("record"))]
    known += [store.raw(state, f"raw_{r}").select(_record(r, F.col("id")).alias("record")) for r in (*REFERENCES, "contacts")]
    return reduce(DataFrame.union, known).select("record.*")


def _matches(waiting: DataFrame, stored: DataFrame, how: str) -> DataFrame:
    """Only stages have a pipeline; NULL equals NULL."""
    w, s = waiting.alias("w"), stored.alias("s")
    return w.join(s, (F.col("w.resource") == F.col("s.resource")) & (F.col("w.id") == F.col("s.id"))
                  & F.col("w.pipeline_id").eqNullSafe(F.col("s.pipeline_id")), how)


def completed_deals(store: Store, prev: str, state: str, stage_keys: DataFrame) -> DataFrame:
    """Ids of deals that waited in state ``prev`` for a record that ``state`` has, contacts aside."""
    waiting = store.table(prev, "waiting_deals").where("resource <> 'contacts'")
    return _matches(waiting, _stored_records(store, state, stage_keys), "left_semi").select(F.col("deal_id").alias("id"))


def write_waiting_deals(store: Store, state: str, prev: str | None = None, received_at=None) -> None:
    """Write the list of a state whose raw tables and dimensions are written.

    With ``prev``, the list is brought forward from that state by the deals received
    at ``received_at``; otherwise it is derived from all raw deals.
    """
    received = store.raw(state, "raw_deals")
    if prev is not None:
        received = received.where(F.col("synced_at") == F.lit(received_at).cast("timestamp"))
    waiting = named_records(received)
    if prev is not None:
        waiting = waiting.unionByName(store.table(prev, "waiting_deals").join(
            received.select(F.col("id").alias("deal_id")), "deal_id", "left_anti"))
    stored = _stored_records(store, state, store.dim(state, "pipeline_stages"))
    _matches(waiting, stored, "left_anti").write.parquet(f"{state}/waiting_deals")


def missing_references(waiting: DataFrame) -> DataFrame:
    """Each missing record with the number of deals that wait for it; empty ids name nothing."""
    return waiting.where("id <> '' and (pipeline_id is null or pipeline_id <> '')").groupBy("resource", "id", "pipeline_id").agg(
        F.count(F.lit(1)).alias("n_deals"))
