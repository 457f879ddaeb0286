"""Record extraction from complete chains: snapshots and parent fan-outs.

A run fetches seven unfiltered snapshots, two deal feeds, and two kinds of
child lists: the stages of each pipeline fetched in the run, and the deals
of each stored product. A child list only counts when its chain is
complete; a failed child contributes nothing but does not stop the others.

Fan-outs are joins, never driver loops: the parents of a run are a
DataFrame and children join to them on ``(run_at, scope_id)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmforge.sources.pages import CHAIN, SNAPSHOT_RESOURCES, chain_key_equal

RECORD_COLS = ["run_at", "resource", "scope_id", "page_no", "position", "id", "record"]


def runs(chains: DataFrame) -> DataFrame:
    """Distinct run clock readings."""
    return chains.select("run_at").distinct()


def snapshot_extract(records: DataFrame) -> DataFrame:
    """Records of complete snapshot chains, per run; nothing else filtered."""
    return (records.filter(F.col("resource").isin(*SNAPSHOT_RESOURCES))
            .select("run_at", "resource", "page_no", "position", "id", "record"))


def pipeline_parents(records: DataFrame) -> DataFrame:
    """Pipelines fetched in each run, with their place in the run's list.

    A pipeline listed twice has its stages applied after its last listing,
    so the place kept is the last one.
    """
    last = F.max(F.struct("page_no", "position"))
    return (records.filter((F.col("resource") == "pipelines") & F.col("id").isNotNull())
            .groupBy("run_at", F.col("id").alias("pipeline_id"))
            .agg(last.alias("_at"))
            .select("run_at", "pipeline_id",
                    F.col("_at.page_no").alias("parent_page_no"),
                    F.col("_at.position").alias("parent_position")))


def usable_child_chains(chains: DataFrame, resource: str, require_ids: bool) -> DataFrame:
    """Complete chains of a child resource (and, for stages, with every id)."""
    ok = (F.col("resource") == resource) & (F.col("status") == "complete")
    if require_ids:
        ok = ok & (F.col("n_missing_id") == 0)
    return chains.filter(ok).select(*CHAIN)


def stage_fanout(records: DataFrame, chains: DataFrame) -> DataFrame:
    """Stages of the pipelines fetched in each run.

    A stage chain contributes when its scope is a pipeline of that run's
    complete pipelines chain, it is complete and every record has an id.
    The parent id is the request's scope, never the payload's field.
    """
    parents = pipeline_parents(records)
    ok = usable_child_chains(chains, "stages", require_ids=True)
    stages = records.filter(F.col("resource") == "stages")
    s, o = stages.alias("s"), ok.alias("o")
    kept = s.join(o, chain_key_equal(s, o), "left_semi")
    return (kept.join(parents, (kept["run_at"] == parents["run_at"])
                      & (kept["scope_id"] == parents["pipeline_id"]), "inner")
            .select(kept["run_at"], parents["pipeline_id"], "page_no", "position", "id", "record",
                    "parent_page_no", "parent_position", "item"))


def product_first_runs(records: DataFrame) -> DataFrame:
    """Each product id with the first run whose complete products chain lists it."""
    return (records.filter((F.col("resource") == "products") & F.col("id").isNotNull())
            .groupBy(F.col("id").alias("product_id"))
            .agg(F.min("run_at").alias("first_run")))


def stored_products(records: DataFrame, chains: DataFrame) -> DataFrame:
    """``(run_at, product_id)`` for every product stored by the time of each run.

    The runs and the products are both small (one per five-minute poll, one
    per catalog item); the range condition is evaluated as a join on them.
    """
    first = product_first_runs(records)
    all_runs = runs(chains)
    return (all_runs.join(first, all_runs["run_at"] >= first["first_run"], "inner")
            .select("run_at", "product_id"))


def product_deal_records(records: DataFrame, chains: DataFrame) -> DataFrame:
    """Records with an id of complete product_deals chains of stored products."""
    first = product_first_runs(records)
    pd_ = records.filter((F.col("resource") == "product_deals") & F.col("id").isNotNull())
    return (pd_.join(first, (pd_["scope_id"] == first["product_id"])
                     & (pd_["run_at"] >= first["first_run"]), "inner")
            .select("run_at", "product_id", F.col("id").alias("deal_id"), "page_no", "position"))


def product_deal_fanout(records: DataFrame, chains: DataFrame) -> DataFrame:
    """Distinct ``(run_at, product_id, deal_id)`` listed for stored products."""
    return product_deal_records(records, chains).select(
        "run_at", "product_id", "deal_id").distinct()


def fanout_isolation(records: DataFrame, chains: DataFrame) -> DataFrame:
    """Child chains that contribute nothing, with the reason.

    ``missing`` when the run has no such chain, the chain status when it is
    not complete, ``missing_id`` for a complete stages chain with an id-less
    record. Product chains with id-less records are not failed.
    """
    children = chains.filter(F.col("resource").isin("stages", "product_deals"))
    parents = pipeline_parents(records).select(
        "run_at", F.lit("stages").alias("resource"), F.col("pipeline_id").alias("scope_id"))
    products = stored_products(records, chains).select(
        "run_at", F.lit("product_deals").alias("resource"), F.col("product_id").alias("scope_id"))
    expected = parents.unionByName(products)
    e, c = expected.alias("e"), children.alias("c")
    joined = e.join(c, chain_key_equal(e, c), "left")
    reason = (F.when(F.col("c.status").isNull(), F.lit("missing"))
              .when(F.col("c.status") != "complete", F.col("c.status"))
              .when((F.col("e.resource") == "stages") & (F.col("c.n_missing_id") > 0),
                    F.lit("missing_id")))
    return (joined.select(F.col("e.run_at").alias("run_at"), F.col("e.resource").alias("resource"),
                          F.col("e.scope_id").alias("scope_id"), reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def key_present(records: DataFrame) -> DataFrame:
    """Product fan-out and stage records that carry both a parent and an id."""
    return (records.filter(F.col("resource").isin("product_deals", "stages")
                           & F.col("scope_id").isNotNull() & F.col("id").isNotNull())
            .select("run_at", "resource", "scope_id", "page_no", "position", "id"))


def distinct_pairs(records: DataFrame) -> DataFrame:
    """Deal-product pairs of each run with the number of copies listed."""
    return (records.filter((F.col("resource") == "product_deals") & F.col("id").isNotNull())
            .groupBy("run_at", F.col("scope_id").alias("product_id"), F.col("id").alias("deal_id"))
            .agg(F.count(F.lit(1)).alias("n_copies")))
