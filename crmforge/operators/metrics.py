"""Volume and fan-out metrics of sync runs.

All counts come from chain metadata or from records of complete chains,
with each landed page counted once however many copies landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crmforge.operators import extract
from crmforge.sources.pages import RESOURCES

# Relative standard deviation asked of the distinct-count sketch; a 1% RSD
# keeps estimates well inside a 5% error band.
APPROX_RSD = 0.01


def sync_counts(chains: DataFrame) -> DataFrame:
    """Records received per run and resource (complete chains only), and the
    number of chains that did not complete; zero rows for absent resources."""
    grid = extract.runs(chains).select(
        "run_at", F.explode(F.array(*[F.lit(r) for r in RESOURCES])).alias("resource"))
    per = chains.groupBy("run_at", "resource").agg(
        F.sum(F.when(F.col("status") == "complete", F.col("n_records"))).alias("n_records"),
        F.sum(F.when(F.col("status") != "complete", F.lit(1)).otherwise(F.lit(0))).alias("n_failed"))
    return grid.join(per, ["run_at", "resource"], "left").select(
        "run_at", "resource",
        F.coalesce(F.col("n_records"), F.lit(0)).cast("long").alias("n_records"),
        F.coalesce(F.col("n_failed"), F.lit(0)).cast("long").alias("n_failed"))


def fanout_counts(records: DataFrame, chains: DataFrame) -> DataFrame:
    """Children per parent in each run, and the run's total of product pairs.

    ``pipeline`` rows count the stage fan-out of each fetched pipeline;
    ``product`` rows count listed deals (with id, repeats included) of each
    stored product in runs whose products chain completed; every run gets a
    ``total`` row summing its product rows.
    """
    parents = extract.pipeline_parents(records).select("run_at", "pipeline_id")
    stage_n = extract.stage_fanout(records, chains).groupBy("run_at", "pipeline_id").agg(
        F.count(F.lit(1)).alias("n"))
    pipeline_rows = parents.join(stage_n, ["run_at", "pipeline_id"], "left").select(
        "run_at", F.lit("pipeline").alias("parent_type"), F.col("pipeline_id").alias("parent_id"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_children"))

    products_done = chains.filter((F.col("resource") == "products")
                                  & (F.col("status") == "complete")).select("run_at").distinct()
    stored = extract.stored_products(records, chains).join(products_done, "run_at", "left_semi")
    listed = (records.filter((F.col("resource") == "product_deals") & F.col("id").isNotNull())
              .groupBy("run_at", F.col("scope_id").alias("product_id"))
              .agg(F.count(F.lit(1)).alias("n")))
    product_rows = stored.join(listed, ["run_at", "product_id"], "left").select(
        "run_at", F.lit("product").alias("parent_type"), F.col("product_id").alias("parent_id"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_children"))

    totals = extract.runs(chains).join(
        product_rows.groupBy("run_at").agg(F.sum("n_children").alias("n")), "run_at", "left"
    ).select("run_at", F.lit("total").alias("parent_type"), F.lit(None).cast("string").alias("parent_id"),
             F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_children"))
    return pipeline_rows.unionByName(product_rows).unionByName(totals)


def approx_distinct_records(records: DataFrame) -> DataFrame:
    """Estimated distinct ids per run and resource (HyperLogLog++ sketch)."""
    return (records.filter(F.col("id").isNotNull())
            .groupBy("run_at", "resource")
            .agg(F.approx_count_distinct("id", rsd=APPROX_RSD).cast("double").alias("approx_ids")))


def run_stamp(records: DataFrame) -> DataFrame:
    """The stamp raw rows of each run and resource carry, and their distinct ids."""
    return (records.filter(F.col("id").isNotNull())
            .withColumn("synced_at", F.col("run_at"))
            .groupBy("run_at", "resource")
            .agg(F.min("synced_at").alias("synced_at"), F.count_distinct("id").alias("n_ids")))


def stale_ongoing_deals(records: DataFrame, chains: DataFrame, raw_deals: DataFrame) -> DataFrame:
    """Deals stored as ongoing that the newest complete ongoing feed does not list.

    Lost deals never appear in either feed, so their raw status stays
    ``ongoing``; these rows are the candidates to check. ``missing_feeds``
    counts the complete ongoing feeds landed after the deal was last seen.
    """
    ongoing = records.filter(F.col("resource") == "deals_ongoing")
    feed_runs = chains.filter((F.col("resource") == "deals_ongoing")
                              & (F.col("status") == "complete")).select("run_at").distinct()
    # For every run, the number of complete ongoing feeds after it: one ordered
    # pass over one short row per run, joined on the run a deal was last seen in.
    complete = (F.col("resource") == "deals_ongoing") & (F.col("status") == "complete")
    after = Window.orderBy(F.desc("run_at")).rowsBetween(Window.unboundedPreceding, -1)
    later = chains.groupBy("run_at").agg(F.max(complete.cast("long")).alias("fed")).select(
        "run_at", F.coalesce(F.sum("fed").over(after), F.lit(0)).alias("missing_feeds"))
    newest = feed_runs.agg(F.max("run_at").alias("latest_feed"))
    listed = ongoing.join(newest, ongoing["run_at"] == newest["latest_feed"], "left_semi") \
        .select(F.col("id").alias("_listed")).filter(F.col("_listed").isNotNull())
    stale = (raw_deals.filter(F.col("status") == "ongoing")
             .join(listed, raw_deals["id"] == listed["_listed"], "left_anti"))
    return (stale.join(later, stale["synced_at"] == later["run_at"], "inner")
            .select("id", F.col("synced_at").alias("last_seen"), "missing_feeds"))


def won_business(tables: dict[str, DataFrame]) -> DataFrame:
    """Number and exact value of won deals per month and owner, as a metrics definition of a sync."""
    won = tables["deals"].where(F.col("status") == "won").groupBy(
        F.trunc(F.to_date("won_at"), "month").alias("month"), "owner_id").agg(
        F.count(F.lit(1)).alias("n_deals"), F.sum("amount").cast("decimal(38,6)").alias("total_amount"))
    owners = tables["users"].select(F.col("id").alias("owner_id"), F.col("name").alias("owner"))
    return won.join(owners, "owner_id", "left").select("month", "owner_id", "owner", "n_deals", "total_amount")


def stage_flow(history: DataFrame) -> DataFrame:
    """Number and exact value of deals moving from each pipeline, stage and status to the next.

    ``history`` holds the versions of each deal by ``valid_from``. Versions that
    differ only in other columns are no move; the value is that after the move.
    """
    place = ["pipeline_id", "stage_id", "status"]
    order = Window.partitionBy("id").orderBy("valid_from")
    moves = history.select(F.lag(F.struct(*place)).over(order).alias("from"), F.struct(*place).alias("to"), "amount").where(
        F.col("from").isNotNull() & ~F.col("from").eqNullSafe(F.col("to")))
    return moves.groupBy(*(F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in ("from", "to") for c in place)).agg(
        F.count(F.lit(1)).alias("n_moves"), F.sum("amount").cast("decimal(38,6)").alias("total_amount"))
