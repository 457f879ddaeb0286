"""Landed API response pages: parsing, request chains and their records.

A landed page is one row of the landing table::

    api_pages(run_at, resource, scope_id, page_no, body, error, landed_at)

The pages of one ``(run_at, resource, scope_id)`` form a *chain*: the
paginated answer to one request. A chain counts only when it is complete:
pages ``1..last_page`` all landed, equal copies only, no failed or
unparseable page. Everything downstream reads records of complete chains.

Scale notes. Bodies are parsed once per landed row (``from_json`` into a
variant, JVM side). Chain status is computed from small per-page metadata
(a content hash, flags, record counts) with partial aggregation, so the
bodies themselves are shuffled at most once, when copies of a page are
collapsed, and not at all where their records are stored. A hot chain (one
product listed in a third of all deals) only makes its metadata group large,
and aggregation combines it map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmforge.functions import jsonx

CHAIN = ["run_at", "resource", "scope_id"]
PAGE = CHAIN + ["page_no"]

# The resources a sync run requests, in the order a run fetches them.
RESOURCES = ("users", "products", "sources", "campaigns", "organizations", "contacts",
             "pipelines", "stages", "deals_won", "deals_ongoing", "product_deals")
# Resources fetched with one unfiltered request each (full snapshots).
SNAPSHOT_RESOURCES = ("users", "products", "sources", "campaigns", "organizations",
                      "contacts", "pipelines")
# Resources whose failure fails the whole run.
TOP_LEVEL_RESOURCES = SNAPSHOT_RESOURCES + ("deals_won", "deals_ongoing")
# Resources fetched once per parent record.
CHILD_RESOURCES = ("stages", "product_deals")
DEAL_FEEDS = ("deals_won", "deals_ongoing")


def chain_key_equal(left: DataFrame, right: DataFrame, cols=CHAIN) -> Column:
    """Join condition on chain columns; a NULL scope_id matches NULL."""
    cond = None
    for c in cols:
        part = left[c].eqNullSafe(right[c])
        cond = part if cond is None else cond & part
    return cond


def _lacks_id(item: Column) -> Column:
    """A record whose id is missing or JSON null."""
    return jsonx.field_text(item, "id").isNull()


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse every landed page row.

    Adds ``kind`` (``object``, ``array``, ``malformed`` or ``missing`` for a
    NULL body), ``has_error``, ``is_last``, ``version`` (a content
    fingerprint of body and error, used to tell copies apart), ``items``
    (the page's records as ``array<variant>``) and ``n_items``.
    """
    body = F.col("body")
    doc = jsonx.parse_doc(body)
    first = F.regexp_extract(body, r"^\s*(\S)", 1)
    parsed = pages.select(
        "run_at", "resource", "scope_id", "page_no", "landed_at", "body", "error",
        doc.alias("_doc"), first.alias("_first"))
    v = F.col("_doc.v")
    kind = (F.when(body.isNull(), F.lit("missing"))
            .when(F.col("_doc._bad").isNotNull(), F.lit("malformed"))
            .when(F.col("_first") == "{", F.lit("object"))
            .when(F.col("_first") == "[", F.lit("array"))
            .otherwise(F.lit("malformed")))
    parsed = parsed.withColumn("kind", kind)
    items = (F.when(F.col("kind") == "array", jsonx.variant_array(v))
             .when(F.col("kind") == "object", jsonx.variant_array(v, "data")))
    next_link = jsonx.nested(v, "links", "next")
    is_last = ((F.col("kind") == "array")
               | ((F.col("kind") == "object") & ~jsonx.truthy(next_link)))
    version = F.struct(
        F.xxhash64(F.coalesce(body, F.lit("")), F.coalesce(F.col("error"), F.lit(""))),
        F.hash(F.coalesce(body, F.lit("")), F.coalesce(F.col("error"), F.lit(""))),
        F.octet_length(body), F.octet_length(F.col("error")), body.isNull(), F.col("error").isNull())
    # The records are a column of their own before they are counted, so they are taken apart once.
    return parsed.select(
        "run_at", "resource", "scope_id", "page_no", "landed_at", "body", "error", "kind",
        (F.col("error").isNotNull() | body.isNull()).alias("has_error"),
        is_last.alias("is_last"),
        version.alias("version"),
        items.alias("items"),
    ).select(
        "*",
        F.coalesce(F.size("items"), F.lit(0)).alias("n_items"),
        F.coalesce(F.size(F.filter("items", _lacks_id)), F.lit(0)).alias("n_no_id"),
    )


def page_unnest(parsed: DataFrame) -> DataFrame:
    """One row per record of every landed page row, in page order.

    Each landed row yields its own records, so repeated rows repeat them.
    NULL or unparseable bodies, and objects without a ``data`` array, give
    nothing.
    """
    exploded = parsed.select(
        "run_at", "resource", "scope_id", "page_no", "landed_at",
        F.posexplode("items").alias("position", "item"))
    return exploded.select(
        "run_at", "resource", "scope_id", "page_no", "landed_at",
        F.col("position").cast("int").alias("position"),
        jsonx.record_text("item").alias("record"))


def page_summary(parsed: DataFrame) -> DataFrame:
    """One row per distinct landed page (chain and page number)."""
    return parsed.groupBy(*PAGE).agg(
        F.count(F.lit(1)).alias("n_copies"),
        (F.min("version") != F.max("version")).alias("conflict"),
        F.max("is_last").alias("any_last"),
        F.max("has_error").alias("any_error"),
        F.max(F.col("kind") == "malformed").alias("any_malformed"),
        F.max("n_items").cast("long").alias("n_items"),
        F.max("n_no_id").cast("long").alias("n_no_id"),
    )


def page_chains(parsed: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """Status of every request chain.

    ``last_page`` is the least page number with a copy that ends the chain.
    Over pages ``1..last_page`` (all pages when there is none) the status is
    the first of ``error``, ``malformed``, ``conflict``, ``gap``,
    ``no_last_page`` that applies, else ``complete``; without a last page no
    number can be missing, so there is no ``gap``. Pages after the last
    are ignored. ``n_records`` counts the records of a complete chain, each
    page once, and ``n_missing_id`` those of them without an id.
    """
    pages = summary if summary is not None else page_summary(parsed)
    # A window reads the pages once, where a join of them with their chains would parse every body twice.
    last = F.min(F.when(F.col("any_last"), F.col("page_no"))).over(Window.partitionBy(*CHAIN))
    in_range = F.col("last_page").isNull() | (F.col("page_no") <= F.col("last_page"))
    ranged = pages.withColumn("last_page", last).filter(in_range)
    per_chain = ranged.groupBy(*CHAIN).agg(
        F.first("last_page").alias("last_page"),
        F.max("any_error").alias("err"),
        F.max("any_malformed").alias("bad"),
        F.max("conflict").alias("conflict"),
        F.count_distinct(F.when(F.col("page_no") >= 1, F.col("page_no"))).alias("n_pages"),
        F.sum("n_items").alias("n_items"),
        F.sum("n_no_id").alias("n_no_id"),
    )
    status = (F.when(F.col("err"), F.lit("error"))
              .when(F.col("bad"), F.lit("malformed"))
              .when(F.col("conflict"), F.lit("conflict"))
              .when(F.col("n_pages") < F.col("last_page"), F.lit("gap"))
              .when(F.col("last_page").isNull(), F.lit("no_last_page"))
              .otherwise(F.lit("complete")))
    return per_chain.select(
        *CHAIN, F.col("last_page").cast("int").alias("last_page"), status.alias("status"),
        F.when(status == "complete", F.col("n_items")).cast("long").alias("n_records"),
        F.when(status == "complete", F.col("n_no_id")).cast("long").alias("n_missing_id"))


def page_states(summary: DataFrame, chains: DataFrame) -> DataFrame:
    """Every distinct landed page with its copy count and what becomes of it:
    ``used``, ``after_last`` (past the end of a complete chain) or
    ``failed_chain``."""
    p, c = summary.alias("p"), chains.alias("c")
    joined = p.join(c, chain_key_equal(p, c), "inner")
    state = (F.when(F.col("c.status") != "complete", F.lit("failed_chain"))
             .when(F.col("p.page_no") <= F.col("c.last_page"), F.lit("used"))
             .otherwise(F.lit("after_last")))
    return joined.select(*[F.col(f"p.{x}") for x in PAGE], F.col("p.n_copies"), state.alias("state"))


def complete_records(parsed: DataFrame, chains: DataFrame) -> DataFrame:
    """Records of pages ``1..last_page`` of complete chains, each page once.

    Columns: chain and page keys, ``position`` (0-based within the page),
    ``item`` (the record as a variant) and ``id`` (the record's id as text,
    NULL when missing or null).
    """
    done = chains.filter(F.col("status") == "complete").select(*CHAIN, "last_page")
    p, c = parsed.alias("p"), done.alias("c")
    used = (p.join(c, chain_key_equal(p, c), "inner")
            .filter(F.col("p.page_no") <= F.col("c.last_page"))
            .select(*[F.col(f"p.{x}") for x in PAGE], F.col("p.items")))
    # Copies of a page in a complete chain are equal; keep one of each.
    one_copy = used.dropDuplicates(PAGE)
    exploded = one_copy.select(*PAGE, F.posexplode("items").alias("position", "item"))
    return exploded.select(
        *PAGE, F.col("position").cast("int").alias("position"), "item",
        jsonx.field_text("item", "id").alias("id"))


def landed_records(parsed: DataFrame) -> DataFrame:
    """The records of every landed row, each with the number and the metadata of its row.

    A row without records is kept as one without a ``position``. The numbers only
    hold once the result is stored. Records without an id are counted by ``landed_rows``,
    since every record's id is stored anyway.
    """
    rows = parsed.select(F.monotonically_increasing_id().alias("landed_row"), *PAGE, "kind", "has_error", "is_last", "version", "n_items", "items")
    return rows.select(*(c for c in rows.columns if c != "items"), F.posexplode_outer("items").alias("position", "item")).withColumn(
        "id", jsonx.field_text("item", "id"))


def landed_rows(stored: DataFrame) -> DataFrame:
    """The metadata of every landed row, from its stored records."""
    row = [c for c in stored.columns if c not in ("position", "item", "id")]
    return stored.groupBy(*row).agg(F.count_if(F.col("position").isNotNull() & F.col("id").isNull()).alias("n_no_id"))


def used_rows(rows: DataFrame, chains: DataFrame) -> DataFrame:
    """Numbers of the landed rows that complete chains use: one copy of each page up to the last."""
    done = chains.where("status = 'complete'").select(*CHAIN, "last_page")
    p, c = rows.groupBy(*PAGE).agg(F.min("landed_row").alias("landed_row")).alias("p"), done.alias("c")
    return p.join(c, chain_key_equal(p, c)).where("p.page_no <= c.last_page").select("landed_row")


def records_of(stored: DataFrame, used: DataFrame) -> DataFrame:
    """``complete_records`` from stored records and the numbers of the rows used."""
    return stored.where("position is not null").join(used, "landed_row", "left_semi").select(*PAGE, "position", "item", "id")
