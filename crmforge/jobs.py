"""Jobs over a data folder: each takes ``(spark, folder)`` and returns a DataFrame.

The folder holds the project tables as ``<name>.parquet``: ``api_pages``
(landed response pages), ``deal_export`` (a JSON-lines deal export) and
``sync_log`` (the run log found before the first landed run).

Two views of the landed pages exist:

* the *landed* view reads every run whatever its outcome (raw tables and
  the normalizers over them), answering "what did the API send";
* the *applied* view replays runs one by one over stored state, as a sync
  deployment would (see ``crmforge.plans.sync``).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmforge.functions import casts, jsonx
from crmforge.functions.clock import bound_text, changed_since, won_cutoff
from crmforge.operators import extract, merge, metrics, normalize, raw
from crmforge.plans.landing import Landing, read_table
from crmforge.session import prepare
from crmforge.sources import export as X
from crmforge.sources import pages as P
from crmforge.sources import runlog


class LandedModel:
    """Raw tables and normalized tables over every landed run."""

    def __init__(self, landing: Landing):
        self.landing = landing

    @cached_property
    def raw_deals(self) -> DataFrame:
        return raw.raw_deals(self.landing.records)

    @cached_property
    def raw_users(self) -> DataFrame:
        return raw.raw_timed(self.landing.records, "users")

    @cached_property
    def raw_products(self) -> DataFrame:
        return raw.raw_timed(self.landing.records, "products")

    @cached_property
    def raw_pipelines(self) -> DataFrame:
        return raw.raw_timed(self.landing.records, "pipelines")

    @cached_property
    def raw_stages(self) -> DataFrame:
        return raw.raw_stages(self.landing.stage_fanout)

    @cached_property
    def raw_simple(self) -> DataFrame:
        return raw.raw_simple(self.landing.records)

    def raw_of(self, resource: str) -> DataFrame:
        return self.raw_simple.filter(F.col("resource") == resource).drop("resource")

    @cached_property
    def users(self) -> DataFrame:
        return normalize.users(self.raw_users)

    @cached_property
    def products(self) -> DataFrame:
        return normalize.named(self.raw_products)

    @cached_property
    def pipelines(self) -> DataFrame:
        return normalize.pipelines(self.raw_pipelines)

    @cached_property
    def stages(self) -> DataFrame:
        return normalize.stages(self.raw_stages, self.pipelines)

    def named(self, resource: str) -> DataFrame:
        return normalize.named(self.raw_of(resource))

    @cached_property
    def contacts(self) -> DataFrame:
        return normalize.contacts(self.raw_of("contacts"))

    @cached_property
    def deal_fields(self) -> DataFrame:
        return normalize.deal_fields(self.raw_deals)

    @cached_property
    def deals(self) -> DataFrame:
        adm = normalize.admitted(self.deal_fields, self.stages)
        return normalize.deals(adm, self.users, self.named("sources"), self.named("campaigns"),
                               self.named("organizations"))


def _landing(spark: SparkSession, folder: str, keep: bool = True, resources: Sequence[str] | None = None) -> Landing:
    """The folder's landed pages, only those of ``resources`` if given. With
    ``keep``, chains and records are written once for jobs that derive several
    tables from them."""
    from crmforge.session import new_work_dir
    prepare(spark)
    pages = read_table(spark, folder, "api_pages")
    if resources:
        pages = pages.where(F.col("resource").isin(*resources))
    return Landing(pages, new_work_dir(spark, "landing") if keep else None)


def _model(spark: SparkSession, folder: str, keep: bool = True, resources: Sequence[str] | None = None) -> LandedModel:
    return LandedModel(_landing(spark, folder, keep, resources))


def _dims_only(df: DataFrame) -> DataFrame:
    return df.drop("bad_values")


# ---------------------------------------------------------------- pages

def page_unnest(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of every landed page row, in page order."""
    return P.page_unnest(_landing(spark, folder, keep=False).parsed)


def page_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Per request chain: its last page, status and record count."""
    return _landing(spark, folder, keep=False).chains.select(*P.CHAIN, "last_page", "status", "n_records")


def page_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed page: copies and whether it is used, past the end or in a failed chain."""
    land = _landing(spark, folder, keep=False)
    return P.page_states(land.summary, land.chains)


def snapshot_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Records of complete snapshot chains, per run."""
    return extract.snapshot_extract(_landing(spark, folder, keep=False, resources=extract.SNAPSHOT_RESOURCES).records)


def stage_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Stages of the pipelines fetched in each run, tagged with the requested parent."""
    return _landing(spark, folder, resources=["pipelines", "stages"]).stage_fanout.select(
        "run_at", "pipeline_id", "page_no", "position", "id", "record")


def product_deal_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (run, product, deal) listed for stored products."""
    land = _landing(spark, folder)
    return extract.product_deal_fanout(land.records, land.chains)


def fanout_isolation(spark: SparkSession, folder: str) -> DataFrame:
    """Child chains that contribute nothing, with the reason."""
    land = _landing(spark, folder)
    return extract.fanout_isolation(land.records, land.chains)


def key_present(spark: SparkSession, folder: str) -> DataFrame:
    """Fan-out records carrying both a parent and an id."""
    return extract.key_present(_landing(spark, folder, keep=False, resources=["product_deals", "stages"]).records)


def distinct_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Deal-product pairs of each run with their copy counts."""
    return extract.distinct_pairs(_landing(spark, folder, keep=False, resources=["product_deals"]).records)


def sync_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records received and chains failed per run and resource."""
    return metrics.sync_counts(_landing(spark, folder, keep=False).chains)


def fanout_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Children per parent and the run's total of product pairs."""
    land = _landing(spark, folder)
    return metrics.fanout_counts(land.records, land.chains)


def approx_distinct_records(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct record ids per run and resource."""
    return metrics.approx_distinct_records(_landing(spark, folder, keep=False).records)


def distinct_over_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct record ids over the day, the week and all runs up to each run."""
    from crmforge.operators.spans import SeenRecords
    from crmforge.session import new_work_dir
    prepare(spark)
    seen = SeenRecords(spark, new_work_dir(spark, "seen-records"))
    seen.update(read_table(spark, folder, "api_pages"))
    return seen.over_spans()


def payload_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Every field that landed records carry, with its JSON types and the runs that show it."""
    from crmforge.operators import profile
    return profile.payload_profile(_landing(spark, folder, keep=False).records)


def run_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """The stamp carried by raw rows of each run and resource."""
    return metrics.run_stamp(_landing(spark, folder, keep=False).records)


def deal_feed_union(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, each deal of the won and ongoing feeds in its last fed version."""
    arrivals = raw.deal_arrivals(_landing(spark, folder, keep=False, resources=P.DEAL_FEEDS).records).withColumn(
        "status", jsonx.field_text("item", "status"))
    last = merge.last_arrival(arrivals, ["run_at", "id"], ["feed_rank", "page_no", "position"],
                              ["resource", "status"])
    return last.select("run_at", "id", F.col("resource").alias("feed"), "status")


def last_write_wins(spark: SparkSession, folder: str) -> DataFrame:
    """Per resource key, the arrival that wins: last by arrival order."""
    land = _landing(spark, folder)
    rec = land.records.filter(F.col("id").isNotNull()
                              & ~F.col("resource").isin("product_deals", "stages"))
    plain = rec.select(
        F.when(F.col("resource").isin(*P.DEAL_FEEDS), F.lit("deals")).otherwise(F.col("resource"))
        .alias("resource"), "id", "run_at", "page_no", "position",
        F.when(F.col("resource") == "deals_won", F.lit(0)).otherwise(F.lit(1)).alias("rank"),
        F.lit(0).alias("parent_page_no"), F.lit(0).alias("parent_position"))
    stages = land.stage_fanout.select(
        F.lit("stages").alias("resource"), "id", "run_at", "page_no", "position",
        F.lit(0).alias("rank"), "parent_page_no", "parent_position")
    order = ["run_at", "rank", "parent_page_no", "parent_position", "page_no", "position"]
    return merge.last_arrival(plain.unionByName(stages), ["resource", "id"], order,
                              ["run_at", "page_no", "position"])


# ---------------------------------------------------------------- raw tables

def raw_deals(spark: SparkSession, folder: str) -> DataFrame:
    """Last received payload per deal with promoted columns."""
    return _model(spark, folder, keep=False, resources=P.DEAL_FEEDS).raw_deals


def raw_simple(spark: SparkSession, folder: str) -> DataFrame:
    """Last received payload per source, campaign, organization and contact."""
    return _model(spark, folder, keep=False, resources=["sources", "campaigns", "organizations", "contacts"]).raw_simple


def raw_users(spark: SparkSession, folder: str) -> DataFrame:
    """Last received payload per user."""
    return _model(spark, folder, keep=False, resources=["users"]).raw_users


def raw_products(spark: SparkSession, folder: str) -> DataFrame:
    """Last received payload per product."""
    return _model(spark, folder, keep=False, resources=["products"]).raw_products


def raw_funnels(spark: SparkSession, folder: str) -> DataFrame:
    """Last received payload per pipeline."""
    return _model(spark, folder, keep=False, resources=["pipelines"]).raw_pipelines


def raw_funnel_stages(spark: SparkSession, folder: str) -> DataFrame:
    """Last received payload per stage with the requested parent pipeline."""
    return _model(spark, folder, resources=["pipelines", "stages"]).raw_stages


def raw_deal_products(spark: SparkSession, folder: str) -> DataFrame:
    """The latest run's distinct deal-product pairs."""
    land = _landing(spark, folder)
    fan = extract.product_deal_fanout(land.records, land.chains)
    latest = land.pages.agg(F.max("run_at").alias("_latest"))
    return (fan.join(latest, fan["run_at"] == latest["_latest"], "inner")
            .select("deal_id", "product_id", F.col("run_at").alias("synced_at")))


# ---------------------------------------------------------------- scalar rules

def first_truthy(spark: SparkSession, folder: str) -> DataFrame:
    """Promoted ids of each raw deal, by the truthy fallback."""
    return _model(spark, folder, keep=False, resources=P.DEAL_FEEDS).raw_deals.select("id", "pipeline_id", "stage_id", "owner_id")


def _raw_deal_variants(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.with_payload(_model(spark, folder, keep=False, resources=P.DEAL_FEEDS).raw_deals)


def _text(name: str):
    return jsonx.as_text(jsonx.field("_v", name))


def empty_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Won time and amount text after fallback and empty-to-null."""
    r = _raw_deal_variants(spark, folder)
    return r.select(
        "id",
        jsonx.empty_to_null(F.coalesce(_text("closed_at"), _text("win_time"))).alias("won_at_text"),
        jsonx.empty_to_null(F.coalesce(_text("total_price"), _text("amount"))).alias("amount_text"))


def _field_rows(df: DataFrame, fields: list[str], key_cols: list[str]) -> DataFrame:
    """One row per record and present, non-null field: (keys..., field, text)."""
    entries = F.array(*[F.struct(F.lit(f).alias("field"), _text(f).alias("text")) for f in fields])
    return (df.select(*key_cols, F.explode(entries).alias("e"))
            .select(*key_cols, "e.field", "e.text").filter(F.col("text").isNotNull()))


def cast_boolean(spark: SparkSession, folder: str) -> DataFrame:
    """User activity flags read as booleans, with validity."""
    r = normalize.with_payload(_model(spark, folder, keep=False, resources=["users"]).raw_users)
    rows = _field_rows(r, ["active", "is_active"], ["id"])
    value, valid = casts.cast_boolean(F.col("text"))
    return rows.select("id", "field", "text", value.alias("value"), valid.alias("valid"))


def cast_int(spark: SparkSession, folder: str) -> DataFrame:
    """Pipeline and stage ordering fields read as integers, with validity."""
    model = _model(spark, folder, resources=["pipelines", "stages"])
    p = _field_rows(normalize.with_payload(model.raw_pipelines).withColumn("resource", F.lit("pipelines")),
                    ["order"], ["resource", "id"])
    s = _field_rows(normalize.with_payload(model.raw_stages).withColumn("resource", F.lit("stages")),
                    ["order", "step_id", "index"], ["resource", "id"])
    rows = p.unionByName(s)
    value, valid = casts.cast_int(F.col("text"))
    return rows.select("resource", "id", "field", "text", value.alias("value"), valid.alias("valid"))


def cast_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Deal time fields read as UTC instants, with validity."""
    rows = _field_rows(_raw_deal_variants(spark, folder),
                       ["created_at", "updated_at", "closed_at", "win_time"], ["id"])
    value, valid = casts.cast_timestamp(F.col("text"))
    return rows.select("id", "field", "text", value.alias("value"), valid.alias("valid"))


def cast_decimal(spark: SparkSession, folder: str) -> DataFrame:
    """Deal prices read as exact decimals, with validity."""
    rows = _field_rows(_raw_deal_variants(spark, folder), ["total_price", "amount"], ["id"])
    value, valid = casts.cast_decimal(F.col("text"))
    return rows.select("id", "field", "text", value.alias("value"), valid.alias("valid"))


def json_text(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level payload fields of each raw deal as text."""
    r = _raw_deal_variants(spark, folder)
    return r.select("id", *[_text(c).alias(c) for c in
                            ("name", "status", "created_at", "updated_at", "total_price")])


def json_nested(spark: SparkSession, folder: str) -> DataFrame:
    """The id inside each nested reference object of a raw deal."""
    r = _raw_deal_variants(spark, folder)
    nested = {"deal_pipeline_id": "deal_pipeline", "pipeline_obj_id": "pipeline",
              "deal_stage_id": "deal_stage", "user_obj_id": "user", "owner_obj_id": "owner"}
    return r.select("id", *[jsonx.as_text(jsonx.nested("_v", parent)).alias(name)
                            for name, parent in nested.items()])


def json_serialize(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw deal's payload as JSON text with its number of top-level fields."""
    r = _raw_deal_variants(spark, folder)
    return r.select("id", "payload", jsonx.n_fields("_v").cast("int").alias("n_fields"))


def json_array_guard(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw deal's contact list as text, empty when it is not an array."""
    r = _raw_deal_variants(spark, folder)
    arr = jsonx.text_array(jsonx.field("_v", "contact_ids"))
    return r.select("id", arr.alias("contact_ids"), F.size(arr).cast("int").alias("n"))


def first_non_null(spark: SparkSession, folder: str) -> DataFrame:
    """Null-only fallback across alternative id fields of each raw deal."""
    f = _model(spark, folder, keep=False).deal_fields
    return f.select("id", "pipeline_id", "stage_id", "owner_any")


def lateral_explode(spark: SparkSession, folder: str) -> DataFrame:
    """One row per element of each raw deal's contact list."""
    return normalize.contact_elements(_model(spark, folder, keep=False, resources=P.DEAL_FEEDS).raw_deals)


# ---------------------------------------------------------------- normalizers

def normalize_users(spark: SparkSession, folder: str) -> DataFrame:
    """Typed users with the resolved active flag; a reached bad flag fails."""
    return normalize.enforce(_model(spark, folder, keep=False, resources=["users"]).users, "users")


def normalize_products(spark: SparkSession, folder: str) -> DataFrame:
    return _dims_only(_model(spark, folder, keep=False, resources=["products"]).products)


def normalize_funnels(spark: SparkSession, folder: str) -> DataFrame:
    """Typed pipelines with their position; a bad order fails."""
    return normalize.enforce(_model(spark, folder, keep=False, resources=["pipelines"]).pipelines, "pipelines")


def normalize_funnel_stages(spark: SparkSession, folder: str) -> DataFrame:
    """Typed stages of known pipelines; a bad chosen position fails."""
    return normalize.enforce(_model(spark, folder, resources=["pipelines", "stages"]).stages, "pipeline_stages")


def normalize_sources(spark: SparkSession, folder: str) -> DataFrame:
    return _dims_only(_model(spark, folder, keep=False, resources=["sources"]).named("sources"))


def normalize_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    return _dims_only(_model(spark, folder, keep=False, resources=["campaigns"]).named("campaigns"))


def normalize_organizations(spark: SparkSession, folder: str) -> DataFrame:
    return _dims_only(_model(spark, folder, keep=False, resources=["organizations"]).named("organizations"))


def normalize_contacts(spark: SparkSession, folder: str) -> DataFrame:
    return _dims_only(_model(spark, folder, keep=False, resources=["contacts"]).contacts)


def normalize_deals(spark: SparkSession, folder: str) -> DataFrame:
    """The deal fact over raw deals; a bad value on an admitted deal fails."""
    return normalize.enforce(_model(spark, folder).deals, "deals")


def normalize_deal_products(spark: SparkSession, folder: str) -> DataFrame:
    """Every listed pair whose deal and product both exist."""
    model = _model(spark, folder)
    land = model.landing
    pairs = extract.product_deal_fanout(land.records, land.chains)
    return normalize.bridge_pairs(pairs, _dims_only(model.deals), model.products)


def normalize_deal_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Contacts of known deals from their newest payloads, limited to known contacts."""
    model = _model(spark, folder)
    return normalize.deal_contacts(model.raw_deals, _dims_only(model.deals), model.contacts)


def deal_metrics_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Deal count and value per pipeline, stage and status, in a new table; a bad value on an admitted deal fails."""
    from crmforge.session import written
    return written(spark, normalize.deal_metrics(normalize_deals(spark, folder)), "deal-metrics")


def deal_required_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Raw deals carrying both ids and non-empty creation and update times."""
    f = normalize.required_fields(_model(spark, folder, keep=False, resources=P.DEAL_FEEDS).deal_fields)
    return f.select("id", "pipeline_id", "stage_id")


def deal_rejections(spark: SparkSession, folder: str) -> DataFrame:
    """Raw deals the fact does not admit, with the first rule broken."""
    model = _model(spark, folder)
    return normalize.deal_rejections(model.deal_fields, _dims_only(model.stages))


def parent_semi_join(spark: SparkSession, folder: str) -> DataFrame:
    """Raw stages whose pipeline is a raw pipeline."""
    model = _model(spark, folder)
    return model.raw_stages.join(model.raw_pipelines.select(F.col("id").alias("pipeline_id")),
                                 "pipeline_id", "left_semi").select("id", "pipeline_id")


def composite_semi_join(spark: SparkSession, folder: str) -> DataFrame:
    """Raw deals whose stage exists in the deal's pipeline."""
    model = _model(spark, folder)
    f = model.deal_fields
    return f.join(normalize.stage_keys(_dims_only(model.stages)), ["stage_id", "pipeline_id"],
                  "left_semi").select("id", "pipeline_id", "stage_id")


def nullify_orphan_fk(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw deal with dangling references set to NULL."""
    model = _model(spark, folder)
    f = model.deal_fields.select("id", F.col("owner_any").alias("owner_id"), "source_id",
                                 "campaign_id", "organization_id")
    out = normalize.nullify_orphans(f, {
        "owner_id": model.users, "source_id": model.named("sources"),
        "campaign_id": model.named("campaigns"), "organization_id": model.named("organizations")})
    return out.select("id", "owner_id", "source_id", "campaign_id", "organization_id")


def bridge_semi_join(spark: SparkSession, folder: str) -> DataFrame:
    """The latest run's pairs whose deal and product both exist."""
    model = _model(spark, folder)
    pairs = raw_deal_products(spark, folder)
    return normalize.bridge_pairs(pairs, _dims_only(model.deals), model.products)


# ---------------------------------------------------------------- run log

def last_successful_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Latest successful run time per log source."""
    prepare(spark)
    return runlog.last_successful_sync(read_table(spark, folder, "sync_log"))


def window_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: the won cutoff and the incremental bound as UTC text."""
    prepare(spark)
    log = read_table(spark, folder, "sync_log")
    per_run = runlog.cursor_as_of(extract.runs(read_table(spark, folder, "api_pages")), log)
    return per_run.select("run_at", bound_text(won_cutoff(F.col("run_at"))).alias("cutoff"),
                          bound_text(changed_since(F.col("last_ok"))).alias("since"))


# ---------------------------------------------------------------- export feeds

def _export(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, folder, "deal_export")


def export_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines that are not usable deals, with the reason."""
    return X.validation(_export(spark, folder))


def won_rolling_window(spark: SparkSession, folder: str) -> DataFrame:
    """Won export deals closed within 366 days of the export."""
    return X.won_rolling_window(_export(spark, folder))


def won_changed_since(spark: SparkSession, folder: str) -> DataFrame:
    """The won window narrowed to deals changed since the last ok run, less an hour."""
    log = read_table(spark, folder, "sync_log")
    return X.won_changed_since(_export(spark, folder), runlog.worker_cursor(log).select("since"))


def ongoing_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """All open export deals."""
    return X.ongoing_snapshot(_export(spark, folder))


def deals_with_product(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (product, deal) pairs of the export."""
    return X.deals_with_product(_export(spark, folder))


def change_order(spark: SparkSession, folder: str) -> DataFrame:
    """Won and ongoing export deals in change order, cut into pages of 200."""
    from crmforge.operators.ordering import change_order as order_feeds
    return order_feeds(_export(spark, folder))


# ---------------------------------------------------------------- per-resource sync steps

def _resource_sync(spark: SparkSession, folder: str, step: str, resources: Sequence[str] | None = None):
    from crmforge.plans.resource_sync import ResourceSync
    from crmforge.session import new_work_dir
    return ResourceSync(spark, _landing(spark, folder, resources=resources), new_work_dir(spark, step))


def sync_users(spark: SparkSession, folder: str) -> DataFrame:
    """Land every run's users; the users dimension. A reached bad flag fails."""
    return normalize.enforce(_resource_sync(spark, folder, "sync-users", ["users"]).snapshot("users"), "users")


def sync_products(spark: SparkSession, folder: str) -> DataFrame:
    return _dims_only(_resource_sync(spark, folder, "sync-products", ["products"]).snapshot("products"))


def sync_sources(spark: SparkSession, folder: str) -> DataFrame:
    return _dims_only(_resource_sync(spark, folder, "sync-sources", ["sources"]).snapshot("sources"))


def sync_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    return _dims_only(_resource_sync(spark, folder, "sync-campaigns", ["campaigns"]).snapshot("campaigns"))


def sync_organizations(spark: SparkSession, folder: str) -> DataFrame:
    return _dims_only(_resource_sync(spark, folder, "sync-organizations", ["organizations"]).snapshot("organizations"))


def sync_contacts(spark: SparkSession, folder: str) -> DataFrame:
    return _dims_only(_resource_sync(spark, folder, "sync-contacts", ["contacts"]).snapshot("contacts"))


def sync_deals(spark: SparkSession, folder: str) -> DataFrame:
    """Land both deal feeds of every run where both landed usably."""
    return _resource_sync(spark, folder, "sync-deals").deals()


def sync_funnels(spark: SparkSession, folder: str) -> DataFrame:
    """Land pipelines and their stage lists; the stage dimension. A bad position fails."""
    return normalize.enforce(_resource_sync(spark, folder, "sync-funnels").funnels(),
                             "pipeline_stages")


# ---------------------------------------------------------------- runs over stored state

def applied_store(spark: SparkSession, folder: str, only_first: bool = False, metrics_definition=None):
    """A new store with the folder's landed runs applied in order (all, or the first)."""
    from crmforge.plans.replay import Replay
    from crmforge.plans.store import Store
    from crmforge.plans.sync import deals_per_stage
    from crmforge.session import new_work_dir
    store = Store(spark, new_work_dir(spark, "sync-first" if only_first else "sync"))
    store.seed(read_table(spark, folder, "sync_log"))
    runs = Replay(store, _landing(spark, folder), metrics_definition or deals_per_stage)
    if only_first:
        runs.apply_pending(only_first=True)
    else:
        runs.apply_history()
    return store


def incremental_sync(spark: SparkSession, folder: str) -> DataFrame:
    """The deal fact after applying every landed run in order."""
    store = applied_store(spark, folder)
    return store.deals(store.current_state())


def sync_run(spark: SparkSession, folder: str) -> DataFrame:
    """The deal fact after applying the earliest landed run to empty state."""
    store = applied_store(spark, folder, only_first=True)
    return store.deals(store.current_state())


def run_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: outcome, failed top-level chains, bad values, failed children, volume."""
    store = applied_store(spark, folder)
    return store.effective_journal().select(
        "run_at", "status", "failed_top", "bad_values", "failed_children", "n_records")


def run_log_append(spark: SparkSession, folder: str) -> DataFrame:
    """The run log: rows found before, then one row per applied run."""
    return applied_store(spark, folder).sync_log()


def sync_deal_products(spark: SparkSession, folder: str) -> DataFrame:
    """The deal-product bridge after applying every landed run."""
    store = applied_store(spark, folder)
    return store.table(store.current_state(), "deal_products")


def sync_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: outcome, the request bounds it used, the next run's bound and the records received."""
    received = [*P.TOP_LEVEL_RESOURCES, "stages", "product_deals"]
    return applied_store(spark, folder).effective_journal().select(
        "run_at", "status", *(bound_text(F.col(c)).alias(c) for c in ("cutoff", "since", "next_since")),
        *(F.col("received")[r].alias(r) for r in received))


def supplied_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Won business per month and owner, kept by the sync as its derived metrics table."""
    return applied_store(spark, folder, metrics_definition=metrics.won_business).metrics()


def deal_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each deal in the fact, with the runs between which it held."""
    return applied_store(spark, folder).deal_history()


def table_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What every ok run inserted, updated or deleted in the normalized tables, with the changed fields."""
    return applied_store(spark, folder).table_changes().select("run_at", "table_name", "id", "other_id", "change", "fields")


def stage_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Stages whose parent pipeline changed between runs."""
    return raw.stage_moves(_landing(spark, folder, resources=["pipelines", "stages"]).stage_fanout)


def export_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Deals on which the synced fact and the bulk export disagree, and in what."""
    from crmforge.operators.reconcile import disagreements
    from crmforge.session import written
    store = applied_store(spark, folder)
    state = store.current_state()
    lines = written(spark, X.export_deals(_export(spark, folder)).select("id", "item"), "export-deals")
    known = normalize.admitted(normalize.deal_fields(lines), store.dim(state, "pipeline_stages"))
    exported = normalize.deals(known, *(store.dim(state, t) for t in ("users", "sources", "campaigns", "organizations")))
    return disagreements(store.deals(state), exported, lines)


def _backfilled_store(spark: SparkSession, folder: str):
    """A store with every landed run applied and the deal export loaded on top."""
    from crmforge.plans.backfill import load_export
    store = applied_store(spark, folder)
    load_export(store, _export(spark, folder))
    return store


def export_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The deal fact after loading the bulk export on top of the synced state, lost deals included."""
    store = _backfilled_store(spark, folder)
    return store.deals(store.current_state())


def stage_flow(spark: SparkSession, folder: str) -> DataFrame:
    """How many deals, and of what value, moved from each stage and status to the next."""
    return metrics.stage_flow(_backfilled_store(spark, folder).deal_history())


def sales_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Per pipeline and age in days: deals won or lost at that age, and the share that has ended so by then."""
    from crmforge.operators import outcomes
    store = _backfilled_store(spark, folder)
    return outcomes.sales_cycle(store.deals(store.current_state()), _export(spark, folder))


def win_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each deal is to be won, learned from the won and lost deals."""
    from crmforge.operators import outcomes
    store = _backfilled_store(spark, folder)
    return outcomes.win_forecast(store.deals(store.current_state()))


def missing_references(spark: SparkSession, folder: str) -> DataFrame:
    """Records that deals name but the sync has not stored, with the number of deals waiting for each."""
    from crmforge.plans.waiting import missing_references as count_waiting
    store = applied_store(spark, folder)
    return count_waiting(store.table(store.current_state(), "waiting_deals"))


# ---------------------------------------------------------------- write modes

def upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Contacts after upserting each run's batch in clock order.

    Upserting batches in order (each resolved to its last arrival) leaves,
    for every key, the row of its last arrival over all batches, so the
    result is computed as one last-arrival aggregation.
    """
    rec = _landing(spark, folder, keep=False, resources=["contacts"]).records
    contacts = rec.filter((F.col("resource") == "contacts") & F.col("id").isNotNull()).select(
        "id", jsonx.as_text(jsonx.field("item", "name")).alias("name"),
        jsonx.as_text(jsonx.field("item", "job_title")).alias("job_title"),
        F.col("run_at").alias("synced_at"), "run_at", "page_no", "position")
    return raw.latest(contacts, ["id"], raw.ORDER, ["id", "name", "job_title", "synced_at"])


def insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Every listed deal-product pair with the run that first stored it."""
    land = _landing(spark, folder)
    pairs = extract.product_deal_fanout(land.records, land.chains)
    return pairs.groupBy("deal_id", "product_id").agg(F.min("run_at").alias("first_run_at"))


def full_replace(spark: SparkSession, folder: str) -> DataFrame:
    """The ongoing-deal snapshot of the latest run alone."""
    land = _landing(spark, folder)
    latest = land.pages.agg(F.max("run_at").alias("_latest"))
    ongoing = land.records.filter((F.col("resource") == "deals_ongoing") & F.col("id").isNotNull())
    return (ongoing.join(latest, ongoing["run_at"] == latest["_latest"], "inner")
            .select("id", "run_at").distinct())


# ---------------------------------------------------------------- monitoring

def stale_ongoing_deals(spark: SparkSession, folder: str) -> DataFrame:
    """Raw deals still ongoing that the newest complete ongoing feed no longer lists."""
    model = _model(spark, folder)
    land = model.landing
    return metrics.stale_ongoing_deals(land.records, land.chains, model.raw_deals)
