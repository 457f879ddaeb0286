"""Normalizers: typed dimensions, the deal fact and the bridge tables.

Each normalizer reads a whole raw table and returns its typed projection.
Casts are validated rather than raised: every result carries a
``bad_values`` column counting the values of that row which had to be cast
and did not cast. A sync run fails when any kept row has a bad value;
``enforce`` turns the count into an error for callers that want the query
itself to fail.

Referential rules:

* a stage needs a known pipeline (semi join);
* a deal needs a stage with the same id **and** pipeline (two-key semi join);
* an owner, source, campaign or organization that is not a known id is set
  to NULL (left join on the dimension's unique key);
* a bridge pair needs both ends (two semi joins).

Joins are left to the optimizer and adaptive execution: dimension sides are
small and become broadcasts when their measured size allows, and skewed
keys (one owner or organization holding many deals) are split by AQE's skew
handling rather than forced into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmforge.functions import casts, jsonx
from crmforge.session import written

DEAL_COLS = ["id", "name", "status", "pipeline_id", "stage_id", "owner_id", "won_at",
             "created_at", "updated_at", "amount", "source_id", "campaign_id", "organization_id"]

#: Payload fields that the deal fact reads.
FACT_FIELDS = "struct<{}, {}>".format(
    ", ".join(f"{name}: string" for name in (
        "name", "status", "pipeline_id", "stage_id", "owner_id", "user_id", "source_id", "campaign_id", "organization_id",
        "created_at", "updated_at", "closed_at", "win_time", "total_price", "amount")),
    ", ".join(f"{name}: struct<id: string>" for name in ("deal_pipeline", "deal_stage", "user", "owner")))


def _bad(*flags: Column) -> Column:
    """Number of true flags."""
    total = F.lit(0)
    for f in flags:
        total = total + F.when(f, F.lit(1)).otherwise(F.lit(0))
    return total


def _blank(name: str) -> Column:
    """Missing, null or exactly ''."""
    return F.col(name).isNull() | (F.col(name) == "")


def _text(v: str, name: str) -> Column:
    return jsonx.field_text(v, name)


def with_payload(raw: DataFrame) -> DataFrame:
    """Add ``_v``, the payload as a variant; rows that still hold it as ``item`` are not parsed again."""
    return raw.withColumn("_v", F.col("item") if "item" in raw.columns else jsonx.parse_variant("payload"))


def enforce(df: DataFrame, what: str) -> DataFrame:
    """The rows of ``df``, stored; fails when any of them has a value that does not cast.

    The check covers every row before any is returned, so it does not depend
    on which columns or rows the caller goes on to read.
    """
    stored = written(df.sparkSession, df, what)
    bad = stored.where("bad_values > 0").agg(F.count(F.lit(1)), F.min(F.col("id").cast("string"))).first()
    if bad[0]:
        raise ValueError(f"{what}: {bad[0]} row(s) have a value that does not cast, first id {bad[1]}")
    return stored.drop("bad_values")


def users(raw_users: DataFrame) -> DataFrame:
    """``is_active`` is the first non-null of ``active`` and ``is_active`` read
    as booleans, else true; ``is_active`` is only read when ``active`` is
    missing or null."""
    r = with_payload(raw_users)
    active_t, is_active_t = _text("_v", "active"), _text("_v", "is_active")
    active, active_ok = casts.cast_boolean(active_t)
    alt, alt_ok = casts.cast_boolean(is_active_t)
    reached_alt = active_t.isNull()
    return r.select(
        "id", _text("_v", "name").alias("name"),
        F.coalesce(active, F.when(reached_alt, alt), F.lit(True)).alias("is_active"),
        _bad(~active_ok, reached_alt & ~alt_ok).alias("bad_values"))


def named(raw: DataFrame) -> DataFrame:
    """``id`` and ``name`` (products, sources, campaigns, organizations)."""
    r = with_payload(raw)
    return r.select("id", _text("_v", "name").alias("name"), F.lit(0).alias("bad_values"))


def contacts(raw_contacts: DataFrame) -> DataFrame:
    """Contacts with an empty ``job_title`` turned into NULL (no trimming)."""
    r = with_payload(raw_contacts)
    return r.select("id", _text("_v", "name").alias("name"),
                    jsonx.empty_to_null(_text("_v", "job_title")).alias("job_title"),
                    F.lit(0).alias("bad_values"))


def pipelines(raw_pipelines: DataFrame) -> DataFrame:
    """``position`` is ``order`` as an integer, 0 when missing or null."""
    r = with_payload(raw_pipelines)
    order_t = _text("_v", "order")
    order, order_ok = casts.cast_int(order_t)
    return r.select("id", _text("_v", "name").alias("name"),
                    F.coalesce(order, F.lit(0)).alias("position"),
                    _bad(~order_ok).alias("bad_values"))


def stages(raw_stages: DataFrame, pipeline_dim: DataFrame) -> DataFrame:
    """Stages of known pipelines; ``position`` is the first of ``order``,
    ``step_id``, ``index`` that is present, cast to an integer, else 0.
    Only that operand is cast."""
    return typed_stages(raw_stages.filter(F.col("pipeline_id").isNotNull()).join(
        pipeline_dim.select(F.col("id").alias("pipeline_id")), "pipeline_id", "left_semi"))


def typed_stages(known: DataFrame) -> DataFrame:
    """The columns of ``stages`` for raw stages whose pipeline is known."""
    r = with_payload(known)
    chosen = F.coalesce(_text("_v", "order"), _text("_v", "step_id"), _text("_v", "index"))
    pos, pos_ok = casts.cast_int(chosen)
    return r.select("id", "pipeline_id", _text("_v", "name").alias("name"),
                    F.coalesce(pos, F.lit(0)).alias("position"),
                    _bad(~pos_ok).alias("bad_values"))


def deal_fields(raw_deals: DataFrame) -> DataFrame:
    """Payload fields the fact reads, as text, with the required-field checks.

    ``pipeline_id`` and ``stage_id`` are the first non-null of two paths
    (``''`` counts as a value); ``pipeline.id`` and ``deal_stage_id`` are not
    read here, unlike in the raw table's promoted ids. ``owner_any`` is the
    owner before it is checked against the users.
    """
    # All fields are taken in one pass over the payload instead of one search for each.
    f = with_payload(raw_deals).select("id", F.try_variant_get("_v", "$", FACT_FIELDS).alias("f"))
    return f.select(
        "id", "f.name", "f.status",
        jsonx.first_non_null(F.col("f.pipeline_id"), F.col("f.deal_pipeline.id")).alias("pipeline_id"),
        jsonx.first_non_null(F.col("f.stage_id"), F.col("f.deal_stage.id")).alias("stage_id"),
        jsonx.first_non_null(F.col("f.owner_id"), F.col("f.user_id"), F.col("f.user.id"), F.col("f.owner.id")).alias("owner_any"),
        F.col("f.created_at").alias("created_text"),
        F.col("f.updated_at").alias("updated_text"),
        jsonx.empty_to_null(jsonx.first_non_null(F.col("f.closed_at"), F.col("f.win_time"))).alias("won_text"),
        jsonx.empty_to_null(jsonx.first_non_null(F.col("f.total_price"), F.col("f.amount"))).alias("amount_text"),
        "f.source_id", "f.campaign_id", "f.organization_id",
    )


def has_required_fields() -> Column:
    """Whether deal fields hold a pipeline id, a stage id and non-empty creation and update times."""
    return (F.col("pipeline_id").isNotNull() & F.col("stage_id").isNotNull()
            & ~_blank("created_text") & ~_blank("updated_text"))


def required_fields(fields: DataFrame) -> DataFrame:
    """The deals that have all required fields."""
    return fields.filter(has_required_fields())


def stage_keys(stage_dim: DataFrame) -> DataFrame:
    return stage_dim.select(F.col("id").alias("stage_id"), "pipeline_id")


def admitted(fields: DataFrame, stage_dim: DataFrame) -> DataFrame:
    """Deals that pass the required-field check and whose stage exists in the
    deal's pipeline (matching on both keys)."""
    return required_fields(fields).join(stage_keys(stage_dim), ["stage_id", "pipeline_id"],
                                        "left_semi")


def nullify_orphans(df: DataFrame, refs: dict[str, DataFrame]) -> DataFrame:
    """Replace each reference column by the dimension's matching key, or NULL.

    ``refs`` maps a column of ``df`` to a dimension with a unique ``id``.
    """
    out = df
    for col, dim in refs.items():
        keys = dim.select(F.col("id").alias(f"_{col}_key"))
        out = out.join(keys, out[col] == keys[f"_{col}_key"], "left").drop(col) \
                 .withColumnRenamed(f"_{col}_key", col)
    return out


def deals(admitted_fields: DataFrame, user_dim: DataFrame, source_dim: DataFrame,
          campaign_dim: DataFrame, organization_dim: DataFrame) -> DataFrame:
    """The 13-column deal fact from admitted deal fields.

    The owner is chosen first (``owner_id``, ``user_id``, ``user.id``,
    ``owner.id``) and checked second, so an unknown ``owner_id`` gives NULL
    even when ``user_id`` is known. ``won_at`` and ``amount`` fall back
    before empty strings become NULL, so ``closed_at: ""`` hides ``win_time``.
    """
    f = admitted_fields.withColumnRenamed("owner_any", "owner_id")
    return typed_deals(nullify_orphans(f, {"owner_id": user_dim, "source_id": source_dim,
                                           "campaign_id": campaign_dim, "organization_id": organization_dim}))


def typed_deals(f: DataFrame) -> DataFrame:
    """Times and amount of deal fields as typed columns, with the number of those that do not cast."""
    texts = {"won_at": "won_text", "created_at": "created_text", "updated_at": "updated_text", "amount": "amount_text"}
    cast = {c: (casts.cast_decimal if c == "amount" else casts.cast_timestamp)(F.col(text))[0] for c, text in texts.items()}
    # The values are columns of their own before they are checked, so each text is cast once.
    return f.withColumns(cast).select(*DEAL_COLS, _bad(*(
        F.col(text).isNotNull() & F.col(c).isNull() for c, text in texts.items())).alias("bad_values"))


def deal_rejections(fields: DataFrame, stage_dim: DataFrame) -> DataFrame:
    """Deals the fact does not admit, with the first rule each breaks."""
    keys = stage_keys(stage_dim).withColumn("_known", F.lit(True))
    j = fields.join(keys, ["stage_id", "pipeline_id"], "left")
    reason = (F.when(F.col("pipeline_id").isNull(), F.lit("no_pipeline"))
              .when(F.col("stage_id").isNull(), F.lit("no_stage"))
              .when(_blank("created_text"), F.lit("no_created_at"))
              .when(_blank("updated_text"), F.lit("no_updated_at"))
              .when(F.col("_known").isNull(), F.lit("stage_not_in_pipeline")))
    return j.select("id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def contact_elements(raw_deals: DataFrame) -> DataFrame:
    """One row per element of each deal's ``contact_ids`` array, as text,
    with its 0-based position; no rows when it is not an array."""
    r = with_payload(raw_deals)
    arr = jsonx.variant_array(jsonx.field("_v", "contact_ids"))
    return (r.select(F.col("id").alias("deal_id"), F.posexplode(arr).alias("position", "e"))
            .select("deal_id", F.col("position").cast("int").alias("position"),
                    jsonx.as_text("e").alias("contact_id")))


def deal_contacts(raw_deals: DataFrame, deal_fact: DataFrame, contact_dim: DataFrame) -> DataFrame:
    """Distinct (deal, contact) pairs from the newest payloads of known deals,
    limited to known contacts."""
    known = raw_deals.join(deal_fact.select("id"), "id", "left_semi")
    pairs = contact_elements(known).filter(F.col("contact_id").isNotNull())
    return (pairs.join(contact_dim.select(F.col("id").alias("contact_id")), "contact_id", "left_semi")
            .select("deal_id", "contact_id").distinct())


def bridge_pairs(pairs: DataFrame, deal_fact: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Pairs whose deal and product both exist, one row per pair."""
    return (pairs.join(deal_fact.select(F.col("id").alias("deal_id")), "deal_id", "left_semi")
            .join(product_dim.select(F.col("id").alias("product_id")), "product_id", "left_semi")
            .select("deal_id", "product_id").distinct())


def deal_metrics(deal_fact: DataFrame) -> DataFrame:
    """Deal count and exact value per (pipeline, stage, status).

    This grouping is this library's definition of the derived metrics table.
    """
    return deal_fact.groupBy("pipeline_id", "stage_id", "status").agg(
        F.count(F.lit(1)).alias("n_deals"),
        F.sum("amount").cast("decimal(38,6)").alias("total_amount"))
