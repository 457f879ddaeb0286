"""The JSON-lines deal export and the deal feeds cut from it.

``deal_export(exported_at, file_name, line_no, record)`` holds one deal per
line. A line is usable when it is one JSON object with an id; the first
usable line of an id (in file and line order) is that deal, later ones are
repeats. The won and ongoing feeds a sync run requests are predicates over
these deals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmforge.functions import casts, jsonx
from crmforge.functions.clock import whole_second
from crmforge.operators.merge import first_arrival_per_key
from crmforge.session import prepare

WON_WINDOW_DAYS = 366
CHANGE_OVERLAP_HOURS = 1
PAGE_SIZE = 200


def parse_lines(export: DataFrame) -> DataFrame:
    """Classify every export line and parse the usable ones.

    Adds ``problem`` (``empty``, ``unparseable``, ``no_id`` or NULL),
    ``item`` (the deal as a variant) and ``id``.
    """
    prepare(export.sparkSession)
    rec = F.col("record")
    doc = jsonx.parse_doc(rec)
    first = F.regexp_extract(rec, r"^\s*(\S)", 1)
    lines = export.select("exported_at", "file_name", "line_no", "record",
                          doc.alias("_doc"), first.alias("_first"))
    item = F.col("_doc.v")
    ident = jsonx.as_text(jsonx.field(item, "id"))
    problem = (F.when(rec.rlike(r"^\s*$"), F.lit("empty"))
               .when(F.col("_doc._bad").isNotNull() | (F.col("_first") != "{"), F.lit("unparseable"))
               .when(ident.isNull(), F.lit("no_id")))
    return lines.select("exported_at", "file_name", "line_no", "record", problem.alias("problem"),
                        item.alias("item"), ident.alias("id"))


def validation(export: DataFrame) -> DataFrame:
    """Lines that are not usable deals, with the reason; repeats of an id
    already seen on an earlier usable line included."""
    return unusable_lines(parse_lines(export))


def unusable_lines(lines: DataFrame) -> DataFrame:
    """``validation`` of parsed lines."""
    bad = lines.filter(F.col("problem").isNotNull()).select(
        "file_name", "line_no", F.col("problem").alias("reason"), F.lit(None).cast("string").alias("id"))
    usable = lines.filter(F.col("problem").isNull()).select("file_name", "line_no", "id")
    # A window reads the lines once, where a join with the first lines would parse every record twice.
    place = F.struct("file_name", "line_no")
    repeats = (usable.withColumn("first", F.min(place).over(Window.partitionBy("id")))
               .filter(place != F.col("first"))
               .select("file_name", "line_no", F.lit("repeat").alias("reason"), "id"))
    return bad.unionByName(repeats)


def export_deals(export: DataFrame) -> DataFrame:
    """One row per deal: its first usable line, with ``item`` parsed.

    The winner is chosen by aggregation on the key (map-side combined), and
    the record is re-parsed afterwards so no variant is carried through the
    shuffle.
    """
    lines = parse_lines(export).filter(F.col("problem").isNull()).select(
        "id", "file_name", "line_no", "record", "exported_at")
    firsts = first_arrival_per_key(lines, ["id"], ["file_name", "line_no"],
                                   ["file_name", "line_no", "record", "exported_at"])
    return firsts.withColumn("item", jsonx.parse_variant("record"))


def deals_of(lines: DataFrame) -> DataFrame:
    """Like ``export_deals``, from parsed lines that are stored, so that none is parsed again: ``id`` and ``item``."""
    return first_arrival_per_key(lines.filter(F.col("problem").isNull()), ["id"], ["file_name", "line_no"], ["item"])


def deal_time(item: Column | str, name: str) -> Column:
    value, _ = casts.cast_timestamp(jsonx.as_text(jsonx.field(item, name)))
    return value


def export_now(export: DataFrame) -> DataFrame:
    """One-row frame with ``now`` (the latest export time) and the won cutoff."""
    return export.agg(F.max("exported_at").alias("now")).select(
        "now", whole_second(F.col("now") - F.expr(f"INTERVAL {WON_WINDOW_DAYS} DAYS")).alias("cutoff"))


def won_rolling_window(export: DataFrame) -> DataFrame:
    """Won deals closed at or after ``now - 366 days`` (whole second)."""
    deals = export_deals(export)
    typed = deals.select("id", jsonx.as_text(jsonx.field("item", "status")).alias("status"),
                         deal_time("item", "closed_at").alias("closed_at"),
                         deal_time("item", "updated_at").alias("updated_at"))
    bound = export_now(export).select("cutoff")
    won = typed.filter(F.col("status") == "won")
    return (won.join(bound, won["closed_at"] >= bound["cutoff"], "inner")
            .select("id", "closed_at", "updated_at"))


def won_changed_since(export: DataFrame, since: DataFrame) -> DataFrame:
    """The won window narrowed to deals updated at or after ``since``.

    ``since`` is a one-row frame with column ``since`` (NULL for no bound).
    """
    won = won_rolling_window(export)
    return (won.join(since, F.col("since").isNull() | (won["updated_at"] >= F.col("since")), "inner")
            .select("id", "closed_at", "updated_at"))


def ongoing_snapshot(export: DataFrame) -> DataFrame:
    """All open deals, with no time bound."""
    deals = export_deals(export)
    return (deals.filter(jsonx.as_text(jsonx.field("item", "status")) == "ongoing")
            .select("id", deal_time("item", "updated_at").alias("updated_at")))


def deals_with_product(export: DataFrame) -> DataFrame:
    """Distinct (product, deal) pairs from each deal's ``deal_products`` list."""
    deals = export_deals(export)
    lines = deals.select("id", F.explode(jsonx.variant_array(jsonx.field("item", "deal_products")))
                         .alias("line"))
    return (lines.select(jsonx.as_text(jsonx.field("line", "product_id")).alias("product_id"),
                         F.col("id").alias("deal_id"))
            .filter(F.col("product_id").isNotNull()).distinct())
