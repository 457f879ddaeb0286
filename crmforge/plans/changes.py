"""What every run inserted, changed or removed in the normalized tables.

A copy of the tables kept elsewhere can follow these changes in the order of the runs
and never needs a full reload. Each state holds the changes against the state it builds
on, with the values before and after, so a run's changes appear together with its
tables, and applying a run again replaces them.

The totals behind the deal metrics follow the changes too: the values a deal had are
taken off and those it has now are added.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crmforge.plans.store import CHANGE_SCHEMA, CHANGE_VALUES, PAIR_SCHEMAS, Store

KEY = ["table_name", "id", "other_id"]
#: Second id of the tables that hold pairs.
PAIRS = {"deal_products": "product_id", "deal_contacts": "contact_id"}


def row_values(df: DataFrame) -> Column:
    """The columns of a normalized table in the shape that all tables share; a column it lacks is NULL."""
    return F.struct(*((F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in CHANGE_VALUES))


def keyed_rows(df: DataFrame, table: str | Column, *others: str | Column) -> DataFrame:
    """Rows of a normalized table by key, with their ``values`` and the columns ``others``."""
    name = F.lit(table) if isinstance(table, str) else table
    return df.select(name.alias("table_name"), "id", F.lit(None).cast("string").alias("other_id"), row_values(df).alias("values"), *others)


def keyed_pairs(df: DataFrame, table: str, *others: str | Column) -> DataFrame:
    """Like ``keyed_rows`` for a table of pairs, which has no columns besides its key."""
    return df.select(F.lit(table).alias("table_name"), F.col("deal_id").alias("id"), F.col(PAIRS[table]).alias("other_id"),
                     row_values(df.select()).alias("values"), *others)


def described(rows: DataFrame) -> DataFrame:
    """Changes from rows that hold ``run_at``, a key, ``values`` and ``previous``, either of them NULL if there is no such row."""
    updated = F.array_compact(F.array(*(F.when(~F.col(f"values.{c}").eqNullSafe(F.col(f"previous.{c}")), F.lit(c))
                                        for c in sorted(CHANGE_VALUES.names))))
    both = F.col("values").isNotNull() & F.col("previous").isNotNull()
    change = F.when(both, "update").when(F.col("previous").isNull(), "insert").otherwise("delete")
    fields = F.when(both, updated).otherwise(F.array().cast(T.ArrayType(T.StringType())))
    return rows.select("run_at", *KEY, change.alias("change"), fields.alias("fields"), "values", "previous").select(CHANGE_SCHEMA.names)


def from_versions(versions: DataFrame) -> DataFrame:
    """Changes from the ``values`` that each key had in the runs that brought it; nothing is ever removed."""
    order = Window.partitionBy(*KEY).orderBy("run_at")
    before = versions.withColumn("previous", F.lag("values").over(order))
    return described(before.where(~F.col("values").eqNullSafe(F.col("previous"))))


def write_changes(store: Store, state: str, prev: str | None, run_at) -> None:
    """Write what differs between a state whose normalized tables are written and the one it builds on.

    Of the deals, only the new versions and the rows they replace are compared.
    """
    versions = store.deal_versions(state)

    def rows(of: str | None, deals: DataFrame) -> DataFrame:
        dims = store.dims_all(of)
        return reduce(DataFrame.unionByName, [keyed_rows(dims, F.col("table")), keyed_rows(deals, "deals"),
                                              *(keyed_pairs(store.table(of, name), name) for name in PAIRS)])

    replaced = store.deals(prev).join(versions.select("id"), "id", "left_semi")
    sides = rows(state, versions).withColumn("is_new", F.lit(True)).unionByName(rows(prev, replaced).withColumn("is_new", F.lit(False)))
    compared = sides.groupBy(*KEY).agg(F.first(F.when(F.col("is_new"), F.col("values")), True).alias("values"),
                                       F.first(F.when(~F.col("is_new"), F.col("values")), True).alias("previous"))
    changed = compared.where(~F.col("values").eqNullSafe(F.col("previous"))).withColumn("run_at", F.lit(run_at).cast("timestamp"))
    described(changed).write.parquet(f"{state}/table_changes")


def write_deal_totals(store: Store, state: str, prev: str | None) -> None:
    """Write number and value of deals per pipeline, stage and status.

    With ``prev``, its totals are brought forward by the state's changes, without
    reading the deals. ``n_amounts`` tells a group without any amount from one worth 0.
    """
    group = ["pipeline_id", "stage_id", "status"]

    def signed(deals: DataFrame, sign: int) -> DataFrame:
        return deals.select(*group, F.lit(sign).cast("bigint").alias("n_deals"), F.when(F.col("amount").isNull(), 0).otherwise(sign).cast(
            "bigint").alias("n_amounts"), (F.coalesce("amount", F.lit(0)) * sign).cast("decimal(38,6)").alias("total_amount"))

    if prev is None:
        parts = signed(store.deals(state), 1)
    else:
        changes = store.changes_of([state]).where("table_name = 'deals'")
        parts = store.table(prev, "deal_totals").unionByName(signed(changes.where("values is not null").select("values.*"), 1)).unionByName(
            signed(changes.where("previous is not null").select("previous.*"), -1))
    totals = parts.groupBy(*group).agg(*(F.sum(c).alias(c) for c in ("n_deals", "n_amounts", "total_amount"))).where("n_deals > 0")
    totals.select(*(F.col(f.name).cast(f.dataType) for f in T.StructType.fromDDL(PAIR_SCHEMAS["deal_totals"]))).write.parquet(
        f"{state}/deal_totals")
