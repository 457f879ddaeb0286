"""Keyed merges: last arrival, upsert, insert-if-absent and full replace.

Parquet folders cannot be updated in place, so every merge here computes
the new contents of a table as a DataFrame; the caller writes it to a new
folder. Arrival order is always explicit columns carried from the pages,
never ``updated_at`` and never an incidental row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def last_arrival(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 values: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the values of the row that arrived last.

    ``order`` lists the arrival columns, most significant first. This is an
    aggregation (``max_by`` on the order struct), so it combines map-side: a
    key repeated across many rows or partitions never gathers all its rows
    in one task.
    """
    keys, order = list(keys), list(order)
    values = [c for c in (values or df.columns) if c not in keys]
    winner = F.max_by(F.struct(*values), F.struct(*order))
    return df.groupBy(*keys).agg(winner.alias("_w")).select(
        *keys, *[F.col(f"_w.{c}").alias(c) for c in values])


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert new keys, overwrite every column of existing keys (NULLs
    included) and keep target rows whose key is not in the batch.

    ``batch`` must already hold one row per key (see ``last_arrival``).
    """
    keys = list(keys)
    kept = target.join(batch.select(*keys), keys, "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def insert_if_absent(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add batch rows whose key is not stored; stored rows are left alone."""
    keys = list(keys)
    fresh = batch.dropDuplicates(keys).join(target.select(*keys), keys, "left_anti")
    return target.unionByName(fresh.select(*target.columns))


def full_replace(target: DataFrame, batch: DataFrame) -> DataFrame:
    """The new contents are the batch alone, even when it is empty."""
    return batch.select(*target.columns)


def first_arrival_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                          values: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the values of the row that arrived first."""
    keys, order = list(keys), list(order)
    values = [c for c in (values or df.columns) if c not in keys]
    winner = F.min_by(F.struct(*values), F.struct(*order))
    return df.groupBy(*keys).agg(winner.alias("_w")).select(
        *keys, *[F.col(f"_w.{c}").alias(c) for c in values])
