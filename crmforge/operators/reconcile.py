"""Comparison of the deal fact with what a deal export says about the same deals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmforge.operators.normalize import DEAL_COLS


def disagreements(stored: DataFrame, exported: DataFrame, exported_ids: DataFrame) -> DataFrame:
    """Deals on which the fact and the export do not agree, one row each.

    ``stored`` is the deal fact; ``exported`` the fact rows made from the
    export, with their ``bad_values``; ``exported_ids`` every deal of the
    export, admitted to the fact or not. ``finding`` is the first that applies:
    ``not_exported``, ``not_admitted``, ``invalid`` (a value does not cast),
    ``not_synced`` (the fact lacks the deal) or ``changed``, for which
    ``fields`` names the columns that differ, in ascending order.
    """
    compared = sorted(set(DEAL_COLS) - {"id"})
    ours = stored.select("id", F.struct(*compared).alias("ours"))
    theirs = exported.select("id", F.struct(*compared).alias("theirs"), "bad_values")
    listed = exported_ids.select("id", F.lit(True).alias("listed"))
    both = ours.join(theirs, "id", "full").join(listed, "id", "left")
    differing = F.filter(F.array(*(F.when(~F.col("ours")[c].eqNullSafe(F.col("theirs")[c]), F.lit(c)) for c in compared)),
                         lambda name: name.isNotNull())
    finding = (F.when(F.col("listed").isNull(), "not_exported")
               .when(F.col("theirs").isNull(), "not_admitted")
               .when(F.col("bad_values") > 0, "invalid")
               .when(F.col("ours").isNull(), "not_synced")
               .when(F.size(differing) > 0, "changed"))
    return both.select("id", finding.alias("finding"), differing.alias("differing")).where("finding is not null").select(
        "id", "finding", F.when(F.col("finding") == "changed", F.col("differing")).otherwise(
            F.array().cast("array<string>")).alias("fields"))
