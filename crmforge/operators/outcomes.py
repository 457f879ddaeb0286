"""How deals end: the time they take to be won or lost, and a forecast for open ones."""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmforge.session import written

OUTCOMES = ("won", "lost")
#: What is known of a deal while it is open.
ATTRIBUTES = ("pipeline_id", "owner_id", "source_id", "campaign_id", "organization_id")
FOLDS = 10
#: A group of deals is trusted like this many more deals that end as all deals do.
PRIOR_DEALS = 5.0
#: Groupings that carry less than this share of the forecast are left out of it.
MIN_WEIGHT = 1e-4


def sales_cycle(deals: DataFrame, exports: DataFrame) -> DataFrame:
    """Per pipeline and age in days: deals that were won or lost at that age, and the share that ends so by then.

    Open deals count for as long as they have been open at the latest ``exported_at``
    of ``exports``. Leaving them out would make deals look quicker than they are,
    since the slow ones are still open. Ages are counted first, so the ordered
    passes see one row per pipeline and day.
    """
    latest = exports.agg(F.max("exported_at").alias("exported_at"))
    end = F.when(F.col("status").isin(*OUTCOMES), F.col("won_at")).when(F.col("status") == "ongoing", F.col("exported_at"))
    aged = deals.crossJoin(latest).select("pipeline_id", "status", F.greatest(F.lit(0), F.floor(
        (F.unix_micros(end) - F.unix_micros("created_at")) / F.lit(86_400_000_000))).cast("int").alias("day"), end.alias("end")).where(
        "end is not null")
    counted = aged.groupBy("pipeline_id", "day").agg(
        F.count(F.lit(1)).alias("n"), *(F.count_if(F.col("status") == s).alias(f"n_{s}") for s in OUTCOMES))
    older = Window.partitionBy("pipeline_id").orderBy(F.desc("day"))
    ended = counted.withColumn("n_open", F.sum("n").over(older)).where("n_won + n_lost > 0")
    by_day = Window.partitionBy("pipeline_id").orderBy("day")
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    left = F.coalesce(F.product(1 - (F.col("n_won") + F.col("n_lost")) / F.col("n_open")).over(before), F.lit(1.0))
    return ended.withColumn("left", left).select("pipeline_id", "day", "n_open", "n_won", "n_lost", *(
        F.sum(F.col("left") * F.col(f"n_{s}") / F.col("n_open")).over(by_day).alias(f"{s}_share") for s in OUTCOMES))


def _without(counts: str, *folds: Column) -> Column:
    """Stored sum of an array of counts per fold, leaving out ``folds``; fold number ``FOLDS`` is empty."""
    total = F.col(f"{counts}_total")
    for fold in folds:
        total = total - F.coalesce(F.get(counts, fold), F.lit(0))
    return total


def _table(values: list) -> Column:
    return F.array(*(_table(v) if isinstance(v, list) else F.lit(v) for v in values))


def win_forecast(deals: DataFrame) -> DataFrame:
    """Probability that each deal is won, learned from how similar deals ended.

    Deals are grouped by each attribute and each pair of attributes. A group's share
    of won deals, drawn towards the overall share where the group is small, is one
    forecast; the groupings are then weighted by how well they foretell deals that
    they have not seen. Where no attribute tells anything, the overall share wins.

    Closed deals are split into folds by their id. Whatever a closed deal's forecast
    uses, shares and weights alike, comes from the other folds. Everything is derived
    from counts per group and fold, so deals are read twice, whatever the number of folds.
    ``p_won`` is NULL as long as no deal is won or none is lost.
    """
    spark = deals.sparkSession
    groupings = [(), *((a,) for a in ATTRIBUTES), *combinations(ATTRIBUTES, 2)]
    closed = F.col("status").isin(*OUTCOMES)
    rows = deals.where(closed | (F.col("status") == "ongoing")).withColumn(
        "fold", F.when(closed, F.pmod(F.xxhash64("id"), F.lit(FOLDS))).otherwise(FOLDS).cast("int"))

    def grouped(numbers: list[int]) -> Column:
        # Nulls are left out of the JSON text, so a missing attribute is a group of its own.
        return F.explode(F.array(*(F.struct(F.lit(g).alias("grouping"), F.to_json(F.struct(
            *groupings[g], F.lit(g).alias("grouping"))).alias("group")) for g in numbers)))

    per_fold = lambda condition: F.array(*(F.count_if((F.col("fold") == k) & condition) for k in range(FOLDS)))
    cells = written(spark, rows.where(closed).select("status", "fold", grouped(list(range(len(groupings)))).alias("g")).groupBy("g.grouping", "g.group").agg(
        per_fold(F.lit(True)).alias("n"), per_fold(F.col("status") == "won").alias("won"), F.count(F.lit(1)).alias("n_total"),
        F.count_if(F.col("status") == "won").alias("won_total")).withColumn(
        "filled", F.filter(F.sequence(F.lit(0), F.lit(FOLDS - 1)), lambda fold: F.get("n", fold) > 0)), "outcomes-per-group")

    overall = cells.where("grouping = 0").first()
    if overall is None or not 0 < sum(overall["won"]) < sum(overall["n"]):
        return rows.select("id", "status", F.lit(None).cast("double").alias("p_won"))
    n, won = [*overall["n"], 0], [*overall["won"], 0]
    share = _table([[(sum(won) - won[j] - won[k] * (j != k) + 0.5) / (sum(n) - n[j] - n[k] * (j != k) + 1) for k in range(FOLDS + 1)]
                    for j in range(FOLDS + 1)])

    def loss(held_out: Column) -> Column:
        """Log loss on every other fold, each foretold from what is left without it and ``held_out``."""
        def of_fold(fold: Column) -> Column:
            prior = F.get(F.get(share, fold), held_out)
            p = (_without("won", fold, held_out) + PRIOR_DEALS * prior) / (_without("n", fold, held_out) + PRIOR_DEALS)
            wins = F.get("won", fold)
            return F.when(fold == held_out, 0.0).otherwise(-wins * F.log(p) - (F.get("n", fold) - wins) * F.log(1 - p))
        # Most groups are small, so most of their folds are empty and lose nothing.
        return F.aggregate("filled", F.lit(0.0), lambda total, fold: total + of_fold(fold))

    losses = cells.select("grouping", F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(FOLDS)), loss)).alias("fold", "loss")).groupBy(
        "grouping", "fold").agg(F.sum("loss").alias("loss")).collect()  # one row per grouping and fold
    weights = [[0.0] * len(groupings) for _ in range(FOLDS + 1)]
    for fold, row in enumerate(weights):
        known = {r["grouping"]: r["loss"] for r in losses if r["fold"] == fold}
        for grouping, value in known.items():
            row[grouping] = math.exp(min(known.values()) - value)
    used = [g for g in range(len(groupings)) if any(row[g] >= MIN_WEIGHT * sum(row) for row in weights)]
    weights = [[row[g] / sum(row[u] for u in used) if g in used else 0.0 for g in range(len(groupings))] for row in weights]

    prior = F.get(F.get(share, F.lit(FOLDS)), F.col("fold"))
    p = F.when(F.col("n").isNull(), prior).otherwise(
        (_without("won", F.col("fold")) + PRIOR_DEALS * prior) / (_without("n", F.col("fold")) + PRIOR_DEALS))
    return rows.select("id", "status", "fold", grouped(used).alias("g")).select("id", "status", "fold", "g.*").join(
        cells, ["grouping", "group"], "left").groupBy("id", "status").agg(
        F.sum(F.get(F.get(_table(weights), F.col("fold")), F.col("grouping")) * p).alias("p_won"))
