"""Many landed runs applied at once, with the result of applying them one by one.

A run's tables depend on the runs before it, but only through a few facts: which
version of a record was the newest at that time, since when a key was known, and
which runs failed. ``Replay`` gives the runs numbers and turns each of these facts
into spans of run numbers. Joining spans that overlap then yields every version
that a deal ever had, over all runs, in a fixed number of Spark jobs.

A run that fails for a value that does not cast takes its records with it, which can
change later runs. Such values are few, so failures are settled first and on them
alone: all runs whose own records are at fault at once, then one more pass for each
run that only an older record brings down.

Only the state after the last run is written. The log has a row for every run;
deal versions of all runs are kept with the state.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmforge.functions import jsonx
from crmforge.functions.clock import changed_since, won_cutoff
from crmforge.operators import merge, normalize
from crmforge.plans import changes
from crmforge.plans.store import DEAL_COLS, DEAL_SCHEMA, RAW_SCHEMA, VERSION_SCHEMA, conform
from crmforge.plans.sync import (ARRIVAL_ORDER, SNAPSHOT_TABLES, RunInfo, SyncRunner, dimensions, failure_message, received_records,
                                 run_infos, with_raw_columns)
from crmforge.session import written
from crmforge.sources import runlog
from crmforge.sources.pages import DEAL_FEEDS

#: References of a deal that are only kept once the raw table they point to has the key.
REFERENCES = {"owner_id": "raw_users", "source_id": "raw_sources", "campaign_id": "raw_campaigns", "organization_id": "raw_organizations"}
#: Normalizers whose casts can fail whatever else is stored.
CHECKED = {"raw_users": normalize.users, "raw_pipelines": normalize.pipelines, "raw_pipeline_stages": normalize.typed_stages}
#: The normalizer of every dimension, by raw table.
DIMENSIONS = CHECKED | {"raw_contacts": normalize.contacts} | dict.fromkeys(
    ("raw_products", "raw_sources", "raw_campaigns", "raw_organizations"), normalize.named)


def version_spans(arrivals: DataFrame, key: list[str], values: list[str], n_runs: int) -> DataFrame:
    """For each key, which ``values`` held from run number ``begin`` up to ``end``.

    ``arrivals`` hold one row per key and run, with the run's number ``run``.
    """
    order = Window.partitionBy(*key).orderBy("run")
    now, before = F.struct(*values), F.lag(F.struct(*values)).over(order)
    changed = arrivals.withColumn("_new", before.isNull() | ~now.eqNullSafe(before)).where("_new")
    return changed.select(*key, *values, F.col("run").alias("begin"), F.coalesce(F.lead("run").over(order), F.lit(n_runs)).alias("end"))


def views(arrivals: DataFrame, key: list[str], values: list[str], n_runs: int) -> DataFrame:
    """Like ``version_spans``, but a ``failed`` run's version holds for that run alone; then the one before returns."""
    order = Window.partitionBy(*key).orderBy("run")
    following = F.coalesce(F.lead("run").over(order), F.lit(n_runs))
    kept = F.last(F.when(~F.col("failed"), F.struct(*values)), True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    span = lambda begin, end, value: F.struct(begin.alias("begin"), end.alias("end"), value.alias("value"))
    run, own = F.col("run"), F.struct(*values)
    spans = F.when(F.col("failed"), F.array(span(run, run + 1, own), span(run + 1, following, kept))).otherwise(
        F.array(span(run, following, own)))
    return (arrivals.select(*key, spans.alias("spans")).select(*key, F.explode("spans").alias("s")).where("s.begin < s.end and s.value is not null")
            .select(*key, "s.value.*", "s.begin", "s.end"))


def overlapping(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Rows of both sides with equal keys, for the runs that they have in common."""
    r = right.withColumnsRenamed({"begin": "_begin", "end": "_end"})
    return (left.join(r, on).withColumns({"begin": F.greatest("begin", "_begin"), "end": F.least("end", "_end")})
            .drop("_begin", "_end").where("begin < end"))


def per_run(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A few facts about each run. Joined by broadcast, since dealing all records out by run would leave a task for each run."""
    return F.broadcast(spark.createDataFrame(rows, schema))


def _of_kind(arrivals: DataFrame, kind: str) -> DataFrame:
    """Arrivals of one raw table; those whose numbers are checked come as the text that the table stores."""
    rows = arrivals.where(F.col("kind") == kind)
    return rows.withColumn("payload", jsonx.record_text("item")).drop("item") if kind in CHECKED else rows


class Replay(SyncRunner):
    """Applies all landed runs, from empty tables on, in a fixed number of jobs."""

    def apply_history(self) -> list[dict]:
        """Apply every landed run to an empty store; returns the rows added to the journal."""
        if self.store.applied():
            raise ValueError("only an empty store can take a whole history at once")
        return self.apply_all(0)

    def apply_all(self, epoch: int) -> list[dict]:
        """Apply every landed run to empty tables, again if the store has applied it before.

        If the caller's metrics definition fails, the runs are applied one by one
        instead, since it may have failed from any of them on.
        """
        infos = run_infos(self.landing)
        if not infos:
            return []
        arrivals = self._numbered_arrivals(infos)
        deal_rows = self._deal_rows(arrivals)
        bad = self._bad_values(infos, arrivals, deal_rows)
        good = [k for k, info in enumerate(infos) if not info.failed_top and not bad[k]]
        out = f"{self.store.state_path(infos[-1].run_at, epoch)}-all-{self.attempt}"
        received = self._write_state(infos, good, arrivals, deal_rows, out) if good else {}
        if good and self.finish_state(out):
            return self.apply_pending(since=infos[0].run_at)
        rows = [{"run_at": info.run_at, "source": runlog.WORKER, "epoch": epoch, "status": "ok" if k in received else "error",
                 "error_message": failure_message(info.failed_top, bad[k]), "state": out if good and k == good[-1] else None,
                 "failed_top": info.failed_top, "bad_values": bad[k], "failed_children": info.failed_children,
                 "n_records": info.n_records, "chains": info.chains, "received": received.get(k)} for k, info in enumerate(infos)]
        rows = [row | bounds for row, bounds in zip(rows, self._bounds(rows))]
        self.store.append_journal(rows)  # one write publishes all runs or none
        return rows

    def _numbered_arrivals(self, infos: list[RunInfo]) -> DataFrame:
        """The last arrival of each key in each run that could use it, with the run's number."""
        unusable = [(k, kind) for k, info in enumerate(infos) for resource in info.failed_top
                    for kind in (["raw_deals"] if resource in DEAL_FEEDS else [SNAPSHOT_TABLES[resource]])
                    + ["raw_pipeline_stages"] * (resource == "pipelines")]
        runs = per_run(self.spark, [(info.run_at, k) for k, info in enumerate(infos)], "run_at timestamp, run int")
        dropped = per_run(self.spark, sorted(set(unusable)), "run int, kind string")
        arrivals = received_records(self.landing).where("kind <> 'pairs'").join(runs, "run_at").join(dropped, ["run", "kind"], "left_anti")
        values = ["item", "synced_at", "pipeline_id"]
        last = merge.last_arrival(arrivals, ["kind", "id", "run"], ARRIVAL_ORDER, values)
        return written(self.spark, last, "arrivals", "kind")

    def _deal_rows(self, arrivals: DataFrame) -> DataFrame:
        """Each received deal as a fact row, its references unchecked, and its contacts; ``complete`` if it has all required fields."""
        contacts = jsonx.text_array(jsonx.field("item", "contact_ids"))
        raw = arrivals.where("kind = 'raw_deals'").withColumn("id", F.struct("id", "run", F.sort_array(F.array_distinct(F.array_compact(
            contacts))).alias("contacts")))
        fields = normalize.deal_fields(raw).withColumnRenamed("owner_any", "owner_id").withColumn(
            "id", F.struct("id.id", "id.run", "id.contacts", normalize.has_required_fields().alias("complete")))
        rows = normalize.typed_deals(fields).select("id.*", *DEAL_COLS[1:], F.when(F.col("id.complete"), F.col("bad_values")).alias("bad_values"))
        return written(self.spark, rows, "deal-rows")

    def _bad_values(self, infos: list[RunInfo], arrivals: DataFrame, deal_rows: DataFrame) -> list[int]:
        """Per run, the values that do not cast among the records stored as of that run."""
        checked = written(self.spark, reduce(DataFrame.unionByName, (
            normalize_raw(_of_kind(arrivals, kind).withColumn("id", F.struct("kind", "id", "run"))).select("id.*", "bad_values")
            for kind, normalize_raw in CHECKED.items())), "checked-values")
        keyed = checked.unionByName(deal_rows.select(F.lit("raw_deals").alias("kind"), "id", "run", "bad_values", "stage_id", "pipeline_id"),
                                    allowMissingColumns=True)
        # Only keys that ever had a bad value can fail a run.
        suspects = written(self.spark, keyed.join(keyed.where("bad_values > 0").select("kind", "id").distinct(), ["kind", "id"], "left_semi"),
                           "suspects")
        if suspects.isEmpty():
            return [0] * len(infos)
        parents = arrivals.where("kind = 'raw_pipeline_stages'").select(F.col("id").alias("stage_id"), "run", "pipeline_id")
        own = suspects.where("bad_values > 0")
        at_fault = own.where("kind <> 'raw_deals'").select("run").union(
            own.join(parents, ["stage_id", "pipeline_id", "run"], "left_semi").select("run"))
        failed = {k for k, info in enumerate(infos) if info.failed_top} | {r.run for r in at_fault.distinct().collect()}
        while True:
            bad = self._count_bad(suspects, parents, failed, len(infos))
            first = next((k for k, n in enumerate(bad) if n and k not in failed), None)
            if first is None:
                return bad
            failed.add(first)

    def _count_bad(self, suspects: DataFrame, parents: DataFrame, failed: set[int], n_runs: int) -> list[int]:
        """``_bad_values`` if exactly the runs ``failed`` fail."""
        marks = per_run(self.spark, [(k, k in failed) for k in range(n_runs)], "run int, failed boolean")
        seen = views(suspects.join(marks, "run"), ["kind", "id"], ["stage_id", "pipeline_id", "bad_values"], n_runs).where("bad_values > 0")
        known = views(parents.join(marks, "run"), ["stage_id"], ["pipeline_id"], n_runs)
        counted = seen.where("kind <> 'raw_deals'").select("begin", "end", "bad_values").union(
            overlapping(seen.where("kind = 'raw_deals'"), known, ["stage_id", "pipeline_id"]).select("begin", "end", "bad_values"))
        change = counted.select(F.explode(F.array(F.struct(F.col("begin").alias("run"), F.col("bad_values").alias("n")),
                                                  F.struct(F.col("end").alias("run"), (-F.col("bad_values")).alias("n")))).alias("c"))
        steps = {r.run: r.n for r in change.groupBy("c.run").agg(F.sum("c.n").alias("n")).collect()}  # one row per run
        bad, total = [], 0
        for k in range(n_runs):
            total += steps.get(k, 0)
            bad.append(total)
        return bad

    def _write_state(self, infos: list[RunInfo], good: list[int], arrivals: DataFrame, deal_rows: DataFrame, out: str) -> dict[int, dict]:
        """Write the tables as of the last good run; returns what each good run received, by resource."""
        spark, store = self.spark, self.store
        runs = per_run(spark, [(old, new, infos[old].run_at) for new, old in enumerate(good)], "old int, new int, run_at timestamp")
        renumbered = lambda df: df.withColumnRenamed("run", "old").join(runs.select("old", F.col("new").alias("run")), "old").drop("old")
        stored = renumbered(arrivals)

        latest = with_raw_columns(merge.last_arrival(stored, ["kind", "id"], ["run"], ["item", "synced_at", "pipeline_id"]))
        known = written(spark, stored.where(F.col("kind").isin("raw_products", "raw_contacts", *REFERENCES.values())).groupBy("kind", "id").agg(
            F.min("run").alias("since")), "known-keys")
        products = known.where("kind = 'raw_products'").select(F.col("id").alias("product_id"), F.col("since").alias("stored_since"))
        listed = self.landing.records.where("resource = 'product_deals' and id is not null").groupBy(
            "run_at", F.col("scope_id").alias("product_id"), F.col("id").alias("deal_id")).agg(F.count(F.lit(1)).alias("n"))
        listed = written(spark, listed.join(runs.select("run_at", F.col("new").alias("run")), "run_at").join(products, "product_id").where(
            "run >= stored_since"), "listed-pairs")
        last = F.col("run") == len(good) - 1
        pairs = conform(listed.where(last).withColumn("synced_at", F.col("run_at")), RAW_SCHEMA, "raw_deal_products")
        conform(latest.withColumnRenamed("kind", "table"), RAW_SCHEMA).unionByName(pairs).write.partitionBy("table").parquet(f"{out}/raw")
        dimensions({t: store.raw(out, t) for t in (*SNAPSHOT_TABLES.values(), "raw_pipeline_stages")}).write.partitionBy(
            "table").parquet(f"{out}/dims")

        deal_rows = renumbered(deal_rows)
        versions = self._deal_versions(deal_rows, stored, known, len(good))
        conform(versions.join(runs.select(F.col("new").alias("run"), F.col("run_at").alias("valid_from")), "run"), VERSION_SCHEMA).write.parquet(
            f"{out}/deal_versions")
        versions = spark.read.schema(VERSION_SCHEMA).parquet(f"{out}/deal_versions")
        conform(merge.last_arrival(versions, ["id"], ["valid_from"]), DEAL_SCHEMA).write.parquet(f"{out}/deals")

        # A pair is stored by the first run that lists it while its deal is in the fact.
        in_fact = versions.groupBy(F.col("id").alias("deal_id")).agg(F.min("valid_from").alias("in_fact_since"))
        bridge = written(spark, listed.join(in_fact, "deal_id").where("run_at >= in_fact_since").groupBy("deal_id", "product_id").agg(
            F.min("run_at").alias("run_at")), "stored-pairs")
        bridge.select("deal_id", "product_id").write.parquet(f"{out}/deal_products")

        rows = [changes.keyed_rows(versions, "deals", F.col("valid_from").alias("run_at")), changes.keyed_pairs(bridge, "deal_products", "run_at")]
        for kind, normalized in DIMENSIONS.items():
            rows.append(changes.keyed_rows(normalized(_of_kind(stored, kind).withColumn("id", F.struct("id", F.col("synced_at").alias("run_at")))).withColumns(
                {"run_at": F.col("id.run_at"), "id": F.col("id.id")}), kind.removeprefix("raw_"), "run_at"))
        first_runs = in_fact.join(runs, F.col("in_fact_since") == F.col("run_at")).select(F.col("deal_id").alias("id"), F.col("new").alias("in_fact"))
        contacts = self._contact_changes(deal_rows, first_runs, known, len(good)).join(
            runs.select(F.col("new").alias("run"), "run_at"), "run")
        changes.from_versions(reduce(DataFrame.unionByName, rows)).unionByName(changes.described(contacts)).write.parquet(f"{out}/table_changes")

        stages = self.landing.stage_fanout.groupBy("run_at", "pipeline_id").agg(F.count(F.lit(1)).alias("n")).join(
            runs.select("run_at", F.col("new").alias("run")), "run_at")
        children = written(spark, stages.select("run", F.lit("stages").alias("resource"), F.col("pipeline_id").alias("parent_id"), "n").union(
            listed.groupBy("run", "product_id").agg(F.sum("n").alias("n")).select("run", F.lit("product_deals"), "product_id", "n")), "children")
        children.where(last).select("resource", "parent_id", F.col("n").alias("n_records")).write.parquet(f"{out}/child_records")
        received = {old: infos[old].received | {"stages": 0, "product_deals": 0} for old in good}
        for row in children.groupBy("run", "resource").agg(F.sum("n").alias("n")).collect():  # two rows per run
            received[good[row.run]][row.resource] = row.n
        return received

    def _deal_versions(self, deal_rows: DataFrame, stored: DataFrame, known: DataFrame, n_runs: int) -> DataFrame:
        """Every version of each deal in the fact, with the number of the ``run`` that brought it."""
        received = version_spans(deal_rows, ["id"], [c for c in deal_rows.columns if c not in ("id", "run", "contacts")], n_runs)
        parents = version_spans(stored.where("kind = 'raw_pipeline_stages'").select(
            F.col("id").alias("stage_id"), "run", "pipeline_id"), ["stage_id"], ["pipeline_id"], n_runs)
        admitted = overlapping(received.where("complete"), parents, ["stage_id", "pipeline_id"])
        for column, kind in REFERENCES.items():
            keys = known.where(F.col("kind") == kind).select(F.col("id").alias(column), F.col("since").alias(f"{column}_since"))
            admitted = admitted.join(keys, column, "left")
        since = [F.col(f"{column}_since") for column in REFERENCES]
        # A row can change when its span begins and when a record that it refers to becomes known.
        moments = F.array_distinct(F.filter(F.array("begin", *since), lambda at: (at >= F.col("begin")) & (at < F.col("end"))))
        at = admitted.withColumn("run", F.explode(moments))
        rows = at.select("id", "run", *(_once_known(c) if c in REFERENCES else F.col(c) for c in DEAL_COLS[1:]), F.lit(0).alias("bad_values"))
        return version_spans(rows, ["id"], [*DEAL_COLS[1:], "bad_values"], n_runs).withColumnRenamed("begin", "run").drop("end")

    def _contact_changes(self, deal_rows: DataFrame, in_fact: DataFrame, known: DataFrame, n_runs: int) -> DataFrame:
        """Pairs of deal and contact that appear or go, with the number of the ``run``.

        A pair holds while the deal's newest record names the contact, from the run on
        in which both are stored.
        """
        since = known.where("kind = 'raw_contacts'").select(F.col("id").alias("contact_id"), "since")
        spans = version_spans(deal_rows, ["id"], ["contacts"], n_runs).join(in_fact, "id").withColumn("contact_id", F.explode("contacts"))
        spans = spans.join(since, "contact_id").select(
            F.col("id").alias("deal_id"), "contact_id", F.greatest("begin", "in_fact", "since").alias("begin"), "end").where("begin < end")
        order = Window.partitionBy("deal_id", "contact_id").orderBy("begin")
        edges = spans.withColumns({"appears": ~F.col("begin").eqNullSafe(F.lag("end").over(order)),
                                   "goes": ~F.col("end").eqNullSafe(F.lead("begin").over(order)) & (F.col("end") < n_runs)})
        events = edges.select("deal_id", "contact_id", F.explode(F.array_compact(F.array(
            F.when(F.col("appears"), F.struct(F.col("begin").alias("run"), F.lit(True).alias("is_new"))),
            F.when(F.col("goes"), F.struct(F.col("end").alias("run"), F.lit(False).alias("is_new")))))).alias("e")).select("deal_id", "contact_id", "e.*")
        rows = changes.keyed_pairs(events, "deal_contacts", "run", "is_new")
        return rows.withColumns({"values": F.when(F.col("is_new"), F.col("values")), "previous": F.when(~F.col("is_new"), F.col("values"))})

    def _bounds(self, rows: list[dict]) -> list[dict]:
        """What each run had to ask the API for, and the bound that follows from it."""
        runs = self.spark.createDataFrame([(row["run_at"],) for row in rows], "run_at timestamp")
        seeded = {r.run_at: r.last_ok for r in runlog.cursor_as_of(runs, self.store.seed_log()).collect()}
        cursors, latest = [], None
        for row in rows:
            at = row["run_at"]
            cursors.append((at, max(filter(None, (seeded[at], latest)), default=None), row["status"] == "ok"))
            latest = at if row["status"] == "ok" else latest
        table = self.spark.createDataFrame(cursors, "run_at timestamp, last_ok timestamp, ok boolean").orderBy("run_at")
        since = changed_since(F.col("last_ok"))
        return [r.asDict() for r in table.select(won_cutoff(F.col("run_at")).alias("cutoff"), since.alias("since"), F.when(
            F.col("ok"), changed_since(F.col("run_at"))).otherwise(since).alias("next_since")).collect()]


def _once_known(column: str) -> Column:
    """A reference, or NULL as long as no run has stored the record it names."""
    return F.when(F.col(f"{column}_since") <= F.col("run"), F.col(column)).alias(column)
