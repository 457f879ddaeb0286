"""What runs leave behind: bounds, counts, versions of deals, and metrics of the caller's own."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from conftest import page, pages_df, ts
from pyspark.sql import functions as F
from test_golden_sync import RUN1, RUN2, deal, run1_pages, run2_pages, snapshots

from crmforge import jobs
from crmforge.operators.metrics import won_business
from crmforge.plans.landing import Landing
from crmforge.plans.store import Store
from crmforge.plans.sync import SyncRunner

RUN3 = "2024-06-01T12:10:00Z"


def failed_then_ok():
    """Run 1 is ok, run 2 lacks its contacts, run 3 is the second run's pages one poll later."""
    second = run2_pages()
    return (run1_pages() + [r for r in second if r[1] != "contacts"]
            + [(ts(RUN3), *r[1:]) for r in second])


def write_folder(spark, tmp_path, rows, log=()):
    pages_df(spark, rows).write.parquet(str(tmp_path / "api_pages.parquet"))
    spark.createDataFrame(list(log), "source string, last_synced_at timestamp, status string, error_message string").write.parquet(
        str(tmp_path / "sync_log.parquet"))
    return str(tmp_path)


def test_ledger(spark, tmp_path):
    log = [("worker", ts("2024-05-31T08:00:00.7Z"), "ok", None), ("worker", ts("2025-01-01T00:00:00Z"), "ok", None),
           ("backfill", ts("2024-06-01T11:00:00Z"), "ok", None)]
    rows = jobs.sync_ledger(spark, write_folder(spark, tmp_path, failed_then_ok(), log)).orderBy("run_at").collect()
    assert [r.status for r in rows] == ["ok", "error", "ok"]
    assert [r.since for r in rows] == ["2024-05-31T07:00:00Z", "2024-06-01T11:00:00Z", "2024-06-01T11:00:00Z"]
    assert [r.next_since for r in rows] == ["2024-06-01T11:00:00Z", "2024-06-01T11:00:00Z", "2024-06-01T11:10:00Z"]
    assert rows[0].cutoff == "2023-06-01T12:00:00Z"
    assert (rows[0].users, rows[0].deals_won, rows[0].deals_ongoing, rows[0].stages, rows[0].product_deals) == (4, 1, 15, 3, 4)
    assert rows[1].users is None and rows[1].stages is None
    assert (rows[2].deals_won, rows[2].product_deals) == (0, 0)  # one product lists nothing, the other's chain failed


def test_deal_versions(spark, tmp_path):
    folder = write_folder(spark, tmp_path, failed_then_ok())
    history = jobs.deal_history(spark, folder)
    spans = {}
    for r in history.orderBy("id", "valid_from").collect():
        spans.setdefault(r.id, []).append((r.valid_from, r.valid_to, r.amount))
    first, third = dt.datetime(2024, 6, 1, 12, 0), dt.datetime(2024, 6, 1, 12, 10)
    assert spans["d1"] == [(first, third, Decimal(0)), (third, None, Decimal(4))]
    assert len(spans["d7"]) == 2  # its owner became known
    assert spans["d2"] == [(first, None, None)]
    assert spans["d12"][0][0] == third
    now = jobs.incremental_sync(spark, folder)
    current = history.where("valid_to is null").select(now.columns)
    assert current.exceptAll(now).isEmpty() and now.exceptAll(current).isEmpty()


def test_own_metrics(spark, tmp_path):
    won = [deal("w1", status="won", user_id="u1", closed_at="2024-05-31T23:30:00-03:00", amount=2),
           deal("w2", status="won", user_id="u1", closed_at="2024-06-01T00:00:00Z"),
           deal("w3", status="Won", user_id="u1"), deal("w4", status="won")]
    rows = snapshots(RUN1, [{"id": "u1", "name": "A"}], [], [{"id": "p1"}], {"p1": [{"id": "s1"}]})
    rows += [page(RUN1, "deals_won", won), page(RUN1, "deals_ongoing", [])]
    store = Store(spark, str(tmp_path))
    SyncRunner(store, Landing(pages_df(spark, rows)), won_business).apply_pending()
    assert {tuple(r) for r in store.metrics().collect()} == {
        (dt.date(2024, 6, 1), "u1", "A", 2, Decimal(2)), (None, None, None, 1, None)}

    later = [(ts(RUN2), *r[1:]) for r in rows]
    SyncRunner(store, Landing(pages_df(spark, later)), lambda tables: tables["deals"].select("no_such_column")).apply_pending()
    last = store.applied()[-1]
    assert last["status"] == "error" and last["error_message"].startswith("metrics: ")
    assert store.metrics().count() == 2
    assert store.request_bounds(ts(RUN3))["since"] == dt.datetime(2024, 6, 1, 11, 0)


def test_stage_moves(spark, tmp_path):
    def run(minute, parents):
        at = f"2024-06-01T12:{minute:02d}:00Z"
        return [page(at, "pipelines", [{"id": "p1"}, {"id": "p2"}])] + [
            page(at, "stages", stages, scope=p) for p, stages in parents.items()]
    s = [{"id": "s", "pipeline_id": "p9"}]
    rows = (run(0, {"p1": s, "p2": []}) + run(5, {"p1": s, "p2": s}) + run(10, {"p1": [], "p2": []}) + run(15, {"p1": s, "p2": []})
            + run(20, {"p1": s, "p2": []}))
    moves = jobs.stage_moves(spark, write_folder(spark, tmp_path, rows)).orderBy("run_at").select(
        F.minute("from_run_at"), F.minute("run_at"), "from_pipeline_id", "to_pipeline_id").collect()
    assert [tuple(m) for m in moves] == [(0, 5, "p1", "p2"), (5, 15, "p2", "p1")]
