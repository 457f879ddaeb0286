"""The bulk export loaded on top of the synced state, and the moves of deals that follow from it."""

from __future__ import annotations

import json
import os

import brute
import pytest
from conftest import pages_df, ts
from test_golden_sync import deal, run1_pages
from test_replay import stored

from crmforge import jobs
from crmforge.operators.metrics import stage_flow
from crmforge.plans import backfill
from crmforge.plans.backfill import load_export
from crmforge.plans.landing import Landing
from crmforge.plans.replay import Replay
from crmforge.plans.store import DEAL_COLS, Store

EXPORT = "exported_at timestamp, file_name string, line_no long, record string"


def lines(spark, deals, at="2024-06-02T00:00:00Z"):
    return spark.createDataFrame([(ts(at), "a.jsonl", k, d if isinstance(d, str) else json.dumps(d)) for k, d in enumerate(deals)], EXPORT)


@pytest.fixture
def synced(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    Replay(store, Landing(pages_df(spark, run1_pages()))).apply_history()
    return store


def test_lost_deals_arrive_once(spark, synced):
    before, since = stored(synced), synced.request_bounds(ts("2024-07-01T00:00:00Z"))
    export = lines(spark, [deal("d1", status="lost", stage_id="s2", amount="12.5"), deal("new", contact_ids=["c1"]), "", "{", deal("d1"),
                           deal("d2", stage_id="nowhere")])
    assert load_export(synced, export)["status"] == "ok"
    assert synced.request_bounds(ts("2024-07-01T00:00:00Z")) == since
    after = stored(synced)
    deals = {r.id: r for r in synced.deals(synced.current_state()).collect()}
    assert (deals["d1"].status, deals["d1"].stage_id, deals["new"].status) == ("lost", "s2", "ongoing")
    assert "d2" in deals  # its newest payload is not admitted, so its row stays
    assert len(after["deals"]) == len(before["deals"]) + 1
    assert [tuple(r) for r in synced.sync_log().where("source = 'backfill'").select("status", "error_message").collect()] == [("ok", None)]
    assert sorted(r.reason for r in spark.read.parquet(f"{synced.current_state()}/rejected_lines").collect()) == ["empty", "repeat", "unparseable"]
    assert ("new", "c1") in {tuple(r) for r in synced.table(synced.current_state(), "deal_contacts").collect()}

    moves = {tuple(r) for r in stage_flow(synced.deal_history()).collect()}
    assert [m[:7] for m in moves] == [("p1", "s1", "ongoing", "p1", "s2", "lost", 1)]

    assert load_export(synced, export) is None
    load_export(synced, export, loaded_at=ts("2024-06-03T00:00:00Z").replace(tzinfo=None))
    again = stored(synced)  # raw deals carry the time of the second load, and the log has a row for it
    stamped = ("log", "journal", "raw_deals")
    assert {k: v for k, v in again.items() if k not in stamped} == {k: v for k, v in after.items() if k not in stamped}


def test_fact_rows_need_no_parsing(spark, synced, monkeypatch):
    plans, written = {}, backfill.written

    def noted(session, df, purpose):
        plans[purpose] = df._jdf.queryExecution().optimizedPlan().toString()
        return written(session, df, purpose)

    monkeypatch.setattr(backfill, "written", noted)
    assert load_export(synced, lines(spark, [deal("new")]))["status"] == "ok"
    assert [purpose for purpose, plan in plans.items() if "from_json(" in plan] == ["export-lines"]


def test_a_bad_value_changes_no_table(spark, synced):
    before = stored(synced)
    row = load_export(synced, lines(spark, [deal("d1", status="lost"), deal("new", amount="1.234,50")]))
    assert (row["status"], row["bad_values"]) == ("error", 1)
    after = stored(synced)
    assert {k: v for k, v in after.items() if k not in ("log", "journal")} == {k: v for k, v in before.items() if k not in ("log", "journal")}
    assert len(after["log"]) == len(before["log"]) + 1


def test_equals_the_rules(spark, data_root):
    folder = os.path.join(data_root, "odd")
    state, _ = brute.apply_runs(brute.load(folder, "api_pages"))
    export = {}
    for line in sorted(brute.load(folder, "deal_export"), key=lambda r: (r["file_name"], r["line_no"])):
        record = brute.parse(line["record"])
        if isinstance(record, dict) and record.get("id") is not None:
            export.setdefault(brute.text(record["id"]), {"payload": record})
    users, sources, campaigns, organizations = (state.raw[t] for t in ("users", "sources", "campaigns", "organizations"))
    stages, _ = brute.norm_stages(state.raw["stages"], state.raw["pipelines"])
    deals, bad = dict(state.deals), 0
    for key, row in (state.raw["deals"] | export).items():
        if brute.admitted(row["payload"], stages):
            deals[key], wrong = brute.norm_deal(key, row["payload"], users, sources, campaigns, organizations)
            bad += wrong
    got = sorted(str(tuple(r)) for r in jobs.export_backfill(spark, folder).select(DEAL_COLS).collect())
    assert got == sorted(str(tuple(row[c] for c in DEAL_COLS)) for row in (state.deals if bad else deals).values())
