"""Two sync runs over hand-built pages, checking the rules that are easy to get wrong.

All records below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from crmforge.plans.landing import Landing
from crmforge.plans.store import Store
from crmforge.plans.sync import SyncRunner
from crmforge.session import new_work_dir

from conftest import page, pages_df, rows_by, ts

RUN1 = "2024-06-01T12:00:00Z"
RUN2 = "2024-06-01T12:05:00Z"

BASE = {"status": "ongoing", "pipeline_id": "p1", "stage_id": "s1",
        "created_at": "2024-05-01T00:00:00Z", "updated_at": "2024-05-02T00:00:00Z"}


def deal(id_, drop=(), **changes):
    d = {"id": id_, **BASE}
    for k in drop:
        d.pop(k, None)
    d.update(changes)
    return d


def snapshots(run, users, contacts, pipelines, stages_by_pipeline, products=("x1", "x2")):
    rows = [
        page(run, "users", users),
        page(run, "products", [{"id": p, "name": p.upper()} for p in products]),
        page(run, "sources", [{"id": "src1", "name": "Site"}], bare=True),
        page(run, "campaigns", [{"id": "cam1", "name": "Spring"}]),
        page(run, "organizations", [{"id": "org1", "name": " Org "}]),
        page(run, "contacts", contacts),
        page(run, "pipelines", pipelines),
    ]
    for pid, stages in stages_by_pipeline.items():
        rows.append(page(run, "stages", stages, scope=pid))
    return rows


def run1_pages():
    users = [{"id": "u1", "name": "A", "active": True}, {"id": "u2", "name": "B", "is_active": "off"},
             {"id": "u3", "active": None}, {"id": "u4", "active": False, "is_active": "junk"}]
    contacts = [{"id": "c1", "name": "", "job_title": ""}, {"id": "c2", "job_title": " "}, {"id": "7"}]
    pipelines = [{"id": "p1", "order": 2}, {"id": "p2"}]
    stages = {"p1": [{"id": "s1", "order": 0, "step_id": 5}, {"id": "s2", "step_id": "3"}],
              "p2": [{"id": "s3", "index": 7, "pipeline_id": "p1"}]}
    rows = snapshots(RUN1, users, contacts, pipelines, stages)
    won = [deal("d13", status="won")]
    ongoing = [
        deal("d1", owner_id="u2", total_price=0, amount=9),
        deal("d2", user_id="", user={"id": "u1"}),
        deal("d3", drop=["pipeline_id"], pipeline={"id": "p1"}),
        deal("d4", drop=["stage_id"], deal_stage_id="s1"),
        deal("d5", closed_at="", win_time="2024-05-02T00:00:00Z", total_price="", amount=5),
        deal("d6", win_time="2024-05-02T10:00:00-03:00", amount=12345678.9),
        deal("d7", owner_id="u9", user_id="u1", source_id="src9", campaign_id="cam1"),
        deal("d8", stage_id="s3", total_price="junk"),
        deal("d9", created_at=""),
        deal("d10", contact_ids=["c1", "c1", "c2", 7, None, "ghost"]),
        deal("d11", contact_ids="c1"),
        deal("d12", stage_id="s9"),
        deal("d13"),
        deal("d14", name="first"), deal("d14", name="second"),
    ]
    rows += [page(RUN1, "deals_won", won), page(RUN1, "deals_ongoing", ongoing)]
    rows += [page(RUN1, "product_deals", [{"id": "d1"}, {"id": "d1"}, {"id": "d3"}, {}], scope="x1"),
             page(RUN1, "product_deals", [{"id": "d2"}], scope="x2")]
    return rows


def run2_pages():
    users = [{"id": "u1", "name": "A", "active": True}, {"id": "u9", "name": "Nine"}]
    contacts = [{"id": "c2", "job_title": " "}]
    pipelines = [{"id": "p1", "order": 2}, {"id": "p2"}]
    stages = {"p1": [{"id": "s1", "order": 0}, {"id": "s9", "order": 9}],
              "p2": [{"id": "s3", "index": 7}]}
    rows = snapshots(RUN2, users, contacts, pipelines, stages)
    ongoing = [deal("d1", updated_at="2024-04-01T00:00:00Z", total_price=4),
               deal("d10", stage_id="gone", name="new", contact_ids=["c2"])]
    rows += [page(RUN2, "deals_won", []), page(RUN2, "deals_ongoing", ongoing)]
    rows += [page(RUN2, "product_deals", [], scope="x1"),
             page(RUN2, "product_deals", [{"id": "d5"}], scope="x2", last=False),
             page(RUN2, "product_deals", None, scope="x2", page_no=2, error="HTTP 500")]
    return rows


def apply(spark, rows, only_first=False):
    store = Store(spark, new_work_dir(spark, "golden"))
    SyncRunner(store, Landing(pages_df(spark, rows))).apply_pending(only_first=only_first)
    return store


@pytest.fixture(scope="module")
def after_run1(spark):
    return apply(spark, run1_pages())


@pytest.fixture(scope="module")
def after_run2(spark):
    return apply(spark, run1_pages() + run2_pages())


def test_run1_dimensions(after_run1):
    s = after_run1
    state = s.current_state()
    users = rows_by(s.dim(state, "users"))
    assert users["u1"]["is_active"] is True
    assert users["u2"]["is_active"] is False
    assert users["u3"]["is_active"] is True and users["u3"]["name"] is None
    assert users["u4"]["is_active"] is False
    pipes = rows_by(s.dim(state, "pipelines"))
    assert (pipes["p1"]["position"], pipes["p2"]["position"]) == (2, 0)
    stages = rows_by(s.dim(state, "pipeline_stages"))
    assert (stages["s1"]["position"], stages["s2"]["position"]) == (0, 3)
    assert stages["s3"]["pipeline_id"] == "p2" and stages["s3"]["position"] == 7
    contacts = rows_by(s.dim(state, "contacts"))
    assert contacts["c1"]["name"] == "" and contacts["c1"]["job_title"] is None
    assert contacts["c2"]["job_title"] == " " and contacts["7"]["job_title"] is None
    orgs = rows_by(s.dim(state, "organizations"))
    assert orgs["org1"]["name"] == " Org "


def test_run1_deals(after_run1):
    s = after_run1
    state = s.current_state()
    deals = rows_by(s.deals(state))
    assert sorted(deals) == sorted(["d1", "d2", "d5", "d6", "d7", "d10", "d11", "d13", "d14"])
    assert deals["d1"]["owner_id"] == "u2" and deals["d1"]["amount"] == Decimal("0")
    assert deals["d2"]["owner_id"] is None
    assert deals["d5"]["won_at"] is None and deals["d5"]["amount"] is None
    assert deals["d6"]["won_at"] == dt.datetime(2024, 5, 2, 13, 0)
    assert deals["d6"]["amount"] == Decimal("12345678.900000")
    assert deals["d7"]["owner_id"] is None and deals["d7"]["source_id"] is None
    assert deals["d7"]["campaign_id"] == "cam1"
    assert deals["d13"]["status"] == "ongoing"
    assert deals["d14"]["name"] == "second"
    raw = rows_by(s.raw(state, "raw_deals"))
    assert raw["d1"]["owner_id"] is None
    assert raw["d2"]["owner_id"] == "u1"
    assert raw["d3"]["pipeline_id"] == "p1"
    assert raw["d4"]["stage_id"] == "s1"


def test_run1_bridges(after_run1):
    s = after_run1
    state = s.current_state()
    contacts = {(r.deal_id, r.contact_id) for r in s.table(state, "deal_contacts").collect()}
    assert {c for d, c in contacts if d == "d10"} == {"c1", "c2", "7"}
    assert not any(d == "d11" for d, _ in contacts)
    pairs = {(r.deal_id, r.product_id) for r in s.table(state, "deal_products").collect()}
    assert pairs == {("d1", "x1"), ("d2", "x2")}


def test_run2_history(after_run2):
    s = after_run2
    state = s.current_state()
    log = [r.asDict() for r in s.effective_journal().orderBy("run_at").collect()]
    assert [r["status"] for r in log] == ["ok", "ok"]
    assert log[1]["failed_children"] == 1
    deals = rows_by(s.deals(state))
    assert deals["d1"]["amount"] == Decimal("4")
    assert deals["d2"]["status"] == "ongoing"
    assert deals["d7"]["owner_id"] == "u9"
    assert "d12" in deals
    assert deals["d10"]["name"] is None or deals["d10"]["name"] != "new"
    contacts = {(r.deal_id, r.contact_id) for r in s.table(state, "deal_contacts").collect()}
    assert {c for d, c in contacts if d == "d10"} == {"c2"}
    raw_pairs = {(r.deal_id, r.product_id) for r in s.raw(state, "raw_deal_products").collect()}
    assert ("d1", "x1") not in raw_pairs and ("d5", "x2") not in raw_pairs
    pairs = {(r.deal_id, r.product_id) for r in s.table(state, "deal_products").collect()}
    assert ("d1", "x1") in pairs and ("d5", "x2") not in pairs


def test_failed_run_publishes_nothing(spark):
    bad = run1_pages() + snapshots(RUN2, [{"id": "u1"}], [{"id": "c2"}], [{"id": "p1"}], {"p1": []})
    bad += [page(RUN2, "deals_won", []),
            page(RUN2, "deals_ongoing", [deal("d1", total_price="1,5")])]
    s = apply(spark, bad)
    log = [r.asDict() for r in s.effective_journal().orderBy("run_at").collect()]
    assert [r["status"] for r in log] == ["ok", "error"]
    assert log[1]["bad_values"] == 1 and log[1]["error_message"]
    assert s.current_state() == log[0]["state"]
    assert rows_by(s.deals(s.current_state()))["d1"]["amount"] == Decimal("0")


def test_user_without_id_fails_run(spark):
    rows = [r for r in run1_pages() if r[1] != "users"]
    rows.append(page(RUN1, "users", [{"id": "u1", "active": True}, {"name": "no id"}]))
    s = apply(spark, rows)
    log = s.effective_journal().collect()
    assert log[0]["status"] == "error" and log[0]["failed_top"] == ["users"]
    assert s.current_state() is None


def test_stage_without_id_skips_only_its_pipeline(spark):
    rows = [r for r in run1_pages() if not (r[1] == "stages" and r[2] == "p2")]
    rows.append(page(RUN1, "stages", [{"id": "s3"}, {"name": "no id"}], scope="p2"))
    s = apply(spark, rows)
    state = s.current_state()
    assert s.effective_journal().first()["status"] == "ok"
    assert "p2" in rows_by(s.dim(state, "pipelines"))
    assert "s3" not in rows_by(s.dim(state, "pipeline_stages"))


def test_replay_changes_nothing(spark, after_run2):
    before = after_run2.effective_journal().count()
    SyncRunner(after_run2, Landing(pages_df(spark, run1_pages() + run2_pages()))).apply_pending()
    assert after_run2.effective_journal().count() == before
    assert after_run2.journal().count() == before


def test_log_keeps_seed_rows(spark):
    s = Store(spark, new_work_dir(spark, "seeded"))
    seed = spark.createDataFrame([("backfill", ts("2024-05-01T00:00:00Z"), "error", "x\ny")],
                                 "source string, last_synced_at timestamp, status string, "
                                 "error_message string")
    s.seed(seed)
    SyncRunner(s, Landing(pages_df(spark, run1_pages()))).apply_pending()
    log = s.sync_log().orderBy("last_synced_at").collect()
    assert [(r.source, r.status) for r in log] == [("backfill", "error"), ("worker", "ok")]
    assert log[1].last_synced_at == dt.datetime(2024, 6, 1, 12, 0)
