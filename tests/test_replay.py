"""All landed runs applied at once, against plain Python and against the same runs applied one by one."""

from __future__ import annotations

import os

import brute
import pytest
from conftest import page, pages_df, ts
from test_golden_sync import deal, run1_pages, run2_pages

from crmforge.plans.landing import Landing
from crmforge.plans.replay import Replay
from crmforge.plans.store import DEAL_COLS, Store
from crmforge.plans.sync import SyncRunner

NAMES = ["run_at", "resource", "scope_id", "page_no", "body", "error", "landed_at"]


def stored(store):
    """Every table, the log and the history as comparable rows."""
    state = store.current_state()
    tables = store.tables(state) | {"deal_metrics": store.metrics()} if state else {}
    tables |= {"log": store.sync_log(), "history": store.deal_history(), "changes": store.table_changes(),
               "journal": store.effective_journal().drop("state", "epoch")}
    return {name: sorted(map(str, df.collect())) for name, df in tables.items()}


def expected(pages):
    """Log, bridges, deals and deal versions after each run, from a plain statement of the rules."""
    runs, versions, before = brute.runs_of(pages), [], {}
    for k, run in enumerate(runs):
        state, log = brute.apply_runs([p for p in pages if brute.naive(p["run_at"]) <= run])
        if log[-1][1] == "ok":
            versions += [(run, *(row[c] for c in DEAL_COLS)) for key, row in state.deals.items() if before.get(key) != row]
            before = state.deals
    return state, log, versions


def assert_as_expected(store, pages):
    state, log, versions = expected(pages)
    at = store.current_state()
    journal = store.applied()
    assert [(r["run_at"], r["status"], r["failed_top"], r["bad_values"]) for r in journal] == log
    rows = lambda df: sorted(map(str, map(tuple, df.collect())))
    assert rows(store.deals(at)) == sorted(str(tuple(row[c] for c in DEAL_COLS)) for row in state.deals.values())
    assert rows(store.deal_history().select("valid_from", *DEAL_COLS)) == sorted(map(str, versions))
    assert rows(store.table(at, "deal_products")) == sorted(map(str, state.deal_products))
    assert rows(store.table(at, "deal_contacts")) == sorted(map(str, state.contacts_bridge))


def made_up_runs():
    """Ten runs invented for the test in which stages, owners and values come, go and fail in turn."""
    def run(minute, users, stages, deals, parents=("p1", "p2"), **changes):
        at = f"2024-06-01T12:{minute:02d}:00Z"
        rows = {"users": users, "products": [{"id": "g1"}], "sources": [], "campaigns": [], "organizations": [], "contacts": [{"id": "c1"}],
                "pipelines": [{"id": p} for p in parents], "deals_won": [], "deals_ongoing": deals} | changes
        return ([page(at, name, records) for name, records in rows.items() if records is not None]
                + [page(at, "stages", [{"id": s} for s in stages.get(p, [])], scope=p) for p in parents]
                + [page(at, "product_deals", [{"id": d["id"]} for d in deals] * 2, scope="g1")])

    def a_deal(name, stage="s1", **fields):
        return deal(name, **{"pipeline_id": "p1", "stage_id": stage, "owner_id": "u1", "contact_ids": ["c1"]} | fields)

    u = [{"id": "u1", "name": "A"}]
    return (run(0, [], {"p1": ["s1"]}, [a_deal("a"), a_deal("late", "s2", amount="R$ 1")])
            + run(5, u, {"p1": ["s1"]}, [a_deal("a"), a_deal("b")])
            + run(10, u, {"p1": ["s1", "s2"]}, [a_deal("a", amount=5)])  # the stored bad value of 'late' is admitted now
            + run(15, u, {"p1": ["s1"]}, [a_deal("a", amount=6), a_deal("b", amount="1.234,50")])
            + run(20, [{"id": "u2", "active": "maybe"}], {"p1": ["s1"]}, [a_deal("c", owner_id="u2")])
            + run(25, u, {"p2": ["s1"]}, [a_deal("a", amount=7), a_deal("c", owner_id="u2")])
            + run(30, u, {"p1": ["s1"]}, [a_deal("a", amount=7)], contacts=None)
            + run(35, u + [{"id": "u2"}], {"p1": ["s1"]}, [a_deal("a", "s2"), a_deal("late", "s2", amount=3)])
            + run(40, u, {"p1": ["s1", "s2"]}, [])
            + run(45, u, {"p1": ["s1"]}, [a_deal("b", created_at="")], deals_won=None))


def test_changing_stages_and_failing_values(spark, tmp_path):
    rows, store = made_up_runs(), Store(spark, str(tmp_path))
    Replay(store, Landing(pages_df(spark, rows))).apply_history()
    assert_as_expected(store, [dict(zip(NAMES, row)) for row in rows])
    assert [r["status"] for r in store.applied()] == ["ok", "ok", "error", "error", "error", "ok", "error", "ok", "ok", "error"]
    assert [r["bad_values"] for r in store.applied()][:5] == [0, 0, 1, 1, 1]


def test_landed_table(spark, data_root, tmp_path):
    folder, store = os.path.join(data_root, "odd"), Store(spark, str(tmp_path))
    Replay(store, Landing(spark.read.parquet(f"{folder}/api_pages.parquet"))).apply_history()
    assert_as_expected(store, brute.load(folder, "api_pages"))


@pytest.fixture(scope="module")
def one_by_one(spark, tmp_path_factory):
    """Three runs applied one by one: every table, log and version."""
    store = Store(spark, str(tmp_path_factory.mktemp("single")))
    SyncRunner(store, Landing(pages_df(spark, three_runs()))).apply_pending()
    return stored(store)


def three_runs():
    third = [(ts("2024-06-01T12:10:00Z"), *row[1:]) for row in run1_pages() if row[1] != "deals_won"]
    return run1_pages() + run2_pages() + third + [page("2024-06-01T12:10:00Z", "deals_won", [deal("d1", status="won")])]


def test_equals_single_runs(spark, tmp_path, one_by_one):
    store = Store(spark, str(tmp_path))
    Replay(store, Landing(pages_df(spark, three_runs()))).apply_history()
    at_once = stored(store)
    for name, rows in one_by_one.items():
        assert at_once[name] == rows, name


def test_runs_go_on_after_a_replay(spark, tmp_path, one_by_one):
    store = Store(spark, str(tmp_path))
    Replay(store, Landing(pages_df(spark, run1_pages() + run2_pages()))).apply_history()
    SyncRunner(store, Landing(pages_df(spark, three_runs()))).apply_pending()
    assert stored(store) == one_by_one
    # Late pages lead back into the runs that were applied at once.
    SyncRunner(store, Landing(pages_df(spark, three_runs()))).apply_pending(since=store.applied()[1]["run_at"])
    assert stored(store) == one_by_one


def test_a_new_run_reads_its_own_pages(spark, tmp_path):
    """Of earlier runs, only the product lists are parsed again."""
    store = Store(spark, str(tmp_path))
    Replay(store, Landing(pages_df(spark, run1_pages()))).apply_history()
    before = set(tmp_path.glob("landing-*"))
    SyncRunner(store, Landing(pages_df(spark, run1_pages() + run2_pages()))).apply_pending()
    parsed = [spark.read.parquet(str(path / "records")) for path in set(tmp_path.glob("landing-*")) - before]
    first = min(r["run_at"] for r in store.applied())
    assert parsed
    assert {r.resource for df in parsed for r in df.where(df.run_at == first).collect()} == {"products"}


def test_jobs_do_not_grow_with_the_runs(spark, tmp_path):
    def jobs_for(n):
        rows = [(ts(f"2024-06-{1 + k:02d}T12:00:00Z"), *r[1:]) for k in range(n) for r in run1_pages()]
        group = f"replay-{n}"
        spark.sparkContext.setJobGroup(group, group)
        Replay(Store(spark, str(tmp_path / group)), Landing(pages_df(spark, rows))).apply_history()
        spark.sparkContext.setJobGroup("", "")
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
    few, many = jobs_for(2), jobs_for(12)
    assert many <= few * 1.2


def test_a_failing_definition_of_metrics(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    Replay(store, Landing(pages_df(spark, run1_pages())), lambda tables: tables["deals"].select("no_such_column")).apply_history()
    assert [r["error_message"][:9] for r in store.applied()] == ["metrics: "]


def test_no_pages(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    assert Replay(store, Landing(pages_df(spark, []))).apply_history() == []
    assert store.current_state() is None
