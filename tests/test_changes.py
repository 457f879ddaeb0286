"""Changes that runs make to the normalized tables, against plain Python and against the tables themselves."""

from __future__ import annotations

import os

import brute
import pytest
from conftest import pages_df
from test_replay import NAMES, made_up_runs

from crmforge.operators import normalize
from crmforge.plans.landing import Landing
from crmforge.plans.replay import Replay
from crmforge.plans.store import DEAL_COLS, DIM_TABLES, Store
from crmforge.plans.sync import SyncRunner


def normalized(state):
    """Every normalized row of a plain-Python state by table and key."""
    raw = state.raw
    pipelines = brute.norm_pipelines(raw["pipelines"])[0]
    tables = {"users": brute.norm_users(raw["users"])[0], "pipelines": pipelines, "contacts": brute.norm_contacts(raw["contacts"]),
              "pipeline_stages": brute.norm_stages(raw["stages"], pipelines)[0], "deals": state.deals,
              **{name: brute.norm_named(raw[name]) for name in ("products", "sources", "campaigns", "organizations")}}
    rows = {(table, key, None): row for table, found in tables.items() for key, row in found.items()}
    pairs = {"deal_products": state.deal_products, "deal_contacts": state.contacts_bridge}
    return rows | {(table, *pair): {} for table, found in pairs.items() for pair in found}


def expected(pages):
    changes, before = [], {}
    for run in brute.runs_of(pages):
        state, log = brute.apply_runs([p for p in pages if brute.naive(p["run_at"]) <= run])
        if log[-1][1] != "ok":
            continue
        now = normalized(state)
        for key in before.keys() | now.keys():
            old, new = before.get(key), now.get(key)
            if old != new:
                kind = "insert" if old is None else "delete" if new is None else "update"
                changes.append((run, *key, kind, sorted(c for c in new if new[c] != old[c]) if kind == "update" else []))
        before = now
    return sorted(map(str, changes))


def found(store):
    rows = store.table_changes().select("run_at", "table_name", "id", "other_id", "change", "fields").collect()
    return sorted(str(tuple(r)) for r in rows)


def assert_following_gives_the_tables(store):
    """The last change of each key leads to the current tables."""
    state, latest = store.current_state(), {}
    for r in sorted(store.table_changes().collect(), key=lambda r: r.run_at):
        latest[r.table_name, r.id, r.other_id] = r["values"]
    tables = {"deals": (store.deals(state), DEAL_COLS)} | {name: (store.dim(state, name), cols) for name, cols in DIM_TABLES.items()}
    for name, (df, cols) in tables.items():
        followed = {key: tuple(row[c] for c in cols[1:]) for (table, key, _), row in latest.items() if table == name and row is not None}
        assert followed == {r.id: tuple(r)[1:] for r in df.select(cols).collect()}, name
    for name in ("deal_products", "deal_contacts"):
        assert {key[1:] for key, row in latest.items() if key[0] == name and row is not None} == set(map(tuple, store.table(state, name).collect()))


@pytest.fixture(scope="module")
def odd_pages(data_root):
    return os.path.join(data_root, "odd")


def test_made_up_runs(spark, tmp_path):
    rows, store = made_up_runs(), Store(spark, str(tmp_path))
    Replay(store, Landing(pages_df(spark, rows))).apply_history()
    assert found(store) == expected([dict(zip(NAMES, row)) for row in rows])
    assert_following_gives_the_tables(store)


def test_landed_table_at_once(spark, tmp_path, odd_pages):
    store = Store(spark, str(tmp_path))
    Replay(store, Landing(spark.read.parquet(f"{odd_pages}/api_pages.parquet"))).apply_history()
    assert found(store) == expected(brute.load(odd_pages, "api_pages"))
    assert_following_gives_the_tables(store)


def test_landed_table_run_by_run(spark, tmp_path, odd_pages):
    """Also: metrics kept by differences equal those recomputed from all deals, after every run."""
    store = Store(spark, str(tmp_path))
    runner = SyncRunner(store, Landing(spark.read.parquet(f"{odd_pages}/api_pages.parquet")))
    runner.apply_pending()
    changes = found(store)
    assert changes == expected(brute.load(odd_pages, "api_pages"))
    states = [r["state"] for r in store.applied() if r["state"]]
    assert states
    for state in states:
        again = normalize.deal_metrics(store.deals(state))
        assert sorted(map(str, store.table(state, "deal_metrics").collect())) == sorted(map(str, again.collect()))
    runner.apply_pending(since=store.applied()[-1]["run_at"])
    assert found(store) == changes  # a run applied again adds nothing
