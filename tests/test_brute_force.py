"""Jobs compared with the plain-Python statement of the rules in ``brute``."""

from __future__ import annotations

import json
import os
from decimal import Decimal

import pytest

import brute
from crmforge import jobs

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, data_root):
    folder = os.path.join(data_root, request.param)
    pages = brute.load(folder, "api_pages")
    return folder, pages, brute.chains(pages), brute.runs_of(pages)


def by_id(df, key="id"):
    return {r[key]: r.asDict() for r in df.collect()}


def test_raw_deals(spark, case):
    folder, pages, ch, runs = case
    want = brute.raw_deals(ch, runs)
    got = by_id(jobs.raw_deals(spark, folder))
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert json.loads(g["payload"]) == w["payload"], k
        for c in ("synced_at", "updated_at", "status", "pipeline_id", "stage_id", "owner_id"):
            assert g[c] == w[c], (k, c, g[c], w[c])


def test_raw_stages_and_dimensions(spark, case):
    folder, pages, ch, runs = case
    raw_st = brute.raw_stages(ch, runs)
    got = by_id(jobs.raw_funnel_stages(spark, folder))
    assert {k: (v["pipeline_id"], v["synced_at"]) for k, v in got.items()} == \
           {k: (v["pipeline_id"], v["synced_at"]) for k, v in raw_st.items()}
    pipelines, _ = brute.norm_pipelines(brute.raw_simple(ch, runs, "pipelines"))
    assert by_id(jobs.normalize_funnels(spark, folder)) == pipelines
    stages, _ = brute.norm_stages(raw_st, pipelines)
    assert by_id(jobs.normalize_funnel_stages(spark, folder)) == stages
    users, _ = brute.norm_users(brute.raw_simple(ch, runs, "users"))
    assert by_id(jobs.normalize_users(spark, folder)) == users
    contacts = brute.norm_contacts(brute.raw_simple(ch, runs, "contacts"))
    assert by_id(jobs.normalize_contacts(spark, folder)) == contacts


def landed_fact(ch, runs):
    raw = brute.raw_deals(ch, runs)
    pipelines, _ = brute.norm_pipelines(brute.raw_simple(ch, runs, "pipelines"))
    stages, _ = brute.norm_stages(brute.raw_stages(ch, runs), pipelines)
    users, _ = brute.norm_users(brute.raw_simple(ch, runs, "users"))
    named = {r: brute.norm_named(brute.raw_simple(ch, runs, r))
             for r in ("sources", "campaigns", "organizations", "products")}
    fact = {}
    for k, r in raw.items():
        if brute.admitted(r["payload"], stages):
            fact[k], _ = brute.norm_deal(k, r["payload"], users, named["sources"],
                                         named["campaigns"], named["organizations"])
    return raw, fact, named


def test_normalize_deals_and_contacts(spark, case):
    folder, pages, ch, runs = case
    raw, fact, _ = landed_fact(ch, runs)
    assert by_id(jobs.normalize_deals(spark, folder)) == fact
    contacts = brute.norm_contacts(brute.raw_simple(ch, runs, "contacts"))
    want = {(k, c) for k, r in raw.items() if k in fact
            for c in brute.contact_ids(r["payload"]) if c in contacts}
    got = {(r.deal_id, r.contact_id) for r in jobs.normalize_deal_contacts(spark, folder).collect()}
    assert got == want


def test_metrics(spark, case):
    folder, pages, ch, runs = case
    _, fact, _ = landed_fact(ch, runs)
    want = {}
    for r in fact.values():
        key = (r["pipeline_id"], r["stage_id"], r["status"])
        n, total = want.get(key, (0, None))
        amount = r["amount"]
        want[key] = (n + 1, total if amount is None else (amount if total is None else total + amount))
    got = {(r.pipeline_id, r.stage_id, r.status): (r.n_deals, r.total_amount)
           for r in jobs.deal_metrics_refresh(spark, folder).collect()}
    assert got == want


def test_incremental_sync(spark, case):
    folder, pages, ch, runs = case
    state, log = brute.apply_runs(pages)
    assert by_id(jobs.incremental_sync(spark, folder)) == state.deals
    audit = {r.run_at: (r.status, list(r.failed_top), r.bad_values)
             for r in jobs.run_audit(spark, folder).collect()}
    assert audit == {run: (status, failed, bad) for run, status, failed, bad in log}
    got = {(r.deal_id, r.product_id) for r in jobs.sync_deal_products(spark, folder).collect()}
    assert got == state.deal_products
    amounts = [d["amount"] for d in state.deals.values() if d["amount"] is not None]
    assert all(isinstance(a, Decimal) for a in amounts)
