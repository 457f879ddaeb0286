"""Chain status, page states and record extraction over hand-built pages.

The pages below are made up for the test.
"""

from __future__ import annotations

import json

from crmforge.operators import extract
from crmforge.plans.landing import Landing
from crmforge.sources import pages as P

from conftest import page, pages_df, ts

RUN = "2024-06-01T12:00:00Z"
LATER = "2024-06-04T12:00:00Z"


def chains_of(spark, rows):
    land = Landing(pages_df(spark, rows))
    return {(r.resource, r.scope_id): r.asDict() for r in land.chains.collect()}, land


def test_chain_rules(spark):
    rows = [
        # empty first page with next, page 2 ends, stray page 3
        page(RUN, "users", [], page_no=1, last=False),
        page(RUN, "users", [{"id": "u1"}], page_no=2),
        page(RUN, "users", [{"id": "u9"}], page_no=3),
        # bare array body
        page(RUN, "sources", [{"id": "s1"}, {"id": "s2"}], bare=True),
        # last landed page still has next
        page(RUN, "contacts", [{"id": "c1"}], last=False),
        # missing page 2
        page(RUN, "campaigns", [{"id": "k1"}], page_no=1, last=False),
        page(RUN, "campaigns", [{"id": "k3"}], page_no=3),
        # failed request
        page(RUN, "products", None, error="HTTP 502"),
        # body cut off mid-JSON
        page(RUN, "organizations", body='{"data": [{"id": "o1"}', last=True),
        # two different copies of one page
        page(RUN, "pipelines", [{"id": "p1"}]),
        page(RUN, "pipelines", [{"id": "p2"}]),
        # identical copies, one landed later
        page(RUN, "deals_won", [{"id": "d1"}]),
        page(RUN, "deals_won", [{"id": "d1"}], landed_at=ts(LATER)),
        # links null, data null
        page(RUN, "deals_ongoing", body='{"data": null, "links": null}'),
        # next is an empty string
        page(RUN, "stages", body=json.dumps({"data": [{"id": "s"}], "links": {"next": ""}}), scope="p1"),
    ]
    chains, land = chains_of(spark, rows)
    assert chains[("users", None)]["status"] == "complete"
    assert chains[("users", None)]["last_page"] == 2 and chains[("users", None)]["n_records"] == 1
    assert chains[("sources", None)]["status"] == "complete"
    assert chains[("contacts", None)]["status"] == "no_last_page"
    assert chains[("campaigns", None)]["status"] == "gap"
    assert chains[("products", None)]["status"] == "error"
    assert chains[("organizations", None)]["status"] == "malformed"
    assert chains[("pipelines", None)]["status"] == "conflict"
    assert chains[("deals_won", None)]["status"] == "complete"
    assert chains[("deals_won", None)]["n_records"] == 1
    assert chains[("deals_ongoing", None)]["status"] == "complete"
    assert chains[("deals_ongoing", None)]["n_records"] == 0
    assert chains[("stages", "p1")]["status"] == "complete"

    ids = sorted(r.id for r in land.records.filter("resource = 'users'").collect())
    assert ids == ["u1"]
    states = {(r.resource, r.page_no): (r.state, r.n_copies)
              for r in P.page_states(land.summary, land.chains).collect()}
    assert states[("users", 3)] == ("after_last", 1)
    assert states[("deals_won", 1)] == ("used", 2)
    assert states[("contacts", 1)][0] == "failed_chain"


def test_unnest_keeps_every_landed_row(spark):
    rows = [page(RUN, "deals_won", [{"id": "d1"}, None, {"id": 7}]),
            page(RUN, "deals_won", [{"id": "d1"}, None, {"id": 7}]),
            page(RUN, "sources", body="not json")]
    land = Landing(pages_df(spark, rows))
    out = P.page_unnest(land.parsed).collect()
    assert len(out) == 6
    assert sorted((r.position, r.record) for r in out)[:2] == [(0, '{"id":"d1"}'), (0, '{"id":"d1"}')]
    assert sum(r.record is None for r in out) == 2
    recs = land.records.collect()
    assert sorted((r.position, r.id) for r in recs) == [(0, "d1"), (1, None), (2, "7")]


def test_fanout_and_isolation(spark):
    rows = [
        page(RUN, "pipelines", [{"id": "p1"}, {"id": "p2"}, {"id": "p3"}]),
        page(RUN, "stages", [{"id": "s1", "pipeline_id": "elsewhere"}], scope="p1"),
        page(RUN, "stages", [{"id": "s2"}, {"name": "no id"}], scope="p2"),
        page(RUN, "stages", [{"id": "s9"}], scope="p9"),
        page(RUN, "products", [{"id": "x1"}, {"id": "x2"}]),
        page(RUN, "product_deals", [{"id": "d1"}, {"id": "d1"}, {}], scope="x1"),
        page(RUN, "product_deals", [{"id": "d2"}], scope="x2", last=False),
        page(RUN, "product_deals", [{"id": "d3"}], scope="x3"),
    ]
    land = Landing(pages_df(spark, rows))
    fan = land.stage_fanout.collect()
    assert [(r.pipeline_id, r.id) for r in fan] == [("p1", "s1")]
    iso = {(r.resource, r.scope_id): r.reason
           for r in extract.fanout_isolation(land.records, land.chains).collect()}
    assert iso == {("stages", "p2"): "missing_id", ("stages", "p3"): "missing",
                   ("product_deals", "x2"): "no_last_page"}
    pairs = {(r.product_id, r.deal_id)
             for r in extract.product_deal_fanout(land.records, land.chains).collect()}
    assert pairs == {("x1", "d1")}


def test_stale_ongoing_deals(spark):
    from crmforge.operators import metrics, raw
    run2 = "2024-06-01T12:05:00Z"
    run3 = "2024-06-01T12:10:00Z"
    rows = [page(RUN, "deals_ongoing", [{"id": "d1", "status": "ongoing"},
                                        {"id": "d2", "status": "ongoing"}]),
            page(run2, "deals_ongoing", [{"id": "d1", "status": "ongoing"}]),
            page(run2, "deals_won", [{"id": "d3", "status": "won"}]),
            page(run3, "deals_ongoing", [{"id": "d1", "status": "ongoing"}]),
            page("2024-06-01T12:15:00Z", "deals_ongoing", [])]
    land = Landing(pages_df(spark, rows))
    out = metrics.stale_ongoing_deals(land.records, land.chains, raw.raw_deals(land.records)).collect()
    assert sorted((r.id, r.missing_feeds) for r in out) == [("d1", 1), ("d2", 3)]
    assert {r.id: r.last_seen for r in out}["d2"] == ts(RUN).replace(tzinfo=None)
