"""Distinct records over spans of runs, against sets of ids."""

from __future__ import annotations

import datetime as dt
import os

import brute
from conftest import page, pages_df

from crmforge import jobs
from crmforge.operators.spans import SeenRecords


def exact(pages):
    """Distinct ids per run and resource of the last day, week and all runs."""
    chains, runs, shown = brute.chains(pages), brute.runs_of(pages), {}
    for resource in {p["resource"] for p in pages}:
        for run in runs:
            scopes = {p["scope_id"] for p in pages if p["resource"] == resource and brute.naive(p["run_at"]) == run}
            shown[run, resource] = {r["id"] for s in scopes for r in brute.records(chains, run, resource, s) if r["id"] is not None}
    def span(run, resource, days):
        return len(set().union(*(ids for (at, res), ids in shown.items() if res == resource and run - dt.timedelta(days) < at <= run)))
    rows = {(run, resource): tuple(span(run, resource, days) for days in (1, 7, 9999)) for run, resource in shown}
    return {key: counts for key, counts in rows.items() if counts[-1]}


def check(got, expected):
    got = {(r.run_at, r.resource): (r.last_day, r.last_week, r.total) for r in got.collect()}
    assert got.keys() == expected.keys()
    for key, counts in expected.items():
        assert all(abs(g - n) <= 0.05 * n for g, n in zip(got[key], counts)), (key, got[key], counts)


def test_landed_table(spark, data_root):
    folder = os.path.join(data_root, "odd")
    check(jobs.distinct_over_spans(spark, folder), exact(brute.load(folder, "api_pages")))


def test_late_pages_and_old_bodies(spark, tmp_path):
    """Runs made up for the test; the span of a day begins after the same clock time a day before."""
    ids = lambda *ranges: [{"id": f"c{k}"} for r in ranges for k in r]
    times = ["2024-06-01T12:00:00Z", "2024-06-02T12:00:00Z", "2024-06-02T12:00:01Z", "2024-06-08T12:00:00Z", "2024-06-20T00:00:00Z"]
    rows = [page(times[0], "contacts", ids(range(3000))), page(times[1], "contacts", ids(range(2000, 5000))),
            page(times[2], "users", ids(range(3))), page(times[3], "contacts", ids(range(5000, 5010)), last=False)]
    late = [page(times[3], "contacts", ids(range(5000, 5020)), page_no=2), page(times[4], "contacts", [])]
    names = ["run_at", "resource", "scope_id", "page_no", "body", "error", "landed_at"]
    seen = SeenRecords(spark, f"{tmp_path}/seen")
    seen.update(pages_df(spark, rows))
    check(seen.over_spans(), exact([dict(zip(names, r)) for r in rows]))

    # Without their bodies the first pages could not be counted again.
    emptied = [(*r[:4], None, *r[5:]) for r in rows[:3]]
    seen.update(pages_df(spark, emptied + rows[3:] + late))
    expected = exact([dict(zip(names, r)) for r in rows + late])
    check(seen.over_spans(), expected)
    assert expected[brute.naive(late[-1][0]), "contacts"] == (0, 0, 5020)
    before = seen.sketches().count()
    seen.update(pages_df(spark, emptied + rows[3:] + late))
    assert seen.sketches().count() == before


def test_no_pages(spark, tmp_path):
    seen = SeenRecords(spark, f"{tmp_path}/seen")
    seen.update(pages_df(spark, []))
    assert seen.over_spans().count() == 0
