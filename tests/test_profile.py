"""The fields of landed records, against a recursive walk."""

from __future__ import annotations

import os

import brute
from conftest import page, pages_df

from crmforge import jobs
from crmforge.operators.profile import payload_profile
from crmforge.plans.landing import Landing

TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}


def walk(value, path=""):
    """Every (path, type) below ``value``."""
    inside = ([(f"{path}.{k}" if path else k, v) for k, v in value.items()] if isinstance(value, dict)
              else [(f"{path}[]", v) for v in value] if isinstance(value, list) else [])
    found = {(name, TYPES.get(type(v), "number")) for name, v in inside}
    return found.union(*(walk(v, name) for name, v in inside))


def expected(pages):
    rows = {}
    for (run, resource, _), chain in brute.chains(pages).items():
        for record in chain["records"]:
            for found in walk(record["item"]) if isinstance(record["item"], dict) else ():
                n, first, last = rows.get((resource, *found), (0, run, run))
                rows[resource, *found] = (n + 1, min(first, run), max(last, run))
    return rows


def test_landed_records(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.payload_profile(spark, folder).collect()}
    assert got == expected(brute.load(folder, "api_pages"))


def test_deep_and_strange_records(spark):
    deep = {"id": "1", "a.b": 1, "a": {"b": 2, "b ": None, "": [[], [[{"x": [True, 1.5, "t", None]}]], {}]}}
    for k in range(11):
        deep = {"id": str(k), "next": [deep, {"next": "end"}]}
    rows = [page("2024-06-01T12:00:00Z", "users", [deep, 5, None, [], {}, {"id": "2", "n": 1e300, "N": "n"}])]
    got = {tuple(r)[:3]: tuple(r)[3:] for r in payload_profile(Landing(pages_df(spark, rows)).records).collect()}
    names = ["run_at", "resource", "scope_id", "page_no", "body", "error", "landed_at"]
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in expected([dict(zip(names, r)) for r in rows]).items()}
    assert payload_profile(Landing(pages_df(spark, [])).records).count() == 0
