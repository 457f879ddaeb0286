"""Physical plans stay JVM-side, prune columns and avoid cartesian products."""

from __future__ import annotations

import inspect

import pytest

from crmforge import jobs

STATEFUL = {"sync_users", "sync_products", "sync_sources", "sync_campaigns", "sync_organizations",
            "sync_contacts", "sync_deals", "sync_funnels", "sync_run", "incremental_sync",
            "run_audit", "run_log_append", "sync_deal_products", "applied_store"}
NAMES = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
               if f.__module__ == jobs.__name__ and not n.startswith("_") and n not in STATEFUL)
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NAMES)
def test_plan_is_jvm_side(spark, sf0001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), name
    assert "CartesianProduct" not in plan, name


def test_chain_scan_reads_only_needed_columns(spark, sf0001):
    plan = plan_of(jobs.page_chain(spark, sf0001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "api_pages" in line]
    assert scans
    for line in scans:
        assert "landed_at" not in line.split("ReadSchema:")[-1]


def test_export_scan_prunes(spark, sf0001):
    plan = plan_of(jobs.export_validation(spark, sf0001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("exported_at" not in line.split("ReadSchema:")[-1] for line in scans)


def test_chain_status_parses_each_body_once(spark, sf0001):
    plan = jobs.page_chain(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1
