"""Shared fixtures: one local Spark session and the test data folders."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest

from crmforge.session import build_session

UTC = dt.timezone.utc


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="crmforge-test-ckpt-")
    session = build_session("local[4]", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": ckpt,
                                   "spark.sql.files.maxPartitionBytes": "1m"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def ts(text: str) -> dt.datetime:
    """A UTC instant from ISO text."""
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(UTC)


def page(run_at, resource, records=None, page_no=1, scope=None, last=True, body=None,
         error=None, landed_at=None, bare=False):
    """One landed page row. ``records`` are Python objects; ``body`` overrides."""
    if body is None and error is None:
        if bare:
            body = json.dumps(records)
        else:
            links = {"self": f"/v2/{resource}?page={page_no}"}
            if not last:
                links["next"] = f"/v2/{resource}?page={page_no + 1}"
            body = json.dumps({"data": records, "links": links})
    run = ts(run_at) if isinstance(run_at, str) else run_at
    return (run, resource, scope, page_no, body, error, landed_at or run)


PAGE_SCHEMA = ("run_at timestamp, resource string, scope_id string, page_no int, body string, "
               "error string, landed_at timestamp")


def pages_df(spark, rows):
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def rows_by(df, key="id"):
    return {r[key]: r.asDict() for r in df.collect()}
