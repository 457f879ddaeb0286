"""Chain progress kept by a stream equals the batch result, across a restart and with late pages."""

from __future__ import annotations

import os

from conftest import page, pages_df
from test_streaming import RUN1, replay

from crmforge import jobs
from crmforge.session import new_work_dir
from crmforge.streaming.chain_stream import ChainStream, chain_progress


def rows(df):
    return sorted(map(str, df.select("run_at", "resource", "scope_id", "last_page", "status", "n_records").collect()))


def test_stream_equals_batch(spark, data_root):
    folder = os.path.join(data_root, "odd")
    pages = spark.read.parquet(f"{folder}/api_pages.parquet").select(
        "run_at", "resource", "scope_id", "page_no", "body", "error", "landed_at").collect()
    # Every third page lands with each batch, so most chains grow over several batches and after the restart.
    batches = [pages[k::3] for k in range(3)]
    work = new_work_dir(spark, "chain-stream-test")
    handler = ChainStream(spark, work)
    assert handler.chains().isEmpty()
    replay(spark, handler, batches, work)
    assert rows(handler.chains()) == rows(jobs.page_chain(spark, folder))


def test_every_status(spark):
    one, two = [{"id": "a"}], [{"id": "b"}, {"id": None}]
    chains = {
        "complete": [page(RUN1, "users", one, last=False), page(RUN1, "users", two, page_no=2), page(RUN1, "users", two, page_no=2)],
        "gap": [page(RUN1, "users", one, page_no=2)],
        "no_last_page": [page(RUN1, "users", one, last=False), page(RUN1, "users", one, page_no=3, last=False)],
        "conflict": [page(RUN1, "users", one), page(RUN1, "users", two)],
        "error": [page(RUN1, "users", error="timeout")],
        "malformed": [page(RUN1, "users", body="<html>", last=False)],
    }
    landed = [(r[0], r[1], name, *r[3:]) for name, part in chains.items() for r in part]
    found = {r.scope_id: r for r in chain_progress(pages_df(spark, landed)).collect()}
    assert {name: r.status for name, r in found.items()} == {name: name for name in chains}
    assert {name: r.n_records for name, r in found.items()} == dict.fromkeys(chains) | {"complete": 3}
    assert chain_progress(pages_df(spark, [])).count() == 0
