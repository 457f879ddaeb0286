"""Streams over hand-built page files equal the batch results, across a restart.

The pages are made up for the test; one page of the first run lands after
the whole second run.
"""

from __future__ import annotations

import pytest

from crmforge.plans.landing import Landing
from crmforge.plans.store import Store
from crmforge.plans.sync import SyncRunner
from crmforge.session import new_work_dir
from crmforge.streaming.sync_stream import RawDealStream, SyncStream, page_stream

from conftest import page, pages_df

RUN1 = "2024-06-01T12:00:00Z"
RUN2 = "2024-06-01T12:05:00Z"


def run_pages(run, deals, late_page=False):
    rows = [page(run, r, [{"id": f"{r[:2]}1", "name": r}])
            for r in ("users", "products", "sources", "campaigns", "organizations", "contacts")]
    rows.append(page(run, "pipelines", [{"id": "p1", "order": 1}]))
    rows.append(page(run, "stages", [{"id": "s1", "order": 0}], scope="p1"))
    rows.append(page(run, "deals_won", []))
    first, rest = deals[:1], deals[1:]
    rows.append(page(run, "deals_ongoing", first, last=not rest))
    if rest:
        rows.append(page(run, "deals_ongoing", rest, page_no=2))
    rows.append(page(run, "product_deals", [{"id": d["id"]} for d in deals], scope="pr1"))
    return rows


def deal(i, name):
    return {"id": f"d{i}", "name": name, "status": "ongoing", "pipeline_id": "p1", "stage_id": "s1",
            "created_at": "2024-05-01T00:00:00Z", "updated_at": "2024-05-02T00:00:00Z",
            "amount": i, "contact_ids": ["co1"]}


@pytest.fixture(scope="module")
def batches():
    run1 = run_pages(RUN1, [deal(1, "a"), deal(2, "b")])
    run2 = run_pages(RUN2, [deal(1, "c"), deal(3, "d")])
    # The second page of run 1's ongoing feed lands last.
    late = [r for r in run1 if r[1] == "deals_ongoing" and r[3] == 2]
    early = [r for r in run1 if r not in late]
    return [early, run2, late]


def replay(spark, handler, batches, work):
    source, ckpt = f"{work}/source", f"{work}/ckpt"
    for part in (batches[:2], batches[2:]):
        for rows in part:
            pages_df(spark, rows).coalesce(1).write.mode("append").parquet(source)
        handler.start(page_stream(spark, source, files_per_batch=1), ckpt).awaitTermination()


def test_sync_stream_equals_batch(spark, batches):
    work = new_work_dir(spark, "stream-test")
    replay(spark, SyncStream(spark, f"{work}/store"), batches, work)
    streamed = Store(spark, f"{work}/store")
    batch = Store(spark, new_work_dir(spark, "batch-test"))
    SyncRunner(batch, Landing(pages_df(spark, [r for b in batches for r in b]))).apply_pending()
    a, b = streamed.deals(streamed.current_state()), batch.deals(batch.current_state())
    assert sorted(a.collect()) == sorted(b.collect())
    assert {r.id for r in a.collect()} == {"d1", "d2", "d3"}
    log = streamed.effective_journal().orderBy("run_at").collect()
    assert [r.status for r in log] == ["ok", "ok"]
    assert streamed.sync_log().count() == 2


def test_raw_deal_stream_equals_batch(spark, batches):
    from crmforge.operators import raw
    work = new_work_dir(spark, "raw-stream-test")
    handler = RawDealStream(spark, f"{work}/store")
    replay(spark, handler, batches, work)
    got = {r.id: r.payload for r in handler.raw_deals().collect()}
    land = Landing(pages_df(spark, [r for b in batches for r in b]))
    want = {r.id: r.payload for r in raw.raw_deals(land.records).collect()}
    assert got == want and set(got) == {"d1", "d2", "d3"}
