"""Syncs and streams that stop half-way, values that do not cast, and ranks that must not vary."""

from __future__ import annotations

import os

import pytest
from conftest import page, pages_df
from pyspark.sql import functions as F
from test_golden_sync import run1_pages, run2_pages

from crmforge import jobs
from crmforge.functions import jsonx
from crmforge.plans.landing import Landing
from crmforge.plans.store import Store
from crmforge.plans.sync import SyncRunner
from crmforge.streaming.sync_stream import SyncStream


class Stopped(Exception):
    pass


def stop_at(monkeypatch, owner, name, call):
    """Make the ``call``-th use of a method fail, as if the process had been stopped there."""
    real, calls = getattr(owner, name), []

    def wrapped(self, *args, **kwargs):
        calls.append(name)
        if len(calls) == call:
            raise Stopped
        return real(self, *args, **kwargs)

    monkeypatch.setattr(owner, name, wrapped)


def tables(store):
    state = store.current_state()
    return {name: sorted(map(str, df.collect())) for name, df in {
        "deals": store.deals(state), "log": store.sync_log(),
        **{t: store.table(state, t) for t in ("deal_contacts", "deal_products", "deal_metrics")}}.items()}


@pytest.fixture(scope="module")
def expected(spark, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("whole")))
    SyncRunner(store, Landing(pages_df(spark, run1_pages() + run2_pages()))).apply_pending()
    return tables(store)


@pytest.mark.parametrize("owner,name,call,applied", [
    (SyncRunner, "apply_run", 1, 0), (SyncRunner, "finish_state", 2, 1), (Store, "append_journal", 2, 1)])
def test_stopped_sync_goes_on(spark, tmp_path, monkeypatch, expected, owner, name, call, applied):
    store, rows = Store(spark, str(tmp_path)), run1_pages() + run2_pages()
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        stop_at(patch, owner, name, call)
        SyncRunner(store, Landing(pages_df(spark, rows))).apply_pending()
    assert len(store.applied()) == applied
    SyncRunner(store, Landing(pages_df(spark, rows))).apply_pending()
    assert tables(store) == expected
    for run in store.applied():
        assert store.table(run["state"], "deal_metrics").count() > 0


def test_stream_stopped_before_applying_late_page(spark, tmp_path, monkeypatch, expected):
    rows = run1_pages() + run2_pages()
    late = [r for r in rows if r[1] == "deals_ongoing"][:1]
    stream = SyncStream(spark, str(tmp_path))
    stream(pages_df(spark, [r for r in rows if r not in late]), 0)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        stop_at(patch, SyncRunner, "apply_pending", 1)
        stream(pages_df(spark, late), 1)
    SyncStream(spark, str(tmp_path))(pages_df(spark, late), 1)
    assert tables(stream.store) == expected


def test_stream_applies_a_backlog_at_once(spark, tmp_path, monkeypatch, expected):
    monkeypatch.setattr(SyncRunner, "apply_run", None)
    stream = SyncStream(spark, str(tmp_path))
    stream(pages_df(spark, run1_pages() + run2_pages()), 0)
    assert tables(stream.store) == expected


# Texts made up for the test; none of them is one JSON document.
@pytest.mark.parametrize("text", ['{"id":"a"}} trailing', '{"id":"c"},"v":{"id":"zz"}', "{'id':'d'}", '{"id":1},{"id":2}', '{"id":1}]',
                                  "", " ", "1,2", '{"id":1', '{"a":1}} <html>cut', '{"id":1},"#end"]', '[1'])
def test_text_that_is_not_json(spark, text):
    row = spark.createDataFrame([(text,)], "t string").select(jsonx.parse_doc("t").alias("d")).select("d._bad", "d.v").first()
    assert row[0] == text and row[1] is None


def test_bad_amount_fails_every_read(spark, tmp_path, data_root):
    """One open deal gets an amount, made up for the test, that is no number."""
    folder = os.path.join(data_root, "sf0.001")
    deal = jobs.normalize_deals(spark, folder).select("id").first().id
    pages = spark.read.parquet(f"{folder}/api_pages.parquet")
    payload = jobs.raw_deals(spark, folder).where(F.col("id") == deal).first().payload
    body = '{"data":[' + payload.rstrip("}") + ',"total_price":"1.234,50"}],"links":{"next":null}}'
    pages.union(pages_df(spark, [page("2030-01-01T00:00:00Z", "deals_ongoing", body=body)]).select(pages.columns)).write.parquet(
        str(tmp_path / "api_pages.parquet"))
    for job in (jobs.normalize_deals, jobs.deal_metrics_refresh):
        with pytest.raises(ValueError, match=deal):
            job(spark, str(tmp_path)).count()


def test_ranks_do_not_depend_on_exchange_reuse(spark, data_root):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = jobs.change_order(spark, os.path.join(data_root, "sf0.1")).collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    for feed in ("won", "ongoing"):
        own = sorted((r for r in rows if r.feed == feed), key=lambda r: (r.updated_at is None, r.updated_at, r.id))
        assert [r["rank"] for r in own] == list(range(1, len(own) + 1))
