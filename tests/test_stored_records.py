"""What is derived from received records, and how often."""

from __future__ import annotations

from conftest import page, pages_df
from pyspark.sql import functions as F

from crmforge.functions import jsonx
from crmforge.operators import normalize, raw
from crmforge.plans.landing import Landing
from crmforge.plans.replay import per_run
from crmforge.plans.sync import received_records
from crmforge.session import new_work_dir, written
from crmforge.sources import export
from crmforge.streaming.sync_stream import RawDealStream


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _pages(spark):
    deal = {"id": "d1", "status": "won", "user": {"id": "u1"}}
    return pages_df(spark, [page("2026-01-01T00:00:00Z", "deals_won", [deal]),
                            page("2026-01-01T01:00:00Z", "deals_won", [deal | {"status": "lost"}]),
                            page("2026-01-01T01:00:00Z", "users", [{"id": "u1"}])])


def test_only_the_last_record_of_a_key_is_written_as_text(spark):
    landing = Landing(_pages(spark), new_work_dir(spark, "test-landing"))
    table = raw.raw_deals(landing.records)
    assert [(r.id, r.status, r.owner_id) for r in table.collect()] == [("d1", "lost", "u1")]
    before_aggregation = _plan(table).split("partial_max_by", 1)[1]
    assert "to_json" not in before_aggregation
    assert "record" not in spark.read.parquet(f"{landing.work_dir}/records").columns


def test_records_are_not_dealt_out_by_run(spark):
    landing = Landing(_pages(spark), new_work_dir(spark, "test-landing"))
    first = landing.pages.agg(F.min("run_at")).first()[0]
    joined = received_records(landing).join(per_run(spark, [(first, 0)], "run_at timestamp, run int"), "run_at")
    assert joined.count() == 1
    assert "BroadcastHashJoin [run_at" in _plan(joined)


def test_deal_fields_of_odd_payloads(spark):
    """References that are no objects, and payloads that are none, give NULL; other values keep their text."""
    payloads = {"a": '{"deal_stage": 3, "stage_id": null, "name": {"x": 1}, "amount": 1.50, "user": {"id": 7}, "owner_id": null}',
                "b": "[1]", "c": None, "d": '{"stage_id": "", "deal_stage": {"id": "s"}, "win_time": ["t"], "total_price": ""}'}
    got = {r.id: r for r in normalize.deal_fields(spark.createDataFrame(list(payloads.items()), "id string, payload string")).collect()}
    a, d = got["a"], got["d"]
    assert (a.stage_id, a.name, a.amount_text, a.owner_any) == (None, '{"x":1}', "1.5", "7")
    assert (d.stage_id, d.won_text, d.amount_text) == ("", '["t"]', None)
    assert set(got["b"][1:]) == set(got["c"][1:]) == {None}


def test_text_array_elements(spark):
    row = spark.sql("""select '{"a": [1.0, "x", null, {"b": [2]}, true], "b": "no"}' as t""").select(jsonx.parse_variant("t").alias("v")).select(
        jsonx.text_array(jsonx.field("v", "a")), jsonx.text_array(jsonx.field("v", "b"))).first()
    assert list(row) == [["1", "x", None, '{"b":[2]}', "true"], []]


def test_raw_deal_stream_keeps_deal_pages_only(spark):
    handler = RawDealStream(spark, new_work_dir(spark, "test-raw-stream"))
    handler(_pages(spark).where("resource = 'users'"), 0)
    assert handler.raw_deals().count() == 0
    handler(_pages(spark), 1)
    assert [r.status for r in handler.raw_deals().collect()] == ["lost"]
    assert [r.resource for r in handler.landed.pages().select("resource").distinct().collect()] == ["deals_won"]


def test_repeated_export_lines_are_found_in_one_pass(spark):
    """Lines are read once to find unusable ones and once to find repeats."""
    lines = [("f", n, record) for n, record in enumerate(['{"id": 1}', "", '{"id": "1"}', '{"id": 2}', '{"x": 1}'])]
    found = export.validation(spark.createDataFrame(lines, "file_name string, line_no int, record string").withColumn(
        "exported_at", F.current_timestamp()))
    assert {(r.line_no, r.reason, r.id) for r in found.collect()} == {(1, "empty", None), (2, "repeat", "1"), (4, "no_id", None)}
    assert found._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 2


def test_stored_records_are_read_by_resource_and_never_shuffled(spark):
    """Copies, pages after the last and incomplete chains are left out by the number of their landed row."""
    at, user = "2026-01-01T00:00:00Z", lambda n: {"id": f"u{n}"}
    rows = [page(at, "users", [user(1), {"name": "x"}], last=False), page(at, "users", [user(1), {"name": "x"}], last=False),
            page(at, "users", [user(2)], page_no=2), page(at, "users", [user(3)], page_no=3), page(at, "products", []),
            page(at, "sources", [{"id": "s1"}], last=False), page(at, "contacts", body="{")]
    stored, lazy = Landing(pages_df(spark, rows), new_work_dir(spark, "test-landing")), Landing(pages_df(spark, rows))
    users = stored.records.where("resource = 'users'")
    assert "Exchange hashpartitioning" not in _plan(users) and "from_json" not in _plan(users)
    assert "PartitionFilters: [isnotnull(resource" in _plan(users)
    shown = lambda df: sorted(map(str, df.select("resource", "page_no", "position", "id", "record").collect()))
    assert len(shown(users)) == 3 and shown(stored.records) == shown(lazy.records)
    assert sorted(map(str, stored.chains.collect())) == sorted(map(str, lazy.chains.collect()))


def test_stored_export_lines_are_not_parsed_again(spark):
    lines = spark.createDataFrame([("f", 0, '{"id": 1, "a": 2}'), ("f", 1, '{"id": 1}'), ("f", 2, "{")], "file_name string, line_no int, record string")
    stored = written(spark, export.parse_lines(lines.withColumn("exported_at", F.current_timestamp())), "test-lines")
    deals, unusable = export.deals_of(stored), export.unusable_lines(stored)
    assert "from_json" not in _plan(deals) + _plan(unusable)
    assert [(r.id, r.a) for r in deals.select("id", jsonx.field_text("item", "a").alias("a")).collect()] == [("1", "2")]
    assert {(r.line_no, r.reason) for r in unusable.collect()} == {(1, "repeat"), (2, "unparseable")}


def test_landed_rows_are_gathered_from_their_records_once(spark):
    """The chains and the choice of used rows both read what was gathered."""
    summary = Landing(_pages(spark), new_work_dir(spark, "test-landing")).summary
    assert {path.split("/")[-2] for path in summary.inputFiles()} == {"rows"}
