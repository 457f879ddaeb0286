"""The synced deals compared with an export of the same CRM."""

from __future__ import annotations

import json

from conftest import page, ts
from test_golden_sync import RUN1, deal, snapshots
from test_run_records import write_folder

from crmforge import jobs


def write_export(spark, folder, lines):
    rows = [(ts(RUN1), "deals.jsonl", k, line if isinstance(line, str) else json.dumps(line)) for k, line in enumerate(lines)]
    spark.createDataFrame(rows, "exported_at timestamp, file_name string, line_no int, record string").write.parquet(
        f"{folder}/deal_export.parquet")


def test_each_finding(spark, tmp_path):
    ids = ("same", "gone", "refused", "bad", "moved")
    rows = snapshots(RUN1, [{"id": "u1", "name": "A"}], [], [{"id": "p1"}], {"p1": [{"id": "s1"}]})
    rows += [page(RUN1, "deals_won", []), page(RUN1, "deals_ongoing", [deal(i, amount=2, owner_id="u1") for i in ids])]
    folder = write_folder(spark, tmp_path, rows)
    # Lines made up for the test, among them one that is no JSON and one that repeats a deal.
    write_export(spark, folder, [
        deal("same", amount="2.00", owner_id="u1"), "{not json", deal("same", amount=3),
        deal("refused", amount=2, stage_id="s9"), deal("bad", amount="1,5"), deal("moved", amount=3, owner_id="u9", status="lost"),
        deal("fresh"), deal("fresh_bad", amount="1,5"), deal("never", stage_id="s9")])
    found = {r.id: (r.finding, r.fields) for r in jobs.export_reconciliation(spark, folder).collect()}
    assert found == {
        "gone": ("not_exported", []), "refused": ("not_admitted", []), "bad": ("invalid", []), "fresh_bad": ("invalid", []),
        "fresh": ("not_synced", []), "moved": ("changed", ["amount", "owner_id", "status"])}
