"""Deals listed under the records they wait for, against a plain search."""

from __future__ import annotations

import os
from collections import Counter

import brute

from crmforge import jobs
from crmforge.plans.waiting import named_records


def test_equals_a_search_of_all_deals(spark, data_root):
    folder = os.path.join(data_root, "odd")
    state, _ = brute.apply_runs(brute.load(folder, "api_pages"))
    stages, _ = brute.norm_stages(state.raw["stages"], state.raw["pipelines"])
    known = {(key, row["pipeline_id"]) for key, row in stages.items()}
    expected = Counter()
    for row in state.raw["deals"].values():
        deal = row["payload"]
        fields = brute.deal_fields(deal)
        pipeline, stage = fields["pipeline_id"], fields["stage_id"]
        if pipeline is None or stage is None or not fields["created"] or not fields["updated"]:
            continue
        owner = brute.first_non_null(*(brute.text(brute.get(deal, *path)) for path in (("owner_id",), ("user_id",), ("user", "id"), ("owner", "id"))))
        named = {("users", owner, None)} | {("contacts", c, None) for c in brute.contact_ids(deal)}
        named |= {(f"{r}s", brute.text(brute.get(deal, f"{r}_id")), None) for r in ("source", "campaign", "organization")}
        missing = {n for n in named if n[1] and n[1] not in state.raw[n[0]]}
        if stage and pipeline and (stage, pipeline) not in known:
            missing.add(("stages", stage, pipeline))
        expected.update(missing)
    got = {(r.resource, r.id, r.pipeline_id): r.n_deals for r in jobs.missing_references(spark, folder).collect()}
    assert got == expected and {resource for resource, _, _ in got} >= {"stages", "users"}


def test_each_payload_is_parsed_once(spark, tmp_path):
    path = str(tmp_path / "raw")
    spark.createDataFrame([("d1", '{"id": "d1"}')], "id string, payload string").write.parquet(path)
    plan = named_records(spark.read.parquet(path))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1
