"""Licence rules over texts made up for the test, and the plan's freedom from Python."""

from __future__ import annotations

import os
import textwrap

from crmforge.llm.licences import RULES, find_licences


def test_ordered_rules(spark):
    full = {name: "\n\n".join(textwrap.fill(part, 70) for part in parts) for name, parts in RULES.items()}
    rows = [(k, f"Some prose here.\n{text.upper()}\n\nMore prose!") for k, text in enumerate(full.values())]
    mit = RULES["MIT"]
    rows += [(50, mit[1] + "\n" + mit[0]), (51, mit[0]), (52, "  * " + mit[0] + "\n  * text.\n  * " + mit[1]), (53, None), (54, ""),
             (55, "x" * 100000 + ". Released  under the\tMIT licence. Released under the (MIT) License"), (56, "Released under the MIT License, maybe")]
    df = spark.createDataFrame([(a, b, "x") for a, b in rows + rows[:1]], "doc_id int, text string, number string")
    got = {}
    for r in find_licences(df).collect():
        got.setdefault(r.doc_id, set()).add(r.licence)
    assert got == {k: {name} for k, name in enumerate(full)} | {52: {"MIT"}, 55: {"MIT notice"}}
    assert find_licences(df.where("false")).count() == 0


def test_longer_rule_replaces_shorter(spark):
    two, three = RULES["BSD-2-Clause"], RULES["BSD-3-Clause"]
    named = three[2].replace("the copyright holder", "Example University")
    wide = "\n".join(two) + "\n" + textwrap.fill(three[2], 70)
    texts = ["\n".join(three), "\n".join([*two, named]), wide, "\n".join([*two, "Other words.", *three]), "\n".join([*three, *two]),
             "\n".join(RULES["BSD-4-Clause"]), RULES["ISC"][0].replace("and/or", "and"),
             "The tool is free software; " + "\n".join(RULES["GPL-2.0-or-later"]), "This program is free software: " + RULES["AGPL-3.0-or-later"][0]]
    got = {}
    for r in find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect():
        got.setdefault(r.doc_id, set()).add(r.licence)
    both = {"BSD-2-Clause", "BSD-3-Clause"}
    assert got == {0: {"BSD-3-Clause"}, 1: {"BSD-3-Clause"}, 2: {"BSD-3-Clause"}, 3: both, 4: both, 5: {"BSD-4-Clause"}, 6: {"ISC"},
                   7: {"GPL-2.0-or-later"}, 8: {"AGPL-3.0-or-later"}}


def test_native_plan_and_table(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    found = find_licences(docs)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not any(word in plan for word in ("Python", "Arrow", "Pandas", "CartesianProduct"))
    lines = {p[0].rstrip("."): name for name, p in RULES.items() if name.endswith("notice")}
    expected = {(r.doc_id, name) for r in docs.collect() for line, name in lines.items()
                if any(part.strip().rstrip(".") == line for part in r.text.split("\n"))}
    assert expected and expected <= {(r.doc_id, r.licence) for r in found.collect()}
