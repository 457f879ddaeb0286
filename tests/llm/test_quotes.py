"""Reply chains over messages made up for the test, against a direct search."""

from __future__ import annotations

import random

import pytest

from crmforge.llm.quotes import link_replies, split_quotes


def test_quote_levels():
    own, quoted = split_quotes("Hi\n> one\n> > two\n>> three\n> four\nbye > x")
    assert own == "Hi\nbye > x" and quoted == [(1, "one"), (2, "two\nthree"), (1, "four")]


@pytest.mark.parametrize("block", [1 << 16, 10])
def test_chains(spark, block):
    rnd = random.Random(6)
    own, parent, text = {}, {}, {}
    for k in range(1, 400, 2):
        own[k] = "Hello there" if k % 3 == 0 else f"Message\n{k} says  {rnd.random()}"
        text[k] = own[k]
        if k > 5 and k % 5:
            asked = rnd.choice(list(own)[:-1])
            text[k] = "\n".join("> " + line for line in text[asked].split("\n")) + "\n\n" + own[k]
            parent[k] = max(j for j in own if j < k and own[j] == own[asked])
    root = lambda k: root(parent[k]) if k in parent else k
    depth = lambda k: depth(parent[k]) + 1 if k in parent else 0
    rows = [(k, t, 0) for k, t in text.items()] + [(1001, None, 0), (1002, "> unknown words", 0), (None, "x", 0), (1003, "a" * 200000, 0)]
    df = spark.createDataFrame(rows + rows[:3], "message_id long, text string, depth int")
    got = {r.message_id: (r.conversation_id, r.parent_id, r.depth, r.text) for r in link_replies(df, block_ids=block).collect()}
    expected = {k: (root(k), parent.get(k), depth(k), own[k]) for k in own}
    assert got == expected | {1001: (1001, None, 0, ""), 1002: (1002, None, 0, ""), 1003: (1003, None, 0, "a" * 200000)}
    assert link_replies(df.where("false")).count() == 0


def test_partial_and_deeper_quotes(spark):
    """Messages made up for the test: replies to parts, to two messages, and to one that is missing."""
    texts = {
        1: "Good morning\n\nWhere is the\nblue folder?\n\nWhen do we meet?",
        2: "Good morning\n\nThe printer is broken.",
        3: "> Good morning\n>\n> Where is the blue\n> folder?\n\nOn the shelf.",
        4: "> When do we meet?\nAt noon.",
        5: "> > When do we meet?\n> A line nobody sent\nFine.",
        6: "> > Where is the\n> > blue folder?\n> On the shelf.\nThanks!",
        7: "> At noon.\n\nGood.\n\n> The printer is broken.\n\nAgain?",
        8: "> blue folder?\nFound it.",
        9: "> Good.\n> \n> Again?\nYes.",
    }
    got = {r.message_id: (r.parent_id, r.conversation_id) for r in link_replies(
        spark.createDataFrame(list(texts.items()), "message_id long, text string")).collect()}
    assert got == {1: (None, 1), 2: (None, 2), 3: (1, 1), 4: (1, 1), 5: (1, 1), 6: (3, 1), 7: (2, 2), 8: (1, 1), 9: (7, 2)}


def test_generic_lines_link_nothing(spark):
    """Messages made up for the test: greetings and stock phrases beside quotes of a message that is missing."""
    stock = "Please find the report attached."
    texts = {
        1: "Hello,\n\nthe heating on the second floor is out of order.",
        2: "> Hello,\n>\n> could somebody water the plants while I am away?\n\nI will.",
        3: "> Hello,\n>\n> the heating on the second floor is out of order.\n\nAgain?",
        4: "> Hello,\n\nHello to you.",
    } | {k: f"{stock}\nNumber {k}" for k in range(10, 40)} | {
        50: f"> {stock}\n> It holds the figures of a month that nobody else wrote about.\nThanks.",
        51: "> Number 12\nThanks.",
    }
    got = {r.message_id: r.parent_id for r in link_replies(
        spark.createDataFrame(list(texts.items()), "message_id long, text string")).collect()}
    assert {k: v for k, v in got.items() if v is not None} == {3: 1, 4: 1, 51: 12}
