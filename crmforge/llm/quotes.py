"""Conversations rebuilt from messages that quote one another.

Lines that begin with ``>`` are quoted text, one level per mark. What a message
quotes at each level and what it says itself are normalised (lower case, single
spaces) and hashed: all of it together, each paragraph and each line, so a reply
may quote any part of a message in whole lines, or parts of several. Each quoted
passage leads to the nearest earlier message that said it. A message answers the
one found at the shallowest level; there the longest passage decides, then the
later message. Deeper levels count when no message quoted above them is known.

Greetings and other phrases that anybody may write prove nothing. A passage leads to a
message only if it makes up at least half of what is quoted at its level, or if it has
``MIN_WORDS`` words or more and no more than ``MAX_AUTHORS`` messages say it.

How it scales: the nearest earlier message is found inside blocks of message
ids first and then among one row per text and block, so a greeting that a third
of all messages share is spread over many tasks. Conversations follow by
pointer doubling: each round doubles how far every message sees up its chain of
answers, and each round is a written table.

Defined results: a message that quotes nothing, or nothing known, opens a
conversation; null texts are empty; rows without an id are left out; of rows
that repeat an id the one with the smallest text counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crmforge.llm.arrow_text import text_slices
from crmforge.session import written

BLOCK_IDS = 1 << 16
MIN_WORDS = 4
MAX_AUTHORS = 20
PARSED = "message_id long, own_text string, said array<long>, quoted array<struct<hash:long,level:int,length:int,most:boolean>>"
_QUOTED = pa.struct([("hash", pa.int64()), ("level", pa.int32()), ("length", pa.int32()), ("most", pa.bool_())])
_MARKS = re.compile(r"(?:>[ \t]?)+")
_BLANK_LINES = re.compile(r"\n\s*\n")


def _runs(text: str) -> list[tuple[int, str]]:
    """Neighbouring lines of one quotation level as (level, text without marks); level 0 is the message's own."""
    runs: list[tuple[int, list[str]]] = []
    for line in text.split("\n"):
        marks = _MARKS.match(line)
        level = marks[0].count(">") if marks else 0
        if not runs or runs[-1][0] != level:
            runs.append((level, []))
        runs[-1][1].append(line[marks.end():] if marks else line)
    return [(level, "\n".join(lines)) for level, lines in runs]


def split_quotes(text: str) -> tuple[str, list[tuple[int, str]]]:
    """What the message says itself, and its quoted passages as (level, text)."""
    runs = _runs(text)
    return "\n".join(part for level, part in runs if not level).strip(), [run for run in runs if run[0]]


def _passages(texts: list[str]) -> dict[int, str]:
    """The texts together, each paragraph and each line, normalised, by their hashes."""
    parts = {"\n".join(texts)}
    for text in texts:
        parts.update(_BLANK_LINES.split(text), text.split("\n"))
    passages = {" ".join(part.lower().split()) for part in parts} - {""}
    return {xxhash.xxh3_64_intdigest(p.encode()) - (1 << 63): p for p in passages}


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        rows = []
        for number, text in zip(batch.column("message_id").to_pylist(), batch.column("text").to_pylist()):
            levels: dict[int, list[str]] = {0: []}
            for level, part in _runs(text or ""):
                levels.setdefault(level, []).append(part)
            own = levels.pop(0)
            asked: dict[tuple[int, bool], dict[str, int | bool]] = {}
            for level in sorted(levels):
                passages = _passages(levels[level])
                total = max(map(len, passages.values()), default=0)
                for known, passage in passages.items():
                    most = 2 * len(passage) >= total
                    if most or passage.count(" ") + 1 >= MIN_WORDS:
                        asked.setdefault((known, most), {"hash": known, "level": level, "length": len(passage), "most": most})
            rows.append((number, "\n".join(own).strip(), list(_passages(own)), list(asked.values())))
        types = (pa.int64(), pa.string(), pa.list_(pa.int64()), pa.list_(_QUOTED))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                         names=["message_id", "own_text", "said", "quoted"])


def link_replies(messages: DataFrame, id_column: str = "message_id", text_column: str = "text",
                 block_ids: int = BLOCK_IDS) -> DataFrame:
    """Per message: ``message_id``, ``conversation_id``, ``parent_id`` or null, ``depth`` and ``text`` without quotes.

    Ids must grow with time. A conversation in reply order is its rows by
    ``depth`` and ``message_id``; its id is that of its first message.
    """
    spark = messages.sparkSession
    unique = messages.select(F.col(id_column).cast("long").alias("message_id"), F.col(text_column).alias("text")).where(
        "message_id is not null").groupBy("message_id").agg(F.min("text").alias("text"))
    parsed = written(spark, unique.mapInArrow(_parse, PARSED), "messages")

    said = parsed.select(F.explode("said").alias("hash"), "message_id", F.col("message_id").alias("said_by"),
                         *(F.lit(None).cast(t).alias(c) for c, t in (("level", "int"), ("length", "int"), ("most", "boolean"))))
    asked = parsed.select("message_id", F.explode("quoted").alias("part")).select(
        "part.hash", "message_id", F.lit(None).cast("long").alias("said_by"), "part.level", "part.length", "part.most")
    events = said.union(asked).withColumn("block", F.floor(F.col("message_id") / block_ids))
    earlier = Window.partitionBy("hash", "block").orderBy("message_id", F.col("said_by").isNotNull())
    near = events.withColumn("near", F.last("said_by", True).over(earlier.rowsBetween(Window.unboundedPreceding, -1)))
    latest = events.groupBy("hash", "block").agg(F.max("said_by").alias("latest"), F.count("said_by").alias("authors"))
    before = latest.select("hash", "block", F.last("latest", True).over(
        Window.partitionBy("hash").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)).alias("far"),
                           F.sum("authors").over(Window.partitionBy("hash")).alias("authors"))
    found = near.where("said_by is null").join(before, ["hash", "block"]).where(F.col("most") | (F.col("authors") <= MAX_AUTHORS)).select(
        "message_id", "level", "length", F.coalesce("near", "far").alias("parent_id")).where("parent_id is not null")
    parents = found.groupBy("message_id").agg(
        F.max(F.struct(-F.col("level"), "length", "parent_id"))["parent_id"].alias("parent_id"))

    # Open rows do not know yet whether the message at their top opens the conversation.
    chain = written(spark, parsed.select("message_id").join(parents, "message_id", "left").select(
        "message_id", "parent_id", F.coalesce("parent_id", "message_id").alias("top"),
        F.col("parent_id").isNotNull().cast("int").alias("depth"), F.col("parent_id").isNotNull().alias("open")), "replies")
    while not (unsettled := chain.where("open")).isEmpty():
        above = chain.select(F.col("message_id").alias("top"), F.col("top").alias("higher"), F.col("depth").alias("more"),
                             F.col("open").alias("still"))
        moved = unsettled.join(above, "top").select("message_id", "parent_id", F.col("higher").alias("top"),
                                                    (F.col("depth") + F.col("more")).alias("depth"), F.col("still").alias("open"))
        chain = written(spark, chain.where("not open").union(moved), "replies")
    return parsed.join(chain, "message_id").select(
        "message_id", F.col("top").alias("conversation_id"), "parent_id", "depth", F.col("own_text").alias("text"))
