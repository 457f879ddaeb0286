"""What each filter removes once others have run: an audit of filters and their order.

Documents are judged once. The ids that fail a filter form posting lists, one per
part of the corpus (such as a language), filter and range of ids. What a filter
removes after others have run is its list less their lists; these differences are
merged on sorted ids, each list skipping ahead in the next by binary search, and
their sizes add up over the ranges. Every order of the filters is then a lookup of
such sizes, so no order is replayed over the documents.

How it scales: texts are read once. Lists cover ``RANGE_IDS`` ids at most, so a
part with a third of all documents is many small lists. Copies are found without
bringing them together: the first document of each text is an aggregation, and the
list of copies is all ids less those.

Defined results: a null text is empty, a null part the empty string; rows without
an id are left out. Rows that repeat an id within a part are one document: it fails
a filter if one of its texts does, and is a copy only if all texts of its id are.
An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crmforge.llm.arrow_text import text_slices
from crmforge.session import written

FILTERS = "ABCDE"
#: Ids of one posting list at most.
RANGE_IDS = 1 << 14
#: Parts whose sizes a task adds up before it hands them on.
HELD_PARTS = 1000
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))


def text_failures(text: str | None) -> str:
    """Letters of the filters on single texts that ``text`` fails.

    A: under 200 words. B: fewer distinct words than half of all. C: over 3 %
    capital letters A-Z. D: holds one of ``#$%&*|``.
    """
    raw = (text or "").encode()
    words = raw.split()
    capitals = len(raw) - len(raw.translate(None, _CAPITALS))
    fails = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * capitals > 3 * len(text or ""),
             len(raw.translate(None, b"#$%&*|")) < len(raw))
    return "".join(letter for letter, failed in zip(FILTERS, fails) if failed)


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        texts = batch.column("text").to_pylist()
        content = [hashlib.sha256((text or "").encode()).digest() for text in texts]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("part"), pa.array(map(text_failures, texts), pa.string()),
                                          pa.array(content, pa.binary())], names=["doc_id", "part", "failed", "content"])


def posting_lists(docs: DataFrame, part_column: str = "lang", id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per ``part`` and ``range`` of ids: ``everyone`` and the ids that fail each filter, in columns ``A`` to ``E``."""
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"),
                       F.col(text_column).alias("text")).where("doc_id is not null")
    judged = written(docs.sparkSession, rows.mapInArrow(_judge, "doc_id long, part string, failed string, content binary"), "judged")
    place = ["part", F.floor(F.col("doc_id") / RANGE_IDS).alias("range")]
    failing = [F.collect_set(F.when(F.contains("failed", F.lit(letter)), F.col("doc_id"))).alias(letter) for letter in FILTERS[:-1]]
    lists = judged.groupBy(*place).agg(F.collect_set("doc_id").alias("everyone"), *failing)
    originals = judged.groupBy("content").agg(F.min("doc_id").alias("doc_id")).groupBy(place[1]).agg(
        F.collect_set("doc_id").alias("originals"))
    return lists.join(originals, "range", "left").withColumn(
        "E", F.array_except("everyone", F.coalesce("originals", F.array().cast("array<long>")))).drop("originals")


def without(ids: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The sorted ``ids`` that are not among the sorted ``others``."""
    if not len(others) or not len(ids):
        return ids
    if len(others) < len(ids):
        place = np.searchsorted(ids, others)
        found = place[ids[np.minimum(place, len(ids) - 1)] == others]
        return np.delete(ids, found)
    place = np.minimum(np.searchsorted(others, ids), len(others) - 1)
    return ids[others[place] != ids]


def _differences(lists: list[np.ndarray]) -> dict[tuple[int, tuple[int, ...]], np.ndarray]:
    """For each filter and each set of others run before it, the ids that it removes."""
    result = {}
    for own, ids in enumerate(lists):
        others = [k for k in range(len(lists)) if k != own]
        result[own, ()] = ids
        for size in range(1, len(lists)):
            for earlier in combinations(others, size):
                result[own, earlier] = without(result[own, earlier[:-1]], lists[earlier[-1]])
    return result


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, dict[tuple[str, str], np.ndarray]] = {}

    def handed_on() -> pa.RecordBatch:
        rows = [(part, *key, *map(int, sizes)) for part, table in sums.items() for key, sizes in table.items()]
        columns = list(zip(*rows)) or [[]] * 6
        types = [pa.string()] * 3 + [pa.int64()] * 3
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                          names=["part", "letter", "earlier", "removed", "good", "toxic"])

    for batch in batches:
        for row in range(len(batch)):
            part = batch.column("part")[row].as_py()
            everyone, good, toxic, *lists = (np.sort(batch.column(name)[row].values.to_numpy())
                                             for name in ("everyone", "good", "toxic", *FILTERS))
            table = sums.setdefault(part, defaultdict(lambda: np.zeros(3, np.int64)))
            table["", ""] += len(everyone), 0, 0
            for (own, earlier), ids in _differences(lists).items():
                table[FILTERS[own], "".join(FILTERS[k] for k in earlier)] += (
                    len(ids), len(ids) - len(without(ids, good)), len(ids) - len(without(ids, toxic)))
            if len(sums) >= HELD_PARTS:
                yield handed_on()
                sums.clear()
    yield handed_on()


def audit_filters(lists: DataFrame, labels: DataFrame) -> DataFrame:
    """Per part, ``filter_order`` and ``step``, what the step's filter removes, and what is left.

    ``lists`` are posting lists; ``labels`` hold ``doc_id``, ``quality`` and
    ``toxic``. ``redundant`` documents fail the filter but were removed earlier,
    ``unique_fails`` fail no other filter, and ``shapley`` adds up what the filter
    removes in all orders.
    """
    spark = lists.sparkSession
    marks = labels.where("doc_id is not null").groupBy(F.floor(F.col("doc_id") / RANGE_IDS).alias("range")).agg(
        F.collect_set(F.when(F.col("quality") == 1, F.col("doc_id").cast("long"))).alias("good"),
        F.collect_set(F.when(F.col("toxic") == 1, F.col("doc_id").cast("long"))).alias("toxic"))
    none = F.array().cast("array<long>")
    marked = lists.join(marks, "range", "left").select(
        "part", "everyone", *FILTERS, F.coalesce("good", none).alias("good"), F.coalesce("toxic", none).alias("toxic"))
    sizes = written(spark, marked.mapInArrow(_sizes, "part string, letter string, earlier string, removed long, good long, toxic long")
                    .groupBy("part", "letter", "earlier").agg(*(F.sum(c).alias(c) for c in ("removed", "good", "toxic"))), "filter-sizes")

    steps = spark.createDataFrame(
        [("".join(order), step + 1, order[step], "".join(sorted(order[:step]))) for order in permutations(FILTERS) for step in range(len(FILTERS))],
        "filter_order string, step int, letter string, earlier string")
    total = sizes.where("letter = ''").select("part", F.col("removed").alias("total"))
    own = sizes.where("letter <> ''").groupBy("part", "letter").agg(
        F.max(F.when(F.col("earlier") == "", F.col("removed"))).alias("fails"),
        F.max(F.when(F.length("earlier") == len(FILTERS) - 1, F.col("removed"))).alias("unique_fails"))
    so_far = Window.partitionBy("part", "filter_order").orderBy("step")
    return (sizes.join(F.broadcast(steps), ["letter", "earlier"]).join(total, "part").join(own, ["part", "letter"]).select(
        "part", "filter_order", "step", (F.col("total") - F.sum("removed").over(so_far)).alias("kept"), "removed",
        (F.col("fails") - F.col("removed")).alias("redundant"), "unique_fails", F.col("good").alias("good_lost"),
        F.col("toxic").alias("toxic_lost"), F.sum("removed").over(Window.partitionBy("part", "letter")).alias("shapley")))
