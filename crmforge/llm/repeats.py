"""Removal of long strings that already occurred earlier in the corpus.

``remove_repeats`` deletes every byte covered by a string of ``width`` bytes
that also starts earlier: in a document with a smaller id, or further up in the
same document. Strings are judged on the input, may overlap, and never cross
documents.

How it scales: a text is described by runs of string starts that share a
content-defined anchor (see ``anchors``), about one run per 38 bytes. Equal
strings have equal anchors, so grouping by anchor brings all candidates
together, and runs with equal content collapse to their first occurrence
before and after the shuffle. Runs are dealt out by anchor and content, so a
passage that very many documents embed in different text fills no single task.
Only runs that share an anchor and still differ, which happens at the edges of
repeated passages, have their text fetched and suffix-sorted; adjacent suffixes
with a common prefix of ``width`` bytes are equal strings. An anchor with more than ``crowd`` different runs is compared
string by string through hashes instead, so no task holds its texts.

Defined results: a null text counts as empty; texts shorter than ``width``
stay whole; rows without an id are left out; rows that repeat an id and its
text each get the result of that one document; different texts under one id are
documents of their own, in the order of a hash of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crmforge.llm.anchors import anchor_runs
from crmforge.llm.arrow_text import joined_bytes, text_slices, whole_groups
from crmforge.llm.suffixes import equal_neighbours, suffix_array
from crmforge.operators.ordering import global_rank
from crmforge.session import written

#: Different runs of one anchor that are suffix-sorted together at most.
CROWD = 2000
#: Bytes suffix-sorted at once, whole anchors together.
SORT_BYTES = 1 << 20

RUN = "anchor long, content long, doc_id long, start int, n int"
PIECE = "anchor long, content long, doc_id long, start int, n int, piece binary"
OWNED = "doc_id long, start int, n int"
ADDED = "n_bytes long, spans array<struct<start:int,end:int>>, kept binary"


def remove_repeats(docs: DataFrame, width: int = 100, id_column: str = "doc_id",
                   text_column: str = "text", crowd: int = CROWD, whole_characters: bool = False) -> DataFrame:
    """The documents with the ``kept`` bytes in place of the text, its former ``n_bytes`` and removed ``spans``.

    Spans are [start, end) in bytes. With ``whole_characters`` they grow to
    character limits, so that the kept bytes are valid UTF-8. Other columns are
    carried along; those named like a new one are replaced.
    """
    if width < 32:
        raise ValueError("width must be at least 32 bytes")
    spark = docs.sparkSession
    added = StructType.fromDDL(ADDED)
    carried = [c for c in docs.columns if c not in (id_column, text_column, "doc_id", "text", *added.names)]
    whole = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"),
                        F.struct(*carried).alias("carried") if carried else F.lit(None).cast("int").alias("carried")
                        ).where("doc_id is not null")
    version = F.xxhash64("text").alias("version")
    versions = whole.select("doc_id", version).groupBy("doc_id").agg(F.min("version").alias("low"), F.max("version").alias("high"))
    if not versions.where("low < high").isEmpty():
        return _number_texts(whole, carried, width, crowd, whole_characters)
    docs = whole.select("doc_id", "text")

    runs = docs.mapInArrow(lambda batches: _describe(batches, width), RUN)
    # Written once and read twice: to count the different runs of each anchor, and to tell every run that count.
    # The counts are a table too, so that Spark can split the join at an anchor with very many runs.
    owners = written(spark, runs.groupBy("anchor", "content").agg(F.min(F.struct("doc_id", "start", "n")).alias("first")),
                     "repeat-runs")
    crowds = written(spark, owners.groupBy("anchor").agg(F.count(F.lit(1)).alias("crowd")).where("crowd > 1"), "repeat-crowds")
    place = F.struct("first.start", "first.n")
    plan = written(spark, owners.join(crowds, "anchor", "left").groupBy("first.doc_id").agg(
        F.collect_list(F.when(F.col("crowd").isNull(), place)).alias("owned"),
        F.collect_list(F.when(F.col("crowd") > 1, F.struct("first.start", "first.n", "anchor", "crowd"))).alias("open")),
        "repeat-plan")

    pieces = written(spark, docs.join(plan.where(F.size("open") > 0).select("doc_id", "open"), "doc_id")
                     .mapInArrow(lambda batches: _cut(batches, width, crowd), PIECE), "repeat-pieces")
    sorted_pieces = (pieces.where("piece is not null").repartition("anchor").sortWithinPartitions("anchor")
                     .mapInArrow(lambda batches: _first_occurrences(batches, width), OWNED))
    hashed = (pieces.where("piece is null").groupBy("anchor", "content")
              .agg(F.min(F.struct("doc_id", "start", "n")).alias("first")).select("first.*"))
    settled = sorted_pieces.union(hashed).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "n")).alias("settled"))
    joined = whole.join(plan.select("doc_id", "owned"), "doc_id", "left").join(settled, "doc_id", "left")
    schema = StructType([whole.schema["doc_id"], whole.schema["carried"], *added.fields])
    return (joined.mapInArrow(lambda batches: _keep(batches, width, whole_characters), schema)
            .select("doc_id", *(F.col("carried")[c].alias(c) for c in carried), *added.names))


def _number_texts(whole: DataFrame, carried: list[str], width: int, crowd: int, whole_characters: bool) -> DataFrame:
    """``remove_repeats`` for ids that stand for several texts: each distinct text gets a number in the order of the ids."""
    keyed = whole.withColumn("version", F.xxhash64("text"))
    numbers = global_rank(keyed.select("doc_id", "version").distinct(), [F.col("doc_id"), F.col("version")], "number")
    numbered = keyed.join(numbers, ["doc_id", "version"]).select("number", "text", F.struct("doc_id", "carried").alias("row"))
    result = remove_repeats(numbered, width, "number", "text", crowd, whole_characters)
    return result.select("row.doc_id", *(F.col("row.carried")[c].alias(c) for c in carried), *StructType.fromDDL(ADDED).names)


def _describe(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Runs of each slice, equal ones reduced to the first."""
    for batch in text_slices(batches):
        data, ends = joined_bytes(batch.column("text"))
        text, anchor, first, n = anchor_runs(data, ends, width)
        raw = data.tobytes()
        content = np.fromiter((xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in
                               zip(first.tolist(), (first + n + width - 1).tolist())), np.uint64, len(first))
        doc = batch.column("doc_id").to_numpy()[text]
        start = first - np.concatenate(([0], ends))[text]
        order = np.lexsort((start, doc, content, anchor))
        same = (anchor[order][1:] == anchor[order][:-1]) & (content[order][1:] == content[order][:-1])
        order = order[np.concatenate(([True], ~same))] if len(order) else order
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchor[order].view(np.int64)), pa.array(content[order].view(np.int64)), pa.array(doc[order]),
             pa.array(start[order].astype(np.int32)), pa.array(n[order].astype(np.int32))],
            names=["anchor", "content", "doc_id", "start", "n"])


def _cut(batches: Iterator[pa.RecordBatch], width: int, crowd: int) -> Iterator[pa.RecordBatch]:
    """The text of each open run; for a crowded anchor one hash per string instead."""
    names = ["anchor", "content", "doc_id", "start", "n", "piece"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
    for batch in text_slices(batches):
        out = []
        for doc, text, runs in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "open"))):
            raw = (text or "").encode()
            for run in runs:
                start, n, anchor = run["start"], run["n"], run["anchor"]
                if run["crowd"] <= crowd:
                    out.append((anchor, None, doc, start, n, raw[start:start + n + width - 1]))
                else:
                    out.extend((anchor, xxhash.xxh3_64_intdigest(raw[k:k + width]) - (1 << 63), doc, k, 1, None)
                               for k in range(start, start + n))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)


def _first_occurrences(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Starts that hold the first occurrence of their string, from pieces sorted by anchor."""
    for table in whole_groups(batches, "anchor", SORT_BYTES):
        yield from _sort_groups(table, width)


def _sort_groups(table: pa.Table, width: int) -> Iterator[pa.RecordBatch]:
    anchors = table.column("anchor").to_numpy()
    sizes = np.cumsum(table.column("n").to_numpy().astype(np.int64) + width - 1)
    heads = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
    part = sizes[heads] // SORT_BYTES
    cuts = [0, *heads[np.flatnonzero(part[1:] != part[:-1]) + 1].tolist(), len(table)]
    for begin, end in zip(cuts, cuts[1:]):
        yield _sort_pieces(table.slice(begin, end - begin), width)


def _sort_pieces(table: pa.Table, width: int) -> pa.RecordBatch:
    """Suffix-sort the pieces; of equal strings the one that starts first in the corpus stays."""
    data, ends = joined_bytes(table.column("piece").combine_chunks())
    n = table.column("n").to_numpy().astype(np.int64)
    doc, start = table.column("doc_id").to_numpy(), table.column("start").to_numpy().astype(np.int64)
    piece = np.repeat(np.arange(len(n)), n + width - 1)
    within = np.arange(len(data)) - (ends - n - width + 1)[piece]
    order = suffix_array(data, width)
    order = order[within[order] < n[piece[order]]]  # starts whose whole string lies in their piece
    group = np.cumsum(~equal_neighbours(data, order, width))
    owner, at = doc[piece[order]], start[piece[order]] + within[order]
    by = np.lexsort((at, owner, group))
    first = np.concatenate(([True], group[by][1:] != group[by][:-1]))
    owner, at = owner[by][first], at[by][first]
    by = np.lexsort((at, owner))
    owner, at = owner[by], at[by]
    heads = np.flatnonzero(np.concatenate(([True], (owner[1:] != owner[:-1]) | (at[1:] != at[:-1] + 1))))
    return pa.RecordBatch.from_arrays(
        [pa.array(owner[heads]), pa.array(at[heads].astype(np.int32)),
         pa.array(np.diff(np.append(heads, len(at))).astype(np.int32))], names=["doc_id", "start", "n"])


def _removed_spans(n_bytes: int, first_starts: list[dict], width: int) -> list[tuple[int, int]]:
    """Byte spans covered by strings whose start is not among the first occurrences."""
    spans: list[tuple[int, int]] = []
    last = n_bytes - width + 1
    reached = 0
    for begin, end in [*sorted((r["start"], r["start"] + r["n"]) for r in first_starts), (last, last)]:
        if begin > reached:
            stop = begin - 1 + width
            if spans and reached <= spans[-1][1]:
                spans[-1] = (spans[-1][0], stop)
            else:
                spans.append((reached, stop))
        reached = max(reached, end)
    return spans


def _at_characters(raw: bytes, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans with characters that they cut through taken in; spans that then touch become one."""
    out: list[tuple[int, int]] = []
    for begin, end in spans:
        while begin > 0 and raw[begin] & 0xC0 == 0x80:
            begin -= 1
        while end < len(raw) and raw[end] & 0xC0 == 0x80:
            end += 1
        if out and begin <= out[-1][1]:
            begin = out.pop()[0]
        out.append((begin, end))
    return out


def _keep(batches: Iterator[pa.RecordBatch], width: int, whole_characters: bool) -> Iterator[pa.RecordBatch]:
    span_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    for batch in text_slices(batches):
        sizes, cuts, kept = [], [], []
        for text, owned, settled in zip(*(batch.column(c).to_pylist() for c in ("text", "owned", "settled"))):
            raw = (text or "").encode()
            spans = _removed_spans(len(raw), (owned or []) + (settled or []), width) if len(raw) >= width else []
            if whole_characters:
                spans = _at_characters(raw, spans)
            edges = [0, *(x for span in spans for x in span), len(raw)]
            sizes.append(len(raw))
            cuts.append([{"start": a, "end": b} for a, b in spans])
            kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("carried"), pa.array(sizes, pa.int64()), pa.array(cuts, span_type),
             pa.array(kept, pa.binary())], names=["doc_id", "carried", "n_bytes", "spans", "kept"])
