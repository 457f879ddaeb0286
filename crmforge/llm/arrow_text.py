"""Arrow batches inside tasks: bounded slices of texts, raw bytes, whole groups of sorted rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes worked on at once in a task, unless a single text is longer.
SLICE_BYTES = 4 << 20


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each slice holds about ``limit`` bytes of text; no row is left out."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), len(sizes)]
        for begin, end in zip(cuts, cuts[1:]):
            if end > begin:
                yield batch.slice(begin, end - begin)


def joined_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts laid end to end, and the end of each; a null counts as empty."""
    texts = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8)[offsets[0]:offsets[-1]] if buffer else np.empty(0, np.uint8)
    return data, offsets[1:] - offsets[0]


def whole_groups(batches: Iterator[pa.RecordBatch], column: str, limit: int) -> Iterator[pa.Table]:
    """Rows sorted by ``column`` as tables of about ``limit`` bytes that never cut a group."""
    waiting, size = [], 0
    for batch in batches:
        if not len(batch):
            continue
        waiting.append(batch)
        size += batch.nbytes
        last = batch.column(column)[-1].as_py()
        if size < limit or waiting[0].column(column)[0].as_py() == last:
            continue
        k = len(waiting) - 1  # the last group may begin in an earlier batch and go on in the next one
        while k and waiting[k].column(column)[0].as_py() == last == waiting[k - 1].column(column)[-1].as_py():
            k -= 1
        cut = int(np.searchsorted(waiting[k].column(column).to_numpy(), last))
        yield pa.Table.from_batches([*waiting[:k], waiting[k].slice(0, cut)]).combine_chunks()
        waiting = [waiting[k].slice(cut), *waiting[k + 1:]]
        size = sum(part.nbytes for part in waiting)
    if waiting:
        yield pa.Table.from_batches(waiting).combine_chunks()
