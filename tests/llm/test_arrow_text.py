"""Groups of sorted rows stay whole, however the rows are cut into batches."""

from __future__ import annotations

import pyarrow as pa
import pytest

from crmforge.llm.arrow_text import whole_groups


@pytest.mark.parametrize("rows", [1, 2, 3, 7])
@pytest.mark.parametrize("limit", [1, 40, 100, 10_000])
def test_groups_are_never_cut(rows, limit):
    keys = [1, 2, 2, 2, 2, 2, 2, 2, 3, 4, 4, 5, 5, 5, 5, 5, 5, 6]
    table = pa.RecordBatch.from_pydict({"key": pa.array(keys, pa.int64()), "row": pa.array(range(len(keys)), pa.int64())})
    parts = list(whole_groups((table.slice(k, rows) for k in range(0, len(keys), rows)), "key", limit))
    assert [row for part in parts for row in part["row"].to_pylist()] == list(range(len(keys)))
    groups = [key for part in parts for key in set(part["key"].to_pylist())]
    assert len(groups) == len(set(groups))
