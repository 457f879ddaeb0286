"""Single pages of the stored change order."""

from __future__ import annotations

import os

from crmforge.operators.ordering import OrderedFeeds, change_order


def test_pages(spark, data_root, tmp_path):
    export = spark.read.parquet(os.path.join(data_root, "odd", "deal_export.parquet"))
    feeds = OrderedFeeds(spark, str(tmp_path / "feeds"), pages_per_block=2)
    feeds.write(export, page_size=7)
    pages = {}
    for r in change_order(export, 7).collect():
        pages.setdefault((r.feed, r.page_no), []).append(tuple(r))
    last = max(k for feed, k in pages if feed == "won")
    assert last > 2
    for k in (1, 2, 3, last):
        assert sorted(map(tuple, feeds.page("won", k).collect())) == sorted(pages["won", k])
    assert feeds.page("won", last + 1).isEmpty()
    # Every other block is made unreadable for the test, so a page that opened one would fail.
    for file in (tmp_path / "feeds").glob("feed=*/block=*/*.parquet"):
        if file.parent.name != "block=1" or file.parent.parent.name != "feed=won":
            file.write_bytes(b"not a table")
            file.with_name(f".{file.name}.crc").write_bytes(b"")
    assert sorted(map(tuple, feeds.page("won", 3).collect())) == sorted(pages["won", 3])
