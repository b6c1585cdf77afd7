"""Rows delivered more than once.  All rows are made up."""

import re

from snaplog.plans.activity import duplicate_deliveries
from tests.feeds import feed


def test_only_hashes_are_counted_where_the_feed_is_read(spark, scratch, capsys):
    rows = [dict(title="a", track_title=None), dict(title=None, track_title="a"), dict(title="b"), dict(title="b"), dict(title="c"), *[dict(title=None)] * 3]
    feed(spark, rows).write.parquet(f"{scratch}/snapshots.parquet")
    found = duplicate_deliveries(spark, scratch)
    assert {(r.title, r.copies) for r in found.collect()} == {("b", 2), (None, 3)} and found.count() == 2
    found.explain()
    plan = capsys.readouterr().out
    on_read = re.findall(r"HashAggregate\(keys=\[([^\]]*)\].*\n[^\n]*Project.*\n[^\n]*FileScan", plan)
    assert on_read and all(re.fullmatch(r"_hash#\d+L", keys) for keys in on_read)
