"""Every feed row is either usable by the change logs or listed in the quarantine."""

import pytest

from snaplog.plans import activity, model
from snaplog.sources.tables import read_snapshots


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_quarantine_and_usable_rows_partition_the_feed(spark, folder):
    import os
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    feed = read_snapshots(spark, d)
    quarantined = activity.quarantine_snapshot_rows(spark, d)
    usable = model.usable_feed_rows(feed)
    assert quarantined.count() + usable.count() == feed.count()
    assert quarantined.select("reason").distinct().count() == 3
