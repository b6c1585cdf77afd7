"""Pages loaded as a stream: restarts lose and double nothing, and late records reopen past days.  Records are made up."""

import json

from snaplog.streaming.page_loads import read_page_logs, start_page_loads
from tests.feeds import DEFAULTS

PAGES = "page_id long, body string"


def page(*changes):
    plain = {k: v for k, v in DEFAULTS.items() if k != "received_at"}
    return json.dumps([{**plain, **change} for change in changes])


def test_stream_of_pages(spark, scratch):
    def run(number, *bodies):
        rows = [(10 * number + i, body) for i, body in enumerate(bodies)]
        spark.createDataFrame(rows, PAGES).coalesce(1).write.parquet(f"{scratch}/landing/{number}")
        stream = spark.readStream.schema(PAGES).parquet(f"{scratch}/landing/*")
        start_page_loads(stream, f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
        logs = read_page_logs(spark, f"{scratch}/out").where("log = 'playlist_plays_log'").collect()
        return sorted((str(r.ingest_timestamp), r.playlist_id, r.plays) for r in logs)

    first, third = dict(timestp="2031-05-01T08:00:00", views=5), dict(timestp="2031-05-03T08:00:00", views=5)
    assert run(1, page(first, third), "[{") == [("2031-05-01 08:00:00", "PL-quiet", 5)]
    late = dict(timestp="2031-05-02T08:00:00", views=6)
    everything = [("2031-05-01 08:00:00", "PL-quiet", 5), ("2031-05-02 08:00:00", "PL-quiet", 6), ("2031-05-03 08:00:00", "PL-quiet", 5)]
    assert run(2, page(late, dict(views="many")), page(first)) == everything
    assert run(3, page(late), "[]") == everything
    assert sorted(r.reason for r in spark.read.parquet(f"{scratch}/out/dead_letters").collect()) == ["bad_type", "invalid_json"]
