"""Merged artist spellings: one id for each group, and a log that ignores changes of spelling.  All names are made up."""

import datetime as dt

from snaplog.plans.artists import merge_artist_spellings, name_links
from snaplog.sources.warehouse import commits, read_warehouse_table
from tests.feeds import feed


def test_spellings_share_the_least_id(spark, scratch):
    days = [("Marla Quist", 1), ("MARLA QUIST", 2), ("Marla Quyst", 3), ("Someone else", 4), (None, 5)]
    feed(spark, [dict(timestp=f"2031-05-0{d} 08:00:00", artist_name=name) for name, d in days]).write.parquet(f"{scratch}/snapshots.parquet")
    stored = [(40, "marla  quist"), (9, "Marla Quist"), (50, "Never seen"), (51, "never seen ")]
    spark.createDataFrame(stored, "id long, name string").write.parquet(f"{scratch}/known_artists.parquet")
    for _ in range(2):
        log = merge_artist_spellings(spark, scratch, f"{scratch}/merged").orderBy("ingest_timestamp").collect()
        assert [(r.ingest_timestamp, r.artist_id) for r in log] == [
            (dt.datetime(2031, 5, 1, 8), 9), (dt.datetime(2031, 5, 4, 8), 54), (dt.datetime(2031, 5, 5, 8), None)]
        assert commits(spark, f"{scratch}/merged").count() == 1
    artists = {tuple(r) for r in read_warehouse_table(spark, f"{scratch}/merged", "artists").collect()}
    assert artists == {(9, "Marla Quist"), (50, "Never seen"), (54, "Someone else")}
    spellings = dict(map(tuple, read_warehouse_table(spark, f"{scratch}/merged", "artist_spellings").collect()))
    assert spellings == {"Marla Quist": 9, "MARLA QUIST": 9, "marla  quist": 9, "Marla Quyst": 9, "Never seen": 50, "never seen ": 50, "Someone else": 54}


def test_only_alike_names_are_linked(spark):
    """The search for groups must not carry along what only one name has."""
    names = ["Marla Quist", "marla quist", "Marla Quyst", "Marla Quists", "Someone else", "Nobody at all"]
    links = name_links(spark.createDataFrame([(name,) for name in names], "name string")).collect()
    assert {name for link in links for name in link} == set(names[:4])
    assert len(links) <= 6
