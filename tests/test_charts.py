"""Charts, stays and reach on small feeds made up for the tests, with the expected rows written out."""

import datetime as dt

import pytest

from snaplog.plans import activity, charts
from tests.feeds import feed


def stored(spark, folder, rows):
    feed(spark, [dict(zip(("playlist_id", "timestp", "video_id", "position", "artist_name"), r)) for r in rows]).write.parquet(f"{folder}/snapshots.parquet")


def day(number, month=6):
    return dt.date(2031, month, number)


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def test_stays_and_membership(spark, scratch):
    stored(spark, scratch, [
        ("PL-a", "2031-06-02 08:00:00", "vid-x", 3, "A"), ("PL-a", "2031-06-02 20:00:00", "vid-x", 2, "A"),
        ("PL-a", "2031-06-05 08:00:00", "vid-x", 7, "A"), ("PL-a", "2031-06-05 08:00:00", "vid-y", None, "B"),
        ("PL-a", "2031-06-06 08:00:00", "vid-y", None, "B"), ("PL-a", "2031-06-09 08:00:00", "vid-x", 1, "A"),
        ("PL-a", "no time", "vid-z", 1, "A"), (None, "2031-06-07 08:00:00", "vid-x", 1, "A"),
    ])
    assert rows(charts.playlist_stays(spark, scratch)) == [
        ("PL-a", "vid-x", day(2), day(5), day(6), 2, 2),
        ("PL-a", "vid-x", day(9), day(9), None, 1, 1),
        ("PL-a", "vid-y", day(5), day(6), day(9), 2, None),
    ]
    assert rows(activity.membership_changes(spark, scratch)) == [
        ("PL-a", day(5), 1, 0, 2), ("PL-a", day(6), 0, 1, 1), ("PL-a", day(9), 1, 1, 1)]


def test_weekly_chart(spark, scratch):
    weeks = {"2031-06-02": "aab", "2031-06-15": "bba", "2031-06-16": "b", "2031-06-30": "ab"}
    listed = [(f"PL-{i}", f"{d} 10:00:00", f"vid-{v}", 1, "A") for d, videos in weeks.items() for i, v in enumerate(videos)]
    stored(spark, scratch, listed * 2)
    assert rows(charts.weekly_song_chart(spark, scratch)) == sorted([
        (day(2), 1, "vid-a", 2, None, 1, 1), (day(2), 2, "vid-b", 1, None, 2, 1),
        (day(9), 1, "vid-b", 2, 2, 1, 2), (day(9), 2, "vid-a", 1, 1, 1, 2),
        (day(16), 1, "vid-b", 1, 1, 1, 3),
        (day(30), 1, "vid-a", 1, None, 1, 3), (day(30), 2, "vid-b", 1, None, 1, 4),
    ], key=str)
    assert charts.weekly_song_chart(spark, scratch, places=1).count() == 4


def test_artist_reach_and_top_songs(spark, scratch):
    stored(spark, scratch, [
        ("PL-a", "2031-06-02 08:00:00", "vid-old", 1, "Gone"), ("PL-a", "2031-06-03 08:00:00", "vid-x", 1, "Ann"),
        ("PL-b", "2031-06-01 08:00:00", "vid-x", 1, "ann"), ("PL-b", "2031-06-01 08:00:00", "vid-y", 1, "Ann"),
        ("PL-c", "2031-06-01 08:00:00", "vid-n", 1, None),
    ])
    assert rows(charts.artist_reach_current(spark, scratch)) == [("Ann", 2, 2)]
    assert rows(activity.top_songs_by_artist(spark, scratch)) == [("Ann", 1, "vid-x", 2), ("Ann", 2, "vid-y", 1)]


def test_artists_enter_and_leave(spark, scratch):
    stored(spark, scratch, [
        ("PL-a", "2031-06-02 08:00:00", "vid-x", 1, "Ann"), ("PL-a", "2031-06-02 08:00:00", "vid-b", 1, "Bo"),
        ("PL-a", "2031-06-04 08:00:00", "vid-y", 1, "Ann"), ("PL-a", "2031-06-05 08:00:00", "vid-n", 1, None),
        ("PL-a", "2031-06-06 08:00:00", "vid-b", 1, "Bo"), ("PL-a", "2031-06-06 09:00:00", "vid-b", 1, "Bo"),
    ])
    assert rows(charts.daily_artist_entries(spark, scratch)) == sorted([
        ("PL-a", day(4), "Bo", "left"), ("PL-a", day(5), "Ann", "left"), ("PL-a", day(6), "Bo", "entered")], key=str)


@pytest.fixture()
def crawls(spark, scratch):
    def track(key, isrc):
        return (key, None, None, isrc, None, None)

    late, early = dt.datetime(2031, 6, 3, 9), dt.datetime(2031, 6, 2, 9)
    found = [
        (1, "ALBUM", "al-1", "Old name", early, [track("t1", None)]),
        (2, "ALBUM", "al-1", "Tides", late, [track("t1", None), track("t2", None), track("t2", None), track(None, None)]),
        (3, "ALBUM", "al-2", None, late, None),
        (4, "PLAYLIST", "pl-1", None, late, [track("t1", "CODE1"), track("t9", None)]),
        (5, "PLAYLIST", "pl-1", None, early, [track("t2", "CODE2")]),
        (6, "PLAYLIST", "pl-2", None, late, [track("t1", "CODE1")]),
        (7, "PLAYLIST", "pl-3", None, None, [track("t2", "CODE2")]),
    ]
    tracks = "array<struct<track_id: string, name: string, artist: string, isrc: string, image_url: string, position: int>>"
    frame = spark.createDataFrame(found, f"crawl_id long, entity_type string, entity_id string, name string, crawled_at timestamp_ntz, tracks {tracks}")
    frame.write.parquet(f"{scratch}/spotify_crawls.parquet")
    return scratch


def test_albums(spark, crawls):
    assert rows(charts.album_playlist_reach(spark, crawls)) == [("al-1", "Tides", 2, 1, 2), ("al-2", None, 0, 0, 0)]


def test_recordings_of_both_sources(spark, crawls):
    feed(spark, [dict(timestp="2031-06-02 08:00:00", track_title="Low tide", artist_name="Marla")]).write.parquet(f"{crawls}/snapshots.parquet")
    catalogue = [("LOW TIDE!", "marla", "CODE1"), ("low tide", "Marla", "CODE3")]
    spark.createDataFrame(catalogue, "track string, artist string, isrc string").write.parquet(f"{crawls}/catalogue.parquet")
    assert rows(charts.recording_reach_by_source(spark, crawls)) == [("CODE1", 1, 2, 1), ("CODE3", 1, 0, 1)]
    assert rows(charts.recording_first_listings(spark, crawls)) == [
        ("CODE1", dt.datetime(2031, 6, 2, 8), dt.datetime(2031, 6, 3, 9), 1),
        ("CODE2", None, dt.datetime(2031, 6, 2, 9), None),
        ("CODE3", dt.datetime(2031, 6, 2, 8), None, None)]
