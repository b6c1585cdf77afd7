"""Feed JSON files: an array over several lines, with Unicode, NULLs and numbers in other spellings."""

import json

import pytest

from snaplog.sources.feed import read_feed_json, unreadable_values

# Records made up for the test.
RECORDS = [
    {"playlist_id": "PL-evening", "playlist_name": "Evening ♪ walk", "channel_id": "UC-north", "views": 4100.0, "num_videos": "12",
     "timestp": "2031-07-02T18:30:00.250000", "video_id": "vid-lantern", "title": "Lantern (live)", "artist_name": "Füchse", "position": 2.0},
    {"playlist_id": "PL-morning", "playlist_name": None, "views": "many", "position": 1.5, "video_id": "vid-dew", "extra": {"nested": True}},
]


def write(path, text):
    with open(path, "w", encoding="utf-8") as out:
        out.write(text)
    return path


@pytest.mark.parametrize("lines", [False, True])
def test_typed_rows(spark, scratch, lines):
    text = "\n".join(map(json.dumps, RECORDS)) if lines else json.dumps(RECORDS, indent=2, ensure_ascii=False)
    evening, morning = read_feed_json(spark, write(f"{scratch}/feed.json", text), multiline=not lines).orderBy("playlist_id").collect()
    assert (evening.views, evening.num_videos, evening.position) == (4100, 12, 2)
    assert (evening.playlist_name, evening.artist_name, evening.artwork_url) == ("Evening ♪ walk", "Füchse", None)
    assert (morning.views, morning.position, morning.playlist_name, morning.video_id) == (None, None, None, "vid-dew")


def test_arrays_read_by_range(spark, scratch):
    path = write(f"{scratch}/feed.json", json.dumps(RECORDS, indent=2))
    assert sorted(map(repr, read_feed_json(spark, path, by_range=True).collect())) == sorted(map(repr, read_feed_json(spark, path, multiline=True).collect()))
    with pytest.raises(Exception, match="(?i)malformed"):
        read_feed_json(spark, write(f"{scratch}/cut.json", json.dumps(RECORDS)[:-9]), by_range=True).collect()


def test_values_without_a_type_are_reported(spark, scratch):
    found = unreadable_values(spark, write(f"{scratch}/feed.json", json.dumps(RECORDS)), multiline=True)
    assert {(r.field, r.value, r.records) for r in found.collect()} == {("views", "many", 1), ("position", "1.5", 1)}


def test_missing_path(spark, scratch):
    with pytest.raises(ValueError):
        read_feed_json(spark, f"{scratch}/nothing-here")
