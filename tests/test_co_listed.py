"""Co-listed pairs equal brute force, including when few pairs repeat."""

from collections import Counter
from itertools import combinations

from snaplog.plans import activity
from tests.feeds import feed


def brute(rows, n=100):
    sets = {}
    for p, v in rows:
        sets.setdefault(p, set()).add(v)
    counts = Counter(pair for s in sets.values() for pair in combinations(sorted(s), 2))
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:n]
    return [(i + 1, a, b, c) for i, ((a, b), c) in enumerate(ranked)]


def run(spark, rows, monkeypatch, scratch):
    # Made-up playlists; every row is on the same day, so all are current.
    df = feed(spark, [dict(playlist_id=p, video_id=v, timestp="2025-03-05T10:00:00") for p, v in rows])
    monkeypatch.setattr(activity, "read_snapshots", lambda spark, d: df)
    return [tuple(r) for r in activity.co_listed_videos(spark, scratch).collect()]


def test_mostly_single_co_listings(spark, monkeypatch, scratch):
    rows = [(f"P{p}", f"v{(p * 7 + i) % 400:03d}") for p in range(40) for i in range(6)]
    rows += [("Q1", "v001"), ("Q1", "v002"), ("Q2", "v001"), ("Q2", "v002")]
    assert run(spark, rows, monkeypatch, scratch) == brute(rows)


def test_many_repeated_pairs(spark, monkeypatch, scratch):
    rows = [(f"P{p}", f"v{i}") for p in range(30) for i in range(p % 5, p % 5 + 8)]
    assert run(spark, rows, monkeypatch, scratch) == brute(rows)
