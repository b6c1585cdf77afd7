"""Similarity joins against brute force, and sketches within their error bounds."""

import os
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from snaplog.plans import similarity, sketches
from snaplog.plans.activity import current_members
from tests.feeds import feed


def overlapping_feed(spark, seed=3, playlists=60):
    # Made-up playlists built from a few shared "seed" sets so that many pairs overlap.
    rnd = random.Random(seed)
    bases = [[f"v{b}_{i}" for i in range(rnd.randint(5, 15))] for b in range(8)]
    rows = []
    for p in range(playlists):
        base = list(rnd.choice(bases))
        rnd.shuffle(base)
        keep = base[: max(3, len(base) - rnd.randint(0, 4))] + [f"x{p}_{i}" for i in range(rnd.randint(0, 4))]
        for pos, v in enumerate(keep, 1):
            rows.append(dict(playlist_id=f"PL{p:03d}", video_id=v, timestp="2025-03-05T10:00:00", position=pos))
        rows.append(dict(playlist_id=f"PL{p:03d}", video_id=f"old{p}", timestp="2025-03-04T10:00:00"))
    return feed(spark, rows)


def brute_pairs(members):
    sets = defaultdict(set)
    for p, v in members:
        sets[p].add(v)
    sets = {p: s for p, s in sets.items() if len(s) >= 5}
    out = {}
    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            inter = len(sets[a] & sets[b])
            out[(a, b)] = inter / len(sets[a] | sets[b])
    return out


def test_exact_and_approximate_similarity(spark):
    df = overlapping_feed(spark)
    members = [(r.playlist_id, r.video_id) for r in current_members(df).collect()]
    assert not any(v.startswith("old") for _, v in members)
    truth = brute_pairs(members)
    m = similarity.eligible_members(df)
    exact = {(r.playlist_a, r.playlist_b): r.jaccard
             for r in similarity.verify_pairs(similarity.prefix_candidates(m, 0.5), m, 0.5).collect()}
    want = {k: j for k, j in truth.items() if j >= 0.5}
    assert want and set(exact) == set(want)
    assert all(abs(exact[k] - want[k]) < 1e-12 for k in want)
    bands, rows = similarity.lsh_parameters()
    approx = {(r.playlist_a, r.playlist_b): r.jaccard
              for r in similarity.verify_pairs(similarity.minhash_candidates(m, bands, rows), m, 0.5).collect()}
    strong = [k for k, j in truth.items() if j >= 0.6]
    assert sum(k in approx for k in strong) >= 0.9 * len(strong)
    assert all(truth[k] >= 0.3 and abs(approx[k] - truth[k]) <= 0.1 for k in approx)


def load(folder, table):
    return pq.read_table(os.path.join(os.environ["TEST_DATA_DIR"], folder, f"{table}.parquet")).to_pylist()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sketch_error_bounds(spark, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = load(folder, "snapshots")
    exact = defaultdict(set)
    for r in rows:
        if r["artist_name"] is not None:
            exact[r["artist_name"]]
            if r["video_id"] is not None:
                exact[r["artist_name"]].add(r["video_id"])
    est = {r.artist_name: r.videos_est for r in sketches.approx_distinct_videos_per_artist(spark, d).collect()}
    assert set(est) == set(exact)
    errs = [abs(est[a] - len(v)) / max(len(v), 1) for a, v in exact.items()]
    assert max(errs) <= 0.10 and sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)

    counts = Counter(r["video_id"] for r in rows if r["video_id"] is not None)
    n = sum(counts.values())
    c20 = sorted(counts.values(), reverse=True)[:20][-1]
    top = sketches.approx_top_videos(spark, d).collect()
    assert len(top) == min(20, len(counts)) and len({r.video_id for r in top}) == len(top)
    assert all(abs(r.rows_est - counts[r.video_id]) <= 0.001 * n and counts[r.video_id] >= c20 - 0.002 * n for r in top)

    from snaplog.plans.history import playlist_daily_plays
    daily = defaultdict(list)
    for r in playlist_daily_plays(spark, d).collect():
        if r.plays is not None:
            daily[r.day].append(r.plays)
    got = {r.day: r for r in sketches.approx_play_quantiles(spark, d).collect()}
    assert set(got) == set(daily)
    for day, vals in daily.items():
        vals.sort()
        k = len(vals)
        assert got[day].n == k
        for q, v in ((0.5, got[day].p50), (0.9, got[day].p90), (0.99, got[day].p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and any(abs(rk - q * k) <= 0.01 * k + 1 for rk in ranks)
