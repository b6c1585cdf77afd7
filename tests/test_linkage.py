"""Learned matching, measured on made-up names with planted spelling mistakes that it never sees labelled."""

import random

from snaplog.plans.linkage import learned_isrc_match, link_records, spelled_records

draw = random.Random(11)
SYLLABLES = ["ba", "do", "fen", "gil", "hu", "jor", "ka", "lim", "mo", "nes", "pra", "qui", "ros", "su", "tev", "ul", "wy", "zan"]


def name(words):
    return " ".join("".join(draw.choice(SYLLABLES) for _ in range(draw.randint(2, 4))).capitalize() for _ in range(words))


def misspelled(text):
    """One letter lost, doubled, swapped with the next or replaced."""
    i = draw.randrange(1, len(text) - 1)
    return draw.choice([text[:i] + text[i + 1 :], text[:i] + text[i] * 2 + text[i + 1 :],
                        text[:i] + text[i + 1] + text[i] + text[i + 2 :], text[:i] + "y" + text[i + 1 :]])


def test_planted_misspellings_are_found(spark):
    artists = [name(2) for _ in range(150)]
    songs = list({(name(draw.randint(1, 3)), artist) for artist in artists for _ in range(6)})
    listed = songs[:600]
    # Every third video is misspelled, in its title or its artist; a tenth are songs that no catalogue has.
    videos, truth = [], {}
    for i, (title, artist) in enumerate(listed):
        wrong = {0: (misspelled(title), artist), 3: (title, misspelled(artist))}.get(i % 6, (title, artist))
        videos.append((i, *wrong))
        truth[i] = (title, artist)
    videos += [(1000 + i, name(2), draw.choice(artists)) for i in range(60)]
    links = link_records(
        spelled_records(spark.createDataFrame(videos, "id int, t string, a string"), "t", "a"),
        spelled_records(spark.createDataFrame(songs, "t string, a string"), "t", "a"),
    ).collect()
    found = {((r.name, r.credits[0]), (r.other_name, r.other_credits[0])) for r in links}
    held_out = {(tuple(x.lower() for x in v[1:]), tuple(x.lower() for x in truth[v[0]])) for v in videos if v[0] in truth and truth[v[0]] != v[1:]}
    same = {(tuple(x.lower() for x in song),) * 2 for song in listed}
    assert len(held_out) > 180
    assert len(found & held_out) >= 0.9 * len(held_out), "recall on misspelled names"
    wrong = found - held_out - same
    assert len(wrong) <= 0.05 * len(found & held_out), "precision beyond exact matches"


def test_odd_names(spark):
    rows = [(1, None, "a"), (2, "a", None), (3, "", ""), (4, "...", "a"), (5, "Song", "B & A feat. C, a")]
    found = spelled_records(spark.createDataFrame(rows, "id int, t string, a string"), "t", "a").collect()
    assert [(r.id, r.name, r.credits) for r in found] == [(5, "song", ["a", "b", "c"])]
    none = spelled_records(spark.createDataFrame([(1, "x", "y")], "id int, t string, a string"), "t", "a")
    assert link_records(none, none.limit(0)).count() == 0
