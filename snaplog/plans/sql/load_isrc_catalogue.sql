-- Catalogue rows as loaded into the lookup: track, artist and code, repeats kept.
SELECT track, artist, isrc FROM catalogue
