-- Known artists x catalogue rows whose artist, used as a LIKE pattern, matches the name.
WITH a AS (SELECT row_number() OVER (ORDER BY k) AS id, k AS name
           FROM (SELECT DISTINCT artist_name AS k FROM snapshots WHERE artist_name IS NOT NULL))
SELECT CAST(a.id AS BIGINT) AS artist_id, a.name, c.track, c.artist, c.isrc
FROM a, catalogue c
WHERE a.name ILIKE regexp_replace(c.artist, '(\\[%_\\])|\\', '\1', 'g') ESCAPE '\'
