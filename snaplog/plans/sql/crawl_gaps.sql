-- Unobserved days between each playlist's first and last seen day.
WITH r AS (SELECT *, CASE WHEN regexp_full_match(timestp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                          THEN try_cast(timestp AS TIMESTAMP) END AS t FROM snapshots),
     seen AS (SELECT DISTINCT playlist_id, CAST(t AS DATE) AS day FROM r WHERE playlist_id IS NOT NULL AND t IS NOT NULL),
     b AS (SELECT playlist_id, min(day) AS lo, max(day) AS hi FROM seen GROUP BY playlist_id),
     allday AS (SELECT b.playlist_id, CAST(g.day AS DATE) AS day FROM b, LATERAL generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS g(day))
SELECT playlist_id, day FROM allday EXCEPT SELECT playlist_id, day FROM seen
