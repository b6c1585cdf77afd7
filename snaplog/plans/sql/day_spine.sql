-- Every date from the first to the last observation with row and playlist counts.
WITH r AS (SELECT *, CASE WHEN regexp_full_match(timestp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                          THEN try_cast(timestp AS TIMESTAMP) END AS t FROM snapshots),
     timed AS (SELECT *, CAST(t AS DATE) AS d FROM r WHERE t IS NOT NULL),
     per AS (SELECT d, count(*) AS n, count(DISTINCT playlist_id) AS pl FROM timed GROUP BY d),
     spine AS (SELECT CAST(g.day AS DATE) AS day FROM (SELECT min(d) AS lo, max(d) AS hi FROM timed) b,
               LATERAL generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS g(day) WHERE b.lo IS NOT NULL)
SELECT spine.day, CAST(coalesce(per.n, 0) AS BIGINT) AS rows, CAST(coalesce(per.pl, 0) AS BIGINT) AS playlists
FROM spine LEFT JOIN per ON per.d = spine.day
