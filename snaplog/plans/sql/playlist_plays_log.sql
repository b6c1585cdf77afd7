-- Daily last play total per playlist, kept on the first day and whenever it changed.
WITH p AS (SELECT row_number() OVER (ORDER BY k) AS id, k FROM (SELECT DISTINCT playlist_id AS k FROM snapshots WHERE playlist_id IS NOT NULL)),
     r AS (SELECT *, CASE WHEN regexp_full_match(timestp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                          THEN try_cast(timestp AS TIMESTAMP) END AS t FROM snapshots),
     used AS (SELECT * FROM r WHERE playlist_id IS NOT NULL AND video_id IS NOT NULL AND t IS NOT NULL),
     ranked AS (SELECT playlist_id, t, views, CAST(t AS DATE) AS d,
                       row_number() OVER (PARTITION BY playlist_id, CAST(t AS DATE) ORDER BY t DESC, views DESC NULLS LAST) AS rn
                FROM used),
     daily AS (SELECT *, lag(views) OVER (PARTITION BY playlist_id ORDER BY d) AS prev_views,
                         row_number() OVER (PARTITION BY playlist_id ORDER BY d) AS nth
               FROM ranked WHERE rn = 1)
SELECT CAST(p.id AS BIGINT) AS playlist_id, t AS ingest_timestamp, views AS plays
FROM daily JOIN p ON p.k = daily.playlist_id
WHERE nth = 1 OR views IS DISTINCT FROM prev_views
