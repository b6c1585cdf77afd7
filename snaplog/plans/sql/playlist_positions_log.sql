-- Daily last position of each video in each playlist, kept on the first day and whenever it changed.
WITH p AS (SELECT row_number() OVER (ORDER BY k) AS id, k FROM (SELECT DISTINCT playlist_id AS k FROM snapshots WHERE playlist_id IS NOT NULL)),
     m AS (SELECT row_number() OVER (ORDER BY k) AS id, k FROM (SELECT DISTINCT video_id AS k FROM snapshots WHERE video_id IS NOT NULL)),
     r AS (SELECT *, CASE WHEN regexp_full_match(timestp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                          THEN try_cast(timestp AS TIMESTAMP) END AS t FROM snapshots),
     used AS (SELECT * FROM r WHERE playlist_id IS NOT NULL AND video_id IS NOT NULL AND t IS NOT NULL),
     ranked AS (SELECT playlist_id, video_id, t, position, CAST(t AS DATE) AS d,
                       row_number() OVER (PARTITION BY playlist_id, video_id, CAST(t AS DATE)
                                          ORDER BY t DESC, position DESC NULLS LAST) AS rn
                FROM used),
     daily AS (SELECT *, lag(position) OVER w AS prev_position, row_number() OVER w AS nth
               FROM ranked WHERE rn = 1 WINDOW w AS (PARTITION BY playlist_id, video_id ORDER BY d))
SELECT CAST(p.id AS BIGINT) AS playlist_id, CAST(m.id AS BIGINT) AS media_item_id, t AS ingest_timestamp, position
FROM daily JOIN p ON p.k = daily.playlist_id JOIN m ON m.k = daily.video_id
WHERE nth = 1 OR position IS DISTINCT FROM prev_position
