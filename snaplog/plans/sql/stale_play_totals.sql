-- Playlists whose play total has not changed for 7 or more days up to their last seen day.
WITH p AS (SELECT row_number() OVER (ORDER BY k) AS id, k FROM (SELECT DISTINCT playlist_id AS k FROM snapshots WHERE playlist_id IS NOT NULL)),
     r AS (SELECT *, CASE WHEN regexp_full_match(timestp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                          THEN try_cast(timestp AS TIMESTAMP) END AS t FROM snapshots),
     used AS (SELECT * FROM r WHERE playlist_id IS NOT NULL AND video_id IS NOT NULL AND t IS NOT NULL),
     daily AS (SELECT playlist_id, CAST(t AS DATE) AS d, t, views FROM (
               SELECT *, row_number() OVER (PARTITION BY playlist_id, CAST(t AS DATE) ORDER BY t DESC, views DESC NULLS LAST) AS rn
               FROM used) WHERE rn = 1),
     log AS (SELECT playlist_id, t AS ingest_timestamp, views AS plays FROM (
               SELECT *, lag(views) OVER (PARTITION BY playlist_id ORDER BY d) AS pv,
                         row_number() OVER (PARTITION BY playlist_id ORDER BY d) AS nth FROM daily)
             WHERE nth = 1 OR views IS DISTINCT FROM pv),
     cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY playlist_id ORDER BY ingest_timestamp DESC) AS rn FROM log) WHERE rn = 1),
     seen AS (SELECT playlist_id, max(CAST(t AS DATE)) AS last_seen_day FROM used GROUP BY playlist_id)
SELECT CAST(p.id AS BIGINT) AS playlist_id, cur.plays, cur.ingest_timestamp AS since, seen.last_seen_day,
       CAST(seen.last_seen_day - CAST(cur.ingest_timestamp AS DATE) AS INTEGER) AS stale_days
FROM cur JOIN seen USING (playlist_id) JOIN p ON p.k = cur.playlist_id
WHERE seen.last_seen_day - CAST(cur.ingest_timestamp AS DATE) >= 7
