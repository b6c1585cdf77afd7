-- Play-total log rows added or removed when late rows (received > 24h after t) are included.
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
     used_a AS (SELECT * FROM used WHERE received_at <= t + INTERVAL 24 HOUR),
     daily_a AS (SELECT playlist_id, CAST(t AS DATE) AS d, t, views FROM (
               SELECT *, row_number() OVER (PARTITION BY playlist_id, CAST(t AS DATE) ORDER BY t DESC, views DESC NULLS LAST) AS rn
               FROM used_a) WHERE rn = 1),
     log_a AS (SELECT playlist_id, t AS ingest_timestamp, views AS plays FROM (
               SELECT *, lag(views) OVER (PARTITION BY playlist_id ORDER BY d) AS pv,
                         row_number() OVER (PARTITION BY playlist_id ORDER BY d) AS nth FROM daily_a)
             WHERE nth = 1 OR views IS DISTINCT FROM pv),
     diff AS (SELECT *, 'added' AS change FROM (SELECT * FROM log EXCEPT ALL SELECT * FROM log_a)
              UNION ALL
              SELECT *, 'removed' AS change FROM (SELECT * FROM log_a EXCEPT ALL SELECT * FROM log))
SELECT CAST(p.id AS BIGINT) AS playlist_id, ingest_timestamp, plays, change FROM diff JOIN p ON p.k = diff.playlist_id
