-- Playlist metadata change log at hour, week and month granularity.
WITH p AS (SELECT row_number() OVER (ORDER BY k) AS id, k FROM (SELECT DISTINCT playlist_id AS k FROM snapshots WHERE playlist_id IS NOT NULL)),
     u AS (SELECT row_number() OVER (ORDER BY k) AS id, k FROM (SELECT DISTINCT channel_id AS k FROM snapshots WHERE channel_id IS NOT NULL)),
     r AS (SELECT *, CASE WHEN regexp_full_match(timestp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                          THEN try_cast(timestp AS TIMESTAMP) END AS t FROM snapshots),
     used AS (SELECT * FROM r WHERE playlist_id IS NOT NULL AND video_id IS NOT NULL AND t IS NOT NULL),
     g AS (SELECT * FROM (VALUES ('hour'), ('week'), ('month')) v(granularity)),
     per AS (SELECT g.granularity, used.*,
                    CASE g.granularity WHEN 'hour' THEN date_trunc('hour', used.t)
                                       WHEN 'week' THEN CAST(date_trunc('week', used.t) AS TIMESTAMP)
                                       ELSE CAST(date_trunc('month', used.t) AS TIMESTAMP) END AS per
             FROM used, g),
     best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY granularity, playlist_id, per
                                                         ORDER BY t DESC, playlist_name DESC NULLS LAST, artwork_url DESC NULLS LAST,
                                                                  channel_id DESC NULLS LAST, num_videos DESC NULLS LAST) AS rn
                            FROM per) WHERE rn = 1),
     kept AS (SELECT *, lag(playlist_name) OVER w AS pn, lag(artwork_url) OVER w AS pa, lag(channel_id) OVER w AS pc,
                        lag(num_videos) OVER w AS pv, row_number() OVER w AS nth
              FROM best WINDOW w AS (PARTITION BY granularity, playlist_id ORDER BY per))
SELECT granularity, CAST(p.id AS BIGINT) AS playlist_id, t AS ingest_timestamp, playlist_name, artwork_url AS cover_url,
       CAST(u.id AS BIGINT) AS user_id, num_videos AS num_media_items
FROM kept JOIN p ON p.k = kept.playlist_id LEFT JOIN u ON u.k = kept.channel_id
WHERE nth = 1 OR playlist_name IS DISTINCT FROM pn OR artwork_url IS DISTINCT FROM pa
   OR channel_id IS DISTINCT FROM pc OR num_videos IS DISTINCT FROM pv
