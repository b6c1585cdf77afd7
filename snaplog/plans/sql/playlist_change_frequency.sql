-- Per playlist: seen days and the number of metadata and play-total changes.
WITH meta AS (
WITH p AS (SELECT row_number() OVER (ORDER BY k) AS id, k FROM (SELECT DISTINCT playlist_id AS k FROM snapshots WHERE playlist_id IS NOT NULL)),
     u AS (SELECT row_number() OVER (ORDER BY k) AS id, k FROM (SELECT DISTINCT channel_id AS k FROM snapshots WHERE channel_id IS NOT NULL)),
     r AS (SELECT *, CASE WHEN regexp_full_match(timestp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                          THEN try_cast(timestp AS TIMESTAMP) END AS t FROM snapshots),
     used AS (SELECT * FROM r WHERE playlist_id IS NOT NULL AND video_id IS NOT NULL AND t IS NOT NULL),
     ranked AS (SELECT playlist_id, t, playlist_name, artwork_url, channel_id, num_videos, CAST(t AS DATE) AS d,
                       row_number() OVER (PARTITION BY playlist_id, CAST(t AS DATE)
                                          ORDER BY t DESC, playlist_name DESC NULLS LAST, artwork_url DESC NULLS LAST,
                                                   channel_id DESC NULLS LAST, num_videos DESC NULLS LAST) AS rn
                FROM used),
     daily AS (SELECT *, lag(playlist_name) OVER w AS pn, lag(artwork_url) OVER w AS pa, lag(channel_id) OVER w AS pc,
                         lag(num_videos) OVER w AS pv, row_number() OVER w AS nth
               FROM ranked WHERE rn = 1 WINDOW w AS (PARTITION BY playlist_id ORDER BY d))
SELECT CAST(p.id AS BIGINT) AS playlist_id, t AS ingest_timestamp, playlist_name, artwork_url AS cover_url,
       CAST(u.id AS BIGINT) AS user_id, num_videos AS num_media_items
FROM daily JOIN p ON p.k = daily.playlist_id LEFT JOIN u ON u.k = daily.channel_id
WHERE nth = 1 OR playlist_name IS DISTINCT FROM pn OR artwork_url IS DISTINCT FROM pa
   OR channel_id IS DISTINCT FROM pc OR num_videos IS DISTINCT FROM pv
),
plays AS (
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
),
p AS (SELECT row_number() OVER (ORDER BY k) AS id, k FROM (SELECT DISTINCT playlist_id AS k FROM snapshots WHERE playlist_id IS NOT NULL)),
r AS (SELECT *, CASE WHEN regexp_full_match(timestp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                          THEN try_cast(timestp AS TIMESTAMP) END AS t FROM snapshots),
used AS (SELECT * FROM r WHERE playlist_id IS NOT NULL AND video_id IS NOT NULL AND t IS NOT NULL),
seen AS (SELECT p.id AS playlist_id, count(DISTINCT CAST(t AS DATE)) AS seen_days FROM used JOIN p ON p.k = used.playlist_id GROUP BY p.id),
mc AS (SELECT playlist_id, count(*) - 1 AS metadata_changes FROM meta GROUP BY playlist_id),
pc AS (SELECT playlist_id, count(*) - 1 AS plays_changes FROM plays GROUP BY playlist_id)
SELECT CAST(coalesce(mc.playlist_id, pc.playlist_id) AS BIGINT) AS playlist_id, CAST(seen.seen_days AS BIGINT) AS seen_days,
       CAST(mc.metadata_changes AS BIGINT) AS metadata_changes, CAST(pc.plays_changes AS BIGINT) AS plays_changes
FROM mc FULL OUTER JOIN pc ON mc.playlist_id = pc.playlist_id
LEFT JOIN seen ON seen.playlist_id = coalesce(mc.playlist_id, pc.playlist_id)
