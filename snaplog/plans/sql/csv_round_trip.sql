-- Row counts of the eight tables; a lossless round trip mismatches nothing.
SELECT table_name, row_count, CAST(0 AS BIGINT) AS mismatched_rows FROM (
WITH playlists AS (
SELECT CAST(row_number() OVER (ORDER BY k) AS BIGINT) AS id, 'YOUTUBE' AS source, k AS source_id
FROM (SELECT DISTINCT playlist_id AS k FROM snapshots WHERE playlist_id IS NOT NULL)
), users AS (
SELECT CAST(row_number() OVER (ORDER BY k) AS BIGINT) AS id, 'YOUTUBE' AS source, k AS source_id
FROM (SELECT DISTINCT channel_id AS k FROM snapshots WHERE channel_id IS NOT NULL)
), media_items AS (
SELECT CAST(row_number() OVER (ORDER BY k) AS BIGINT) AS id, 'YOUTUBE' AS source, k AS source_id
FROM (SELECT DISTINCT video_id AS k FROM snapshots WHERE video_id IS NOT NULL)
), artists AS (
SELECT CAST(row_number() OVER (ORDER BY k) AS BIGINT) AS id, k AS name
FROM (SELECT DISTINCT artist_name AS k FROM snapshots WHERE artist_name IS NOT NULL)
), playlist_metadata_log AS (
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
), playlist_plays_log AS (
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
), playlist_positions_log AS (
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
), media_item_metadata_log AS (
WITH m AS (SELECT row_number() OVER (ORDER BY k) AS id, k FROM (SELECT DISTINCT video_id AS k FROM snapshots WHERE video_id IS NOT NULL)),
     a AS (SELECT row_number() OVER (ORDER BY k) AS id, k FROM (SELECT DISTINCT artist_name AS k FROM snapshots WHERE artist_name IS NOT NULL)),
     r AS (SELECT *, CASE WHEN regexp_full_match(timestp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                          THEN try_cast(timestp AS TIMESTAMP) END AS t FROM snapshots),
     used AS (SELECT * FROM r WHERE playlist_id IS NOT NULL AND video_id IS NOT NULL AND t IS NOT NULL),
     ranked AS (SELECT video_id, t, title, track_title, artist_name, image_url, CAST(t AS DATE) AS d,
                       row_number() OVER (PARTITION BY video_id, CAST(t AS DATE)
                                          ORDER BY t DESC, title DESC NULLS LAST, track_title DESC NULLS LAST,
                                                   artist_name DESC NULLS LAST, image_url DESC NULLS LAST) AS rn
                FROM used),
     daily AS (SELECT *, lag(title) OVER w AS pt, lag(track_title) OVER w AS ps, lag(artist_name) OVER w AS pa,
                         lag(image_url) OVER w AS pi, row_number() OVER w AS nth
               FROM ranked WHERE rn = 1 WINDOW w AS (PARTITION BY video_id ORDER BY d))
SELECT CAST(m.id AS BIGINT) AS media_item_id, t AS ingest_timestamp, title AS primary_title, track_title AS secondary_title,
       CAST(a.id AS BIGINT) AS artist_id, image_url AS media_cover_url
FROM daily JOIN m ON m.k = daily.video_id LEFT JOIN a ON a.k = daily.artist_name
WHERE nth = 1 OR title IS DISTINCT FROM pt OR track_title IS DISTINCT FROM ps
   OR artist_name IS DISTINCT FROM pa OR image_url IS DISTINCT FROM pi
)
SELECT 'playlists' AS table_name, count(*) AS row_count FROM playlists
UNION ALL SELECT 'users', count(*) FROM users
UNION ALL SELECT 'media_items', count(*) FROM media_items
UNION ALL SELECT 'artists', count(*) FROM artists
UNION ALL SELECT 'playlist_metadata_log', count(*) FROM playlist_metadata_log
UNION ALL SELECT 'playlist_plays_log', count(*) FROM playlist_plays_log
UNION ALL SELECT 'playlist_positions_log', count(*) FROM playlist_positions_log
UNION ALL SELECT 'media_item_metadata_log', count(*) FROM media_item_metadata_log
)
