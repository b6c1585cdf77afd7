-- Feed rows with both required keys; natural keys replaced by dense ids.
WITH p AS (SELECT row_number() OVER (ORDER BY k) AS id, k FROM (SELECT DISTINCT playlist_id AS k FROM snapshots WHERE playlist_id IS NOT NULL)),
     u AS (SELECT row_number() OVER (ORDER BY k) AS id, k FROM (SELECT DISTINCT channel_id AS k FROM snapshots WHERE channel_id IS NOT NULL)),
     m AS (SELECT row_number() OVER (ORDER BY k) AS id, k FROM (SELECT DISTINCT video_id AS k FROM snapshots WHERE video_id IS NOT NULL)),
     a AS (SELECT row_number() OVER (ORDER BY k) AS id, k FROM (SELECT DISTINCT artist_name AS k FROM snapshots WHERE artist_name IS NOT NULL))
SELECT CAST(p.id AS BIGINT) AS playlist_id, s.playlist_name, s.artwork_url AS cover_url, CAST(u.id AS BIGINT) AS user_id,
       s.views AS plays, s.num_videos AS num_media_items,
       CASE WHEN regexp_full_match(s.timestp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
            THEN try_cast(s.timestp AS TIMESTAMP) END AS timestp,
       CAST(m.id AS BIGINT) AS media_item_id, s.title AS primary_title, CAST(a.id AS BIGINT) AS artist_id,
       s.image_url AS media_cover_url, s.track_title AS secondary_title, s.position
FROM snapshots s
JOIN p ON p.k = s.playlist_id
JOIN m ON m.k = s.video_id
LEFT JOIN u ON u.k = s.channel_id
LEFT JOIN a ON a.k = s.artist_name
