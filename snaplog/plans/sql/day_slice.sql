-- Feed rows observed on 2025-03-17, half-open at midnight.
WITH r AS (SELECT *, CASE WHEN regexp_full_match(timestp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                          THEN try_cast(timestp AS TIMESTAMP) END AS t FROM snapshots)
SELECT playlist_id, playlist_name, artwork_url, channel_id, views, num_videos, timestp, video_id, title, artist_name,
       image_url, track_title, position, received_at, t AS ts
FROM r WHERE t >= TIMESTAMP '2025-03-17 00:00:00' AND t < TIMESTAMP '2025-03-18 00:00:00'
