-- Feed rows no change log can use, with the first reason that applies.
WITH r AS (SELECT *, CASE WHEN regexp_full_match(timestp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                          THEN try_cast(timestp AS TIMESTAMP) END AS t FROM snapshots)
SELECT CASE WHEN playlist_id IS NULL THEN 'missing_playlist_id' WHEN video_id IS NULL THEN 'missing_video_id' ELSE 'bad_time' END AS reason,
       playlist_id, playlist_name, artwork_url, channel_id, views, num_videos, timestp, video_id, title, artist_name,
       image_url, track_title, position, received_at
FROM r WHERE playlist_id IS NULL OR video_id IS NULL OR t IS NULL
