-- First observation time and playlist of each video, and its distinct playlists.
WITH r AS (SELECT *, CASE WHEN regexp_full_match(timestp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                          THEN try_cast(timestp AS TIMESTAMP) END AS t FROM snapshots),
     used AS (SELECT * FROM r WHERE playlist_id IS NOT NULL AND video_id IS NOT NULL AND t IS NOT NULL)
SELECT video_id, min(t) AS first_seen, arg_min(playlist_id, (t, playlist_id)) AS first_playlist_id,
       count(DISTINCT playlist_id) AS playlists_ever
FROM used GROUP BY video_id
