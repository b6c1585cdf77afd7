-- Feed rows identical in every column that occur more than once.
SELECT playlist_id, playlist_name, artwork_url, channel_id, views, num_videos, timestp, video_id, title, artist_name,
       image_url, track_title, position, received_at, count(*) AS copies
FROM snapshots
GROUP BY ALL HAVING count(*) > 1
