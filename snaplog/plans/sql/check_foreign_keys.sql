-- Feed references with no exact match in the stored dimensions.
SELECT 'playlist_id' AS relation, playlist_id AS missing_key, count(*) AS rows FROM snapshots
WHERE playlist_id IS NOT NULL AND playlist_id NOT IN (SELECT source_id FROM known_playlists WHERE source = 'YOUTUBE') GROUP BY playlist_id
UNION ALL
SELECT 'channel_id', channel_id, count(*) FROM snapshots
WHERE channel_id IS NOT NULL AND channel_id NOT IN (SELECT source_id FROM known_users WHERE source = 'YOUTUBE') GROUP BY channel_id
UNION ALL
SELECT 'video_id', video_id, count(*) FROM snapshots
WHERE video_id IS NOT NULL AND video_id NOT IN (SELECT source_id FROM known_media WHERE source = 'YOUTUBE') GROUP BY video_id
UNION ALL
SELECT 'artist_name', artist_name, count(*) FROM snapshots
WHERE artist_name IS NOT NULL AND artist_name NOT IN (SELECT name FROM known_artists) GROUP BY artist_name
