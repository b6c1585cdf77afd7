-- Stored YOUTUBE rows never mentioned by the feed.
SELECT 'playlist' AS entity, id, source_id FROM known_playlists
WHERE source = 'YOUTUBE' AND source_id NOT IN (SELECT playlist_id FROM snapshots WHERE playlist_id IS NOT NULL)
UNION ALL SELECT 'user', id, source_id FROM known_users
WHERE source = 'YOUTUBE' AND source_id NOT IN (SELECT channel_id FROM snapshots WHERE channel_id IS NOT NULL)
UNION ALL SELECT 'media_item', id, source_id FROM known_media
WHERE source = 'YOUTUBE' AND source_id NOT IN (SELECT video_id FROM snapshots WHERE video_id IS NOT NULL)
