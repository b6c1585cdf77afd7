-- Stored dimension rows with a NULL or unknown source.
SELECT 'known_playlists' AS table_name, id, source FROM known_playlists WHERE source IS NULL OR source NOT IN ('YOUTUBE', 'SPOTIFY')
UNION ALL SELECT 'known_users', id, source FROM known_users WHERE source IS NULL OR source NOT IN ('YOUTUBE', 'SPOTIFY')
UNION ALL SELECT 'known_media', id, source FROM known_media WHERE source IS NULL OR source NOT IN ('YOUTUBE', 'SPOTIFY')
