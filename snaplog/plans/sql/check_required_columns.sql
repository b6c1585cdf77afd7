-- NULL counts of required columns, one row per table and column.
SELECT 'snapshots' AS table_name, 'playlist_id' AS column_name, count(*) FILTER (WHERE playlist_id IS NULL) AS null_rows FROM snapshots
UNION ALL SELECT 'snapshots', 'video_id', count(*) FILTER (WHERE video_id IS NULL) FROM snapshots
UNION ALL SELECT 'snapshots', 'timestp', count(*) FILTER (WHERE timestp IS NULL) FROM snapshots
UNION ALL SELECT 'catalogue', 'track', count(*) FILTER (WHERE track IS NULL) FROM catalogue
UNION ALL SELECT 'catalogue', 'artist', count(*) FILTER (WHERE artist IS NULL) FROM catalogue
UNION ALL SELECT 'catalogue', 'isrc', count(*) FILTER (WHERE isrc IS NULL) FROM catalogue
UNION ALL SELECT 'known_playlists', 'id', count(*) FILTER (WHERE id IS NULL) FROM known_playlists
UNION ALL SELECT 'known_playlists', 'source', count(*) FILTER (WHERE source IS NULL) FROM known_playlists
UNION ALL SELECT 'known_playlists', 'source_id', count(*) FILTER (WHERE source_id IS NULL) FROM known_playlists
UNION ALL SELECT 'known_users', 'id', count(*) FILTER (WHERE id IS NULL) FROM known_users
UNION ALL SELECT 'known_users', 'source', count(*) FILTER (WHERE source IS NULL) FROM known_users
UNION ALL SELECT 'known_users', 'source_id', count(*) FILTER (WHERE source_id IS NULL) FROM known_users
UNION ALL SELECT 'known_media', 'id', count(*) FILTER (WHERE id IS NULL) FROM known_media
UNION ALL SELECT 'known_media', 'source', count(*) FILTER (WHERE source IS NULL) FROM known_media
UNION ALL SELECT 'known_media', 'source_id', count(*) FILTER (WHERE source_id IS NULL) FROM known_media
UNION ALL SELECT 'known_artists', 'id', count(*) FILTER (WHERE id IS NULL) FROM known_artists
UNION ALL SELECT 'known_artists', 'name', count(*) FILTER (WHERE name IS NULL) FROM known_artists
