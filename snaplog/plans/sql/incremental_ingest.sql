-- Unknown feed keys per entity, numbered after the entity's largest stored id in binary key order.
WITH k AS (
  SELECT 'playlist' AS entity, playlist_id AS natural_key FROM snapshots WHERE playlist_id IS NOT NULL
    AND playlist_id NOT IN (SELECT source_id FROM known_playlists WHERE source = 'YOUTUBE')
  UNION SELECT 'user', channel_id FROM snapshots WHERE channel_id IS NOT NULL
    AND channel_id NOT IN (SELECT source_id FROM known_users WHERE source = 'YOUTUBE')
  UNION SELECT 'media_item', video_id FROM snapshots WHERE video_id IS NOT NULL
    AND video_id NOT IN (SELECT source_id FROM known_media WHERE source = 'YOUTUBE')
  UNION SELECT 'artist', artist_name FROM snapshots WHERE artist_name IS NOT NULL
    AND artist_name NOT IN (SELECT name FROM known_artists)),
top AS (SELECT 'playlist' AS entity, max(id) AS m FROM known_playlists UNION ALL SELECT 'user', max(id) FROM known_users
        UNION ALL SELECT 'media_item', max(id) FROM known_media UNION ALL SELECT 'artist', max(id) FROM known_artists)
SELECT k.entity, k.natural_key, CAST(coalesce(top.m, 0) + row_number() OVER (PARTITION BY k.entity ORDER BY k.natural_key) AS BIGINT) AS new_id
FROM k JOIN top USING (entity)
