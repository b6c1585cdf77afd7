-- Duplicated key values in feed, catalogue and stored dimensions.
SELECT 'snapshots' AS table_name, ['playlist_id', 'video_id', 'timestp'] AS key_columns,
       [playlist_id, video_id, timestp] AS key_values, count(*) AS occurrences
FROM snapshots WHERE playlist_id IS NOT NULL AND video_id IS NOT NULL AND timestp IS NOT NULL
GROUP BY playlist_id, video_id, timestp HAVING count(*) > 1
UNION ALL
SELECT 'catalogue', ['isrc'], [isrc], count(*) FROM catalogue WHERE isrc IS NOT NULL GROUP BY isrc HAVING count(*) > 1
UNION ALL SELECT 'known_playlists', ['id'], [CAST(id AS VARCHAR)], count(*) FROM known_playlists GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'known_playlists', ['source', 'source_id'], [source, source_id], count(*) FROM known_playlists GROUP BY source, source_id HAVING count(*) > 1
UNION ALL SELECT 'known_users', ['id'], [CAST(id AS VARCHAR)], count(*) FROM known_users GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'known_users', ['source', 'source_id'], [source, source_id], count(*) FROM known_users GROUP BY source, source_id HAVING count(*) > 1
UNION ALL SELECT 'known_media', ['id'], [CAST(id AS VARCHAR)], count(*) FROM known_media GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'known_media', ['source', 'source_id'], [source, source_id], count(*) FROM known_media GROUP BY source, source_id HAVING count(*) > 1
UNION ALL SELECT 'known_artists', ['id'], [CAST(id AS VARCHAR)], count(*) FROM known_artists GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'known_artists', ['name'], [name], count(*) FROM known_artists GROUP BY name HAVING count(*) > 1
