-- Natural keys stored under two or more sources.
SELECT 'known_playlists' AS table_name, source_id, list_sort(list(DISTINCT source)) AS sources, list_sort(list(id)) AS ids
FROM known_playlists GROUP BY source_id HAVING count(DISTINCT source) >= 2
UNION ALL SELECT 'known_users', source_id, list_sort(list(DISTINCT source)), list_sort(list(id))
FROM known_users GROUP BY source_id HAVING count(DISTINCT source) >= 2
UNION ALL SELECT 'known_media', source_id, list_sort(list(DISTINCT source)), list_sort(list(id))
FROM known_media GROUP BY source_id HAVING count(DISTINCT source) >= 2
