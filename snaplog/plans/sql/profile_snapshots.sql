-- Per feed column: filled rows, distinct values, least and greatest value as text.
SELECT 'playlist_id' AS column_name, count(playlist_id) AS non_null, count(DISTINCT playlist_id) AS distinct_values, CAST(min(playlist_id) AS VARCHAR) AS min_value, CAST(max(playlist_id) AS VARCHAR) AS max_value FROM snapshots
UNION ALL
SELECT 'playlist_name' AS column_name, count(playlist_name) AS non_null, count(DISTINCT playlist_name) AS distinct_values, CAST(min(playlist_name) AS VARCHAR) AS min_value, CAST(max(playlist_name) AS VARCHAR) AS max_value FROM snapshots
UNION ALL
SELECT 'artwork_url' AS column_name, count(artwork_url) AS non_null, count(DISTINCT artwork_url) AS distinct_values, CAST(min(artwork_url) AS VARCHAR) AS min_value, CAST(max(artwork_url) AS VARCHAR) AS max_value FROM snapshots
UNION ALL
SELECT 'channel_id' AS column_name, count(channel_id) AS non_null, count(DISTINCT channel_id) AS distinct_values, CAST(min(channel_id) AS VARCHAR) AS min_value, CAST(max(channel_id) AS VARCHAR) AS max_value FROM snapshots
UNION ALL
SELECT 'views' AS column_name, count(views) AS non_null, count(DISTINCT views) AS distinct_values, CAST(min(views) AS VARCHAR) AS min_value, CAST(max(views) AS VARCHAR) AS max_value FROM snapshots
UNION ALL
SELECT 'num_videos' AS column_name, count(num_videos) AS non_null, count(DISTINCT num_videos) AS distinct_values, CAST(min(num_videos) AS VARCHAR) AS min_value, CAST(max(num_videos) AS VARCHAR) AS max_value FROM snapshots
UNION ALL
SELECT 'timestp' AS column_name, count(timestp) AS non_null, count(DISTINCT timestp) AS distinct_values, CAST(min(timestp) AS VARCHAR) AS min_value, CAST(max(timestp) AS VARCHAR) AS max_value FROM snapshots
UNION ALL
SELECT 'video_id' AS column_name, count(video_id) AS non_null, count(DISTINCT video_id) AS distinct_values, CAST(min(video_id) AS VARCHAR) AS min_value, CAST(max(video_id) AS VARCHAR) AS max_value FROM snapshots
UNION ALL
SELECT 'title' AS column_name, count(title) AS non_null, count(DISTINCT title) AS distinct_values, CAST(min(title) AS VARCHAR) AS min_value, CAST(max(title) AS VARCHAR) AS max_value FROM snapshots
UNION ALL
SELECT 'artist_name' AS column_name, count(artist_name) AS non_null, count(DISTINCT artist_name) AS distinct_values, CAST(min(artist_name) AS VARCHAR) AS min_value, CAST(max(artist_name) AS VARCHAR) AS max_value FROM snapshots
UNION ALL
SELECT 'image_url' AS column_name, count(image_url) AS non_null, count(DISTINCT image_url) AS distinct_values, CAST(min(image_url) AS VARCHAR) AS min_value, CAST(max(image_url) AS VARCHAR) AS max_value FROM snapshots
UNION ALL
SELECT 'track_title' AS column_name, count(track_title) AS non_null, count(DISTINCT track_title) AS distinct_values, CAST(min(track_title) AS VARCHAR) AS min_value, CAST(max(track_title) AS VARCHAR) AS max_value FROM snapshots
UNION ALL
SELECT 'position' AS column_name, count(position) AS non_null, count(DISTINCT position) AS distinct_values, CAST(min(position) AS VARCHAR) AS min_value, CAST(max(position) AS VARCHAR) AS max_value FROM snapshots
UNION ALL
SELECT 'received_at' AS column_name, count(received_at) AS non_null, count(DISTINCT received_at) AS distinct_values, strftime(min(received_at), '%Y-%m-%d %H:%M:%S.%f') AS min_value, strftime(max(received_at), '%Y-%m-%d %H:%M:%S.%f') AS max_value FROM snapshots
