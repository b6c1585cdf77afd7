-- Dense ids from 1 in ascending binary order of the distinct non-null key.
SELECT CAST(row_number() OVER (ORDER BY k) AS BIGINT) AS id, 'YOUTUBE' AS source, k AS source_id
FROM (SELECT DISTINCT video_id AS k FROM snapshots WHERE video_id IS NOT NULL)
