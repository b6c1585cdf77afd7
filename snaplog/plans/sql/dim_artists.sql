-- Dense ids from 1 in ascending binary order of the distinct non-null key.
SELECT CAST(row_number() OVER (ORDER BY k) AS BIGINT) AS id, k AS name
FROM (SELECT DISTINCT artist_name AS k FROM snapshots WHERE artist_name IS NOT NULL)
