-- Earliest and latest usable observation time and the usable row count.
WITH r AS (SELECT *, CASE WHEN regexp_full_match(timestp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                          THEN try_cast(timestp AS TIMESTAMP) END AS t FROM snapshots),
     used AS (SELECT * FROM r WHERE playlist_id IS NOT NULL AND video_id IS NOT NULL AND t IS NOT NULL)
SELECT min(t) AS first_ts, max(t) AS last_ts, count(*) AS rows FROM used
