-- Per observation day: rows, late rows (over 24 hours) and the largest delay in seconds.
WITH r AS (SELECT *, CASE WHEN regexp_full_match(timestp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                          THEN try_cast(timestp AS TIMESTAMP) END AS t FROM snapshots)
SELECT CAST(t AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE received_at > t + INTERVAL 24 HOUR) AS late_rows,
       CAST(floor(max(epoch_us(received_at) - epoch_us(t)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM r WHERE t IS NOT NULL GROUP BY CAST(t AS DATE)
