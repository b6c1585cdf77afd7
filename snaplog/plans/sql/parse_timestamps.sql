-- Each distinct observation-time text with its parsed time and date.
WITH d AS (SELECT DISTINCT timestp FROM snapshots WHERE timestp IS NOT NULL),
     p AS (SELECT timestp, CASE WHEN regexp_full_match(timestp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                                THEN try_cast(timestp AS TIMESTAMP) END AS ts FROM d)
SELECT timestp, ts, CAST(ts AS DATE) AS day FROM p
