-- Play-total history in daily, weekly and monthly buckets by age relative to 2025-06-20.
WITH p AS (SELECT row_number() OVER (ORDER BY k) AS id, k FROM (SELECT DISTINCT playlist_id AS k FROM snapshots WHERE playlist_id IS NOT NULL)),
     r AS (SELECT *, CASE WHEN regexp_full_match(timestp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                          THEN try_cast(timestp AS TIMESTAMP) END AS t FROM snapshots),
     used AS (SELECT * FROM r WHERE playlist_id IS NOT NULL AND video_id IS NOT NULL AND t IS NOT NULL),
     b AS (SELECT playlist_id, t, views,
                  CASE WHEN CAST(t AS DATE) >= DATE '2025-06-20' - INTERVAL 90 DAY THEN CAST(t AS DATE)
                       WHEN CAST(t AS DATE) >= DATE '2025-06-20' - INTERVAL 365 DAY
                            THEN greatest(CAST(date_trunc('week', t) AS DATE), CAST(DATE '2025-06-20' - INTERVAL 365 DAY AS DATE))
                       ELSE CAST(date_trunc('month', t) AS DATE) END AS bucket_start
           FROM used),
     best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY playlist_id, bucket_start
                                                         ORDER BY t DESC, views DESC NULLS LAST) AS rn FROM b) WHERE rn = 1),
     kept AS (SELECT *, lag(views) OVER w AS pv, row_number() OVER w AS nth FROM best
              WINDOW w AS (PARTITION BY playlist_id ORDER BY bucket_start))
SELECT CAST(p.id AS BIGINT) AS playlist_id, CAST(bucket_start AS DATE) AS bucket_start, t AS ingest_timestamp, views AS plays
FROM kept JOIN p ON p.k = kept.playlist_id WHERE nth = 1 OR views IS DISTINCT FROM pv
