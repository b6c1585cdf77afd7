-- Media versions x catalogue rows x known artists matched by title and artist patterns.
WITH media AS (
WITH m AS (SELECT row_number() OVER (ORDER BY k) AS id, k FROM (SELECT DISTINCT video_id AS k FROM snapshots WHERE video_id IS NOT NULL)),
     a AS (SELECT row_number() OVER (ORDER BY k) AS id, k FROM (SELECT DISTINCT artist_name AS k FROM snapshots WHERE artist_name IS NOT NULL)),
     r AS (SELECT *, CASE WHEN regexp_full_match(timestp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                          THEN try_cast(timestp AS TIMESTAMP) END AS t FROM snapshots),
     used AS (SELECT * FROM r WHERE playlist_id IS NOT NULL AND video_id IS NOT NULL AND t IS NOT NULL),
     ranked AS (SELECT video_id, t, title, track_title, artist_name, image_url, CAST(t AS DATE) AS d,
                       row_number() OVER (PARTITION BY video_id, CAST(t AS DATE)
                                          ORDER BY t DESC, title DESC NULLS LAST, track_title DESC NULLS LAST,
                                                   artist_name DESC NULLS LAST, image_url DESC NULLS LAST) AS rn
                FROM used),
     daily AS (SELECT *, lag(title) OVER w AS pt, lag(track_title) OVER w AS ps, lag(artist_name) OVER w AS pa,
                         lag(image_url) OVER w AS pi, row_number() OVER w AS nth
               FROM ranked WHERE rn = 1 WINDOW w AS (PARTITION BY video_id ORDER BY d))
SELECT CAST(m.id AS BIGINT) AS media_item_id, t AS ingest_timestamp, title AS primary_title, track_title AS secondary_title,
       CAST(a.id AS BIGINT) AS artist_id, image_url AS media_cover_url
FROM daily JOIN m ON m.k = daily.video_id LEFT JOIN a ON a.k = daily.artist_name
WHERE nth = 1 OR title IS DISTINCT FROM pt OR track_title IS DISTINCT FROM ps
   OR artist_name IS DISTINCT FROM pa OR image_url IS DISTINCT FROM pi
),
a AS (SELECT DISTINCT artist_name AS name FROM snapshots WHERE artist_name IS NOT NULL)
SELECT c.artist, a.name, c.track, v.secondary_title, v.primary_title
FROM media v, catalogue c, a
WHERE (c.track ILIKE regexp_replace(v.secondary_title, '(\\[%_\\])|\\', '\1', 'g') ESCAPE '\'
       OR c.track ILIKE regexp_replace(v.primary_title, '(\\[%_\\])|\\', '\1', 'g') ESCAPE '\')
  AND a.name ILIKE regexp_replace(c.artist, '(\\[%_\\])|\\', '\1', 'g') ESCAPE '\'
