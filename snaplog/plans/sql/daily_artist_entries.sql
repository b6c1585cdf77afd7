-- Each seen day of a playlist against the one before: artists carried on only one of the two.
WITH r AS (SELECT *, CASE WHEN regexp_full_match(timestp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                     THEN try_cast(timestp AS TIMESTAMP) END AS t FROM snapshots),
     credit AS (SELECT video_id, artist_name FROM (
         SELECT video_id, artist_name, row_number() OVER (PARTITION BY video_id ORDER BY t DESC, artist_name DESC NULLS LAST) AS n
         FROM r WHERE t IS NOT NULL AND video_id IS NOT NULL) WHERE n = 1 AND artist_name IS NOT NULL),
     listed AS (SELECT DISTINCT playlist_id, CAST(t AS DATE) AS day, video_id FROM r
                WHERE playlist_id IS NOT NULL AND video_id IS NOT NULL AND t IS NOT NULL),
     pairs AS (SELECT playlist_id, day, lag(day) OVER (PARTITION BY playlist_id ORDER BY day) AS previous
               FROM (SELECT DISTINCT playlist_id, day FROM listed)),
     carried AS (SELECT DISTINCT playlist_id, day, artist_name FROM listed JOIN credit USING (video_id))
SELECT p.playlist_id, p.day, c.artist_name, 'entered' AS change
FROM pairs p JOIN carried c ON c.playlist_id = p.playlist_id AND c.day = p.day
WHERE p.previous IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM carried o WHERE o.playlist_id = p.playlist_id AND o.day = p.previous AND o.artist_name = c.artist_name)
UNION ALL
SELECT p.playlist_id, p.day, c.artist_name, 'left'
FROM pairs p JOIN carried c ON c.playlist_id = p.playlist_id AND c.day = p.previous
WHERE NOT EXISTS (
    SELECT 1 FROM carried o WHERE o.playlist_id = p.playlist_id AND o.day = p.day AND o.artist_name = c.artist_name)
