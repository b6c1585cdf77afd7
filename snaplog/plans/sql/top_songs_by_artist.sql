-- Per artist (credit of the video's newest row), its 10 videos in the most current playlists.
WITH r AS (SELECT *, CASE WHEN regexp_full_match(timestp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                          THEN try_cast(timestp AS TIMESTAMP) END AS t FROM snapshots),
     seen AS (SELECT playlist_id, max(CAST(t AS DATE)) AS d FROM r WHERE playlist_id IS NOT NULL AND t IS NOT NULL GROUP BY playlist_id),
     members AS (SELECT DISTINCT r.playlist_id, r.video_id FROM r JOIN seen ON seen.playlist_id = r.playlist_id AND CAST(r.t AS DATE) = seen.d
                 WHERE r.video_id IS NOT NULL),
     va AS (SELECT video_id, artist_name FROM (
              SELECT video_id, artist_name, row_number() OVER (PARTITION BY video_id ORDER BY t DESC, artist_name DESC NULLS LAST) AS rn
              FROM r WHERE video_id IS NOT NULL AND t IS NOT NULL) WHERE rn = 1 AND artist_name IS NOT NULL),
     c AS (SELECT video_id, count(*) AS playlists FROM members GROUP BY video_id),
     ranked AS (SELECT va.artist_name, c.video_id, c.playlists,
                       row_number() OVER (PARTITION BY va.artist_name ORDER BY c.playlists DESC, c.video_id) AS rank
                FROM c JOIN va USING (video_id))
SELECT artist_name, CAST(rank AS INTEGER) AS rank, video_id, playlists FROM ranked WHERE rank <= 10
