-- The 100 video pairs listed together by the most playlists on their last seen day.
WITH r AS (SELECT *, CASE WHEN regexp_full_match(timestp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                          THEN try_cast(timestp AS TIMESTAMP) END AS t FROM snapshots),
     seen AS (SELECT playlist_id, max(CAST(t AS DATE)) AS d FROM r WHERE playlist_id IS NOT NULL AND t IS NOT NULL GROUP BY playlist_id),
     members AS (SELECT DISTINCT r.playlist_id, r.video_id FROM r JOIN seen ON seen.playlist_id = r.playlist_id AND CAST(r.t AS DATE) = seen.d
                 WHERE r.video_id IS NOT NULL),
     pairs AS (SELECT a.video_id AS video_a, b.video_id AS video_b, count(*) AS playlists
               FROM members a JOIN members b ON a.playlist_id = b.playlist_id AND a.video_id < b.video_id
               GROUP BY a.video_id, b.video_id)
SELECT CAST(row_number() OVER (ORDER BY playlists DESC, video_a, video_b) AS INTEGER) AS rank, video_a, video_b, playlists
FROM pairs ORDER BY playlists DESC, video_a, video_b LIMIT 100
