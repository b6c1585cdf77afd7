-- The 100 videos in the most playlists on each playlist's last seen day.
WITH r AS (SELECT *, CASE WHEN regexp_full_match(timestp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                          THEN try_cast(timestp AS TIMESTAMP) END AS t FROM snapshots),
     seen AS (SELECT playlist_id, max(CAST(t AS DATE)) AS d FROM r WHERE playlist_id IS NOT NULL AND t IS NOT NULL GROUP BY playlist_id),
     members AS (SELECT DISTINCT r.playlist_id, r.video_id FROM r JOIN seen ON seen.playlist_id = r.playlist_id AND CAST(r.t AS DATE) = seen.d
                 WHERE r.video_id IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY playlists DESC, video_id) AS INTEGER) AS rank, video_id, playlists
FROM (SELECT video_id, count(*) AS playlists FROM members GROUP BY video_id)
ORDER BY playlists DESC, video_id LIMIT 100
