-- Playlist pairs with Jaccard similarity >= 0.5 of current sets (playlists with at least 5 current videos).
WITH r AS (SELECT *, CASE WHEN regexp_full_match(timestp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                          THEN try_cast(timestp AS TIMESTAMP) END AS t FROM snapshots),
     seen AS (SELECT playlist_id, max(CAST(t AS DATE)) AS d FROM r WHERE playlist_id IS NOT NULL AND t IS NOT NULL GROUP BY playlist_id),
     members AS (SELECT DISTINCT r.playlist_id, r.video_id FROM r JOIN seen ON seen.playlist_id = r.playlist_id AND CAST(r.t AS DATE) = seen.d
                 WHERE r.video_id IS NOT NULL),
     sized AS (SELECT *, count(*) OVER (PARTITION BY playlist_id) AS n FROM members),
     big AS (SELECT * FROM sized WHERE n >= 5),
     pairs AS (SELECT a.playlist_id AS playlist_a, b.playlist_id AS playlist_b, a.n AS na, b.n AS nb, count(*) AS shared
               FROM big a JOIN big b ON a.video_id = b.video_id AND a.playlist_id < b.playlist_id
               GROUP BY a.playlist_id, b.playlist_id, a.n, b.n)
SELECT playlist_a, playlist_b, shared, CAST(shared AS DOUBLE) / (na + nb - shared) AS jaccard
FROM pairs WHERE CAST(shared AS DOUBLE) / (na + nb - shared) >= 0.5
