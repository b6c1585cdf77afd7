-- Per channel: playlists it currently owns and their combined current play total.
WITH r AS (SELECT *, CASE WHEN regexp_full_match(timestp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                          THEN try_cast(timestp AS TIMESTAMP) END AS t FROM snapshots),
     used AS (SELECT * FROM r WHERE playlist_id IS NOT NULL AND video_id IS NOT NULL AND t IS NOT NULL),
     cur AS (SELECT * FROM (SELECT playlist_id, channel_id, views,
                                   row_number() OVER (PARTITION BY playlist_id ORDER BY t DESC, views DESC NULLS LAST, channel_id DESC NULLS LAST) AS rn
                            FROM used) WHERE rn = 1)
SELECT channel_id, count(*) AS playlists, sum(views) AS total_plays FROM cur WHERE channel_id IS NOT NULL GROUP BY channel_id
