-- The 20 videos with the most feed rows (exact counts), ties by video id.
SELECT video_id, count(*) AS rows_est FROM snapshots WHERE video_id IS NOT NULL
GROUP BY video_id ORDER BY rows_est DESC, video_id LIMIT 20
