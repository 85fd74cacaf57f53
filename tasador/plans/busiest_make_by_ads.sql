-- The make id on the most ad rows (ties: smallest id).
SELECT make_id FROM ad_tracker_history WHERE make_id IS NOT NULL
GROUP BY make_id ORDER BY count(*) DESC, make_id LIMIT 1
