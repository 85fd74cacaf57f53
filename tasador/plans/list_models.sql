SELECT DISTINCT model_id, name AS model FROM model WHERE make_id = (@busiest_make_by_ads@)
ORDER BY model NULLS FIRST, model_id
