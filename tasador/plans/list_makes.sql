SELECT DISTINCT make_id, name AS make FROM make ORDER BY make NULLS FIRST, make_id
