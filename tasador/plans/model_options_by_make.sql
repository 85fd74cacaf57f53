WITH cube AS (@price_cube@),
opts AS (SELECT DISTINCT make_id, model FROM cube)
SELECT make_id, model,
       CAST(row_number() OVER (PARTITION BY make_id ORDER BY model NULLS FIRST) AS INTEGER) AS position
FROM opts
