-- With only the make chosen, the unlocked list is the model drop-down.
WITH cube AS (@price_cube@), @opening_selection@,
opts AS (SELECT DISTINCT model FROM cube WHERE make_id = (SELECT make_id FROM sel_make))
SELECT 'model' AS facet, model AS value,
       CAST(row_number() OVER (ORDER BY model NULLS FIRST) AS INTEGER) AS position
FROM opts
