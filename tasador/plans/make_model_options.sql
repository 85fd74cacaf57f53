WITH cube AS (@price_cube@), @opening_selection@,
name AS (SELECT min(make) AS make FROM cube WHERE make_id = (SELECT make_id FROM sel_make)),
chosen AS (SELECT min(make_id) AS make_id FROM cube WHERE make = (SELECT make FROM name)),
opts AS (SELECT DISTINCT 'make' AS facet, make AS value FROM cube
         UNION ALL
         SELECT DISTINCT 'model', model FROM cube WHERE make_id = (SELECT make_id FROM chosen))
SELECT facet, value,
       CAST(row_number() OVER (PARTITION BY facet ORDER BY value NULLS LAST) AS INTEGER) AS position
FROM opts
