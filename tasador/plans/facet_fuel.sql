WITH cube AS (@price_cube@), @opening_selection@,
opts AS (SELECT DISTINCT fuel_type FROM rows_trans)
SELECT fuel_type, CAST(row_number() OVER (ORDER BY fuel_type NULLS FIRST) AS INTEGER) AS position
FROM opts
