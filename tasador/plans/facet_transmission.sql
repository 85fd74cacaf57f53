WITH cube AS (@price_cube@), @opening_selection@,
opts AS (SELECT DISTINCT transmission_type FROM rows_hp)
SELECT transmission_type,
       CAST(row_number() OVER (ORDER BY transmission_type NULLS FIRST) AS INTEGER) AS position
FROM opts
