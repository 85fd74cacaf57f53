WITH cube AS (@price_cube@), @opening_selection@,
opts AS (SELECT DISTINCT year FROM rows_km)
SELECT year, CAST(row_number() OVER (ORDER BY year DESC NULLS FIRST) AS INTEGER) AS position FROM opts
