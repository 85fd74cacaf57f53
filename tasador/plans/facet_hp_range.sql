WITH cube AS (@price_cube@), @opening_selection@,
opts AS (SELECT DISTINCT hp_range, hp_class_id FROM rows_year)
SELECT hp_range, hp_class_id, CAST(row_number() OVER (ORDER BY hp_class_id) AS INTEGER) AS position
FROM opts
