WITH cube AS (@price_cube@), @opening_selection@,
opts AS (SELECT DISTINCT km_range, km_class_id FROM rows_model)
SELECT km_range, km_class_id, CAST(row_number() OVER (ORDER BY km_class_id) AS INTEGER) AS position
FROM opts
