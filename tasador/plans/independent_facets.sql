WITH cube AS (@price_cube@), @opening_selection@,
rows_make AS (SELECT * FROM cube WHERE make_id = (SELECT make_id FROM sel_make)),
opts AS (
  SELECT DISTINCT 'hp_range' AS facet, hp_range AS value, hp_class_id AS sort_number FROM rows_make
  UNION ALL SELECT DISTINCT 'transmission_type', transmission_type, NULL FROM rows_make
  UNION ALL SELECT DISTINCT 'km_range', km_range, km_class_id FROM rows_make
  UNION ALL SELECT DISTINCT 'year', CAST(year AS VARCHAR), year FROM rows_make
  UNION ALL SELECT DISTINCT 'fuel_type', fuel_type, NULL FROM rows_make)
SELECT facet, value,
       CAST(row_number() OVER (PARTITION BY facet
                               ORDER BY sort_number NULLS LAST, value NULLS LAST) AS INTEGER) AS position
FROM (SELECT * EXCLUDE (sort_number), min(sort_number) AS sort_number FROM opts GROUP BY ALL)
