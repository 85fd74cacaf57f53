WITH cube AS (@price_cube@),
opts AS (
  SELECT DISTINCT make_id, 'hp_range' AS facet, hp_range AS value, hp_class_id AS sort_number FROM cube
  UNION ALL SELECT DISTINCT make_id, 'transmission_type', transmission_type, NULL FROM cube
  UNION ALL SELECT DISTINCT make_id, 'km_range', km_range, km_class_id FROM cube
  UNION ALL SELECT DISTINCT make_id, 'year', CAST(year AS VARCHAR), year FROM cube
  UNION ALL SELECT DISTINCT make_id, 'fuel_type', fuel_type, NULL FROM cube)
SELECT make_id, facet, value,
       CAST(row_number() OVER (PARTITION BY make_id, facet
                               ORDER BY sort_number NULLS LAST, value NULLS LAST) AS INTEGER) AS position
FROM (SELECT * EXCLUDE (sort_number), min(sort_number) AS sort_number FROM opts GROUP BY ALL)
