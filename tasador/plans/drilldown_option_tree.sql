WITH cube AS (@price_cube@),
opts AS (
  SELECT DISTINCT make_id, NULL::VARCHAR AS model, NULL::VARCHAR AS km_range, NULL::BIGINT AS year,
         NULL::VARCHAR AS hp_range, NULL::VARCHAR AS transmission_type, 'model' AS level,
         model AS value, NULL::BIGINT AS sort_number FROM cube
  UNION ALL
  SELECT DISTINCT make_id, model, NULL, NULL, NULL, NULL, 'km_range', km_range, km_class_id
  FROM cube WHERE model IS NOT NULL
  UNION ALL
  SELECT DISTINCT make_id, model, km_range, NULL, NULL, NULL, 'year', CAST(year AS VARCHAR), -year
  FROM cube WHERE model IS NOT NULL AND km_range IS NOT NULL
  UNION ALL
  SELECT DISTINCT make_id, model, km_range, year, NULL, NULL, 'hp_range', hp_range, hp_class_id
  FROM cube WHERE model IS NOT NULL AND km_range IS NOT NULL AND year IS NOT NULL
  UNION ALL
  SELECT DISTINCT make_id, model, km_range, year, hp_range, NULL, 'transmission_type',
         transmission_type, NULL
  FROM cube WHERE model IS NOT NULL AND km_range IS NOT NULL AND year IS NOT NULL
    AND hp_range IS NOT NULL
  UNION ALL
  SELECT DISTINCT make_id, model, km_range, year, hp_range, transmission_type, 'fuel_type',
         fuel_type, NULL
  FROM cube WHERE model IS NOT NULL AND km_range IS NOT NULL AND year IS NOT NULL
    AND hp_range IS NOT NULL AND transmission_type IS NOT NULL)
SELECT make_id, model, km_range, year, hp_range, transmission_type, level, value,
       CAST(row_number() OVER (PARTITION BY make_id, model, km_range, year, hp_range,
                                            transmission_type, level
                               ORDER BY sort_number NULLS FIRST, value NULLS FIRST) AS INTEGER)
         AS position
FROM (SELECT * EXCLUDE (sort_number), min(sort_number) AS sort_number FROM opts GROUP BY ALL)
