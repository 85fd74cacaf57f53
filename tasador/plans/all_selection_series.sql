WITH cube AS (@price_cube@),
sel AS (
  SELECT make_id, model, NULL::VARCHAR AS km_range, NULL::BIGINT AS year, NULL::VARCHAR AS hp_range,
         NULL::VARCHAR AS transmission_type, NULL::VARCHAR AS fuel_type, 1 AS depth, day, price
  FROM cube WHERE model IS NOT NULL
  UNION ALL
  SELECT make_id, model, km_range, NULL, NULL, NULL, NULL, 2, day, price FROM cube
  WHERE model IS NOT NULL AND km_range IS NOT NULL
  UNION ALL
  SELECT make_id, model, km_range, year, NULL, NULL, NULL, 3, day, price FROM cube
  WHERE model IS NOT NULL AND km_range IS NOT NULL AND year IS NOT NULL
  UNION ALL
  SELECT make_id, model, km_range, year, hp_range, NULL, NULL, 4, day, price FROM cube
  WHERE model IS NOT NULL AND km_range IS NOT NULL AND year IS NOT NULL AND hp_range IS NOT NULL
  UNION ALL
  SELECT make_id, model, km_range, year, hp_range, transmission_type, NULL, 5, day, price FROM cube
  WHERE model IS NOT NULL AND km_range IS NOT NULL AND year IS NOT NULL AND hp_range IS NOT NULL
    AND transmission_type IS NOT NULL
  UNION ALL
  SELECT make_id, model, km_range, year, hp_range, transmission_type, fuel_type, 6, day, price
  FROM cube
  WHERE model IS NOT NULL AND km_range IS NOT NULL AND year IS NOT NULL AND hp_range IS NOT NULL
    AND transmission_type IS NOT NULL AND fuel_type IS NOT NULL)
SELECT make_id, model, km_range, year, hp_range, transmission_type, fuel_type,
       CAST(depth AS INTEGER) AS depth, day, CAST(trunc(avg(price)) AS INTEGER) AS price
FROM sel GROUP BY ALL
