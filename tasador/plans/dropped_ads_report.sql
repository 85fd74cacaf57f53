WITH faults AS (
  SELECT 'make' AS dimension, CASE WHEN ad.make_id IS NULL THEN 'null_key'
         WHEN ad.make_id NOT IN (SELECT make_id FROM make WHERE make_id IS NOT NULL) THEN 'unknown_key' END AS reason,
         coalesce(len(ad.price_history), 0) AS n FROM ad_tracker_history ad
  UNION ALL
  SELECT 'model', CASE WHEN ad.model_id IS NULL THEN 'null_key'
         WHEN ad.model_id NOT IN (SELECT model_id FROM model WHERE model_id IS NOT NULL) THEN 'unknown_key' END,
         coalesce(len(ad.price_history), 0) FROM ad_tracker_history ad
  UNION ALL
  SELECT 'km_class', CASE WHEN ad.km_class_id IS NULL THEN 'null_key'
         WHEN ad.km_class_id NOT IN (SELECT km_class_id FROM km_class) THEN 'unknown_key' END,
         coalesce(len(ad.price_history), 0) FROM ad_tracker_history ad
  UNION ALL
  SELECT 'hp_class', CASE WHEN ad.hp_class_id IS NULL THEN 'null_key'
         WHEN ad.hp_class_id NOT IN (SELECT hp_class_id FROM hp_class) THEN 'unknown_key' END,
         coalesce(len(ad.price_history), 0) FROM ad_tracker_history ad
  UNION ALL
  SELECT 'transmission_type', CASE WHEN ad.transmission_type_id IS NULL THEN 'null_key'
         WHEN ad.transmission_type_id NOT IN (SELECT transmission_type_id FROM transmission_type)
         THEN 'unknown_key' END,
         coalesce(len(ad.price_history), 0) FROM ad_tracker_history ad
  UNION ALL
  SELECT 'fuel_type', CASE WHEN ad.fuel_type_id IS NULL THEN 'null_key'
         WHEN ad.fuel_type_id NOT IN (SELECT fuel_type_id FROM fuel_type) THEN 'unknown_key' END,
         coalesce(len(ad.price_history), 0) FROM ad_tracker_history ad)
SELECT dimension, reason, CAST(count(*) AS BIGINT) AS rows, CAST(sum(n) AS BIGINT) AS points
FROM faults WHERE reason IS NOT NULL GROUP BY dimension, reason
