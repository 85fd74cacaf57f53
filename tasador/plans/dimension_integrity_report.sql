WITH dims AS (
  SELECT 'make' AS dimension, make_id AS id, NULL::BIGINT AS scope, name FROM make
  UNION ALL SELECT 'model', model_id, make_id, name FROM model
  UNION ALL SELECT 'km_class', km_class_id, NULL, name FROM km_class
  UNION ALL SELECT 'hp_class', hp_class_id, NULL, name FROM hp_class
  UNION ALL SELECT 'transmission_type', transmission_type_id, NULL, name FROM transmission_type
  UNION ALL SELECT 'fuel_type', fuel_type_id, NULL, name FROM fuel_type),
counts AS (SELECT dimension, count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS null_ids,
                  count(DISTINCT id) AS distinct_ids,
                  count(*) FILTER (WHERE name IS NULL) AS null_names
           FROM dims GROUP BY dimension),
distinct_rows AS (SELECT dimension, count(*) AS n FROM (SELECT DISTINCT * FROM dims) GROUP BY dimension),
shared AS (SELECT dimension, count(DISTINCT name) AS shared_labels FROM (
             SELECT dimension, scope, name FROM dims
             WHERE name IS NOT NULL AND (dimension <> 'model' OR scope IS NOT NULL)
             GROUP BY dimension, scope, name HAVING count(DISTINCT id) >= 2)
           GROUP BY dimension)
SELECT c.dimension, CAST(c.rows AS BIGINT) AS rows, CAST(c.null_ids AS BIGINT) AS null_ids,
       CAST(c.distinct_ids AS BIGINT) AS distinct_ids,
       CAST(c.rows - d.n AS BIGINT) AS repeated_rows, CAST(c.null_names AS BIGINT) AS null_names,
       CAST(coalesce(s.shared_labels, 0) AS BIGINT) AS shared_labels
FROM counts c JOIN distinct_rows d USING (dimension) LEFT JOIN shared s USING (dimension)
