WITH cube AS (@price_cube@)
SELECT make_id, model, day, CAST(trunc(avg(price)) AS INTEGER) AS price
FROM cube WHERE model IS NOT NULL GROUP BY make_id, model, day
