WITH cube AS (@price_cube@)
SELECT make_id, day, CAST(trunc(avg(price)) AS INTEGER) AS price FROM cube GROUP BY make_id, day
