WITH cube AS (@price_cube@)
SELECT day, CAST(trunc(avg(price)) AS INTEGER) AS price FROM cube GROUP BY day
ORDER BY day NULLS FIRST
