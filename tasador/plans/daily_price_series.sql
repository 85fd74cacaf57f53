WITH cube AS (@price_cube@), @opening_selection@
SELECT day, CAST(trunc(avg(price)) AS INTEGER) AS price FROM rows_model
GROUP BY day ORDER BY day NULLS FIRST
