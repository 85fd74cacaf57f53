WITH cube AS (@price_cube@), @opening_selection@,
series AS (SELECT day, CAST(trunc(avg(price)) AS INTEGER) AS price FROM rows_model GROUP BY day),
kept AS (SELECT day, price, lag(price) OVER (ORDER BY day) AS prev,
                lead(price) OVER (ORDER BY day) AS nxt
         FROM series WHERE day IS NOT NULL AND price IS NOT NULL)
SELECT day, price,
       CASE WHEN prev IS NULL OR nxt IS NULL THEN CAST(price AS DOUBLE)
            ELSE (CAST(prev AS DOUBLE) + 4.0 * price + nxt) / 6.0 END AS smoothed
FROM kept ORDER BY day
