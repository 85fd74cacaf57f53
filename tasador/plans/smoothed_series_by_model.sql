WITH cube AS (@price_cube@),
series AS (SELECT make_id, model, day, CAST(trunc(avg(price)) AS INTEGER) AS price
           FROM cube WHERE model IS NOT NULL GROUP BY make_id, model, day),
kept AS (SELECT make_id, model, day, price,
                lag(price) OVER (PARTITION BY make_id, model ORDER BY day) AS prev,
                lead(price) OVER (PARTITION BY make_id, model ORDER BY day) AS nxt
         FROM series WHERE day IS NOT NULL AND price IS NOT NULL)
SELECT make_id, model, day, price,
       CASE WHEN prev IS NULL OR nxt IS NULL THEN CAST(price AS DOUBLE)
            ELSE (CAST(prev AS DOUBLE) + 4.0 * price + nxt) / 6.0 END AS smoothed
FROM kept
