WITH cube AS (@price_cube@),
series AS (SELECT make_id, model, day, CAST(trunc(avg(price)) AS INTEGER) AS price
           FROM cube WHERE model IS NOT NULL GROUP BY make_id, model, day),
kept AS (SELECT make_id, model, day, price,
                lag(price) OVER (PARTITION BY make_id, model ORDER BY day) AS prev,
                lead(price) OVER (PARTITION BY make_id, model ORDER BY day) AS nxt
         FROM series WHERE day IS NOT NULL AND price IS NOT NULL),
smooth AS (SELECT make_id, model, day,
                  CASE WHEN prev IS NULL OR nxt IS NULL THEN CAST(price AS DOUBLE)
                       ELSE (CAST(prev AS DOUBLE) + 4.0 * price + nxt) / 6.0 END AS smoothed
           FROM kept),
ext AS (SELECT make_id, model, CAST(min(price) AS BIGINT) AS lo, CAST(max(price) AS BIGINT) AS hi
        FROM series GROUP BY make_id, model)
SELECT s.make_id, s.model, s.day, s.price, sm.smoothed, strftime(s.day, '%b %d') AS label,
       CAST(e.lo AS DOUBLE) - CAST(e.hi - e.lo AS DOUBLE) * 0.5 AS band_low,
       CAST(e.hi AS DOUBLE) + CAST(e.hi - e.lo AS DOUBLE) * 0.5 AS band_high
FROM series s
LEFT JOIN smooth sm ON sm.make_id = s.make_id AND sm.model = s.model AND sm.day = s.day
JOIN ext e ON e.make_id = s.make_id AND e.model = s.model
