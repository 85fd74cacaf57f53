WITH cube AS (@price_cube@), @opening_selection@,
name AS (SELECT min(make) AS make FROM cube WHERE make_id = (SELECT make_id FROM sel_make)),
ids AS (SELECT DISTINCT make_id FROM make WHERE name = (SELECT make FROM name)),
chosen AS (SELECT CASE WHEN count(*) = 1 THEN min(make_id)
                       ELSE error('make name matches no single id') END AS make_id FROM ids),
series AS (SELECT day, CAST(trunc(avg(price)) AS INTEGER) AS price FROM cube
           WHERE make_id = (SELECT make_id FROM chosen) AND model = (SELECT model FROM sel_model)
           GROUP BY day),
kept AS (SELECT day, price, lag(price) OVER (ORDER BY day) AS prev, lead(price) OVER (ORDER BY day) AS nxt
         FROM series WHERE day IS NOT NULL AND price IS NOT NULL),
smooth AS (SELECT day, CASE WHEN prev IS NULL OR nxt IS NULL THEN CAST(price AS DOUBLE)
                            ELSE (CAST(prev AS DOUBLE) + 4.0 * price + nxt) / 6.0 END AS smoothed
           FROM kept),
ext AS (SELECT CAST(min(price) AS BIGINT) AS lo, CAST(max(price) AS BIGINT) AS hi FROM series)
SELECT s.day, s.price, sm.smoothed, strftime(s.day, '%b %d') AS label,
       CAST(e.lo AS DOUBLE) - CAST(e.hi - e.lo AS DOUBLE) * 0.5 AS band_low,
       CAST(e.hi AS DOUBLE) + CAST(e.hi - e.lo AS DOUBLE) * 0.5 AS band_high
FROM series s LEFT JOIN smooth sm ON sm.day = s.day, ext e
ORDER BY s.day NULLS FIRST
