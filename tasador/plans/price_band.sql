WITH cube AS (@price_cube@), @opening_selection@,
series AS (SELECT day, CAST(trunc(avg(price)) AS INTEGER) AS price FROM rows_model GROUP BY day),
ext AS (SELECT CAST(min(price) AS BIGINT) AS lo, CAST(max(price) AS BIGINT) AS hi FROM series)
SELECT lo AS min_price, hi AS max_price, hi - lo AS price_range,
       CAST(hi - lo AS DOUBLE) * 0.5 AS margin,
       CAST(lo AS DOUBLE) - CAST(hi - lo AS DOUBLE) * 0.5 AS band_low,
       CAST(hi AS DOUBLE) + CAST(hi - lo AS DOUBLE) * 0.5 AS band_high
FROM ext
