WITH cube AS (@price_cube@),
series AS (SELECT make_id, model, day, CAST(trunc(avg(price)) AS INTEGER) AS price
           FROM cube WHERE model IS NOT NULL GROUP BY make_id, model, day),
ext AS (SELECT make_id, model, CAST(min(price) AS BIGINT) AS lo, CAST(max(price) AS BIGINT) AS hi
        FROM series GROUP BY make_id, model)
SELECT make_id, model, lo AS min_price, hi AS max_price, hi - lo AS price_range,
       CAST(hi - lo AS DOUBLE) * 0.5 AS margin,
       CAST(lo AS DOUBLE) - CAST(hi - lo AS DOUBLE) * 0.5 AS band_low,
       CAST(hi AS DOUBLE) + CAST(hi - lo AS DOUBLE) * 0.5 AS band_high
FROM ext
