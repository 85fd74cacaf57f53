WITH cube AS (@price_cube@)
SELECT * FROM cube WHERE make_id = (@busiest_make_by_ads@)
