WITH cube AS (@price_cube@),
name AS (SELECT min(name) AS name FROM make WHERE make_id = (@busiest_make_by_ads@)),
ids AS (SELECT DISTINCT make_id FROM make WHERE name = (SELECT name FROM name))
SELECT * FROM cube WHERE make_id = (SELECT CASE WHEN count(*) = 1 THEN min(make_id)
                                             ELSE error('make name matches no single id') END FROM ids)
