WITH cube AS (@price_cube@),
m AS (SELECT make_id FROM cube GROUP BY make_id ORDER BY count(*) DESC, make_id LIMIT 1),
mo AS (SELECT model_id FROM cube WHERE make_id = (SELECT make_id FROM m)
       GROUP BY model_id ORDER BY count(*) DESC, model_id LIMIT 1)
SELECT * FROM cube WHERE make_id = (SELECT make_id FROM m) AND model_id = (SELECT model_id FROM mo)
