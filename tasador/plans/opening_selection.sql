-- The dashboard's opening selection: busiest make by cube rows, its busiest
-- model label, then the busiest value of each later level below the earlier.
sel_make AS (SELECT make_id FROM cube GROUP BY make_id ORDER BY count(*) DESC, make_id LIMIT 1),
sel_model AS (SELECT model FROM cube WHERE make_id = (SELECT make_id FROM sel_make)
              AND model IS NOT NULL GROUP BY model ORDER BY count(*) DESC, model LIMIT 1),
rows_model AS (SELECT * FROM cube WHERE make_id = (SELECT make_id FROM sel_make)
               AND model = (SELECT model FROM sel_model)),
sel_km AS (SELECT km_range FROM rows_model WHERE km_range IS NOT NULL
           GROUP BY km_range ORDER BY count(*) DESC, min(km_class_id) LIMIT 1),
rows_km AS (SELECT * FROM rows_model WHERE km_range = (SELECT km_range FROM sel_km)),
sel_year AS (SELECT year FROM rows_km WHERE year IS NOT NULL
             GROUP BY year ORDER BY count(*) DESC, year DESC LIMIT 1),
rows_year AS (SELECT * FROM rows_km WHERE year = (SELECT year FROM sel_year)),
sel_hp AS (SELECT hp_range FROM rows_year WHERE hp_range IS NOT NULL
           GROUP BY hp_range ORDER BY count(*) DESC, min(hp_class_id) LIMIT 1),
rows_hp AS (SELECT * FROM rows_year WHERE hp_range = (SELECT hp_range FROM sel_hp)),
sel_trans AS (SELECT transmission_type FROM rows_hp WHERE transmission_type IS NOT NULL
              GROUP BY transmission_type ORDER BY count(*) DESC, transmission_type LIMIT 1),
rows_trans AS (SELECT * FROM rows_hp
               WHERE transmission_type = (SELECT transmission_type FROM sel_trans))
