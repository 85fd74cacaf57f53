WITH cube AS (@price_cube@),
y AS (SELECT year FROM cube WHERE year IS NOT NULL GROUP BY year
      ORDER BY count(*) DESC, year DESC LIMIT 1)
SELECT * FROM cube WHERE year = (SELECT year FROM y)
