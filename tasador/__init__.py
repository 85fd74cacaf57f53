"""Price-history analytics for second-hand car ads, built on Spark DataFrames.

The ad table holds one row per ad with an array of daily asking prices; six
lookup tables name the make, model, mileage bucket, horsepower bucket,
transmission and fuel.  From them the library builds the *price cube* (mean
price per day and attribute combination), drill-down option lists, daily price
series with their bands and smoothed lines, quality reports, sketches, a
stored and incrementally maintained cube, streaming jobs and simple models.

Layout:

* ``sources``   -- schemas, validated loaders, SQL with bound parameters and the
  versioned store the cube is written to.
* ``functions`` -- column expressions: the two integer conversions, band
  arithmetic, axis labels, option ordering.
* ``operators`` -- DataFrame -> DataFrame building blocks: exploding histories,
  lookup joins, selections, option lists, series, sketches.
* ``plans``     -- user-level queries composed from the operators.
* ``streaming`` -- Structured Streaming jobs that keep results current.
* ``jobs``      -- one runner per query taking ``(spark, location)``, which
  picks the dashboard's default parameters where the caller gives none.
"""

__version__ = "0.1.0"
