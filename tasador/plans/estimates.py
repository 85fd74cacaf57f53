"""A typical-price model and a short-term price forecast.

``fit_price_model`` learns log price from the cube's attributes with a
regularized linear model in Spark ML: one-hot make, model, buckets,
transmission and fuel plus the car's age.  Training is on cube cells (a
cell's price is already a mean over its points, and implausible prices are
left out).  Cells that differ in their day only have the same features, so
least squares takes them as one row with their mean and number, which gives the
same model.  For the same reason an estimate is made once for all of them.

``forecast_by_model`` fits a least-squares trend line to the last weeks of
every model's daily series using only sums (n, Σt, Σy, Σty, Σt²), so it is one
grouped aggregate with no per-series Python, and extends it day by day.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tasador.functions.numeric import rounded_ratio
from tasador.plans.cube import attach_labels, packed_totals, price_cube, unpacked
from tasador.plans.quality import MIN_PLAUSIBLE_PRICE
from tasador.sources.schemas import CUBE_KEYS
from tasador.sources.tables import Tables

CATEGORICAL = ["make_id", "model_id", "km_class_id", "hp_class_id", "transmission_type",
               "fuel_type"]
# Reference year for a car's age; years are clipped to a plausible range.
AGE_REFERENCE_YEAR = 2026
REGULARIZATION = 0.01


def model_features(cells: DataFrame) -> DataFrame:
    """Feature inputs for each cell: categorical keys as text, age, year known."""
    year_known = F.col("year").isNotNull()
    age = F.when(year_known, F.greatest(F.lit(0), F.lit(AGE_REFERENCE_YEAR) - F.col("year")))
    return cells.select(
        "*",
        *[F.coalesce(F.col(c).cast("string"), F.lit("<null>")).alias(f"{c}_text") for c in CATEGORICAL],
        F.coalesce(age, F.lit(0)).cast("double").alias("age"),
        F.when(year_known, 0.0).otherwise(1.0).alias("year_missing"),
    )


def _pipeline(regularization: float) -> Pipeline:
    indexers = [StringIndexer(inputCol=f"{c}_text", outputCol=f"{c}_index", handleInvalid="keep")
                for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_index" for c in CATEGORICAL],
                            outputCols=[f"{c}_vector" for c in CATEGORICAL],
                            handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=[f"{c}_vector" for c in CATEGORICAL] + ["age", "year_missing"],
        outputCol="features")
    regression = LinearRegression(featuresCol="features", labelCol="log_price",
                                  predictionCol="log_estimate", weightCol="cells",
                                  regParam=regularization, elasticNetParam=0.0)
    return Pipeline(stages=[*indexers, encoder, assembler, regression])


def training_cells(cube: DataFrame) -> DataFrame:
    """Cells fit for training: a price, and not an implausibly low one."""
    usable = cube.where(F.col("price").isNotNull() & (F.col("price") >= MIN_PLAUSIBLE_PRICE))
    return model_features(usable).withColumn("log_price", F.log(F.col("price").cast("double")))


def fit_price_model(cube: DataFrame) -> PipelineModel:
    features = [f"{c}_text" for c in CATEGORICAL] + ["age", "year_missing"]
    log = F.col("log_price")
    rows = (training_cells(cube).groupBy(*features)
            .agg(F.count("*").cast("double").alias("cells"), F.avg(log).alias("log_price"),
                 F.avg(log * log).alias("log_square"))
            .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        return _pipeline(REGULARIZATION * _spread_kept(rows)).fit(rows)
    finally:
        rows.unpersist()


def _spread_kept(rows: DataFrame) -> float:
    """Standard deviation of the rows' mean log prices over that of their cells' log prices.

    Spark divides the regularization by the standard deviation of what it fits, which is
    smaller for means.
    """
    mean = lambda c: F.sum(F.col("cells") * c) / F.sum("cells")
    m, means, cells = rows.agg(mean(F.col("log_price")), mean(F.col("log_price") * F.col("log_price")),
                               mean(F.col("log_square"))).first()
    if m is None or cells <= m * m:
        return 1.0
    return (max(0.0, means - m * m) / (cells - m * m)) ** 0.5


def score_cells(model: PipelineModel, cube: DataFrame) -> DataFrame:
    """Every row, a cube cell or several packed ones, with ``estimated_price`` (euros) from the model."""
    scored = model.transform(model_features(cube))
    return scored.select(*cube.columns,
                         F.round(F.exp("log_estimate"), 0).cast(T.LongType()).alias("estimated_price"))


def split_for_evaluation(cube: DataFrame, held_out: float = 0.2, seed: int = 7):
    """Deterministic split of cells into training and held-out parts by hash."""
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in cube.columns if c != "price"], F.lit(seed)),
                    F.lit(1000))
    test = bucket < F.lit(int(held_out * 1000))
    return cube.where(~test), cube.where(test)


def price_estimates(t: Tables) -> DataFrame:
    """Fit on the cube's cells and score every cell."""
    model = fit_price_model(price_cube(t))
    scored = unpacked(score_cells(model, attach_labels(packed_totals(t.ads, t), t)))
    return scored.select(*CUBE_KEYS, rounded_ratio("price_sum", "price_points").alias("price"), "estimated_price")


# Forecast settings: a day counts half as much as one HALF_LIFE_DAYS later, and
# each series is extended HORIZON_DAYS days past its last day.
HALF_LIFE_DAYS = 28
HORIZON_DAYS = 28


def forecast_by_model(series: DataFrame, half_life_days: int = HALF_LIFE_DAYS,
                      horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Linear-trend forecast of each (make, model) daily series.

    Fit by least squares on all days, weighted by age (from sums, so one
    aggregate); a series with a single usable day stays flat.  Returns one
    row per series and future day with the forecast and a band of two
    residual standard deviations.
    """
    keys = ["make_id", "model"]
    usable = series.where(F.col("day").isNotNull() & F.col("price").isNotNull())
    last = usable.groupBy(*keys).agg(F.max("day").alias("last_day"))
    recent = (usable.join(last, keys)
                    .select(*keys, "last_day",
                            F.datediff("day", "last_day").cast("double").alias("t"),
                            F.col("price").cast("double").alias("y"))
                    .withColumn("w", F.pow(F.lit(2.0), F.col("t") / half_life_days)))
    sums = recent.groupBy(*keys, "last_day").agg(
        F.count(F.lit(1)).cast("double").alias("days"), F.sum("w").alias("n"),
        *[F.sum(F.expr(f"w * {term}")).alias(name) for name, term in
          (("st", "t"), ("sy", "y"), ("sty", "t * y"), ("stt", "t * t"), ("syy", "y * y"))])
    denominator = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when((F.col("days") > 1) & (denominator > 0), (F.col("n") * F.col("sty") - F.col("st") * F.col("sy"))
                   / denominator).otherwise(F.lit(0.0))
    fitted = sums.withColumn("slope", slope).withColumn(
        "intercept", (F.col("sy") - F.col("slope") * F.col("st")) / F.col("n"))
    # Residual sum of squares from the same sums.
    sse = (F.col("syy") - F.col("intercept") * F.col("sy") - F.col("slope") * F.col("sty"))
    fitted = fitted.withColumn(
        "residual_sd", F.when(F.col("days") > 2, F.sqrt(F.greatest(F.lit(0.0), sse) / F.col("n")
                                                        * F.col("days") / (F.col("days") - 2)))
                        .otherwise(F.lit(0.0)))
    ahead = fitted.select(*keys, "last_day", "slope", "intercept", "residual_sd",
                          F.explode(F.sequence(F.lit(1), F.lit(horizon_days))).alias("h"))
    forecast = F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * F.col("h"))
    return ahead.select(
        *keys,
        F.date_add("last_day", F.col("h")).alias("day"),
        F.col("h").cast(T.IntegerType()).alias("days_ahead"),
        forecast.alias("forecast"),
        F.greatest(F.lit(0.0), forecast - 2 * F.col("residual_sd")).alias("forecast_low"),
        (forecast + 2 * F.col("residual_sd")).alias("forecast_high"),
    )
