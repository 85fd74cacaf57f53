"""Quick-preview series computed from a sample of ads.

Ads are sampled by a hash of ``ad_id`` rather than row by row, so every
snapshot and repeat of an ad is in or out together and a rerun picks the
same ads.  The sample then goes through the same cube and series steps as
the full data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador.functions.numeric import truncated_mean
from tasador.plans.cube import price_cube
from tasador.sources.tables import Tables

# Resolution of the hash-based sampling fraction.
_BUCKETS = 1 << 20


def sample_ads(ads: DataFrame, fraction: float, seed: int = 17) -> DataFrame:
    """Ads whose ``ad_id`` hashes into the first ``fraction`` of the buckets."""
    if not 0.0 < fraction <= 1.0:
        raise ValueError("fraction must be in (0, 1]")
    bucket = F.pmod(F.xxhash64(F.col("ad_id"), F.lit(seed)), F.lit(_BUCKETS))
    return ads.where(bucket < F.lit(int(round(fraction * _BUCKETS))))


def sampled_series_by_model(t: Tables, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Every model's daily series from a hash sample of the ads.

    ``cells`` counts the sampled cells behind each point, so a reader can tell
    a well-supported preview point from a thin one.
    """
    sampled = Tables(ads=sample_ads(t.ads, fraction, seed), make=t.make, model=t.model,
                     km_class=t.km_class, hp_class=t.hp_class,
                     transmission_type=t.transmission_type, fuel_type=t.fuel_type)
    cube = price_cube(sampled).where(F.col("model").isNotNull())
    return (cube.groupBy("make_id", "model", "day")
                .agg(truncated_mean("price").alias("price"),
                     F.count(F.lit(1)).cast("bigint").alias("cells"))
                .withColumn("sample_fraction", F.lit(fraction)))
