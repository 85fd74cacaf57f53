"""Shared fixtures: a local session, the edge-case tables and the sample data.

The edge-case tables are small invented rows, one or two per rule the cube
must follow (rounding, NULL handling, shared labels, unknown ids).
"""

from __future__ import annotations

import os
import tempfile
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tasador.sources.schemas import AD_SCHEMA, dimension_schema


def day(n: int) -> date:
    """D1 is 2024-01-01, D2 the day after, and so on."""
    return date(2024, 1, 1) + timedelta(days=n - 1)


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]").appName("tasador-tests")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.driver.memory", "8g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and \
            not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_location(data_dir) -> str:
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def scratch() -> Path:
    return Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))


# The ads of the edge fixture.  Columns: ad_id, make, model, year, km, hp,
# transmission, fuel, price history; comments give the rule each row tests.
EDGE_ADS = [
    (1, 1, 10, 2020, 1, 1, 1, 1, [(day(1), 10000), (day(2), 9800), (day(5), 9500)]),  # gap between days
    (2, 1, 10, 2020, 1, 1, 1, 1, [(day(1), 10001), (day(2), None)]),  # mean ends in .5; NULL price
    (3, 1, 10, 2018, 3, 2, 2, 2, [(day(1), 20002), (day(2), 19000), (day(2), 19000)]),  # repeated day
    (4, 1, 10, 2018, 3, 2, 2, 3, [(day(2), 16000)]),  # same fuel label as ad 3, other id
    (5, 1, 10, 2019, 2, 1, 1, 1, [(day(3), None)]),  # all-NULL cell
    (6, 1, 10, 2021, 1, 1, 1, 1, []),  # empty array
    (7, 1, 10, 2022, 1, 1, 1, 1, None),  # NULL array
    (8, 1, 10, 2020, 9, 1, 1, 1, [(day(1), 1)]),  # unknown mileage class
    (9, 1, 10, 2020, 1, 1, 1, None, [(day(1), 1)]),  # NULL join key
    (10, 1, 11, None, 2, 2, 1, 1, [(day(1), 30000)]),  # NULL year
    (11, 1, 13, 2017, 2, 2, 1, 1, [(day(1), 31001)]),  # same model name as ad 10, other id
    (12, 1, 99, 2020, 1, 1, 1, 1, [(day(1), 5000)]),  # unknown model
    (13, 2, 20, 2020, 1, 1, 1, 1, [(day(1), 7000), (None, 6000)]),  # shared model name; NULL day
]

EDGE_DIMENSIONS = {
    "make": [(1, "Aster"), (2, "Boreal"), (2, "Boreal"), (3, "Éter"), (4, "abeto"), (5, "abeto"),
             (6, None)],
    "model": [(10, 1, "City"), (11, 1, "Tour"), (12, 1, "Van"), (13, 1, "Tour"), (20, 2, "City")],
    "km_class": [(1, "0-50k"), (2, "50k-100k"), (3, "100k+")],
    "hp_class": [(1, "60-99"), (2, "100-149")],
    "transmission_type": [(1, "Manual"), (2, "Automático")],
    "fuel_type": [(1, "Gasolina"), (2, "Diésel"), (3, "Diésel")],
}


def edge_ad_rows():
    base = datetime(2024, 2, 1, 12, 0, 0)
    return [(ad_id, mk, mo, yr, km, hp, tr, fu, hist, base + timedelta(hours=ad_id))
            for ad_id, mk, mo, yr, km, hp, tr, fu, hist in EDGE_ADS]


def write_tables(spark, folder: Path, ads_rows, dimensions) -> str:
    spark.createDataFrame(ads_rows, AD_SCHEMA).coalesce(1).write.parquet(
        str(folder / "ad_tracker_history.parquet"))
    for name, rows in dimensions.items():
        spark.createDataFrame(rows, dimension_schema(name)).coalesce(1).write.parquet(
            str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.fixture(scope="session")
def edge_location(spark, scratch) -> str:
    return write_tables(spark, scratch / "edge", edge_ad_rows(), EDGE_DIMENSIONS)


@pytest.fixture(scope="session")
def edge(spark, edge_location):
    from tasador.sources.tables import load_tables
    return load_tables(spark, edge_location)
