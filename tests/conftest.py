"""Shared fixtures: one local Spark session, the test-data folder, and builders for small tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from lastmile.schema import SCHEMAS
from lastmile.sources.tables import Tables


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("lastmile-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    # The library writes intermediate tables under the session's shared folder; tests give it
    # a fresh scratch folder when the environment names none.
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.lastmile.outputDir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def ts(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S") if len(text) > 10 else dt.datetime.strptime(text, "%Y-%m-%d")


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def table(spark: SparkSession, name: str, rows: list[dict]):
    """A typed frame of ``name`` from partial rows; unnamed columns are NULL."""
    schema = SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def bundle(spark: SparkSession, **tables: list[dict]) -> Tables:
    """A Tables bundle of small hand-made tables; every domain table exists, empty by default."""
    frames = {name: table(spark, name, tables.get(name, [])) for name in SCHEMAS}
    return Tables(spark, None, frames=frames)


CATEGORIES = [
    {"category_id": 1, "category_name": "standard", "max_delivery_hours": 48, "surcharge_rate": None,
     "allowed_vehicle_types": ["motorbike", "van", "truck", "refrigerated_truck"]},
    {"category_id": 2, "category_name": "fragile", "max_delivery_hours": 36,
     "allowed_vehicle_types": ["van", "truck", "refrigerated_truck"]},
    {"category_id": 3, "category_name": "high_value", "max_delivery_hours": 24,
     "allowed_vehicle_types": ["van", "truck"]},
    {"category_id": 4, "category_name": "fragile_high_value", "max_delivery_hours": 12,
     "allowed_vehicle_types": ["van", "truck"]},
    {"category_id": 5, "category_name": "refrigerated", "max_delivery_hours": 12,
     "allowed_vehicle_types": ["refrigerated_truck"]},
]
