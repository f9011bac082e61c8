"""Shared fixtures: one local Spark session and small stores built per test."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from assocnet.schemas import TABLE_SCHEMAS


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="assocnet-test-ckpt-")
    s = (
        SparkSession.builder.master("local[*]")
        .appName("assocnet-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", ckpt)
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; required from the environment."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def make_store(spark):
    """Write small tables into a new folder and return its path.

    Tables not given are written empty, so every job can read a full store.
    """

    def build(**tables):
        folder = tempfile.mkdtemp(prefix="assocnet-store-")
        for name, schema in TABLE_SCHEMAS.items():
            rows = tables.get(name, [])
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
        return folder

    return build


def rows(df, *cols):
    """Rows of `df` as sorted tuples of the given columns (all when none)."""
    sel = df.select(*cols) if cols else df
    return sorted(tuple(r) for r in sel.collect())
