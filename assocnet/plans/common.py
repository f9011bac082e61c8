"""Helpers shared by the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from assocnet.session import checkpoint_dir
from assocnet.store import Store, write_table


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder name under the shared checkpoint folder, for job output
    that has no user-given destination."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def new_store(spark: SparkSession, out_dir: str | None, label: str, tables: dict[str, DataFrame]) -> Store:
    """Write tables as a new store folder and open it; by default under the shared checkpoint folder."""
    folder = out_dir or scratch_folder(spark, label)
    for name, df in tables.items():
        write_table(df, folder, name)
    return Store(spark, folder)
