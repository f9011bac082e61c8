"""Access to a store folder: one Parquet table per name.

A store folder holds `<name>.parquet` for the store tables (studies, taxa,
study_samples, sample_props, abundances, assoc_networks, assoc_edges) and,
when files wait to be imported, the inbox tables (biom_docs, graph_docs,
edgelist_lines, rename_map, source_map).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assocnet.schemas import PARTITION_COLUMNS, STORE_TABLES, TABLE_SCHEMAS
from assocnet.session import checkpoint_dir


class Store:
    """Reads the tables of one folder with their fixed schemas.

    Columns are selected in schema order and cast, so positional writes and
    unions line up; Parquet column pruning and filter pushdown still apply
    because the reads stay plain scans.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def tables(self, names=None) -> dict[str, DataFrame]:
        """The named tables (default: the seven store tables) by name."""
        return {n: self.table(n) for n in (names or STORE_TABLES)}

    def register_views(self, names=None) -> None:
        """Register tables as temporary views for SQL over the store."""
        for n, df in self.tables(names).items():
            df.createOrReplaceTempView(n)

    def table(self, name: str) -> DataFrame:
        schema = TABLE_SCHEMAS[name]
        # an explicit schema keeps ids such as '007' as text, also for
        # partition folders written by `write_table`
        df = self.spark.read.schema(schema).parquet(self.path(name))
        return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)


def _write(df: DataFrame, path: str, column: str | None, mode: str) -> None:
    """Write Parquet, partitioned by `column`; rebalancing gives each value few files and splits large ones."""
    if column is None:
        df.write.mode(mode).parquet(path)
    else:
        df.hint("rebalance", F.col(column)).write.mode(mode).partitionBy(column).parquet(path)


def write_table(df: DataFrame, folder: str, name: str, partitioned: bool = True) -> str:
    """Write `df` as table `name` of a new store folder; never overwrites.

    Rows are selected in schema order and partitioned by study or network,
    so later readers prune to the datasets they need. The table must not
    exist yet: replacing data means writing a new store folder.
    """
    schema = TABLE_SCHEMAS[name]
    out = df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    path = f"{folder.rstrip('/')}/{name}.parquet"
    _write(out, path, PARTITION_COLUMNS.get(name) if partitioned else None, "errorifexists")
    return path


def append_table(df: DataFrame, folder: str, name: str) -> str:
    """Append rows to table `name` of a store folder written by `write_table`."""
    schema = TABLE_SCHEMAS[name]
    out = df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    path = f"{folder.rstrip('/')}/{name}.parquet"
    _write(out, path, PARTITION_COLUMNS.get(name), "append")
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to a new folder under the shared checkpoint folder and read it back.

    Later steps start from the files, so they survive lost executors and never repeat the work.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
