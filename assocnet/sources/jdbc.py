"""Relational-database connector: copy store tables out and read them back.

Writes use Spark's JDBC writer (one connection per task, batched inserts);
reads split a table into parallel slices, either by a numeric column range
or by a list of WHERE predicates, so no single connection reads a whole
large table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assocnet.schemas import STORE_TABLES, TABLE_SCHEMAS
from assocnet.store import Store


def write_table(df: DataFrame, url: str, table: str, properties: dict, mode: str = "errorifexists") -> None:
    """Write `df` to a database table of the same columns."""
    df.write.jdbc(url, table, mode=mode, properties=properties)


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict,
    predicates: list[str] | None = None,
    column: str | None = None,
    bounds: tuple[int, int] | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Read a table back in parallel slices, cast to the store schema."""
    if predicates:
        df = spark.read.jdbc(url, table, predicates=predicates, properties=properties)
    elif column and bounds:
        df = spark.read.jdbc(
            url, table, column=column, lowerBound=bounds[0], upperBound=bounds[1],
            numPartitions=num_partitions, properties=properties,
        )
    else:
        df = spark.read.jdbc(url, table, properties=properties)
    schema = TABLE_SCHEMAS.get(table)
    if schema is None:
        return df
    lower = {c.lower(): c for c in df.columns}
    return df.select([F.col(lower[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields])


def roundtrip(
    spark: SparkSession, store_dir: str, url: str, properties: dict, slices: dict[str, list[str]] | None = None
) -> DataFrame:
    """Copy the seven store tables to the database and compare what comes back.

    One row per table: rows written, rows read and whether both are equal
    as multisets (NULLs and NaN compared as values).
    """
    st = Store(spark, store_dir)
    out = []
    for name in STORE_TABLES:
        src = st.table(name)
        write_table(src, url, name, properties)
        back = read_table(spark, url, name, properties, predicates=(slices or {}).get(name))
        same = src.exceptAll(back).limit(1).count() == 0 and back.exceptAll(src).limit(1).count() == 0
        out.append((name, src.count(), back.count(), same))
    return spark.createDataFrame(out, "table_name string, rows_written bigint, rows_read bigint, equal boolean")
