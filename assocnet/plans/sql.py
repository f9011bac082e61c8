"""User SQL over the store tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from assocnet.store import Store


def sql_query(spark: SparkSession, store_dir: str, statement: str) -> DataFrame:
    """Run a SQL statement over the seven store tables, registered as views."""
    Store(spark, store_dir).register_views()
    return spark.sql(statement)


def sql_query_params(
    spark: SparkSession, store_dir: str, statement: str, values: Mapping | Iterable[Mapping]
) -> DataFrame:
    """Run a statement with bound values; a list of value sets runs once per set.

    Values bind as named parameters (`:name`), never by text substitution.
    A list runs the statement once per set and returns the union of the
    results, in order of the sets.
    """
    Store(spark, store_dir).register_views()
    if isinstance(values, Mapping):
        return spark.sql(statement, args=dict(values))
    out = None
    for v in values:
        df = spark.sql(statement, args=dict(v))
        out = df if out is None else out.unionByName(df)
    if out is None:
        raise ValueError("no values to bind")
    return out
