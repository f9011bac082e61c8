"""Dataset names of inbox files and the study a network binds to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assocnet.functions.text import file_extension, file_stem


def with_dataset_name(files: DataFrame, rename_map: DataFrame | None) -> DataFrame:
    """Adds stem (file name up to its first dot) and dataset_name (renamed stem)."""
    out = files.withColumn("stem", file_stem("path"))
    if rename_map is None:
        return out.withColumn("dataset_name", F.col("stem"))
    m = rename_map.select(F.col("file_stem").alias("stem"), F.col("dataset_name").alias("_renamed"))
    return out.join(m, "stem", "left").withColumn("dataset_name", F.coalesce("_renamed", "stem")).drop("_renamed")


def inbox_files(biom_docs: DataFrame, graph_docs: DataFrame, edgelist_lines: DataFrame) -> DataFrame:
    """One row per inbox file: path and kind ('biom', 'graph' or 'edgelist')."""
    return (
        biom_docs.select("path", F.lit("biom").alias("kind"))
        .unionByName(graph_docs.select("path", F.lit("graph").alias("kind")))
        .unionByName(edgelist_lines.select("path").distinct().select("path", F.lit("edgelist").alias("kind")))
    )


def dataset_names(biom_docs, graph_docs, edgelist_lines, rename_map) -> DataFrame:
    """path, kind, stem and dataset_name of every inbox file."""
    files = inbox_files(biom_docs, graph_docs, edgelist_lines)
    return with_dataset_name(files, rename_map).select("path", "kind", "stem", "dataset_name")


def network_files(graph_docs: DataFrame, edgelist_lines: DataFrame) -> DataFrame:
    """GraphML and GML documents plus every edge-list path."""
    graphs = graph_docs.where(file_extension("path").isin("graphml", "gml")).select("path")
    return graphs.unionByName(edgelist_lines.select("path").distinct())


def bind_names(files: DataFrame, rename_map: DataFrame | None, source_map: DataFrame | None) -> DataFrame:
    """Adds network_id (the dataset name) and study_id (source_map, else the name)."""
    named = with_dataset_name(files, rename_map).withColumnRenamed("dataset_name", "network_id")
    if source_map is None:
        return named.withColumn("study_id", F.col("network_id"))
    s = source_map.select(F.col("network_name").alias("network_id"), F.col("study_id").alias("_study"))
    return named.join(s, "network_id", "left").withColumn("study_id", F.coalesce("_study", "network_id")).drop("_study")


def bind_study(graph_docs, edgelist_lines, rename_map, source_map) -> DataFrame:
    """path, network_id and study_id of every network file; existence unchecked."""
    return bind_names(network_files(graph_docs, edgelist_lines), rename_map, source_map).select(
        "path", "network_id", "study_id"
    )
