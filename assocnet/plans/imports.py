"""Import jobs: inbox documents become studies and networks.

Naming, readability and winner rules:
  * a file's dataset name is its file name up to the first dot, renamed
    through rename_map;
  * among readable files sharing a name, the latest received_at wins (then
    the larger path); edge-list files carry no time and count as oldest;
  * a network binds to source_map's study for its name, else to a study of
    its own name, and must find that study stored or imported.
Winner choice is a window per dataset name, bounded by the files sharing it.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from assocnet.operators.taxonomy import taxa_by_samples
from assocnet.schemas import RANKS
from assocnet.sources import biom, graphs
from assocnet.sources import names as naming
from assocnet.sources.names import bind_names, with_dataset_name
from assocnet.plans.common import new_store
from assocnet.store import Store, stored

TAXA_COLUMNS = ["taxon", "study_id", *RANKS]


@dataclass
class Imported:
    """A report (one row per file) and the store rows of the imported files."""

    report: DataFrame
    tables: dict


def _winners(named: DataFrame, key: str) -> DataFrame:
    w = Window.partitionBy(key).orderBy(F.col("received_at").desc_nulls_last(), F.col("path").desc())
    return named.withColumn("_rank", F.row_number().over(w))


def import_biom(biom_docs: DataFrame, rename_map: DataFrame | None) -> Imported:
    """Studies from abundance-table documents, with a per-file report."""
    parsed = stored(biom.parse_biom_docs(biom_docs), "tables")
    summary = biom.file_summary(parsed)
    named = with_dataset_name(biom_docs.select("path", "received_at"), rename_map)
    readable = named.join(summary.select("path", "tax_num", "sample_num"), "path")
    ranked = _winners(readable, "dataset_name")
    winners = ranked.where(F.col("_rank") == 1).select("path", F.col("dataset_name").alias("study_id"))

    n_props = biom.melt_metadata(parsed).groupBy("path").agg(F.count("*").alias("n_props"))
    status = (
        named.join(ranked.select("path", "_rank", "tax_num", "sample_num"), "path", "left")
        .join(n_props, "path", "left")
    )
    state = F.when(F.col("_rank").isNull(), "rejected").when(F.col("_rank") == 1, "imported").otherwise("superseded")
    imported = F.col("_rank") == 1
    report = status.select(
        "path",
        F.when(F.col("_rank").isNotNull(), F.col("dataset_name")).alias("study_id"),
        state.alias("status"),
        F.when(imported, F.col("tax_num")).alias("tax_num"),
        F.when(imported, F.col("sample_num")).alias("sample_num"),
        F.when(imported, F.col("tax_num").cast("bigint") * F.col("sample_num")).alias("n_counts"),
        F.when(imported, F.coalesce("n_props", F.lit(0)).cast("bigint")).alias("n_props"),
    )

    rows = biom_file_rows(parsed, named)
    tables = {name: df.join(winners.select("path"), "path", "left_semi").drop("path") for name, df in rows.items()}
    return Imported(report, tables)


def biom_file_rows(parsed: DataFrame, named: DataFrame) -> dict:
    """Store rows of every readable file, each tagged with its path.

    `named` maps path to dataset_name, which becomes the study_id. Cells
    given twice are summed and absent cells stored as 0 (dense counts).
    """
    ids = named.select("path", F.col("dataset_name").alias("study_id"))
    p = parsed.join(ids, "path")
    summary = biom.file_summary(parsed).select("path", "tax_num", "sample_num")
    studies = p.select("path", "study_id").join(summary, "path")
    taxa = biom.lineage_ranks(parsed).join(ids, "path").select("path", *TAXA_COLUMNS)
    samples = biom.study_samples_of(parsed).join(ids, "path").select("path", "sample_id", "study_id")
    props = biom.melt_metadata(parsed).join(ids, "path").select(
        "path", "sample_id", "study_id", "property", "text_value", "num_value"
    )
    cells = parsed.select("path", F.inline("cells")).groupBy("path", "taxon", "sample_id").agg(F.sum("value").alias("v"))
    taxa_of = parsed.select("path", F.explode(F.array_distinct("taxa.taxon")).alias("taxon"))
    grid = taxa_by_samples(taxa_of, biom.study_samples_of(parsed), "path")
    # cells take little room on disk but far more in memory, so they are never broadcast
    abundances = grid.join(cells.hint("merge"), ["path", "taxon", "sample_id"], "left").join(ids, "path").select(
        "path", "study_id", "taxon", "sample_id", F.coalesce("v", F.lit(0.0)).alias("count")
    )
    return {"studies": studies, "taxa": taxa, "study_samples": samples, "sample_props": props, "abundances": abundances}


def readable_study_names(biom_docs: DataFrame, rename_map: DataFrame | None) -> DataFrame:
    """Dataset names of readable abundance-table documents."""
    parsed = biom.parse_biom_docs(biom_docs).select("path")
    return with_dataset_name(parsed, rename_map).select(F.col("dataset_name").alias("study_id")).distinct()


def import_networks(
    graph_docs: DataFrame,
    edgelist_lines: DataFrame,
    rename_map: DataFrame | None,
    source_map: DataFrame | None,
    studies: DataFrame,
    biom_docs: DataFrame | None,
) -> Imported:
    """Networks from network files, with a per-file report."""
    files, nodes, edges = graphs.network_file_contents(graph_docs, edgelist_lines)
    edges = stored(edges, "edges")
    every = graph_docs.select("path", "received_at").unionByName(
        edgelist_lines.select("path").distinct().withColumn("received_at", F.lit(None).cast("timestamp"))
    )
    bound = bind_names(every, rename_map, source_map)
    known = studies.select("study_id").distinct()
    if biom_docs is not None:
        known = known.unionByName(readable_study_names(biom_docs, rename_map)).distinct()
    known = known.withColumn("_known", F.lit(True))
    n_nodes = nodes.groupBy("path").agg(F.count("*").cast("int").alias("node_num"))
    n_edges = edges.groupBy("path").agg(F.count("*").cast("int").alias("edge_num"))
    sized = files.select("path", F.lit(True).alias("_ok")).join(n_nodes, "path", "left").join(n_edges, "path", "left")
    tagged = bound.join(sized, "path", "left").join(known, "study_id", "left")
    candidates = tagged.where(F.col("_ok").isNotNull() & F.col("_known").isNotNull())
    ranked = _winners(candidates, "network_id").select("path", "_rank")
    tagged = tagged.join(ranked, "path", "left")
    state = (
        F.when(F.col("_ok").isNull(), "rejected")
        .when(F.col("_known").isNull(), "unbound")
        .when(F.col("_rank") == 1, "imported")
        .otherwise("superseded")
    )
    ok = F.col("_ok").isNotNull()
    report = stored(tagged.select(
        "path",
        F.when(ok, F.col("network_id")).alias("network_id"),
        F.when(ok, F.col("study_id")).alias("study_id"),
        state.alias("status"),
        F.when(ok, F.coalesce("node_num", F.lit(0))).cast("int").alias("node_num"),
        F.when(ok, F.coalesce("edge_num", F.lit(0))).cast("int").alias("edge_num"),
    ), "report")
    winners = report.where(F.col("status") == "imported")
    networks = winners.select("network_id", "study_id", "node_num", "edge_num")
    new_edges = edges.join(winners.select("path", "network_id"), "path").select("network_id", "source", "target", "weight")
    return Imported(report, {"assoc_networks": networks, "assoc_edges": new_edges})


def _merge(st: Store, imported: Imported, table: str, key: str, names: Iterable[str], out_dir: str | None) -> Store:
    """A new store folder where imported rows replace all stored ones that share a `key` with rows of `table`."""
    replaced = imported.tables[table].select(key)
    merged = {}
    for name in names:
        kept = st.table(name).join(replaced, key, "left_anti")
        merged[name] = kept.unionByName(imported.tables[name].select(*kept.columns))
    return new_store(st.spark, out_dir, "imported", merged)


def import_biom_files(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Import every inbox abundance table; report per file.

    The tables of studies are written to a new store folder, where imported
    studies replace stored ones of the same name, with the report beside them.
    """
    st = Store(spark, store_dir)
    imp = import_biom(st.biom_docs, st.rename_map)
    out = _merge(st, imp, "studies", "study_id", imp.tables, out_dir)
    imp.report.write.parquet(out.path("import_report"))
    return spark.read.parquet(out.path("import_report"))


def import_network_files(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Import every inbox network file, replacing stored networks of the same name; report per file."""
    st = Store(spark, store_dir)
    imp = import_networks(st.graph_docs, st.edgelist_lines, st.rename_map, st.source_map, st.studies, st.biom_docs)
    out = _merge(st, imp, "assoc_networks", "network_id", imp.tables, out_dir)
    imp.report.write.parquet(out.path("import_report"))
    return spark.read.parquet(out.path("import_report"))


def upsert_taxa(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stored taxa with every imported study's rows replaced by its file's lineages."""
    st = Store(spark, store_dir)
    imp = import_biom(st.biom_docs, st.rename_map)
    return _merge(st, imp, "studies", "study_id", ["taxa"], out_dir).taxa


def upsert_networks(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stored edges with every re-sent network's rows replaced by its file's edges."""
    st = Store(spark, store_dir)
    imp = import_networks(st.graph_docs, st.edgelist_lines, st.rename_map, st.source_map, st.studies, st.biom_docs)
    return _merge(st, imp, "assoc_networks", "network_id", imp.tables, out_dir).assoc_edges


# Reader jobs: the inbox documents as long rows.


def dataset_names(spark: SparkSession, store_dir: str) -> DataFrame:
    """Dataset name of every inbox file."""
    st = Store(spark, store_dir)
    return naming.dataset_names(st.biom_docs, st.graph_docs, st.edgelist_lines, st.rename_map)


def bind_study(spark: SparkSession, store_dir: str) -> DataFrame:
    """Study each inbox network file binds to."""
    st = Store(spark, store_dir)
    return naming.bind_study(st.graph_docs, st.edgelist_lines, st.rename_map, st.source_map)


def read_biom_json(spark: SparkSession, store_dir: str) -> DataFrame:
    """Non-zero cells of every JSON abundance table."""
    return biom.read_biom_json(Store(spark, store_dir).biom_docs)


def read_biom_tsv(spark: SparkSession, store_dir: str) -> DataFrame:
    """Non-zero cells of every tab-separated abundance table."""
    return biom.read_biom_tsv(Store(spark, store_dir).biom_docs)


def read_graphml(spark: SparkSession, store_dir: str) -> DataFrame:
    """Edge rows of every GraphML file."""
    return graphs.read_graphml(Store(spark, store_dir).graph_docs)


def read_gml(spark: SparkSession, store_dir: str) -> DataFrame:
    """Edge rows of every GML file, nodes named by label."""
    return graphs.read_gml(Store(spark, store_dir).graph_docs)


def read_edgelist(spark: SparkSession, store_dir: str) -> DataFrame:
    """One weighted edge per file and pair of every edge list."""
    return graphs.read_edgelist(Store(spark, store_dir).edgelist_lines)


def relabel_nodes(spark: SparkSession, store_dir: str) -> DataFrame:
    """Node ids and names of every GraphML file."""
    return graphs.relabel_nodes(Store(spark, store_dir).graph_docs)


def study_summary(spark: SparkSession, store_dir: str) -> DataFrame:
    """Taxon and sample counts of every readable abundance table."""
    st = Store(spark, store_dir)
    summary = biom.file_summary(biom.parse_biom_docs(st.biom_docs))
    named = with_dataset_name(summary, st.rename_map)
    return named.select("path", F.col("dataset_name").alias("study_id"), "tax_num", "sample_num")


def network_summary(spark: SparkSession, store_dir: str) -> DataFrame:
    """Node and edge counts of every readable network file."""
    st = Store(spark, store_dir)
    s = graphs.network_summary(st.graph_docs, st.edgelist_lines)
    named = with_dataset_name(s, st.rename_map)
    return named.select("path", F.col("dataset_name").alias("network_id"), "node_num", "edge_num")


def lineage_ranks(spark: SparkSession, store_dir: str) -> DataFrame:
    """Seven cleaned rank columns of every taxon of the readable tables."""
    return biom.lineage_ranks(biom.parse_biom_docs(Store(spark, store_dir).biom_docs))


def list_study_samples(spark: SparkSession, store_dir: str) -> DataFrame:
    """Samples of every readable abundance table under its study name."""
    st = Store(spark, store_dir)
    s = biom.study_samples_of(biom.parse_biom_docs(st.biom_docs))
    named = with_dataset_name(s, st.rename_map)
    return named.select("path", F.col("dataset_name").alias("study_id"), "sample_id")


def melt_metadata(spark: SparkSession, store_dir: str) -> DataFrame:
    """Sample metadata of the JSON tables, one row per property."""
    return biom.melt_metadata(biom.parse_biom_docs(Store(spark, store_dir).biom_docs))
