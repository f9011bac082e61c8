"""Taxonomy operators: label cleaning, node and edge labels, merge groups,
merged taxa, and abundance views joined to lineages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assocnet.functions.edges import canonical, sign_of
from assocnet.functions.taxonomy import clean_label, kept_ranks, lineage_id
from assocnet.schemas import RANKS, rank_column

TAXA_COLUMNS = ["taxon", "study_id", *RANKS]
SLICE_TAXA = 500  # taxa of a study that one slice of its dense counts holds


def clean_taxonomy(taxa: DataFrame) -> DataFrame:
    """Rank labels that are empty or end in '_' become NULL; others stay exact."""
    return taxa.select("taxon", "study_id", *[clean_label(r).alias(r) for r in RANKS])


def taxon_labels(taxa: DataFrame, level: str) -> DataFrame:
    """(study_id, node, label, lineage id) for taxa assigned at `level`."""
    col = rank_column(level)
    return (
        taxa.select(
            "study_id",
            F.col("taxon").alias("node"),
            clean_label(col).alias("label"),
            lineage_id(level).alias("lin"),
        )
        .where(F.col("label").isNotNull())
    )


def network_edge_rows(edges: DataFrame, networks: DataFrame) -> DataFrame:
    """Canonical rows of listed networks, with the network's study_id."""
    nets = networks.select("network_id", "study_id")
    return canonical(edges.join(nets, "network_id"), keep=("network_id", "study_id"))


def network_nodes(rows: DataFrame) -> DataFrame:
    """Distinct (network_id, study_id, node) endpoints of canonical rows."""
    return rows.select("network_id", "study_id", F.explode(F.array("source", "target")).alias("node")).distinct()


def node_taxonomy(edges: DataFrame, networks: DataFrame, taxa: DataFrame, level: str) -> DataFrame:
    """Labelled distinct nodes of every network at `level`, through its study."""
    nodes = network_nodes(network_edge_rows(edges, networks))
    labels = taxon_labels(taxa, level).select("study_id", "node", "label")
    return nodes.join(labels, ["study_id", "node"]).select("network_id", "node", "label")


def edge_taxonomy(edges: DataFrame, networks: DataFrame, taxa: DataFrame, level: str) -> DataFrame:
    """Rows whose two ends are labelled at `level`, with both labels; repeats stay."""
    rows = network_edge_rows(edges, networks)
    labels = taxon_labels(taxa, level).select("study_id", "node", "label")
    src = labels.select("study_id", F.col("node").alias("source"), F.col("label").alias("source_label"))
    dst = labels.select("study_id", F.col("node").alias("target"), F.col("label").alias("target_label"))
    return (
        rows.join(src, ["study_id", "source"])
        .join(dst, ["study_id", "target"])
        .select("network_id", "source", "target", "weight", "source_label", "target_label")
    )


def mergeable_edges(
    edges: DataFrame, networks: DataFrame, taxa: DataFrame, level: str, signed: bool = True
) -> DataFrame:
    """Groups of two or more rows of a network joining the same label pair (and sign).

    Count and the sorted member list are built in one aggregation keyed by
    (network, label pair, sign).
    """
    lab = edge_taxonomy(edges, networks, taxa, level)
    a_first = F.col("source_label") <= F.col("target_label")
    lab = lab.select(
        "network_id",
        F.least("source_label", "target_label").alias("label_a"),
        F.greatest("source_label", "target_label").alias("label_b"),
        (sign_of("weight") if signed else F.lit(None).cast("int")).alias("sign"),
        F.when(a_first, F.col("source")).otherwise(F.col("target")).alias("a_node"),
        F.when(a_first, F.col("target")).otherwise(F.col("source")).alias("b_node"),
    )
    g = lab.groupBy("network_id", "label_a", "label_b", "sign").agg(
        F.sort_array(F.collect_list(F.struct("a_node", "b_node"))).alias("m")
    )
    return g.where(F.size("m") >= 2).select(
        "network_id", "label_a", "label_b", "sign",
        F.col("m.a_node").alias("a_nodes"), F.col("m.b_node").alias("b_nodes"),
        F.size("m").alias("n_edges"),
    )


def mergeable_taxa(edges: DataFrame, networks: DataFrame, taxa: DataFrame, level: str) -> DataFrame:
    """Labels held by two or more distinct nodes of a network; homonyms merge."""
    nodes = node_taxonomy(edges, networks, taxa, level)
    g = nodes.groupBy("network_id", "label").agg(F.sort_array(F.collect_list("node")).alias("nodes"))
    return g.where(F.size("nodes") >= 2).select(
        "network_id", "label", "nodes", F.size("nodes").alias("n_nodes")
    )


def merged_taxon(taxa: DataFrame, level: str) -> DataFrame:
    """The merged taxon each taxa row assigned at `level` becomes.

    Same study; cleaned ranks kept down to the rank, NULL below; the id from
    `lineage_id`. Equal ids carry equal lineages, so a plain distinct gives
    one row per (study_id, taxon).
    """
    keep = kept_ranks(level)
    col = rank_column(level)
    out = taxa.where(clean_label(col).isNotNull()).select(
        lineage_id(level).alias("taxon"),
        "study_id",
        *[(clean_label(r) if r in keep else F.lit(None).cast("string")).alias(r) for r in RANKS],
    )
    return out.distinct()


def taxa_by_samples(taxa: DataFrame, samples: DataFrame, key: str) -> DataFrame:
    """Every taxon with every sample of the same `key`: key, taxon, sample_id.

    Both tables are distinct and small beside the product. The taxa of a key are
    cut into slices of about `SLICE_TAXA`, each with a copy of the key's samples, so
    the product of one large study is made by many tasks.
    """
    slices = taxa.groupBy(key).agg(F.ceil(F.count("*") / SLICE_TAXA).cast("int").alias("_slices"))
    cut = taxa.join(slices, key).withColumn("_slice", F.pmod(F.hash("taxon"), "_slices")).drop("_slices")
    copies = samples.join(slices, key).withColumn("_slice", F.explode(F.sequence(F.lit(0), F.col("_slices") - 1)))
    # a fixed number of partitions: adaptive execution would join these small inputs into one task
    tasks = int(taxa.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut, copies = (side.repartition(tasks, key, "_slice") for side in (cut, copies))
    return cut.join(copies, [key, "_slice"]).select(key, "taxon", "sample_id")


def counts_long(abundances: DataFrame, taxa: DataFrame, samples: DataFrame) -> DataFrame:
    """Dense counts: every taxon x sample of each study, 0 where nothing is stored.

    Stored cells are summed once (partial sums before the shuffle) and left-joined;
    they take far more room in memory than on disk, so they are never broadcast.
    """
    t = taxa.select("study_id", "taxon").distinct()
    s = samples.select("study_id", "sample_id").distinct()
    cells = abundances.groupBy("study_id", "taxon", "sample_id").agg(F.sum("count").alias("c"))
    return (
        taxa_by_samples(t, s, "study_id")
        .join(cells.hint("merge"), ["study_id", "taxon", "sample_id"], "left")
        .select("study_id", "taxon", "sample_id", F.coalesce("c", F.lit(0.0)).alias("count"))
    )


def abundance_with_lineage(abundances: DataFrame, taxa: DataFrame) -> DataFrame:
    """Each distinct stored cell, its summed count, and the taxon's ranks as stored."""
    cells = abundances.groupBy("study_id", "taxon", "sample_id").agg(F.sum("count").alias("count"))
    lineage = taxa.select("study_id", "taxon", *RANKS)
    return cells.join(lineage, ["study_id", "taxon"], "left").select(
        "study_id", "taxon", "sample_id", "count", *RANKS
    )
