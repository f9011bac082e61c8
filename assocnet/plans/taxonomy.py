"""Taxonomy and abundance jobs over a store folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assocnet.operators import taxonomy as tx
from assocnet.store import Store

DEFAULT_LEVEL = "genus"


def clean_taxonomy(spark: SparkSession, store_dir: str) -> DataFrame:
    """Stored lineages with prefix-only labels as NULL."""
    return tx.clean_taxonomy(Store(spark, store_dir).taxa)


def edge_taxonomy(spark: SparkSession, store_dir: str, level: str = DEFAULT_LEVEL) -> DataFrame:
    """Stored edges with both ends labelled at `level`."""
    st = Store(spark, store_dir)
    return tx.edge_taxonomy(st.assoc_edges, st.assoc_networks, st.taxa, level)


def node_taxonomy(spark: SparkSession, store_dir: str, level: str = DEFAULT_LEVEL) -> DataFrame:
    """Labelled distinct nodes of every network at `level`."""
    st = Store(spark, store_dir)
    return tx.node_taxonomy(st.assoc_edges, st.assoc_networks, st.taxa, level)


def mergeable_edges(spark: SparkSession, store_dir: str, level: str = DEFAULT_LEVEL, signed: bool = True) -> DataFrame:
    """Groups of edges of a network joining the same label pair (and sign)."""
    st = Store(spark, store_dir)
    return tx.mergeable_edges(st.assoc_edges, st.assoc_networks, st.taxa, level, signed)


def mergeable_taxa(spark: SparkSession, store_dir: str, level: str = DEFAULT_LEVEL) -> DataFrame:
    """Groups of nodes of a network sharing a label."""
    st = Store(spark, store_dir)
    return tx.mergeable_taxa(st.assoc_edges, st.assoc_networks, st.taxa, level)


def merged_taxon(spark: SparkSession, store_dir: str, level: str = DEFAULT_LEVEL) -> DataFrame:
    """The merged taxon every stored taxon becomes at `level`."""
    return tx.merged_taxon(Store(spark, store_dir).taxa, level)


def counts_long(spark: SparkSession, store_dir: str) -> DataFrame:
    """Dense counts of every taxon and sample of each study."""
    st = Store(spark, store_dir)
    return tx.counts_long(st.abundances, st.taxa, st.study_samples)


def abundance_with_lineage(spark: SparkSession, store_dir: str) -> DataFrame:
    """Stored abundance cells with their taxon's lineage."""
    st = Store(spark, store_dir)
    return tx.abundance_with_lineage(st.abundances, st.taxa)


# Reference SQL (DuckDB dialect) for the jobs above, at the default rank
# (genus); the tests compare both.


def _clean(col: str) -> str:
    return f"CASE WHEN {col} IS NULL OR {col} = '' OR ends_with({col}, '_') THEN NULL ELSE {col} END"


CLEAN_TAXONOMY_SQL = (
    "SELECT taxon, study_id, "
    + ", ".join(f"{_clean(r)} AS {r}" for r in ["kingdom", "phylum", "class", "tax_order", "family", "genus", "species"])
    + " FROM taxa"
)

_LABELS_SQL = f"""
WITH lab AS (
  SELECT study_id, taxon AS node, {_clean('genus')} AS label FROM taxa
),
r AS (
  SELECT e.network_id, n.study_id,
         least(e.source, e.target) AS source, greatest(e.source, e.target) AS target,
         CASE WHEN CAST(e.weight AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE e.weight END AS weight
  FROM assoc_edges e JOIN assoc_networks n ON e.network_id = n.network_id
)"""

NODE_TAXONOMY_SQL = _LABELS_SQL + """,
nodes AS (
  SELECT DISTINCT network_id, study_id, source AS node FROM r
  UNION SELECT DISTINCT network_id, study_id, target FROM r
)
SELECT nodes.network_id, nodes.node, lab.label
FROM nodes JOIN lab ON lab.study_id = nodes.study_id AND lab.node = nodes.node
WHERE lab.label IS NOT NULL
"""

EDGE_TAXONOMY_SQL = _LABELS_SQL + """
SELECT r.network_id, r.source, r.target, r.weight, a.label AS source_label, b.label AS target_label
FROM r
JOIN lab a ON a.study_id = r.study_id AND a.node = r.source
JOIN lab b ON b.study_id = r.study_id AND b.node = r.target
WHERE a.label IS NOT NULL AND b.label IS NOT NULL
"""

MERGED_TAXON_SQL = f"""
SELECT DISTINCT
  'Genus:' || coalesce({_clean('kingdom')}, '') || ';' || coalesce({_clean('phylum')}, '') || ';'
    || coalesce({_clean('class')}, '') || ';' || coalesce({_clean('tax_order')}, '') || ';'
    || coalesce({_clean('family')}, '') || ';' || coalesce({_clean('genus')}, '') AS taxon,
  study_id,
  {_clean('kingdom')} AS kingdom, {_clean('phylum')} AS phylum, {_clean('class')} AS class,
  {_clean('tax_order')} AS tax_order, {_clean('family')} AS family, {_clean('genus')} AS genus,
  CAST(NULL AS VARCHAR) AS species
FROM taxa
WHERE {_clean('genus')} IS NOT NULL
"""

COUNTS_LONG_SQL = """
WITH t AS (SELECT DISTINCT study_id, taxon FROM taxa),
s AS (SELECT DISTINCT study_id, sample_id FROM study_samples),
c AS (SELECT study_id, taxon, sample_id, sum(count) AS c FROM abundances GROUP BY 1, 2, 3)
SELECT t.study_id, t.taxon, s.sample_id, coalesce(c.c, 0.0) AS count
FROM t JOIN s ON s.study_id = t.study_id
LEFT JOIN c ON c.study_id = t.study_id AND c.taxon = t.taxon AND c.sample_id = s.sample_id
"""

ABUNDANCE_WITH_LINEAGE_SQL = """
WITH c AS (SELECT study_id, taxon, sample_id, sum(count) AS count FROM abundances GROUP BY 1, 2, 3)
SELECT c.study_id, c.taxon, c.sample_id, c.count,
       t.kingdom, t.phylum, t.class, t.tax_order, t.family, t.genus, t.species
FROM c LEFT JOIN taxa t ON t.study_id = c.study_id AND t.taxon = c.taxon
"""
