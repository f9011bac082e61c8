"""Edge and network-statistics jobs over a store folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assocnet.operators import edges as ops
from assocnet.operators import similarity, stats
from assocnet.sources.graphml_writer import document_sizes, export_graphml_per_network
from assocnet.plans.common import new_store, scratch_folder
from assocnet.store import Store, write_table


def canonical_edges(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every stored edge in canonical form; repeats kept."""
    return ops.canonical_edges(Store(spark, store_dir).assoc_edges)


def edge_sign(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every stored edge with the sign of its weight."""
    return ops.edge_sign(Store(spark, store_dir).assoc_edges)


def symmetrize_edges(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every stored edge in both directions."""
    return ops.symmetrize_edges(Store(spark, store_dir).assoc_edges)


def node_neighbors(spark: SparkSession, store_dir: str, nodes: DataFrame) -> DataFrame:
    """Partners and weights of the given (network_id, node) pairs."""
    return ops.node_neighbors(Store(spark, store_dir).assoc_edges, nodes)


def select_networks(spark: SparkSession, store_dir: str, networks=None) -> DataFrame:
    """Stored rows of the listed networks (default: every listed network)."""
    st = Store(spark, store_dir)
    ids = networks if networks is not None else st.assoc_networks.select("network_id")
    return ops.select_networks(st.assoc_edges, ids)


def delete_zero_weight_edges(spark: SparkSession, store_dir: str) -> DataFrame:
    """Stored edges left after removing every pair that carries a zero weight."""
    e = Store(spark, store_dir).assoc_edges
    return ops.delete_edges(e, ops.zero_weight_pairs(e))


def match_edges(spark: SparkSession, store_dir: str) -> DataFrame:
    """Distinct edges with the count of same-study networks holding them equally."""
    st = Store(spark, store_dir)
    return ops.match_edges(st.assoc_edges, st.assoc_networks)


def repair_edges(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Repaired edges, stored with recounted networks.

    The repaired edges, the recounted network rows and the removal report
    (reason, rows_removed) go to a new store folder; the input is untouched.
    """
    st = Store(spark, store_dir)
    fixed = new_store(spark, out_dir, "repaired", {"assoc_edges": ops.repair_edges(st.assoc_edges, st.assoc_networks)})
    write_table(stats.refresh_network_stats(fixed.assoc_edges, st.assoc_networks), fixed.folder, "assoc_networks")
    ops.repair_report(st.assoc_edges, st.assoc_networks).write.parquet(fixed.path("repair_report"))
    return fixed.assoc_edges


def export_network(spark: SparkSession, store_dir: str, networks=None) -> DataFrame:
    """Stored networks as simple graphs, one row per unordered pair."""
    st = Store(spark, store_dir)
    return ops.export_network(st.assoc_edges, st.assoc_networks, networks)


def export_networks_graphml(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every network with edges as '<network_id>.graphml'; count what was written."""
    st = Store(spark, store_dir)
    simple = ops.export_network(st.assoc_edges, st.assoc_networks)
    folder = out_dir or scratch_folder(spark, "graphml")
    written = export_graphml_per_network(spark, simple, folder)
    if not written:
        return spark.createDataFrame([], "network_id string, n_nodes int, n_edges int")
    return document_sizes(spark, written).withColumnRenamed("graph_id", "network_id")


def refresh_network_stats(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Recounted node and edge numbers, written as a new networks table."""
    st = Store(spark, store_dir)
    out = stats.refresh_network_stats(st.assoc_edges, st.assoc_networks)
    return new_store(spark, out_dir, "recounted", {"assoc_networks": out}).assoc_networks


def network_catalog(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every network with stored and recounted counts and staleness flags."""
    st = Store(spark, store_dir)
    return stats.network_catalog(st.assoc_edges, st.assoc_networks, st.studies)


def list_networks(spark: SparkSession, store_dir: str) -> DataFrame:
    """The stored networks with their studies."""
    return Store(spark, store_dir).assoc_networks.select("network_id", "study_id")


def approx_node_counts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Sketch estimates of distinct nodes per network."""
    st = Store(spark, store_dir)
    return stats.approx_node_counts(st.assoc_edges, st.assoc_networks)


def approx_union_size(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per study, its networks and a sketch estimate of its distinct pairs."""
    st = Store(spark, store_dir)
    return stats.approx_union_size(st.assoc_edges, st.assoc_networks)


# Reference SQL (DuckDB dialect) for the jobs above; the tests compare both.

CANONICAL_EDGES_SQL = """
SELECT network_id, least(source, target) AS source, greatest(source, target) AS target,
       CASE WHEN CAST(weight AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE weight END AS weight
FROM assoc_edges
"""

EDGE_SIGN_SQL = """
SELECT network_id, source, target, weight,
       CAST(sign(CASE WHEN CAST(weight AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE weight END) AS INTEGER) AS sign
FROM assoc_edges
"""

SYMMETRIZE_EDGES_SQL = """
SELECT network_id, source, target, weight FROM assoc_edges
UNION ALL
SELECT network_id, target, source, weight FROM assoc_edges
"""

SELECT_NETWORKS_SQL = """
SELECT network_id, source, target, weight FROM assoc_edges
WHERE network_id IN (SELECT network_id FROM assoc_networks)
"""

DELETE_ZERO_WEIGHT_EDGES_SQL = """
WITH z AS (
  SELECT DISTINCT network_id, least(source, target) AS a, greatest(source, target) AS b
  FROM assoc_edges WHERE weight = 0
)
SELECT e.network_id, e.source, e.target, e.weight FROM assoc_edges e
WHERE NOT EXISTS (
  SELECT 1 FROM z WHERE z.network_id = e.network_id
    AND z.a = least(e.source, e.target) AND z.b = greatest(e.source, e.target)
)
"""

MATCH_EDGES_SQL = """
WITH r AS (
  SELECT DISTINCT e.network_id, n.study_id,
         least(e.source, e.target) AS source, greatest(e.source, e.target) AS target,
         CASE WHEN CAST(e.weight AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE e.weight END AS weight
  FROM assoc_edges e JOIN assoc_networks n ON e.network_id = n.network_id
)
SELECT network_id, study_id, source, target, weight,
       CAST(count(*) OVER (PARTITION BY study_id, source, target, weight) - 1 AS INTEGER) AS n_matches
FROM r
"""

REPAIR_EDGES_SQL = """
SELECT DISTINCT network_id, least(source, target) AS source, greatest(source, target) AS target,
       CASE WHEN CAST(weight AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE weight END AS weight
FROM assoc_edges
WHERE network_id IN (SELECT network_id FROM assoc_networks)
  AND source IS NOT NULL AND target IS NOT NULL
"""

EXPORT_NETWORK_SQL = """
SELECT e.network_id, least(e.source, e.target) AS source, greatest(e.source, e.target) AS target,
       max(CASE WHEN CAST(e.weight AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE e.weight END) AS weight
FROM assoc_edges e
WHERE e.network_id IN (SELECT network_id FROM assoc_networks)
GROUP BY 1, 2, 3
"""

_COUNTS_SQL = """
WITH listed AS (
  SELECT * FROM assoc_edges WHERE network_id IN (SELECT network_id FROM assoc_networks)
),
ends AS (
  SELECT network_id, source AS node FROM listed
  UNION ALL SELECT network_id, target FROM listed
),
nn AS (SELECT network_id, count(DISTINCT node) AS c FROM ends GROUP BY 1),
ne AS (SELECT network_id, count(*) AS c FROM listed GROUP BY 1),
np AS (
  SELECT network_id, count(*) AS c FROM (
    SELECT DISTINCT network_id, least(source, target), greatest(source, target) FROM listed
  ) GROUP BY 1
)"""

REFRESH_NETWORK_STATS_SQL = _COUNTS_SQL + """
SELECT n.network_id, n.study_id,
       CAST(coalesce(nn.c, 0) AS INTEGER) AS node_num,
       CAST(coalesce(ne.c, 0) AS INTEGER) AS edge_num
FROM assoc_networks n
LEFT JOIN nn ON nn.network_id = n.network_id
LEFT JOIN ne ON ne.network_id = n.network_id
"""

NETWORK_CATALOG_SQL = _COUNTS_SQL + """
SELECT n.network_id, n.study_id,
       n.study_id IN (SELECT study_id FROM studies) AS study_known,
       n.node_num AS node_num_stored, n.edge_num AS edge_num_stored,
       CAST(coalesce(nn.c, 0) AS INTEGER) AS node_num,
       CAST(coalesce(ne.c, 0) AS INTEGER) AS edge_num,
       CAST(coalesce(np.c, 0) AS INTEGER) AS distinct_edges,
       (n.node_num IS NULL OR n.edge_num IS NULL
        OR n.node_num <> coalesce(nn.c, 0) OR n.edge_num <> coalesce(ne.c, 0)) AS stale
FROM assoc_networks n
LEFT JOIN nn ON nn.network_id = n.network_id
LEFT JOIN ne ON ne.network_id = n.network_id
LEFT JOIN np ON np.network_id = n.network_id
"""

LIST_NETWORKS_SQL = "SELECT network_id, study_id FROM assoc_networks"


def pairwise_network_overlap(spark: SparkSession, store_dir: str) -> DataFrame:
    """Shared associations and Jaccard similarity of every overlapping network pair."""
    st = Store(spark, store_dir)
    return similarity.pairwise_network_overlap(st.assoc_edges, st.assoc_networks)


PAIRWISE_NETWORK_OVERLAP_SQL = """
WITH p AS (
  SELECT DISTINCT network_id, least(source, target) AS s, greatest(source, target) AS t
  FROM assoc_edges WHERE network_id IN (SELECT network_id FROM assoc_networks)
),
sz AS (SELECT network_id, count(*) AS c FROM p GROUP BY 1),
sh AS (
  SELECT a.network_id AS network_a, b.network_id AS network_b, count(*) AS shared
  FROM p a JOIN p b ON a.s = b.s AND a.t = b.t AND a.network_id < b.network_id
  GROUP BY 1, 2
)
SELECT sh.network_a, sh.network_b, sh.shared, sa.c AS size_a, sb.c AS size_b,
       sh.shared / (sa.c + sb.c - sh.shared) AS jaccard
FROM sh JOIN sz sa ON sa.network_id = sh.network_a JOIN sz sb ON sb.network_id = sh.network_b
"""
