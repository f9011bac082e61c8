"""Jobs over the stored abundances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assocnet.operators import abundance
from assocnet.operators.stats import refresh_network_stats
from assocnet.plans.common import new_store
from assocnet.store import Store


def abundance_by_rank(spark: SparkSession, store_dir: str, level: str = "genus") -> DataFrame:
    """Counts and shares of every sample by label at a rank."""
    st = Store(spark, store_dir)
    return abundance.abundance_by_rank(st.abundances, st.taxa, level)


def infer_networks(
    spark: SparkSession, store_dir: str, min_samples: int = 5, min_weight: float = 0.6, out_dir: str | None = None
) -> DataFrame:
    """Infer a network for every study from rank correlations of its taxa's shares.

    The edges and a network row for each study with an edge are stored as tables
    of `out_dir`, by default a new folder, ready for set operations.
    """
    st = Store(spark, store_dir)
    shares = abundance.sample_shares(st.abundances, st.taxa, st.study_samples)
    pairs = abundance.correlated_taxa(shares, min_samples, min_weight)
    edges = pairs.select(F.concat(F.lit("Inferred_"), "study_id").alias("network_id"), "source", "target", "weight")
    out = new_store(spark, out_dir, "inferred", {"assoc_edges": edges})
    networks = out.assoc_edges.select("network_id").distinct().withColumn("study_id", F.expr("substring(network_id, 10)"))
    return new_store(spark, out.folder, "inferred", {"assoc_networks": refresh_network_stats(out.assoc_edges, networks)}).assoc_edges


def taxon_property_correlation(spark: SparkSession, store_dir: str, min_samples: int = 5) -> DataFrame:
    """Correlation of every taxon's share with every numeric sample property, by study."""
    st = Store(spark, store_dir)
    shares = abundance.sample_shares(st.abundances, st.taxa, st.study_samples)
    return abundance.taxon_property_correlation(shares, st.sample_props, min_samples)


# Reference SQL (DuckDB dialect); the tests compare both.

ABUNDANCE_BY_RANK_SQL = """
WITH cells AS (
    SELECT study_id, sample_id, taxon, sum(count) AS count FROM abundances WHERE count > 0 AND isfinite(count) GROUP BY ALL
), labels AS (
    SELECT study_id, taxon, any_value(CASE WHEN genus <> '' AND NOT ends_with(genus, '_') THEN genus END) AS label
    FROM taxa GROUP BY ALL
), groups AS (
    SELECT study_id, sample_id, label, CAST(count(*) AS INTEGER) AS n_taxa, sum(count) AS count
    FROM cells LEFT JOIN labels USING (study_id, taxon) GROUP BY ALL
)
SELECT *, count / sum(count) OVER (PARTITION BY study_id, sample_id) AS share FROM groups
"""
