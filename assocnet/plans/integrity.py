"""Integrity and maintenance jobs: checks, validated appends, cascading deletes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from assocnet.operators import integrity as ig
from assocnet.plans.common import new_store, scratch_folder
from assocnet.plans.imports import bind_study, network_summary, study_summary
from assocnet.store import Store, append_table


def check_foreign_keys(spark: SparkSession, store_dir: str) -> DataFrame:
    """Broken references across the store's nine foreign keys."""
    return ig.check_foreign_keys(Store(spark, store_dir).tables())


def check_unique_keys(spark: SparkSession, store_dir: str) -> DataFrame:
    """Repeated or partly NULL primary keys and NULL edge endpoints."""
    return ig.check_unique_keys(Store(spark, store_dir).tables())


def store_integrity_report(spark: SparkSession, store_dir: str) -> DataFrame:
    """Counts of every integrity fault of the store, zero counts included."""
    return ig.store_integrity_report(Store(spark, store_dir).tables())


def _append(accepted: DataFrame, refused: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    """Append both kinds of rows; the default is a new folder under the shared checkpoint folder."""
    out_dir = out_dir or scratch_folder(accepted.sparkSession, f"append-{name}")
    append_table(accepted, out_dir, name)
    refused.write.mode("append").parquet(f"{out_dir.rstrip('/')}/refused_{name}.parquet")
    return accepted


def append_edges(spark: SparkSession, store_dir: str, batch: DataFrame | None = None, out_dir: str | None = None) -> DataFrame:
    """Validate an edge batch (default: the stored edges) and keep the good rows.

    Accepted rows are appended in canonical form to the store folder `out_dir`;
    refused rows (unknown network, NULL endpoint) are recorded beside them with
    their reason.
    """
    st = Store(spark, store_dir)
    accepted, refused = ig.validate_edges(batch if batch is not None else st.assoc_edges, st.assoc_networks)
    return _append(accepted, refused, out_dir, "assoc_edges")


def append_taxonomy(spark: SparkSession, store_dir: str, batch: DataFrame | None = None, out_dir: str | None = None) -> DataFrame:
    """Validate a lineage batch (default: the stored taxa) and keep the good rows."""
    st = Store(spark, store_dir)
    accepted, refused = ig.validate_taxonomy(batch if batch is not None else st.taxa, st.studies)
    return _append(accepted, refused, out_dir, "taxa")


def append_counts(spark: SparkSession, store_dir: str, batch: DataFrame | None = None, out_dir: str | None = None) -> DataFrame:
    """Validate an abundance batch (default: the stored cells) and keep the good rows."""
    st = Store(spark, store_dir)
    accepted, refused = ig.validate_counts(batch if batch is not None else st.abundances, st.taxa, st.study_samples)
    return _append(accepted, refused, out_dir, "abundances")


def append_studies(spark: SparkSession, store_dir: str, batch: DataFrame | None = None, out_dir: str | None = None) -> DataFrame:
    """Validate study summaries (default: those of the inbox) and keep new studies named once."""
    st = Store(spark, store_dir)
    batch = batch if batch is not None else study_summary(spark, store_dir).select("study_id", "tax_num", "sample_num")
    return _append(*ig.validate_rows(batch, {}, ["study_id"], st.studies), out_dir, "studies")


def append_samples(spark: SparkSession, store_dir: str, batch: DataFrame | None = None, out_dir: str | None = None) -> DataFrame:
    """Validate samples (default: the stored ones) and keep those of known studies that are listed once."""
    st = Store(spark, store_dir)
    parents = {"unknown_study": (st.studies, ["study_id"])}
    batch = batch if batch is not None else st.study_samples
    return _append(*ig.validate_rows(batch, parents, ["study_id", "sample_id"]), out_dir, "study_samples")


def append_sample_properties(
    spark: SparkSession, store_dir: str, batch: DataFrame | None = None, out_dir: str | None = None
) -> DataFrame:
    """Validate sample properties (default: the stored ones) and keep those of known studies and samples."""
    st = Store(spark, store_dir)
    parents = {
        "unknown_study": (st.studies, ["study_id"]),
        "unknown_sample": (st.study_samples, ["study_id", "sample_id"]),
    }
    batch = batch if batch is not None else st.sample_props
    return _append(*ig.validate_rows(batch, parents), out_dir, "sample_props")


def append_networks(spark: SparkSession, store_dir: str, batch: DataFrame | None = None, out_dir: str | None = None) -> DataFrame:
    """Validate network summaries (default: those of the inbox) and keep new networks of known studies named once."""
    st = Store(spark, store_dir)
    if batch is None:
        bound = bind_study(spark, store_dir).select("path", "study_id").distinct()
        batch = network_summary(spark, store_dir).join(bound, "path", "left")
        batch = batch.select("network_id", "study_id", "node_num", "edge_num")
    parents = {"unknown_study": (st.studies, ["study_id"])}
    return _append(*ig.validate_rows(batch, parents, ["network_id"], st.assoc_networks), out_dir, "assoc_networks")


def cascade_delete(
    spark: SparkSession, store_dir: str, study_ids: Iterable[str] | DataFrame, out_dir: str | None = None
) -> DataFrame:
    """Delete studies with everything hanging on them; counts removed rows.

    What remains of the seven tables is written as a new store folder; the
    input store is never modified.
    """
    remaining, removed = ig.cascade_delete(Store(spark, store_dir).tables(), study_ids)
    new_store(spark, out_dir, "remaining", remaining)
    return removed
