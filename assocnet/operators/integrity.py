"""Store integrity: reference and key checks, batch validation, cascading deletes.

Every check is an anti join or a grouped count over whole tables; results
are DataFrames of violations, never collected lists.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from assocnet.functions.edges import canonical

# The store's references: (child table, child columns, parent table, parent columns).
FOREIGN_KEYS = [
    ("assoc_networks", ["study_id"], "studies", ["study_id"]),
    ("taxa", ["study_id"], "studies", ["study_id"]),
    ("study_samples", ["study_id"], "studies", ["study_id"]),
    ("sample_props", ["study_id"], "studies", ["study_id"]),
    ("abundances", ["study_id"], "studies", ["study_id"]),
    ("assoc_edges", ["network_id"], "assoc_networks", ["network_id"]),
    ("sample_props", ["study_id", "sample_id"], "study_samples", ["study_id", "sample_id"]),
    ("abundances", ["study_id", "sample_id"], "study_samples", ["study_id", "sample_id"]),
    ("abundances", ["study_id", "taxon"], "taxa", ["study_id", "taxon"]),
]

# Primary keys of the keyed tables.
PRIMARY_KEYS = [
    ("studies", ["study_id"]),
    ("assoc_networks", ["network_id"]),
    ("taxa", ["study_id", "taxon"]),
    ("study_samples", ["study_id", "sample_id"]),
]


def broken_references(tables: dict[str, DataFrame], child: str, cols: list[str], parent: str, pcols: list[str]) -> DataFrame:
    """Child rows (key columns only) with no parent row; NULL keys are not checked."""
    c = tables[child].select(*cols)
    for col in cols:
        c = c.where(F.col(col).isNotNull())
    p = tables[parent].select(*[F.col(pc).alias(cc) for pc, cc in zip(pcols, cols)]).distinct()
    return c.join(p, cols, "left_anti")


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per reference and distinct broken key, with the rows holding it."""
    parts = []
    for child, cols, parent, pcols in FOREIGN_KEYS:
        broken = broken_references(tables, child, cols, parent, pcols)
        parts.append(
            broken.groupBy(*cols).count().select(
                F.lit(child).alias("child_table"),
                F.lit(parent).alias("parent_table"),
                F.array(*[F.col(c).cast("string") for c in cols]).alias("key_values"),
                F.col("count").alias("n_rows"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _key_faults(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
    g = df.groupBy(*cols).count()
    has_null = F.lit(False)
    for c in cols:
        has_null = has_null | F.col(c).isNull()
    return g.where((F.col("count") > 1) | has_null).select(
        F.lit(table).alias("table_name"),
        F.array(*[F.col(c).cast("string") for c in cols]).alias("key_values"),
        F.col("count").alias("n_rows"),
    )


def check_unique_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated or partly NULL primary keys, and networks with NULL-endpoint edges."""
    out = None
    for table, cols in PRIMARY_KEYS:
        part = _key_faults(tables[table], table, cols)
        out = part if out is None else out.unionByName(part)
    null_ends = (
        tables["assoc_edges"].where(F.col("source").isNull() | F.col("target").isNull())
        .groupBy("network_id").count()
        .select(
            F.lit("assoc_edges").alias("table_name"),
            F.array(F.col("network_id")).alias("key_values"),
            F.col("count").alias("n_rows"),
        )
    )
    return out.unionByName(null_ends)


def store_integrity_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per check with its count of offending rows, zero counts included."""
    counts = []
    for child, cols, parent, pcols in FOREIGN_KEYS:
        n = broken_references(tables, child, cols, parent, pcols).agg(F.count("*").alias("n_rows"))
        counts.append(n.select(F.lit("foreign_key").alias("check_name"), F.lit(f"{child}>{parent}").alias("table_name"), "n_rows"))
    for table, cols in PRIMARY_KEYS:
        g = tables[table].groupBy(*cols).count()
        has_null = F.lit(False)
        for c in cols:
            has_null = has_null | F.col(c).isNull()
        n = g.where((F.col("count") > 1) | has_null).agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n_rows"))
        counts.append(n.select(F.lit("unique_key").alias("check_name"), F.lit(table).alias("table_name"), "n_rows"))

    edges = tables["assoc_edges"]
    nets = tables["assoc_networks"].select("network_id", "study_id")
    flags = edges.select(
        F.sum((F.col("source") > F.col("target")).cast("int")).alias("reversed"),
        F.sum((F.col("source") == F.col("target")).cast("int")).alias("self_loop"),
        F.sum(F.isnan("weight").cast("int")).alias("nan_weight"),
    )
    for name in ("reversed", "self_loop", "nan_weight"):
        counts.append(flags.select(
            F.lit(name).alias("check_name"), F.lit("assoc_edges").alias("table_name"),
            F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias("n_rows"),
        ))
    repeated = (
        canonical(edges).groupBy("network_id", "source", "target", "weight").count()
        .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("n_rows"))
    )
    counts.append(repeated.select(F.lit("repeated_row").alias("check_name"), F.lit("assoc_edges").alias("table_name"), "n_rows"))
    known = tables["taxa"].select("study_id", F.col("taxon").alias("node")).distinct().withColumn("_k", F.lit(True))
    tagged = edges.join(nets, "network_id", "left")
    s_ok = known.select("study_id", F.col("node").alias("source"), F.col("_k").alias("_ks"))
    t_ok = known.select("study_id", F.col("node").alias("target"), F.col("_k").alias("_kt"))
    unknown = (
        tagged.join(s_ok, ["study_id", "source"], "left").join(t_ok, ["study_id", "target"], "left")
        .agg(F.sum((F.col("_ks").isNull() | F.col("_kt").isNull()).cast("int")).alias("n_rows"))
    )
    counts.append(unknown.select(
        F.lit("unknown_endpoint").alias("check_name"), F.lit("assoc_edges").alias("table_name"),
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
    ))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.select("check_name", "table_name", F.col("n_rows").cast("bigint").alias("n_rows"))


def validate_edges(batch: DataFrame, networks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted canonical rows, refused rows with reason) of an edge batch."""
    known = networks.select("network_id").distinct().withColumn("_known", F.lit(True))
    tagged = batch.join(known, "network_id", "left")
    reason = (
        F.when(F.col("source").isNull() | F.col("target").isNull(), "null_endpoint")
        .when(F.col("_known").isNull(), "unknown_network")
    )
    tagged = tagged.withColumn("reason", reason)
    accepted = canonical(tagged.where(F.col("reason").isNull()))
    refused = tagged.where(F.col("reason").isNotNull()).select("network_id", "source", "target", "weight", "reason")
    return accepted, refused


def validate_taxonomy(batch: DataFrame, studies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, refused rows with reason): unknown study or repeated key."""
    known = studies.select("study_id").distinct().withColumn("_known", F.lit(True))
    n = F.count("*").over(Window.partitionBy("study_id", "taxon"))
    tagged = batch.join(known, "study_id", "left").withColumn("_n", n)
    reason = F.when(F.col("_known").isNull(), "unknown_study").when(F.col("_n") > 1, "repeated_key")
    tagged = tagged.withColumn("reason", reason)
    cols = batch.columns
    return (
        tagged.where(F.col("reason").isNull()).select(*cols),
        tagged.where(F.col("reason").isNotNull()).select(*cols, "reason"),
    )


def validate_counts(batch: DataFrame, taxa: DataFrame, samples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted cells, refused cells with reason): unknown taxon or sample, NULL count."""
    t = taxa.select("study_id", "taxon").distinct().withColumn("_t", F.lit(True))
    s = samples.select("study_id", "sample_id").distinct().withColumn("_s", F.lit(True))
    tagged = batch.join(t, ["study_id", "taxon"], "left").join(s, ["study_id", "sample_id"], "left")
    reason = (
        F.when(F.col("_t").isNull(), "unknown_taxon")
        .when(F.col("_s").isNull(), "unknown_sample")
        .when(F.col("count").isNull(), "null_count")
    )
    tagged = tagged.withColumn("reason", reason)
    cols = ["study_id", "taxon", "sample_id", "count"]
    return (
        tagged.where(F.col("reason").isNull()).select(*cols),
        tagged.where(F.col("reason").isNotNull()).select(*cols, "reason"),
    )


def validate_rows(
    batch: DataFrame,
    parents: dict[str, tuple[DataFrame, list[str]]],
    key: list[str] | None = None,
    taken: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, refused rows with the first reason) of a batch; ids compare exactly.

    `parents` maps a reason to the table, and its columns, in which every row
    must be found. `key` must be unique within the batch (all copies are
    refused, NULLs equal) and must not stand in `taken`.
    """
    tagged, reasons = batch, []
    for reason, (parent, columns) in parents.items():
        known = parent.select(*columns).distinct().withColumn(f"_{reason}", F.lit(True))
        tagged = tagged.join(known, columns, "left")
        reasons.append(F.when(F.col(f"_{reason}").isNull(), reason))
    if taken is not None:
        tagged = tagged.join(taken.select(*key).distinct().withColumn("_taken", F.lit(True)), key, "left")
        reasons.append(F.when(F.col("_taken"), "already_stored"))
    if key is not None:
        copies = batch.groupBy(*[F.col(c).alias(f"_key_{c}") for c in key]).agg(F.count("*").alias("_copies"))
        tagged = tagged.join(copies, [F.col(c).eqNullSafe(F.col(f"_key_{c}")) for c in key])
        reasons.append(F.when(F.col("_copies") > 1, "repeated_key"))
    tagged = tagged.select(*batch.columns, F.coalesce(*reasons).alias("reason"))
    return tagged.where("reason is null").drop("reason"), tagged.where("reason is not null")


def cascade_delete(tables: dict[str, DataFrame], study_ids: Iterable[str] | DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Remove studies with every row hanging on them.

    Returns (remaining tables, counts of removed rows per table). Networks of
    the studies go, and with them their edges; nothing else changes.
    """
    if isinstance(study_ids, DataFrame):
        ids = study_ids.select("study_id").distinct()
    else:
        ids = tables["studies"].sparkSession.createDataFrame([(s,) for s in dict.fromkeys(study_ids)], "study_id string")
    remaining, removed = {}, []
    for name in ("studies", "taxa", "study_samples", "sample_props", "abundances", "assoc_networks"):
        df = tables[name]
        remaining[name] = df.join(ids, "study_id", "left_anti")
        removed.append(df.join(ids, "study_id", "left_semi").agg(F.count("*").alias("rows_removed"))
                       .select(F.lit(name).alias("table_name"), "rows_removed"))
    gone_nets = tables["assoc_networks"].join(ids, "study_id", "left_semi").select("network_id").distinct()
    remaining["assoc_edges"] = tables["assoc_edges"].join(gone_nets, "network_id", "left_anti")
    removed.append(
        tables["assoc_edges"].join(gone_nets, "network_id", "left_semi").agg(F.count("*").alias("rows_removed"))
        .select(F.lit("assoc_edges").alias("table_name"), "rows_removed")
    )
    out = removed[0]
    for r in removed[1:]:
        out = out.unionByName(r)
    return remaining, out
