"""Schemas of the store and inbox tables.

All readers pass these explicitly, so ids such as '007' are never inferred
as numbers and column order is fixed for positional writes.
"""

from pyspark.sql import types as T

# Taxonomic ranks from the top down, as stored column names.
RANKS = ["kingdom", "phylum", "class", "tax_order", "family", "genus", "species"]

# Rank names users pass, mapped to the column holding them.
RANK_COLUMNS = {
    "kingdom": "kingdom",
    "phylum": "phylum",
    "class": "class",
    "order": "tax_order",
    "family": "family",
    "genus": "genus",
    "species": "species",
}

# Capitalised rank names used in merged-taxon ids and output network names.
RANK_TITLES = {
    "kingdom": "Kingdom",
    "phylum": "Phylum",
    "class": "Class",
    "tax_order": "Order",
    "family": "Family",
    "genus": "Genus",
    "species": "Species",
}

_s = T.StringType()
_d = T.DoubleType()
_i = T.IntegerType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TABLE_SCHEMAS = {
    # store
    "studies": _struct(("study_id", _s), ("tax_num", _i), ("sample_num", _i)),
    "assoc_networks": _struct(("network_id", _s), ("study_id", _s), ("node_num", _i), ("edge_num", _i)),
    "taxa": _struct(("taxon", _s), ("study_id", _s), *[(r, _s) for r in RANKS]),
    "assoc_edges": _struct(("network_id", _s), ("source", _s), ("target", _s), ("weight", _d)),
    "study_samples": _struct(("sample_id", _s), ("study_id", _s)),
    "sample_props": _struct(
        ("sample_id", _s), ("study_id", _s), ("property", _s), ("text_value", _s), ("num_value", _d)
    ),
    "abundances": _struct(("study_id", _s), ("taxon", _s), ("sample_id", _s), ("count", _d)),
    # inbox
    "biom_docs": _struct(("path", _s), ("body", _s), ("received_at", T.TimestampType())),
    "graph_docs": _struct(("path", _s), ("body", _s), ("received_at", T.TimestampType())),
    "edgelist_lines": _struct(("path", _s), ("line_no", T.LongType()), ("line", _s)),
    "rename_map": _struct(("file_stem", _s), ("dataset_name", _s)),
    "source_map": _struct(("network_name", _s), ("study_id", _s)),
}

STORE_TABLES = [
    "studies",
    "taxa",
    "study_samples",
    "sample_props",
    "abundances",
    "assoc_networks",
    "assoc_edges",
]

INBOX_TABLES = ["biom_docs", "graph_docs", "edgelist_lines", "rename_map", "source_map"]

# How each store table is partitioned at rest: edges and network rows by
# network, everything else by study, so replacing one dataset rewrites one
# partition.
PARTITION_COLUMNS = {
    "studies": "study_id",
    "taxa": "study_id",
    "study_samples": "study_id",
    "sample_props": "study_id",
    "abundances": "study_id",
    "assoc_networks": "network_id",
    "assoc_edges": "network_id",
}


def rank_column(level: str) -> str:
    """Column name of a rank given in any case ('Order' -> 'tax_order')."""
    if level is None:
        raise ValueError("a taxonomic rank is required")
    key = level.strip().lower()
    if key == "tax_order":
        key = "order"
    if key not in RANK_COLUMNS:
        raise ValueError(f"unknown taxonomic rank: {level!r}")
    return RANK_COLUMNS[key]


def rank_title(level: str) -> str:
    """Capitalised rank name ('genus' -> 'Genus')."""
    return RANK_TITLES[rank_column(level)]
