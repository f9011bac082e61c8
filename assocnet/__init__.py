"""assocnet: microbial association networks as Spark DataFrames.

The package keeps abundance tables and association networks in a store of
Parquet tables and offers DataFrame operators over all studies and networks
at once: N-ary set operations with provenance, taxonomic agglomeration,
integrity checks, file importers (BIOM JSON and TSV, GraphML, GML, edge
lists) and GraphML export.

Layout:
    functions/   column expressions (canonical endpoints, signs, labels)
    operators/   DataFrame -> DataFrame transformations
    sources/     readers and writers of the inbox and export formats
    plans/       jobs over a store folder: (spark, store_dir, ...) -> DataFrame
    streaming/   Structured Streaming importers and running aggregates
"""

from assocnet.schemas import RANKS, TABLE_SCHEMAS
from assocnet.store import Store

__all__ = ["RANKS", "TABLE_SCHEMAS", "Store"]
