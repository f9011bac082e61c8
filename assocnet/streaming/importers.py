"""Continuous imports of inbox documents.

Arriving documents (and edge-list lines) are appended to a ledger, one
folder per micro-batch, and the readable abundance tables of each batch are
written at once as path-tagged study rows. Which file holds a study or
network is decided over the whole ledger with the batch rules, so a file
that loses to a later arrival of the same name ends superseded even if it
was imported first, and the current tables hold the winner's rows only.
Restarts resume from the stream checkpoint; a replayed batch writes an
identical attempt folder that readers ignore.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assocnet.plans import imports
from assocnet.plans.common import new_store, scratch_folder
from assocnet.schemas import TABLE_SCHEMAS
from assocnet.sources import biom
from assocnet.sources.names import with_dataset_name
from assocnet.store import Store
from assocnet.streaming.deltas import committed_folders, read_batches, write_batch

DOC_SCHEMA = "path string, body string, received_at timestamp"
LINE_SCHEMA = "path string, line_no bigint, line string"


def table_stream(spark: SparkSession, store_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    """An inbox table of a store folder read as a stream of arriving files."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{store_dir.rstrip('/')}/{table}*.parquet")


def _run(stream: DataFrame, sink, checkpoint: str) -> None:
    q = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink).trigger(availableNow=True).start()
    q.awaitTermination()


def ledger(spark: SparkSession, folder: str, schema: str, key: list[str]) -> DataFrame:
    """Every row that arrived, once (a replayed batch's copy is ignored)."""
    return read_batches(spark, folder, schema).drop("batch_id").dropDuplicates(key)


def stream_biom_files(
    spark: SparkSession, store_dir: str, out_dir: str | None = None, checkpoint: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Import abundance tables as they arrive; returns the per-file report.

    Study rows of every readable file are written per batch under
    `<out_dir>/rows/<table>`; `current_study_tables` selects the winners'.
    """
    out_dir = out_dir or scratch_folder(spark, "stream-biom")
    checkpoint = checkpoint or f"{out_dir}/_checkpoint"
    st = Store(spark, store_dir)
    rename = st.rename_map

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/docs", batch_id)
        parsed = biom.parse_biom_docs(batch)
        named = with_dataset_name(batch.select("path"), rename)
        for name, rows in imports.biom_file_rows(parsed, named).items():
            write_batch(rows, f"{out_dir}/rows/{name}", batch_id)

    _run(table_stream(spark, store_dir, "biom_docs", max_files), sink, checkpoint)
    docs = ledger(spark, f"{out_dir}/docs", DOC_SCHEMA, ["path"])
    return imports.import_biom(docs, rename).report


def current_study_tables(spark: SparkSession, out_dir: str, report: DataFrame) -> dict:
    """The study tables as they stand: rows of the imported (winning) files."""
    winners = report.where(F.col("status") == "imported").select("path")
    out = {}
    for name in ("studies", "taxa", "study_samples", "sample_props", "abundances"):
        paths = committed_folders(spark, f"{out_dir}/rows/{name}")
        if not paths:
            continue
        rows = spark.read.parquet(*paths).dropDuplicates(["path", "batch_id"] + [
            c.name for c in TABLE_SCHEMAS[name].fields
        ])
        out[name] = rows.join(winners, "path", "left_semi").select(*[c.name for c in TABLE_SCHEMAS[name].fields])
    return out


def stream_network_files(
    spark: SparkSession, store_dir: str, out_dir: str | None = None, checkpoint: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Import network files as they arrive; returns the per-file report.

    Documents and edge-list lines go to ledgers per batch; an edge list is
    read from all of its arrived lines, so it is complete once its last
    line is in. Names and winners follow the batch rules over everything that
    arrived. Each run stores the network rows, the edges and the report in a new
    folder `version-...` of `out_dir`; the last one in name order is current, and
    an interrupted run leaves the one before it whole.
    """
    out_dir = out_dir or scratch_folder(spark, "stream-networks")
    checkpoint = checkpoint or f"{out_dir}/_checkpoint"
    st = Store(spark, store_dir)

    def docs_sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/docs", batch_id)

    def lines_sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/lines", batch_id)

    _run(table_stream(spark, store_dir, "graph_docs", max_files), docs_sink, f"{checkpoint}/docs")
    _run(table_stream(spark, store_dir, "edgelist_lines", max_files), lines_sink, f"{checkpoint}/lines")
    docs = ledger(spark, f"{out_dir}/docs", DOC_SCHEMA, ["path"])
    lines = ledger(spark, f"{out_dir}/lines", LINE_SCHEMA, ["path", "line_no"])
    imp = imports.import_networks(docs, lines, st.rename_map, st.source_map, st.studies, st.biom_docs)
    version = new_store(spark, f"{out_dir}/version-{time.time_ns():020}", "", imp.tables)
    imp.report.write.parquet(version.path("import_report"))  # last, so its presence marks a whole version
    return spark.read.parquet(version.path("import_report"))
