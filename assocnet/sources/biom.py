"""BIOM abundance tables: JSON (sparse or dense) and tab-separated text.

Each document is parsed in place with `from_json` or string and array
functions into one row per file holding three arrays:

    taxa     array<struct<taxon, lineage array<string>>>   in file order
    samples  array<struct<sample_id, metadata map<string, variant>>>
    cells    array<struct<taxon, sample_id, value double>>

Positions are resolved inside the row (`get` on the id lists), so no join
back to the id lists is needed; only the final sums of repeated cells
shuffle, keyed by (path, taxon, sample). A file is one task: many files
spread over the cluster, and one huge table is better sent as TSV lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assocnet.functions.taxonomy import clean_label
from assocnet.schemas import RANKS

JSON_SCHEMA = (
    "rows array<struct<id string, metadata struct<taxonomy array<string>>>>, "
    "columns array<struct<id string, metadata map<string, variant>>>, "
    "matrix_type string, "
    "data array<array<string>>"
)



NUMBER = r"^\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*$"


def _all_numeric(values: Column) -> Column:
    return F.forall(values, lambda v: v.isNotNull() & v.rlike(NUMBER))


def parse_json_docs(docs: DataFrame) -> DataFrame:
    """path, received_at, taxa, samples, cells of readable JSON documents.

    Readable: a JSON object with rows, columns and data lists whose values
    are all numbers or null; null cells are skipped. Sparse data holds zero-based [row, column, value]
    triples; dense data one list per row. `shape` is ignored and cells
    outside the id lists are dropped.
    """

    def readable(j):
        return (
            j.isNotNull()
            & j["rows"].isNotNull()
            & j["columns"].isNotNull()
            & j["data"].isNotNull()
            & F.forall(j["data"], lambda r: r.isNotNull() & _all_numeric(F.array_compact(r)))
        )

    # exploded, so that later conditions use the parsed value; moved down to the text, they would parse it for every cell
    j = docs.select("path", "received_at", F.explode(F.filter(F.array(F.from_json("body", JSON_SCHEMA)), readable)).alias("j"))
    rows, cols = F.col("j.rows"), F.col("j.columns")
    sparse = F.lower(F.coalesce(F.col("j.matrix_type"), F.lit(""))) == "sparse"
    n_r, n_c = F.size(rows), F.size(cols)

    def sparse_cell(t):
        i = t[0].try_cast("double").cast("bigint")
        c = t[1].try_cast("double").cast("bigint")
        ok = (F.size(t) == 3) & (i >= 0) & (i < n_r) & (c >= 0) & (c < n_c)
        return F.when(
            ok,
            F.struct(
                F.get(rows, i.cast("int"))["id"].alias("taxon"),
                F.get(cols, c.cast("int"))["id"].alias("sample_id"),
                t[2].try_cast("double").alias("value"),
            ),
        )

    sparse_cells = F.filter(F.transform("j.data", sparse_cell), lambda x: x.isNotNull())
    dense_cells = F.flatten(
        F.transform(
            F.slice("j.data", 1, F.greatest(n_r, F.lit(1))),
            lambda row, i: F.transform(
                F.slice(row, 1, F.greatest(n_c, F.lit(1))),
                lambda v, c: F.struct(
                    F.get(rows, i)["id"].alias("taxon"),
                    F.get(cols, c)["id"].alias("sample_id"),
                    v.try_cast("double").alias("value"),
                ),
            ),
        )
    )
    cells = F.when(sparse, sparse_cells).otherwise(dense_cells)
    # dense rows beyond the id lists were sliced away above; an empty id
    # list leaves placeholder cells with NULL ids, removed here
    cells = F.filter(
        cells, lambda x: x["taxon"].isNotNull() & x["sample_id"].isNotNull() & x["value"].isNotNull()
    )
    return j.select(
        "path",
        "received_at",
        F.lit("json").alias("format"),
        F.transform(rows, lambda r: F.struct(r["id"].alias("taxon"), r["metadata"]["taxonomy"].alias("lineage"))).alias("taxa"),
        F.transform(cols, lambda c: F.struct(c["id"].alias("sample_id"), c["metadata"].alias("metadata"))).alias("samples"),
        cells.alias("cells"),
    )


def parse_tsv_docs(docs: DataFrame) -> DataFrame:
    """path, received_at, taxa, samples, cells of readable tab-separated tables.

    Readable: not JSON, with a line starting '#OTU ID'. The header's later
    fields are sample ids, a last 'taxonomy' field excepted. Each later
    non-empty line not starting with '#' is a taxon. Any non-numeric cell or
    wrong field count makes the whole file unreadable.
    """
    text = docs.where(F.try_parse_json("body").isNull() & F.col("body").isNotNull()).select(
        "path",
        "received_at",
        F.explode(F.array(F.transform(F.split("body", "\n"), lambda l: F.regexp_replace(l, "\r+$", "")))).alias("lines"),
    )
    text = text.withColumn(
        "_h", F.array_position(F.transform("lines", lambda l: l.startswith("#OTU ID")), True).cast("int")
    ).where(F.col("_h") > 0)
    # exploded like the lines, so that the header is looked up once and not for every line
    text = text.withColumn("_hdr", F.explode(F.array(F.split(F.get(F.col("lines"), F.col("_h") - 1), "\t"))))
    has_tax = F.element_at("_hdr", -1) == "taxonomy"
    text = text.withColumn("_has_tax", has_tax).withColumn("_ns", F.size("_hdr") - 1 - has_tax.cast("int"))
    body_lines = F.filter(
        F.slice("lines", F.col("_h") + 1, F.size("lines") - F.col("_h")),
        lambda l: (l != "") & ~l.startswith("#"),
    )
    text = text.withColumn("_lines", F.transform(body_lines, lambda l: F.split(l, "\t")))
    ok = F.forall(
        "_lines", lambda f: (F.size(f) == F.size("_hdr")) & _all_numeric(F.slice(f, 2, F.col("_ns")))
    )
    text = text.where(ok)
    samples = F.slice("_hdr", 2, F.col("_ns"))

    def lineage(f):
        return F.when(F.col("_has_tax"), F.transform(F.split(F.element_at(f, -1), ";"), lambda x: F.trim(x)))

    taxa = F.transform("_lines", lambda f: F.struct(F.get(f, 0).alias("taxon"), lineage(f).alias("lineage")))
    cells = F.flatten(
        F.transform(
            "_lines",
            lambda f: F.transform(
                samples,
                lambda smp, c: F.struct(
                    F.get(f, 0).alias("taxon"),
                    smp.alias("sample_id"),
                    F.get(f, c + 1).try_cast("double").alias("value"),
                ),
            ),
        )
    )
    return text.select(
        "path",
        "received_at",
        F.lit("tsv").alias("format"),
        taxa.alias("taxa"),
        F.transform(
            samples, lambda s: F.struct(s.alias("sample_id"), F.lit(None).cast("map<string,variant>").alias("metadata"))
        ).alias("samples"),
        cells.alias("cells"),
    )


def parse_biom_docs(docs: DataFrame) -> DataFrame:
    """Readable documents of both formats, one row per file."""
    return parse_json_docs(docs).unionByName(parse_tsv_docs(docs))


def long_cells(parsed: DataFrame) -> DataFrame:
    """One row per file, taxon and sample with a non-zero summed value."""
    # with the outer form Spark makes no condition on `cells` of its own, which would build them a second time
    cells = parsed.select("path", F.inline_outer("cells")).where("taxon is not null")
    summed = cells.groupBy("path", "taxon", "sample_id").agg(F.sum("value").alias("value"))
    return summed.where(F.col("value") != 0)


def read_biom_json(docs: DataFrame) -> DataFrame:
    """Long non-zero cells (path, taxon, sample_id, value) of JSON tables."""
    return long_cells(parse_json_docs(docs))


def read_biom_tsv(docs: DataFrame) -> DataFrame:
    """Long non-zero cells (path, taxon, sample_id, value) of tab-separated tables."""
    return long_cells(parse_tsv_docs(docs))


def lineage_columns(lineage: Column) -> list[Column]:
    """Seven rank columns from a lineage list by position, labels cleaned."""
    return [clean_label(F.get(lineage, i)).alias(r) for i, r in enumerate(RANKS)]


def lineage_ranks(parsed: DataFrame) -> DataFrame:
    """One row per file and taxon with its seven cleaned rank labels.

    A taxon listed twice in one file takes its first listing.
    """
    t = parsed.select("path", F.posexplode("taxa").alias("pos", "t"))
    first = t.groupBy("path", F.col("t.taxon").alias("taxon")).agg(F.min(F.struct("pos", "t.lineage")).alias("m"))
    return first.select("path", "taxon", *lineage_columns(F.col("m.lineage")))


def study_samples_of(parsed: DataFrame) -> DataFrame:
    """Distinct (path, sample_id) of readable files."""
    return parsed.select("path", F.explode(F.array_distinct("samples.sample_id")).alias("sample_id"))


def melt_metadata(parsed: DataFrame) -> DataFrame:
    """One row per sample and metadata key of JSON files.

    Numbers (integer, decimal or double variants) go to num_value; strings,
    booleans ('true'/'false') and nested values (as JSON text) to
    text_value; a JSON null leaves both NULL. A sample listed twice in a file
    takes its first listing.
    """
    s = parsed.where(F.col("format") == "json").select("path", F.posexplode("samples").alias("pos", "s"))
    first = s.groupBy("path", F.col("s.sample_id").alias("sample_id")).agg(F.min_by("s.metadata", "pos").alias("m"))
    kv = first.select("path", "sample_id", F.explode("m").alias("property", "v"))
    kind = F.schema_of_variant("v")
    numeric = kind.rlike("^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$")
    scalar_text = kind.isin("STRING", "BOOLEAN", "DATE", "TIMESTAMP", "TIMESTAMP_NTZ", "BINARY")
    return kv.select(
        "path",
        "sample_id",
        "property",
        F.when(kind == "VOID", F.lit(None))
        .when(numeric, F.lit(None))
        .when(scalar_text, F.col("v").cast("string"))
        .otherwise(F.to_json("v"))
        .cast("string")
        .alias("text_value"),
        F.when(numeric, F.col("v").cast("double")).alias("num_value"),
    )


def file_summary(parsed: DataFrame) -> DataFrame:
    """Per readable file: its distinct taxon and sample ids."""
    return parsed.select(
        "path",
        "received_at",
        "format",
        F.size(F.array_distinct("taxa.taxon")).cast("int").alias("tax_num"),
        F.size(F.array_distinct("samples.sample_id")).cast("int").alias("sample_num"),
    )
