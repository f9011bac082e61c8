"""Network files: GraphML, GML and text edge lists.

GraphML is parsed element by element, its key ids resolved per file through
`attr.name`; GML blocks are cut out by their depth of brackets; edge
lists arrive as one row per line and never need the whole file in one row.
All three produce the same shapes:

    edges  path, edge_pos, source, target, weight   (as written, in order)
    nodes  path, node_id, label                     (declared nodes)
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import chain
from xml.parsers import expat

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assocnet.functions.text import file_extension
from assocnet.sources.biom import NUMBER
from assocnet.store import stored

GRAPHML_COLUMNS = "path string, received_at timestamp, kind string, pos int, a string, b string, value string"
PART = 1 << 20  # letters of a document given to the XML parser at a time, and rows returned together at most


def _parse_xml(body: str, start: Callable, end: Callable | None = None, text: Callable | None = None) -> Iterator[None]:
    """Run handlers over an XML document, pausing after each part; names lose their prefix."""
    parser = expat.ParserCreate("utf-8")
    parser.buffer_text = True
    parser.StartElementHandler = lambda name, given: start(name.rpartition(":")[2], given)
    parser.EndElementHandler = end and (lambda name: end(name.rpartition(":")[2]))
    parser.CharacterDataHandler = text
    for at in range(0, len(body), PART):
        parser.Parse(body[at : at + PART].encode(), False)
        yield
    parser.Parse(b"", True)


def graphml_keys(body: str) -> dict[str, set] | None:
    """Ids of the keys for node names and edge weights; None unless the text is a whole GraphML document."""
    keys, order = {"node": set(), "edge": set()}, []

    def start(tag, given):
        if not order or tag == "graph":
            order.append(tag)
        elif tag == "key":
            for owner, name in (("node", "name"), ("edge", "weight")):
                if given.get("attr.name") == name and given.get("for", "all") in (owner, "all"):
                    keys[owner].add(given.get("id"))

    try:
        for _ in _parse_xml(body, start):
            pass
    except expat.ExpatError:
        return None
    return keys if order[0] == "graphml" and "graph" in order else None


def graphml_rows(body: str, keys: dict[str, set]) -> Iterator[list[tuple]]:
    """Parts of the (kind, pos, a, b, value) rows of a document's nodes and edges, each kind counted from 1."""
    rows, inside, text, count = [], [], [], {"node": 0, "edge": 0}
    reading = False

    def start(tag, given):
        nonlocal reading
        if tag in count:
            count[tag] += 1
            ends = (given.get("id"), None) if tag == "node" else (given.get("source"), given.get("target"))
            inside.append([tag, count[tag], *ends, None])
        elif tag == "data" and inside:
            reading = inside[-1][4] is None and given.get("key") in keys[inside[-1][0]]

    def end(tag):
        nonlocal reading
        if tag in count:
            rows.append(tuple(inside.pop()))
        elif tag == "data" and reading:
            inside[-1][4] = "".join(text) or None
            text.clear()
            reading = False

    for _ in _parse_xml(body, start, end, lambda part: text.append(part) if reading else None):
        yield rows
        rows.clear()
    yield rows


def parse_graphml(docs: DataFrame) -> DataFrame:
    """Elements of well-formed GraphML documents: path, received_at, kind, pos, a, b, value.

    kind is `file` (one row for each document), `node` (a: id, value: name) or
    `edge` (a, b: ends, value: weight as written). Documents are read element by
    element and returned in parts, so time and rows held grow with a part, not
    with the square of a document.
    """

    def elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.string(), pa.int32(), pa.string(), pa.string(), pa.string()]
        names = ["path", "received_at", "kind", "pos", "a", "b", "value"]
        for batch in batches:
            for path, received, body in zip(*batch.columns):
                keys = graphml_keys(body.as_py() or "")
                if keys is None:
                    continue
                for rows in chain([[("file", 1, None, None, None)]], graphml_rows(body.as_py(), keys)):
                    if rows:
                        columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                        same = [pa.repeat(path, len(rows)), pa.repeat(received, len(rows))]
                        yield pa.RecordBatch.from_arrays(same + columns, names)

    files = docs.where(file_extension("path") == "graphml").select("path", "received_at", "body")
    return files.mapInArrow(elements, GRAPHML_COLUMNS)


def _number(col: Column) -> Column:
    """A written number; NULL for other text, also for the suffixes that casts accept (`5d`)."""
    return F.when(col.rlike(NUMBER) | col.rlike(r"(?i)^\s*(nan|[+-]?inf(inity)?)\s*$"), col.try_cast("double"))


def graphml_edges(elements: DataFrame) -> DataFrame:
    """path, edge_pos (1-based), source, target, weight of parsed GraphML documents."""
    return elements.where(F.col("kind") == "edge").select(
        "path", F.col("pos").alias("edge_pos"), F.col("a").alias("source"), F.col("b").alias("target"),
        _number(F.col("value")).alias("weight"),
    )


def graphml_nodes(elements: DataFrame) -> DataFrame:
    """path, node_id, label (its name, else its id) of parsed GraphML documents."""
    return elements.where(F.col("kind") == "node").select(
        "path", F.col("a").alias("node_id"), F.coalesce("value", "a").alias("label")
    )


def read_graphml(docs: DataFrame) -> DataFrame:
    """One row per edge element: path, edge_pos (1-based), source, target, weight."""
    return graphml_edges(parse_graphml(docs))


def relabel_nodes(docs: DataFrame) -> DataFrame:
    """One row per node element: path, node_id, label (its name, else its id)."""
    return graphml_nodes(parse_graphml(docs))


_QUOTED = r'"[^"]*"'


def _gml_blocks():
    """A function for the node and edge blocks of GML texts: each block's own fields, without the blocks inside it.

    One pass over the text keeps the running depth of brackets, so blocks may be nested to any depth.
    """
    token = re.compile(r'"[^"]*"|\[|\]|[^\s\[\]"]+')

    def blocks(body: str) -> dict[str, list[str]]:
        found, depth, last, own, name, level = {"node": [], "edge": []}, 0, "", None, "", 0
        for match in token.finditer(body):
            part = match[0]
            if part == "[":
                depth += 1
                if own is None and last in found:
                    own, name, level = [], last, depth
                elif own and depth == level + 1:
                    own.pop()  # the name of the block that begins
            elif part == "]":
                if own is not None and depth == level:
                    found[name].append(" ".join(own))
                    own = None
                depth -= 1
            elif own is not None and depth == level:
                own.append(part)
            last = part
        return found

    @F.pandas_udf("node array<string>, edge array<string>")
    def parsed(bodies: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([blocks(b) for b in bodies], columns=["node", "edge"], dtype=object)

    return parsed


def parse_gml(docs: DataFrame) -> DataFrame:
    """GML documents with a balanced graph block: node and edge block texts."""
    g = docs.where(file_extension("path") == "gml").select("path", "received_at", "body")
    bare = F.regexp_replace("body", _QUOTED, '""')
    opens = F.length(bare) - F.length(F.regexp_replace(bare, r"\[", ""))
    closes = F.length(bare) - F.length(F.regexp_replace(bare, r"\]", ""))
    g = g.where(bare.rlike(r"^(?:[^\[]*\s)?graph\s*\[") & (opens == closes) & (opens > 0))
    found = g.select("path", "received_at", _gml_blocks()("body").alias("b"))
    return found.select("path", "received_at", F.col("b.node").alias("nodes"), F.col("b.edge").alias("edges"))


def _gml_field(block, name: str, pattern: str):
    return F.regexp_extract(block, r"(?:^|\s)" + name + r"\s+(" + pattern + ")", 1)


def _gml_label(block):
    raw = F.regexp_extract(block, r'(?:^|\s)label\s+"([^"]*)"', 1)
    has = block.rlike(r'(?:^|\s)label\s+"')
    return F.when(has, F.replace(raw, F.lit("&quot;"), F.lit('"')))


def gml_nodes(parsed: DataFrame) -> DataFrame:
    """path, node_id, label of GML node blocks (a node without label keeps its id)."""
    n = parsed.select("path", F.explode("nodes").alias("b"))
    node_id = _gml_field(F.col("b"), "id", r"-?\d+")
    return n.select("path", node_id.alias("node_id"), F.coalesce(_gml_label(F.col("b")), node_id).alias("label"))


def read_gml(docs: DataFrame) -> DataFrame:
    """One row per edge block: path, edge_pos, source and target labels, weight."""
    return gml_edges(parse_gml(docs))


def gml_edges(parsed: DataFrame) -> DataFrame:
    """path, edge_pos, source and target labels, weight of GML edge blocks."""
    e = parsed.select("path", F.posexplode("edges").alias("pos", "b")).select(
        "path",
        (F.col("pos") + 1).cast("int").alias("edge_pos"),
        _gml_field(F.col("b"), "source", r"-?\d+").alias("_s"),
        _gml_field(F.col("b"), "target", r"-?\d+").alias("_t"),
        _number(_gml_field(F.col("b"), "weight", r"[^\s\]]+")).alias("weight"),
    )
    nodes = gml_nodes(parsed).dropDuplicates(["path", "node_id"])
    src = nodes.select("path", F.col("node_id").alias("_s"), F.col("label").alias("source"))
    dst = nodes.select("path", F.col("node_id").alias("_t"), F.col("label").alias("target"))
    return e.join(src, ["path", "_s"]).join(dst, ["path", "_t"]).select(
        "path", "edge_pos", "source", "target", "weight"
    )


def edgelist_tokens(lines: DataFrame) -> DataFrame:
    """path, line_no and tokens of edge-list lines with two or more tokens.

    Text from '#' on is dropped and the rest split on runs of blanks, tabs
    and carriage returns.
    """
    text = F.regexp_replace(F.regexp_replace("line", "#.*$", ""), r"^[ \t\r\n]+|[ \t\r\n]+$", "")
    tok = lines.select("path", "line_no", F.split(text, r"[ \t\r\n]+").alias("t"))
    tok = tok.where((F.size("t") >= 2) & (F.get(F.col("t"), 0) != ""))
    return tok


def read_edgelist(lines: DataFrame) -> DataFrame:
    """One row per file and unordered pair; the pair's last line gives the weight.

    `max` over (line_no, weight) structs combines before the shuffle, so a
    file holding most lines still spreads over the (path, pair) keys.
    """
    t = edgelist_tokens(lines).select(
        "path",
        "line_no",
        F.get(F.col("t"), 0).alias("u"),
        F.get(F.col("t"), 1).alias("v"),
        _number(F.get(F.col("t"), 2)).alias("w"),
    )
    g = t.groupBy("path", F.least("u", "v").alias("source"), F.greatest("u", "v").alias("target")).agg(
        F.max(F.struct("line_no", "w")).alias("last")
    )
    return g.select("path", "source", "target", F.col("last.w").alias("weight"))


def text_edgelist_docs(docs: DataFrame) -> DataFrame:
    """Edge-list documents stored whole (.txt bodies) as (path, line_no, line) rows."""
    t = docs.where(file_extension("path") == "txt").select("path", F.posexplode(F.split("body", "\n")).alias("p", "line"))
    return t.select("path", (F.col("p") + 1).cast("bigint").alias("line_no"), "line")


def network_file_contents(graph_docs: DataFrame, edgelist_lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Readable network files of all formats.

    Returns (files, nodes, edges):
      files  path, format, received_at  (NULL for edge lists)
      nodes  path, node (relabelled ids of declared nodes and endpoints)
      edges  path, source, target, weight: one canonical row per unordered
             pair, the weight of the pair's last occurrence

    Parsed documents are stored, so that each is parsed once.
    """
    gm = stored(parse_graphml(graph_docs), "graphml")
    names = graphml_nodes(gm)
    gm_edges = graphml_edges(gm)
    lab_s = names.select("path", F.col("node_id").alias("source"), F.col("label").alias("_ls")).dropDuplicates(["path", "source"])
    lab_t = names.select("path", F.col("node_id").alias("target"), F.col("label").alias("_lt")).dropDuplicates(["path", "target"])
    gm_edges = (
        gm_edges.join(lab_s, ["path", "source"], "left")
        .join(lab_t, ["path", "target"], "left")
        .select(
            "path",
            F.col("edge_pos").cast("bigint").alias("pos"),
            F.coalesce("_ls", "source").alias("u"),
            F.coalesce("_lt", "target").alias("v"),
            "weight",
        )
    )
    gl = stored(parse_gml(graph_docs), "gml")
    gl_edges = gml_edges(gl).select(
        "path", F.col("edge_pos").cast("bigint").alias("pos"), F.col("source").alias("u"), F.col("target").alias("v"), "weight"
    )
    all_lines = edgelist_lines.unionByName(text_edgelist_docs(graph_docs))
    el = edgelist_tokens(all_lines).select(
        "path",
        F.col("line_no").alias("pos"),
        F.get(F.col("t"), 0).alias("u"),
        F.get(F.col("t"), 1).alias("v"),
        _number(F.get(F.col("t"), 2)).alias("weight"),
    )
    raw = gm_edges.unionByName(gl_edges).unionByName(el)
    edges = (
        raw.groupBy("path", F.least("u", "v").alias("source"), F.greatest("u", "v").alias("target"))
        .agg(F.max(F.struct("pos", "weight")).alias("last"))
        .select("path", "source", "target", F.col("last.weight").alias("weight"))
    )
    declared = names.select("path", F.col("label").alias("node")).unionByName(
        gml_nodes(gl).select("path", F.col("label").alias("node"))
    )
    ends = raw.select("path", F.explode(F.array("u", "v")).alias("node"))
    nodes = declared.unionByName(ends).distinct()
    files = (
        gm.where(F.col("kind") == "file").select("path", F.lit("graphml").alias("format"), "received_at")
        .unionByName(gl.select("path", F.lit("gml").alias("format"), "received_at"))
        .unionByName(graph_docs.where(file_extension("path") == "txt").select(
            "path", F.lit("txt").alias("format"), "received_at"))
        .unionByName(
            edgelist_lines.select("path").distinct().select(
                "path", F.lit("txt").alias("format"), F.lit(None).cast("timestamp").alias("received_at")
            )
        )
    )
    return files, nodes, edges


def network_summary(graph_docs: DataFrame, edgelist_lines: DataFrame) -> DataFrame:
    """Per readable file: path, node_num (isolated nodes included), edge_num (pairs).

    Edge lists are those of `edgelist_lines`; text files among the documents have no reader of their own.
    """
    files, nodes, edges = network_file_contents(graph_docs.where(file_extension("path") != "txt"), edgelist_lines)
    n_nodes = nodes.groupBy("path").agg(F.count("*").cast("int").alias("node_num"))
    n_edges = edges.groupBy("path").agg(F.count("*").cast("int").alias("edge_num"))
    return (
        files.select("path").join(n_nodes, "path", "left").join(n_edges, "path", "left")
        .select(
            "path",
            F.coalesce("node_num", F.lit(0)).alias("node_num"),
            F.coalesce("edge_num", F.lit(0)).alias("edge_num"),
        )
    )
