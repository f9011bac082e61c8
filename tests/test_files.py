"""File readers and writers on small files made up for the tests."""

from __future__ import annotations

import datetime
import json
import os
import re

import pytest

from assocnet.functions.text import weight_text
from assocnet.operators.taxonomy import counts_long
from assocnet.plans.imports import import_biom
from assocnet.sources import biom, graphs
from assocnet.store import Store
from conftest import rows

NOW = datetime.datetime(2026, 1, 1)
ATTRS = [("networks", "source", "string"), ("weight_text", "weight", "string")]


def documents(spark, **bodies):
    data = [(name.replace("_", "."), body, NOW) for name, body in bodies.items()]
    return spark.createDataFrame(data, "path string, body string, received_at timestamp")


def test_weight_text_is_one_format_for_every_size(spark):
    values = [(1.0,), (-1.0,), (0.25,), (1e16,), (-0.0,), (None,)]
    got = [r[0] for r in spark.createDataFrame(values, "w double").coalesce(1).select(weight_text("w")).collect()]
    assert got == ["1", "-1", "0.25", "10000000000000000", "0", None]


def test_graphml_keeps_blanks_and_allows_comments(spark):
    body = (
        '<graphml><key id="w" for="edge" attr.name="weight"/><key id="n" for="node" attr.name="name"/><graph>'
        '<node id="n1"><data key="n"> OTU 1 </data></node><node id=" n2"/>'
        '<edge source="n1" target=" n2"><data key="w">0.5</data></edge></graph></graphml>\n<!-- end -->\n'
    )
    docs = documents(spark, a_graphml=body, cut_graphml=body[:200])
    assert rows(graphs.read_graphml(docs)) == [("a.graphml", 1, "n1", " n2", 0.5)]
    assert rows(graphs.relabel_nodes(docs), "node_id", "label") == [(" n2", " n2"), ("n1", " OTU 1 ")]


def test_graphml_longer_than_a_part(spark):
    edges = "".join(f'<edge source="é{k}" target="b&amp;{k}"><data key="w">{k}e0</data></edge>' for k in range(30_000))
    body = f'<?xml version="1.0" encoding="latin-1"?><graphml><key id="w" for="edge" attr.name="weight"/><graph>{edges}</graph></graphml>'
    assert len(body) > 2 * graphs.PART
    got = graphs.read_graphml(documents(spark, a_graphml=body, cut_graphml=body[:-1])).orderBy("edge_pos").collect()
    assert [tuple(r) for r in got] == [("a.graphml", k + 1, f"é{k}", f"b&{k}", float(k)) for k in range(30_000)]


def test_graphml_weights_and_keys(spark):
    """Keys of other elements, prefixed names, nested data, text that is no number, and documents without a graph."""
    body = (
        '<g:graphml xmlns:g="urn:g"><g:key id="n" for="node" attr.name="weight"/><g:key id="w" attr.name="weight"/><g:graph>'
        '<g:node id="a"><g:data key="n">7</g:data></g:node><g:edge source="a" target="a"><g:data key="n">1</g:data>'
        '<g:data key="w">5d</g:data></g:edge><g:edge source="a" target="b"><g:data key="w">-1e-1</g:data></g:edge></g:graph></g:graphml>'
    )
    docs = documents(spark, a_graphml=body, b_graphml="<graphml></graphml>", c_graphml="<html><graph/></html>", d_graphml=None, e_graphml="")
    got = [(r.edge_pos, r.source, r.target, r.weight) for r in graphs.read_graphml(docs).collect()]
    assert sorted(got) == [(1, "a", "a", None), (2, "a", "b", -0.1)]
    assert rows(graphs.relabel_nodes(docs)) == [("a.graphml", "a", "a")]


def test_gml_with_header_and_nested_blocks(spark):
    body = (
        'Creator "made [up]"\ngraph [\n node [ id 1 graphics [ x 1 id 9 ] label "A" ]\n node [ id 2 label "B [b]" ]\n'
        " edge [ source 1 target 2 weight -0.5 graphics [ width 2 ] ]\n]\n"
    )
    assert rows(graphs.read_gml(documents(spark, a_gml=body))) == [("a.gml", 1, "A", "B [b]", -0.5)]


def test_gml_blocks_nested_to_any_depth(spark):
    deep = "graphics [ line [ point [ x 1 id 7 ] point [ y [ z 2 ] ] ] ]"
    body = f'graph [ node [ {deep} id 1 label "A" ] node [ id 2 {deep} ] edge [ source 1 {deep} target 2 weight 2 ] edge [ source 2 target 2 ] ]'
    assert rows(graphs.read_gml(documents(spark, a_gml=body)).fillna(0.0)) == [("a.gml", 1, "A", "2", 2.0), ("a.gml", 2, "2", "2", 0.0)]


def test_network_summary_counts_files_with_a_reader(spark):
    docs = documents(spark, a_gml='graph [ node [ id 1 ] node [ id 2 ] node [ id 3 ] edge [ source 1 target 2 ] ]', b_txt="x y 1")
    lines = spark.createDataFrame([("c.txt", 1, "u v 1"), ("c.txt", 2, "v u 2")], "path string, line_no long, line string")
    assert rows(graphs.network_summary(docs, lines)) == [("a.gml", 3, 1), ("c.txt", 2, 1)]


def test_tables_with_null_and_odd_numbers(spark):
    table = {"rows": [{"id": "t1"}, {"id": "t2"}], "columns": [{"id": "s1"}], "matrix_type": "dense", "data": [[None], [2.5]]}
    parsed = biom.parse_json_docs(documents(spark, a_biom=json.dumps(table)))
    assert [tuple(c) for c in parsed.first().cells] == [("t2", "s1", 2.5)]
    head = "# made up\n#OTU ID\ts1\n"
    docs = documents(spark, good_txt=head + "t1\t5e1\n", bad_txt=head + "t1\t5d\n")
    assert rows(biom.parse_tsv_docs(docs), "path") == [("good.txt",)]


def test_json_tables_are_parsed_once(spark, capsys):
    cells = json.dumps({"rows": [{"id": "t"}], "columns": [{"id": "s"}], "data": [[2]]})
    read = biom.read_biom_json(documents(spark, a_json=cells))
    read.explain()
    assert capsys.readouterr().out.count("from_json(") == 1
    assert rows(read) == [("a.json", "t", "s", 2.0)]


def test_lines_of_tables_are_split_once(spark, capsys):
    read = biom.read_biom_tsv(documents(spark, a_tsv="# made\n#OTU ID\ts\ttaxonomy\nt\t2\tk__A; p__B\n"))
    read.explain()
    assert capsys.readouterr().out.count("split(body") == 1
    assert rows(read) == [("a.tsv", "t", "s", 2.0)]


def test_cells_are_not_broadcast(spark, make_store):
    """Dense counts join the stored cells by moving both sides, however small the cells are on disk."""
    body = "#OTU ID\ts1\ts2\nt1\t1\t0\nt2\t0\t2\n"
    imported = import_biom(documents(spark, a_txt=body), None).tables["abundances"]
    st = Store(spark, make_store(taxa=[("t1", "A", *[None] * 7)], study_samples=[("s1", "A")], abundances=[("A", "t1", "s1", 3.0)]))
    dense = counts_long(st.abundances, st.taxa, st.study_samples)
    for df in (imported, dense):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert re.search(r"SortMergeJoin \[\w+#\d+, taxon#\d+, sample_id#\d+\]", plan)
    assert rows(imported, "taxon", "sample_id", "count") == [("t1", "s1", 1.0), ("t1", "s2", 0.0), ("t2", "s1", 0.0), ("t2", "s2", 2.0)]
    assert rows(dense, "taxon", "sample_id", "count") == [("t1", "s1", 3.0)]
