"""Jobs that write: the tables they leave behind, on small stores made up for the tests."""

from __future__ import annotations

import datetime
import json

import pytest

from assocnet.plans import imports, integrity
from assocnet.store import Store
from conftest import rows

LINE = ("k", "p", "c", "o", "f")
TAXA = [(t, "s1", *LINE, g, None) for t, g in (("t1", "g1"), ("t2", "g1"), ("t3", "g2"))]
EDGES = [("n1", "t1", "t3", 1.0), ("n1", "t2", "t3", 0.5), ("n1", "t3", None, 1.0)]
NETWORKS = [("n1", "s1", 9, 9)]
MERGED = "Genus:k;p;c;o;f;g1"


@pytest.fixture()
def store(make_store):
    return make_store(studies=[("s1", 3, 1), ("s2", 1, 1)], taxa=TAXA + [("u1", "s2", *LINE, "g9", None)],
                      assoc_networks=NETWORKS, assoc_edges=EDGES)


def test_appends_record_refused_rows(spark, store, tmp_path):
    got = integrity.append_edges(spark, store, out_dir=str(tmp_path / "out"))
    assert rows(got) == rows(Store(spark, str(tmp_path / "out")).assoc_edges) == EDGES[:2]
    assert spark.read.parquet(str(tmp_path / "out/refused_assoc_edges.parquet")).count() == 1


def test_deletion_leaves_the_other_studies(spark, store, tmp_path):
    integrity.cascade_delete(spark, store, ["s1"], out_dir=str(tmp_path / "out"))
    out = Store(spark, str(tmp_path / "out"))
    assert rows(out.studies, "study_id") == [("s2",)]
    assert rows(out.taxa, "taxon") == [("u1",)]
    assert rows(out.assoc_edges) == []


def test_imports_replace_data_of_the_same_name(spark, make_store, tmp_path):
    now = datetime.datetime(2026, 1, 1)
    table = {"rows": [{"id": "new"}], "columns": [{"id": "x"}], "matrix_type": "dense", "data": [[2]]}
    source = make_store(
        studies=[("s1", 3, 1), ("s2", 1, 1)], taxa=TAXA + [("u1", "s2", *LINE, "g9", None)],
        assoc_networks=[*NETWORKS, ("n2", "s1", 2, 1)], assoc_edges=[*EDGES[:2], ("n2", "a", "b", 1.0)],
        biom_docs=[("in/s1.biom", json.dumps(table), now)], edgelist_lines=[("in/n1.txt", 1, "b\ta\t-1")],
        source_map=[("n1", "s1")],
    )
    report = imports.import_biom_files(spark, source, out_dir=str(tmp_path / "bioms"))
    assert rows(report, "study_id", "status") == [("s1", "imported")]
    assert rows(Store(spark, str(tmp_path / "bioms")).taxa, "study_id", "taxon") == [("s1", "new"), ("s2", "u1")]
    imports.import_network_files(spark, source, out_dir=str(tmp_path / "nets"))
    assert rows(Store(spark, str(tmp_path / "nets")).assoc_edges) == [("n1", "a", "b", -1.0), ("n2", "a", "b", 1.0)]


def test_appends_refuse_unknown_parents_and_repeated_keys(spark, make_store, tmp_path):
    source = make_store(
        studies=[("s1", 3, 1)],
        study_samples=[("x", "s1"), ("y", "s1"), ("y", "s1"), ("x", "s9"), (None, "s1")],
        sample_props=[("x", "s1", "ph", None, 7.0), ("x", "s1", "ph", None, 7.0), ("z", "s1", "ph", "7", None),
                      ("x", "s9", "ph", None, 1.0), (None, "s1", "ph", None, 1.0)],
        assoc_networks=NETWORKS,
    )
    reasons = lambda name: rows(spark.read.parquet(str(tmp_path / f"refused_{name}.parquet")), "reason")
    out = {"out_dir": str(tmp_path)}

    got = integrity.append_samples(spark, source, **out).collect()
    assert {tuple(r) for r in got} == {("x", "s1"), (None, "s1")}
    assert reasons("study_samples") == [("repeated_key",), ("repeated_key",), ("unknown_study",)]

    assert rows(integrity.append_sample_properties(spark, source, **out)) == [("x", "s1", "ph", None, 7.0)] * 2
    assert reasons("sample_props") == [("unknown_sample",), ("unknown_sample",), ("unknown_study",)]

    batch = spark.createDataFrame([("s1", 1, 1), ("S1", 1, 1), ("s2", 1, 1), ("s2", 1, 1)], Store(spark, source).studies.schema)
    assert rows(integrity.append_studies(spark, source, batch, **out)) == [("S1", 1, 1)]
    assert reasons("studies") == [("already_stored",), ("repeated_key",), ("repeated_key",)]

    names = [("n1", "s1"), ("n2", "s1"), ("n3", "s9"), ("n4", "s1"), ("n4", "s9")]
    batch = spark.createDataFrame([(*n, 2, 1) for n in names], Store(spark, source).assoc_networks.schema)
    assert rows(integrity.append_networks(spark, source, batch, **out)) == [("n2", "s1", 2, 1)]
    assert rows(Store(spark, str(tmp_path)).assoc_networks) == [("n2", "s1", 2, 1)]
    assert reasons("assoc_networks") == [("already_stored",), ("repeated_key",), ("unknown_study",), ("unknown_study",)]
