"""Streaming jobs: equal to the batch jobs, and resuming without double counts."""

from __future__ import annotations

import datetime
import shutil

from assocnet.plans import edges
from assocnet.store import Store
from assocnet.streaming import importers
from conftest import rows


def test_a_later_file_replaces_the_stored_network(spark, make_store, tmp_path):
    def document(path, day, *pairs):
        edges = " ".join(f"edge [ source {a} target {b} weight 0.5 ]" for a, b in pairs)
        body = f"graph [ {' '.join(f'node [ id {k} ]' for k in range(1, 4))} {edges} ]"
        return (path, body, datetime.datetime(2026, 1, day))

    out = tmp_path / "networks"
    store = make_store(studies=[("net", 3, 1)], graph_docs=[document("a/net.gml", 1, (1, 2), (2, 3))])

    def imported():
        report = rows(importers.stream_network_files(spark, store, str(out)), "path", "status")
        current = Store(spark, str(sorted(out.glob("version-*"))[-1]))
        return report, rows(current.assoc_networks), rows(current.assoc_edges)

    first = ([("a/net.gml", "imported")], [("net", "net", 3, 2)], [("net", "1", "2", 0.5), ("net", "2", "3", 0.5)])
    assert imported() == first and imported() == first  # a restart without new files changes nothing
    later = make_store(graph_docs=[document("b/net.gml", 2, (1, 3))])
    shutil.copytree(f"{later}/graph_docs.parquet", f"{store}/graph_docs_more.parquet")
    assert imported() == ([("a/net.gml", "superseded"), ("b/net.gml", "imported")], [("net", "net", 3, 1)], [("net", "1", "3", 0.5)])
