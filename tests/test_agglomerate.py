"""Agglomeration of a small study (6 taxa) and of hand-made edge cases."""

from __future__ import annotations

import pytest
from assocnet.operators import taxonomy as tx
from assocnet.store import Store

ENTERO = ["k__Bacteria", "p__Proteobacteria", "c__Gammaproteobacteria", "o__Enterobacteriales",
          "f__Enterobacteriaceae", "g__Escherichia", "s__"]
NOSTOC = ["k__Bacteria", "p__Cyanobacteria", "c__Nostocophycideae", "o__Nostocales",
          "f__Nostocaceae", "g__Dolichospermum", "s__"]
PUNK = ["k__Bacteria", "p__Firmicutes", "c__Clostridia", "o__Halanaerobiales", "f__Punk"]
T = {1: ENTERO, 2: NOSTOC, 3: PUNK + ["g_Anthrax", "s__"], 4: PUNK + ["g__NOFX", "s__"],
     5: ENTERO, 6: PUNK + ["g__Misfits", "s__"]}
TAXA = [(f"GG_OTU_{i}", "M", *lin) for i, lin in T.items()]
G = [("g", "GG_OTU_1", "GG_OTU_3", 1.0), ("g", "GG_OTU_2", "GG_OTU_5", 1.0),
     ("g", "GG_OTU_4", "GG_OTU_5", -1.0), ("g", "GG_OTU_2", "GG_OTU_6", -1.0)]
E_ID = "Family:k__Bacteria;p__Proteobacteria;c__Gammaproteobacteria;o__Enterobacteriales;f__Enterobacteriaceae"
P_ID = "Family:k__Bacteria;p__Firmicutes;c__Clostridia;o__Halanaerobiales;f__Punk"


@pytest.fixture()
def store(make_store):
    return make_store(taxa=TAXA, assoc_edges=G, assoc_networks=[("g", "M", 6, 4)], studies=[("M", 6, 20)])


def _nodes(df):
    return {n for r in df.select("source", "target").collect() for n in r}


def test_mergeable_groups(spark, store):
    st = Store(spark, store)
    e = tx.mergeable_edges(st.assoc_edges, st.assoc_networks, st.taxa, "family", signed=False).collect()
    assert len(e) == 1 and e[0].n_edges == 2
    assert tx.mergeable_edges(st.assoc_edges, st.assoc_networks, st.taxa, "family", signed=True).count() == 0
    t = tx.mergeable_taxa(st.assoc_edges, st.assoc_networks, st.taxa, "family").collect()
    assert sorted(r.nodes for r in t) == [["GG_OTU_1", "GG_OTU_5"], ["GG_OTU_3", "GG_OTU_4", "GG_OTU_6"]]


def test_merged_taxon_lineage(spark, store):
    out = tx.merged_taxon(Store(spark, store).taxa, "family").where("study_id = 'M'")
    r = out.where("family = 'f__Enterobacteriaceae'").first()
    assert r.taxon == E_ID and r.genus is None and r.species is None


LABELLED = [("a1", "S", "k__K", None, None, None, None, "g__A", None),
            ("a2", "S", "k__K", None, None, None, None, "g__A", None),
            ("b1", "S", "k__K", None, None, None, None, "g__B", None),
            ("b2", "S", "k__K", None, None, None, None, "g__B", None),
            ("u", "S", "k__K", None, None, None, None, "g__", None)]
