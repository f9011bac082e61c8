"""Shares by rank and rank correlations against plain versions over dense tables."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from assocnet.operators import abundance as ops
from assocnet.plans import abundance as jobs
from assocnet.store import Store
from oracle_compare import duckdb_rows, multiset_diff, spark_rows


def dense_shares(folder) -> dict[str, pd.DataFrame]:
    """Shares of all taxa in all samples with counts, by study."""
    t = {n: pd.read_parquet(f"{folder}/{n}.parquet") for n in ("abundances", "taxa", "study_samples")}
    a = t["abundances"]
    a = a[(a["count"] > 0) & (a["count"] < math.inf)]
    a = a.merge(t["taxa"][["study_id", "taxon"]].drop_duplicates()).merge(t["study_samples"][["study_id", "sample_id"]].drop_duplicates())
    out = {}
    for study, rows in a.groupby("study_id"):
        wide = rows.pivot_table(index="sample_id", columns="taxon", values="count", aggfunc="sum", fill_value=0.0)
        out[study] = wide.div(wide.sum(axis=1), axis=0).round(12)
    return out


def near(got: dict, want: dict) -> None:
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert (got[k] is None) == (v is None) and (v is None or abs(got[k] - v) < 2e-6), (k, got[k], v)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("block_cells", [300, 4_000_000])
def test_inferred_networks_equal_a_plain_version(spark, data_dir, monkeypatch, scale, block_cells):
    monkeypatch.setattr(ops, "BLOCK_CELLS", block_cells)
    folder, want = f"{data_dir}/{scale}", {}
    for study, shares in dense_shares(folder).items():
        kept = shares.loc[:, ((shares > 0).sum() >= 5) & (shares.nunique() > 1)]
        rho = kept.rank().corr()
        for i, a in enumerate(rho):
            for b in rho.columns[i + 1 :]:
                if abs(round(rho.at[a, b], 6)) >= 0.6:
                    want[f"Inferred_{study}", *sorted((a, b), key=str.encode)] = rho.at[a, b]
    got = jobs.infer_networks(spark, folder)
    near({tuple(r)[:3]: r.weight for r in got.collect()}, want)
    assert got.count() == len(want)


def test_inferred_networks_are_stored(spark, make_store, tmp_path):
    """Two taxa that rise together, one against them, and one that is the same everywhere."""
    counts = [("S", t, f"s{k}", float(c)) for k in range(1, 7) for t, c in (("a", k), ("b", 2 * k), ("c", 90 - 3 * k), ("d", 10))]
    store = make_store(
        abundances=[*counts, ("S", "x", "s1", 5.0), ("S", "a", "s1", float("nan")), ("S", "a", "s9", 1.0)],
        taxa=[(t, "S", *[None] * 7) for t in "abcd"], study_samples=[(f"s{k}", "S") for k in range(1, 7)],
    )
    jobs.infer_networks(spark, store, out_dir=str(tmp_path / "out"))
    out = Store(spark, str(tmp_path / "out"))
    assert {tuple(r) for r in out.assoc_edges.collect()} == {("Inferred_S", "a", "b", 1.0), ("Inferred_S", "a", "c", -1.0), ("Inferred_S", "b", "c", -1.0)}
    assert [tuple(r) for r in out.assoc_networks.collect()] == [("Inferred_S", "S", 3, 3)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_property_correlations_equal_a_plain_version(spark, data_dir, scale):
    folder, want = f"{data_dir}/{scale}", {}
    shares, props = dense_shares(folder), pd.read_parquet(f"{folder}/sample_props.parquet")
    for (study, name), rows in props.dropna(subset="num_value").groupby(["study_id", "property"]):
        values = rows.groupby("sample_id")["num_value"].agg(["min", "max"])
        values = values[values["min"] == values["max"]]["min"]
        if study not in shares:
            continue
        table = shares[study].loc[shares[study].index.intersection(values.index)]
        if len(table) < 5:
            continue
        ranks = values[table.index].rank()
        for taxon in table.columns[(table > 0).any()]:
            equal = ranks.nunique() == 1 or table[taxon].nunique() == 1
            want[study, taxon, name, len(table)] = None if equal else table[taxon].rank().corr(ranks)
    near({tuple(r)[:4]: r.rho for r in jobs.taxon_property_correlation(spark, folder).collect()}, want)
    assert want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_abundance_by_rank(spark, data_dir, scale):
    got = spark_rows(jobs.abundance_by_rank(spark, f"{data_dir}/{scale}"))
    extra, missing = multiset_diff(got, duckdb_rows(f"{data_dir}/{scale}", jobs.ABUNDANCE_BY_RANK_SQL))
    assert not extra and not missing
    totals = pd.DataFrame(got).groupby([0, 1])[5].sum()
    assert (totals - 1).abs().max() < 1e-7  # `spark_rows` rounds each share to 9 decimals
