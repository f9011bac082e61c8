"""Similar networks from small signatures instead of their edges.

A network's associations are hashed into bins, and the smallest hash of every
bin makes its signature. Signatures merge by minimum, so networks combine
before any shuffle. The share of bins in which two networks agree estimates
their Jaccard similarity; its standard error is 0.008 at most. Only networks
that agree in a whole band of bins are compared.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assocnet.functions.edges import canonical
from assocnet.store import stored

BINS = 4096
BAND = 3  # bins of a band; at a similarity of 0.3 all bands differ with a chance below 1e-15
MIN_SIMILARITY = 0.2


def network_signatures(edges: DataFrame, networks: DataFrame) -> DataFrame:
    """The smallest hash of each bin that has any, for every listed network: network_id, least (its remainder by BINS is the bin)."""
    pairs = canonical(edges.join(networks.select("network_id").distinct(), "network_id", "left_semi"))
    code = F.xxhash64("source", "target")
    least = pairs.select("network_id", F.pmod(code, F.lit(BINS)).cast("int").alias("bin"), code.alias("code"))
    least = least.groupBy("network_id", "bin").agg(F.min("code").alias("least"))
    return least.groupBy("network_id").agg(F.sort_array(F.collect_list("least")).alias("least"))


def approx_network_similarity(edges: DataFrame, networks: DataFrame, least: float = MIN_SIMILARITY) -> DataFrame:
    """Pairs of networks with an estimated similarity of at least `least`: network_a, network_b, approx_jaccard."""
    # networks with equal signatures are compared as one
    alike = network_signatures(edges, networks).groupBy("least")
    signatures = stored(alike.agg(F.min("network_id").alias("id"), F.collect_list("network_id").alias("members")), "signatures")

    # defined here so that workers receive them by value, whatever their path
    @F.pandas_udf("array<long>")
    def bands(signature: pd.Series) -> pd.Series:
        """A hash of every band; an empty bin takes the value of a full one, chosen alike for all networks."""

        def keys(least: np.ndarray) -> np.ndarray:
            values, empty = np.zeros(BINS, np.uint64), np.ones(BINS, bool)
            at = least % BINS
            values[at], empty[at] = least.view(np.uint64), False
            turn = 0
            while empty.any():
                holes = np.flatnonzero(empty)
                route = np.random.default_rng(turn).integers(0, BINS, BINS)[holes]
                full = np.isin(route, at)
                values[holes[full]] = values[route[full]]
                empty[holes[full]] = False
                turn += 1
            rows = values[: BINS // BAND * BAND].reshape(-1, BAND)
            key = np.arange(len(rows), dtype=np.uint64)
            for k in range(BAND):
                key = (key ^ rows[:, k]) * np.uint64(0x9E3779B97F4A7C15)
                key ^= key >> np.uint64(31)
            return key.view(np.int64)

        return pd.Series([keys(b) for b in signature], dtype=object)

    banded = stored(signatures.select("id", F.explode(bands("least")).alias("band")), "signature-bands")
    pairs = banded.toDF("a", "band").join(banded.toDF("b", "band"), "band").where("a < b").select("a", "b").distinct()
    side = lambda x: signatures.select(F.col("id").alias(x), F.col("least").alias(f"least_{x}"))
    # compared row by row, so that a task holds two signatures at a time
    filled = lambda x: F.transform(x, lambda v: F.pmod(v, F.lit(BINS)))
    share = F.size(F.array_intersect("least_a", "least_b")) / F.size(F.array_union(filled("least_a"), filled("least_b")))
    estimated = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", share.alias("approx_jaccard"))
    similar = estimated.union(signatures.select("id", "id", F.lit(1.0))).where(F.col("approx_jaccard") >= least)
    members = signatures.select("id", F.explode("members").alias("network_id"))
    named = similar.join(members.toDF("a", "one"), "a").join(members.toDF("b", "other"), "b").where("a <> b or one < other")
    return named.select(F.least("one", "other").alias("network_a"), F.greatest("one", "other").alias("network_b"), "approx_jaccard")
