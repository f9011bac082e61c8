"""Analyses of abundance tables: shares by rank, and rank correlations with sparse counts.

Counts are mostly zero, and zeros are not stored. All zeros of a taxon tie for
the lowest ranks, so its rank vector is described by the ranks of its stored
cells above that tie, its lifts. Sums over lifts give every rank correlation:
with S samples and the tie `base` below the mean rank, the covariance of two
taxa is sum(lift * lift) - S * base * base.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assocnet.functions.taxonomy import clean_label
from assocnet.schemas import rank_column
from assocnet.store import stored

BLOCK_CELLS = 4_000_000  # taxa times samples of one block of rank vectors


def used_counts(abundances: DataFrame) -> DataFrame:
    """Rows with a finite count above zero."""
    return abundances.where((F.col("count") > 0) & (F.col("count") < float("inf")))  # NaN sorts above infinity


def abundance_by_rank(abundances: DataFrame, taxa: DataFrame, level: str = "genus") -> DataFrame:
    """Counts of every sample summed by the label at `level`; taxa without a label form one group."""
    cells = used_counts(abundances).groupBy("study_id", "sample_id", "taxon").agg(F.sum("count").alias("count"))
    labels = taxa.select("study_id", "taxon", clean_label(rank_column(level)).alias("label")).dropDuplicates(["study_id", "taxon"])
    groups = (
        cells.join(labels, ["study_id", "taxon"], "left")
        .groupBy("study_id", "sample_id", "label")
        .agg(F.count("*").cast("int").alias("n_taxa"), F.sum("count").alias("count"))
    )
    total = F.sum("count").over(Window.partitionBy("study_id", "sample_id"))
    return groups.select("study_id", "sample_id", "label", "n_taxa", "count", (F.col("count") / total).alias("share"))


def sample_shares(abundances: DataFrame, taxa: DataFrame, samples: DataFrame) -> DataFrame:
    """Share of each taxon in each sample where it was counted, rounded to 12 decimals.

    Counts of taxa or samples that the study lacks are ignored.
    """
    known = (
        used_counts(abundances)
        .join(taxa.select("study_id", "taxon").distinct(), ["study_id", "taxon"], "left_semi")
        .join(samples.select("study_id", "sample_id").distinct(), ["study_id", "sample_id"], "left_semi")
    )
    cells = known.groupBy("study_id", "sample_id", "taxon").agg(F.sum("count").alias("count"))
    total = F.sum("count").over(Window.partitionBy("study_id", "sample_id"))
    return cells.select("study_id", "sample_id", "taxon", F.round(F.col("count") / total, 12).alias("share"))


def lifts(shares: DataFrame, keys: list[str], n_samples: Column) -> DataFrame:
    """Add `lift`, how far a cell ranks above the tie of zeros, and `base`, that tie's rank less the mean rank.

    Ties take their mean rank. A share that was rounded to zero ties with the zeros.
    """
    vector = Window.partitionBy(*keys, F.col("share") > 0)
    above = F.sum((F.col("share") > 0).cast("int")).over(Window.partitionBy(*keys))
    ties = F.count("*").over(Window.partitionBy(*keys, "share"))
    place = F.rank().over(vector.orderBy("share")) + (ties - 1) / 2
    zeros = n_samples - above
    lift = F.when(F.col("share") > 0, place + (zeros - 1) / 2).otherwise(0.0)
    return shares.withColumns({"lift": lift, "base": -above / 2})


def correlated_taxa(shares: DataFrame, min_samples: int = 5, min_weight: float = 0.6) -> DataFrame:
    """Rank correlations of all pairs of taxa of a study: study_id, source, target and weight.

    Taxa counted in fewer than `min_samples` samples, or with the same share
    everywhere, are left out; so are weights nearer to zero than `min_weight`.
    The taxa of a study are dealt into blocks, and each pair of blocks is one
    matrix product in a task of its own, so a large study spreads over many
    tasks and none holds more than two blocks.
    """
    samples = shares.groupBy("study_id").agg(F.countDistinct("sample_id").alias("n"))
    ranked = lifts(shares.join(samples, "study_id"), ["study_id", "taxon"], F.col("n"))
    cell = F.struct(F.xxhash64("sample_id").alias("sample"), "lift")
    vectors = ranked.groupBy("study_id", "taxon", "n", "base").agg(
        F.count("*").alias("present"), F.collect_list(cell).alias("cells"), F.sum(F.col("lift") * F.col("lift")).alias("squares")
    )
    spread = F.col("squares") - F.col("n") * F.col("base") * F.col("base")
    vectors = stored(vectors.withColumn("spread", spread).where((F.col("present") >= min_samples) & (F.col("spread") > 0)), "rank-vectors")
    per_block = F.greatest(F.lit(1), F.floor(BLOCK_CELLS / F.col("n")))
    blocks = vectors.groupBy("study_id").agg(F.ceil(F.count("*") / F.max(per_block)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("taxon"), F.col("blocks")).cast("int")
    dealt = vectors.join(blocks, "study_id").withColumn("own", own)
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})

    # defined here so that workers receive it by value, whatever their path
    def block_weights(pair: pd.DataFrame) -> pd.DataFrame:
        low, high = int(pair["low"].iat[0]), int(pair["high"].iat[0])
        sizes = pair["cells"].map(len).to_numpy()
        seen, column = np.unique(np.fromiter((c["sample"] for cells in pair["cells"] for c in cells), np.int64, sizes.sum()), return_inverse=True)
        matrix = np.zeros((len(pair), len(seen)))
        matrix[np.repeat(np.arange(len(pair)), sizes), column] = [c["lift"] for cells in pair["cells"] for c in cells]
        own, base, spread = (pair[c].to_numpy() for c in ("own", "base", "spread"))
        rows, cols = np.flatnonzero(own == low), np.flatnonzero(own == high)
        covariance = matrix[rows] @ matrix[cols].T - pair["n"].iat[0] * np.outer(base[rows], base[cols])
        weight = np.round(covariance / np.sqrt(np.outer(spread[rows], spread[cols])), 6)
        strong = np.abs(weight) >= min_weight
        if low == high:
            strong &= np.triu(np.ones(strong.shape, bool), 1)
        i, j = np.nonzero(strong)
        taxa = pair["taxon"].to_numpy()
        return pd.DataFrame({"study_id": pair["study_id"].iat[0], "a": taxa[rows[i]], "b": taxa[cols[j]], "weight": weight[i, j]})

    pairs = (
        dealt.select("study_id", "taxon", "n", "base", "spread", "cells", "own", "low", "high")
        .groupBy("study_id", "low", "high")
        .applyInPandas(block_weights, "study_id string, a string, b string, weight double")
    )
    return pairs.select("study_id", F.least("a", "b").alias("source"), F.greatest("a", "b").alias("target"), "weight")


def taxon_property_correlation(shares: DataFrame, props: DataFrame, min_samples: int = 5) -> DataFrame:
    """Rank correlation of each taxon's share with each numeric sample property.

    Samples without a count are left out, and samples with differing values for
    the property in question. rho is null if all shares or all values are equal.
    """
    value = F.nanvl("num_value", F.lit(None).cast("double")) + 0.0  # -0.0 equals 0.0
    values = (
        props.where(value.isNotNull()).groupBy("study_id", "property", "sample_id")
        .agg(F.min(value).alias("value"), F.max(value).alias("most")).where("value = most").drop("most")
        .join(shares.select("study_id", "sample_id").distinct(), ["study_id", "sample_id"], "left_semi")
    )
    of_property = Window.partitionBy("study_id", "property")
    ties = F.count("*").over(Window.partitionBy("study_id", "property", "value"))
    place = F.rank().over(of_property.orderBy("value")) + (ties - 1) / 2
    values = values.withColumn("n", F.count("*").over(of_property)).withColumn("place", place - (F.col("n") + 1) / 2)
    values = stored(values.where(F.col("n") >= min_samples), "property-ranks")
    spreads = values.groupBy("study_id", "property").agg(F.sum(F.col("place") * F.col("place")).alias("value_spread"))
    keys = ["study_id", "property", "taxon"]
    ranked = lifts(shares.join(values, ["study_id", "sample_id"]), keys, F.col("n"))
    sums = ranked.groupBy(*keys, "n", "base").agg(
        F.sum(F.col("lift") * F.col("place")).alias("together"), F.sum(F.col("lift") * F.col("lift")).alias("squares")
    )
    spread = (F.col("squares") - F.col("n") * F.col("base") * F.col("base")) * F.col("value_spread")
    return sums.join(spreads, ["study_id", "property"]).select(
        "study_id", "taxon", "property", F.col("n").cast("int").alias("n_samples"),
        F.when(spread > 0, F.round(F.col("together") / F.sqrt(spread), 6)).alias("rho"),
    )
