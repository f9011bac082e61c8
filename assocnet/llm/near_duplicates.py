"""Group near-duplicate documents by MinHash with one permutation.

Each document's word shingles are hashed once. The hash space is cut into
bins, each bin keeps its smallest hash, and empty bins borrow from full ones
by optimal densification, so that two documents agree in a bin with a
probability equal to their sets' similarity. Bins are grouped into bands;
documents that agree in a whole band share a bucket.

First, each bucket's members are compared with one of them, its hub, which puts
large groups of copies together at the cost of one pair for each member. Then
the documents of buckets that still hold different groups are joined by their
rare shingles, which finds every similar pair among them, also in the largest
buckets. Every candidate is confirmed on the full shingle sets.

Texts with equal sets are put together before all this, so exact copies cost
one row each.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from assocnet.llm.text import mix, read_table, shingle_hashes, stored, text_function, word_hashes

BINS = 128
BAND = 4  # bins of one band: documents of similarity 0.8 share a bucket with a chance above 1 - 1e-7
PERCENT = 80
HUB_PASSES = 2  # each with another hub
LEAST_MARKS = 83  # shared with a hub by a document worth a full look: similarity 0.8 gives 102 of 128, and fewer than 83 with a chance near 1e-5
SHORT = 50  # shingles; below this, signatures vary too much to rule a pair out

_probes = mix(np.arange(BINS * 64, dtype=np.uint64) + np.uint64(77)) % np.uint64(BINS)
PROBES = _probes.astype(np.int64).reshape(BINS, 64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest hash of each bin; an empty bin takes that of the first full bin on its own random route."""
    borders = np.searchsorted(shingles, np.arange(BINS, dtype=np.uint64) << np.uint64(57))
    full = np.diff(np.append(borders, len(shingles))) > 0
    values = np.zeros(BINS, np.uint64)
    values[full] = shingles[borders[full]]
    for b in np.flatnonzero(~full):
        route = PROBES[b]
        hit = np.flatnonzero(full[route])
        donor = route[hit[0]] if len(hit) else np.flatnonzero(full)[0]
        values[b] = values[donor]
    return values


def marks(shingles: np.ndarray) -> np.ndarray:
    """The signature as 32-bit numbers that differ between bins, so that shared ones can be counted as a set."""
    return mix(signature(shingles) * np.uint64(2 * BINS + 1) + np.arange(BINS, dtype=np.uint64)).astype(np.uint32).view(np.int32)


def band_keys(marks: str) -> Column:
    """One key for each band of the marks."""
    bands = F.sequence(F.lit(0), F.lit(BINS // BAND - 1))
    return F.transform(bands, lambda k: F.xxhash64(k, F.slice(marks, k * BAND + 1, BAND)))


def shingles_of(text: str, words: int) -> np.ndarray:
    return shingle_hashes(word_hashes(text.encode().lower()), words)


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, size and 128-bit digest of the shingle set, and its marks (none for an empty set)."""

    def sketch(text: str):
        shingles = shingles_of(text, words)
        if not len(shingles):
            return 0, "", []
        return len(shingles), xxhash.xxh128_hexdigest(shingles.tobytes()), marks(shingles)

    made = text_function(sketch, "n_shingles long, digest string, marks array<int>")("text")
    return docs.select("doc_id", made.alias("made")).select("doc_id", F.col("made.*"))


def likely(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """The pairs (a, b) whose signatures agree in enough bins, and all pairs with a short text."""
    left, right = (
        members.select(F.col("doc_id").alias(end), F.col("marks").alias(f"marks_{end}"), F.col("n_shingles").alias(f"n_{end}"))
        for end in "ab"
    )
    alike = F.size(F.array_intersect("marks_a", "marks_b")) >= LEAST_MARKS
    return pairs.join(right, "b").join(left, "a").where(F.expr(f"least(n_a, n_b) < {SHORT}") | alike).select("a", "b")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets share at least `percent` of their union."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - shared
    return pairs.join(right, "b").join(left, "a").where(100 * shared >= percent * union).select("a", "b")


def pairs_between_groups(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different groups that may share `percent` of their union; no pair that does is left out.

    `placed` has doc_id, band and component_id. All documents that share a bucket
    with another group take part, however large the bucket is. Their shingles
    stand in one order: those of a single group first, then from rare to common.
    A pair is listed where it shares a shingle with enough others behind it in
    both documents, as the first one that a similar pair shares always has.
    """
    groups = F.min("component_id") < F.max("component_id")
    several = placed.groupBy("band").agg(groups.alias("several")).where("several").select("band")
    members = stored(placed.join(several, "band").select("doc_id", "component_id").distinct(), "members")
    held = sets.join(members, "doc_id").select(
        "doc_id", "component_id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle")
    )
    spread = held.groupBy("shingle").agg(F.count("*").alias("holders"), groups.alias("several")).where("several")
    backwards = Window.partitionBy("doc_id").orderBy(F.desc("holders"), "shingle")
    places = held.join(spread.select("shingle", "holders"), "shingle").withColumn("rest", F.row_number().over(backwards))
    places = stored(places.where(F.expr(f"100 * rest >= {int(percent)} * n")).drop("holders"), "rare-shingles")
    other = places.select("shingle", *(F.col(c).alias(f"{c}_b") for c in ("doc_id", "component_id", "n", "rest")))
    most = F.least("rest", "rest_b")
    alike = (F.col("component_id") != F.col("component_id_b")) & (100 * most >= percent * (F.col("n") + F.col("n_b") - most))
    pairs = places.join(other, (places.shingle == other.shingle) & (F.col("doc_id") < F.col("doc_id_b")) & alike)
    return pairs.select(F.col("doc_id").alias("a"), F.col("doc_id_b").alias("b")).distinct()


def pairs_with_hubs(placed: DataFrame, turn: int) -> DataFrame:
    """Pairs (a, b) of each bucket's hub with the members of other groups."""
    hub = F.min(F.struct(F.xxhash64("doc_id", F.lit(turn)).alias("place"), "doc_id", "component_id")).alias("hub")
    return (
        placed.join(placed.groupBy("band").agg(hub), "band")
        .where("component_id != hub.component_id")
        .select(F.least("doc_id", "hub.doc_id").alias("a"), F.greatest("doc_id", "hub.doc_id").alias("b"))
        .distinct()
    )


def components(links: DataFrame) -> DataFrame:
    """The smallest id that can be reached from every id in the links (a, b): id and component_id.

    Each round links all that an id knows to the smallest one it knows of, and
    the id itself to the smallest one that this one knows of, so chains halve;
    rounds end when nothing changes. Each is stored, so lineage stays short.
    """
    edges, before = links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("to")), None
    while True:
        edges = stored(edges.where("id > to").distinct(), "edges")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("id", "to"))).first()
        lowest = edges.groupBy("id").agg(F.min("to").alias("low"))
        if now == before:
            return lowest.withColumnRenamed("low", "component_id")
        before = now
        further = lowest.join(lowest.toDF("low", "next"), "low", "left").select("id", F.coalesce("next", "low"))
        edges = edges.join(lowest, "id").select("to", "low").union(further).toDF("a", "b")
        edges = edges.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("to"))


def group_documents(docs: DataFrame, words: int = 5, percent: int = PERCENT) -> DataFrame:
    """Groups of documents linked by similar shingle sets.

    Words are what white space separates, with A-Z as a-z; a text with fewer
    than `words` makes one shingle. Two documents are linked if their sets share
    `percent` of their union. Returns doc_id, n_shingles (size of the set),
    component_id (smallest doc_id that links lead to, itself included) and kept
    (whether that is the document itself). A null or empty text has no shingles
    and is linked with nothing; other columns are dropped.
    """
    made = stored(sketches(docs, words), "sketches")
    own = F.when(F.col("n_shingles") == 0, F.col("doc_id").cast("string")).otherwise(F.col("digest"))
    equal = made.withColumn("digest", own).groupBy("digest").agg(F.min("doc_id").alias("class_id"))
    members = stored(
        made.withColumn("digest", own).join(equal, "digest").select("doc_id", "n_shingles", "class_id", "marks"), "classes"
    )
    classes = members.where("doc_id = class_id and n_shingles > 0")
    buckets = classes.select("doc_id", F.explode(band_keys("marks")).alias("band"))
    shared = buckets.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    buckets = stored(buckets.join(shared, "band"), "buckets")
    wanted = buckets.select("doc_id").distinct()
    shingles = text_function(lambda text: (shingles_of(text, words).view(np.int64),), "shingles array<long>")
    sets = stored(
        docs.select("doc_id", "text").join(wanted, "doc_id").select("doc_id", shingles("text")["shingles"].alias("shingles")),
        "shingle-sets",
    )

    groups = wanted.withColumn("component_id", F.col("doc_id"))
    for turn in range(HUB_PASSES + 1):
        placed = buckets.join(groups, "doc_id")
        if turn < HUB_PASSES:
            pairs = likely(pairs_with_hubs(placed, turn), classes)
        else:
            pairs = pairs_between_groups(placed, sets, percent)
        found = stored(confirmed(pairs, sets, percent), "links")
        if found.head(1):
            ends = [groups.toDF(end, f"group_{end}") for end in ("a", "b")]
            between = found.join(ends[0], "a").join(ends[1], "b").select(F.col("group_a").alias("a"), F.col("group_b").alias("b"))
            joined = components(between).toDF("component_id", "lowest")
            groups = stored(
                groups.join(joined, "component_id", "left").select(
                    "doc_id", F.coalesce("lowest", "component_id").alias("component_id")
                ),
                "groups",
            )
    by_class = groups.select(F.col("doc_id").alias("class_id"), "component_id")
    component = F.coalesce("component_id", "class_id")
    return members.join(by_class, "class_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = PERCENT) -> DataFrame:
    """Keep the document of smallest doc_id in each group; all columns stay."""
    kept = group_documents(docs, words, percent).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id").select(docs.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents by 4-word shingles."""
    return group_documents(read_table(spark, folder, "documents"), words=4)
