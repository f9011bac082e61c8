"""Ranked search for words: the best documents of a corpus for each of many queries.

An index splits the documents into shards, each sorted by length, and a shard
into blocks of neighbours. For every term it lists the blocks with the most
occurrences in one document, so that a block's best possible score is known
before its postings are unpacked.

A shard is searched with Block-Max MaxScore. Lists whose bounds together don't
reach the k-th best score so far can't make a result by themselves; candidates
come from the other, essential lists only. The block maxima of the rest then
reject most candidates before those postings are unpacked. The shards' results
are merged at the end.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assocnet.llm.text import read_table, stored

# Digits, a-z, A-Z (lower-cased) and all beyond ASCII make terms; other signs separate them.
TERMS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 0x80 else 32 for c in range(256))

BLOCK = 256  # documents
SHARD_DOCS = 64 * BLOCK
SHARD_TERMS = 4_000_000  # a shard ends with the document that reaches one of these limits
QUERY_TERMS = 500_000  # terms of queries that are searched at a time and sent to every task
NO_ID = -(1 << 63)  # stands for a null doc_id inside the index

INDEX = (
    "shard long, term string, df long, n_terms long, "  # a row without a term describes the shard's documents
    "blocks binary, sizes binary, tops binary, places binary, counts binary"
)
COLUMNS = [x.split()[0] for x in INDEX.split(", ")]


def split_terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERMS).split()


def _sliced(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Cut an array into binary values that begin at `starts`."""
    offsets = np.append(starts, len(values)).astype(np.int64) * values.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(values)]).cast(pa.binary())


def index_shard(shard: int, ids: list[int], found: list[np.ndarray], terms: list[bytes]) -> Iterator[pa.RecordBatch]:
    """Index rows of one shard: its documents, then the postings of each term.

    `found` has the numbers of each document's terms, in `terms`.
    """
    lengths = np.array([len(x) for x in found], np.int64)
    order = np.argsort(lengths, kind="stable")
    lengths = lengths[order]
    yield pa.RecordBatch.from_arrays([
        pa.array([shard]), pa.array([None], pa.string()), pa.array([len(ids)]), pa.array([int(lengths.sum())]),
        *[pa.array([None], pa.binary())] * 3, pa.array([np.array(ids, np.int64)[order].tobytes()]), pa.array([lengths.tobytes()]),
    ], COLUMNS)
    places = np.repeat(np.arange(len(ids)), lengths)
    postings, tf = np.unique(np.concatenate([found[k] for k in order]) * SHARD_DOCS + places, return_counts=True)
    term, place = np.divmod(postings, SHARD_DOCS)
    block_starts = np.flatnonzero(np.diff(postings // BLOCK, prepend=-1))
    tops = np.maximum.reduceat(tf, block_starts)
    sizes = np.diff(np.append(block_starts, len(tf)))
    term_starts = np.flatnonzero(np.diff(term, prepend=-1))
    first_blocks = np.searchsorted(block_starts, term_starts)
    df = np.diff(np.append(term_starts, len(tf)))
    rows = pa.RecordBatch.from_arrays([
        pa.array(np.full(len(df), shard)), pa.array(terms, pa.binary()).cast(pa.string()), pa.array(df), pa.nulls(len(df), pa.int64()),
        _sliced((place[block_starts] // BLOCK).astype(np.uint8), first_blocks), _sliced(sizes.astype(np.uint16), first_blocks),
        _sliced(tops.astype(np.uint32), first_blocks), _sliced((place % BLOCK).astype(np.uint8), term_starts),
        _sliced(tf.astype(np.uint32), term_starts),
    ], COLUMNS)
    for at in range(0, len(df), 50_000):
        yield rows.slice(at, 50_000)


def build_index(docs: DataFrame) -> DataFrame:
    """Index all documents with a term in their text, and store the index; needs no shuffle.

    `docs` has text and doc_id, a whole number. A null or empty text has no
    terms. Repeated rows are documents of their own. Other columns are dropped.
    """

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def fresh():
            return [], [], defaultdict(count().__next__), 0

        shard = TaskContext.get().partitionId() << 32
        ids, found, numbers, n = fresh()
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = split_terms(text.as_py())
                if words:
                    ids.append(doc_id)
                    found.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
                    n += len(words)
                if len(ids) == SHARD_DOCS or n > SHARD_TERMS:
                    yield from index_shard(shard, ids, found, list(numbers))
                    shard += 1
                    ids, found, numbers, n = fresh()
        if ids:
            yield from index_shard(shard, ids, found, list(numbers))

    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    return stored(docs.select(doc_id, "text").mapInArrow(indexed, INDEX), "search-index")


class Shard:
    """One shard of the index, as far as it holds the terms searched for."""

    def __init__(self, rows: pd.DataFrame, mean_parts: tuple[int, int]):
        docs, total = mean_parts
        about = rows[rows.term.isna()].iloc[0]
        self.ids = np.frombuffer(about["places"], np.int64)
        lengths = np.frombuffer(about["counts"], np.int64)
        self.damping = 8 * (10 + 90 * lengths * docs // total)
        self.lists = {}
        for r in rows[rows.term.notna()].itertuples():
            blocks, sizes = np.frombuffer(r.blocks, np.uint8), np.frombuffer(r.sizes, np.uint16).astype(np.int64)
            bounds = np.zeros(-(-len(self.ids) // BLOCK), np.int64)
            # the first document of a block is its shortest
            bounds[blocks] = self.impact(np.frombuffer(r.tops, np.uint32), self.damping[blocks.astype(np.int64) * BLOCK])
            ends = np.cumsum(sizes)
            spans = dict(zip(blocks.tolist(), zip((ends - sizes).tolist(), ends.tolist())))
            self.lists[r.term] = (bounds, spans, r.places, r.counts)
        self.unpacked = {}

    @staticmethod
    def impact(tf: np.ndarray, damping: np.ndarray) -> np.ndarray:
        """What a term adds to a score for each unit of its weight; grows with tf and falls with the length."""
        tf = tf.astype(np.int64)
        return 1_000_000_000 * tf // (1000 * tf + damping)

    def postings(self, term: str, block: int) -> tuple[np.ndarray, np.ndarray]:
        """Places in the block and impacts of the documents that hold the term."""
        key = (term, block)
        if key not in self.unpacked:
            _, spans, places, counts = self.lists[term]
            a, b = spans[block]
            at = np.frombuffer(places, np.uint8)[a:b]
            self.unpacked[key] = at, self.impact(np.frombuffer(counts, np.uint32)[a:b], self.damping[block * BLOCK + at.astype(np.int64)])
        return self.unpacked[key]

    def search(self, weights: dict[str, int], k: int) -> list[tuple[int, int]]:
        """The k best documents as pairs of score and id, best first, equal scores by ascending id."""
        terms = [t for t in weights if t in self.lists]
        if not terms:
            return []
        bounds = np.array([self.lists[t][0] * weights[t] for t in terms])
        order = np.argsort(bounds.max(axis=1), kind="stable")
        terms, bounds = [terms[i] for i in order], bounds[order]
        reach = np.cumsum(bounds.max(axis=1))  # of the lists up to each one, anywhere in the shard
        below = np.cumsum(bounds, axis=0)  # the same within each block
        best, least = [], 1
        for block in np.argsort(-below[-1], kind="stable").tolist():
            if below[-1, block] < least:
                break
            essential = int(np.searchsorted(reach, least))
            scores = np.zeros(BLOCK, np.int64)
            for i in range(len(terms) - 1, -1, -1):
                if i < essential:
                    open_ = scores > 0 if i == essential - 1 else open_
                    open_ &= scores + below[i, block] >= least
                    if not open_.any():
                        break
                if bounds[i, block]:
                    at, impact = self.postings(terms[i], block)
                    scores[at] += weights[terms[i]] * impact
            else:
                hits = np.flatnonzero(scores >= least)
                if len(hits):
                    ids = self.ids[block * BLOCK + hits]
                    best = sorted([*best, *zip((-scores[hits]).tolist(), ids.tolist())])[:k]
                    least = max(1, -best[-1][0]) if len(best) == k else 1
        return [(-score, doc_id) for score, doc_id in best]


def search(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k best documents of every query: item_id, rank, doc_id and score.

    `queries` has item_id and text; rows of the same id make one query, in which
    each term counts once. Only scores above 0 are results; equal ones rank by
    doc_id. Queries without terms, or without results, have no rows. They are
    searched in groups of bounded size, each over all shards.
    """
    spark, id_type = queries.sparkSession, queries.schema["item_id"].dataType.simpleString()

    @F.pandas_udf("array<string>")
    def terms_of(texts: pd.Series) -> pd.Series:
        return pd.Series([[w.decode() for w in set(split_terms(t))] for t in texts], dtype=object)

    wanted = stored(queries.select("item_id", F.explode(terms_of("text")).alias("term")).distinct(), "query-terms")
    n_docs, n_terms = index.where("term is null").agg(F.sum("df"), F.sum("n_terms")).first()
    df = index.join(wanted.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("df").alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(n_docs or 0) + 2) / (2 * F.col("df") + 1))).cast("long")
    weighted = stored(wanted.join(df.select("term", weight.alias("weight")), "term").where("weight > 0"), "query-weights")
    groups = weighted.count() // QUERY_TERMS + 1
    schema = f"item_id {id_type}, doc_id long, score long"
    found = spark.createDataFrame([], schema)
    for group in range(groups):
        items: dict = defaultdict(dict)
        for r in weighted.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).toLocalIterator():
            items[r.item_id][r.term] = r.weight
        found = found.union(_search_shards(index, weighted, dict(items), (n_docs, n_terms), k, schema))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "item_id", "rank", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "score"
    )


def _search_shards(index: DataFrame, terms: DataFrame, items: dict, mean_parts: tuple, k: int, schema: str) -> DataFrame:
    def searched(rows: pd.DataFrame) -> pd.DataFrame:
        shard = Shard(rows, mean_parts)
        results = [(item, doc_id, score) for item, weights in items.items() for score, doc_id in shard.search(weights, k)]
        return pd.DataFrame(results, columns=["item_id", "doc_id", "score"], dtype=object)

    lists = index.join(terms.select("term").distinct(), "term", "left_semi").select(COLUMNS)
    return lists.union(index.where("term is null")).groupBy("shard").applyInPandas(searched, schema)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(build_index(read_table(spark, folder, "documents")), read_table(spark, folder, "benchmark"))
