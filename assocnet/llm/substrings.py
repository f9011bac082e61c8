"""Remove long byte strings that repeat anywhere in the corpus, exactly.

Repeats are found by hashed anchors, not by a suffix array: there is no order of
suffixes, no common-prefix lengths and no induced sorting. An array of all
suffixes would take 8 bytes or more of disk for every byte of text.

1. Every string of `LENGTH` bytes has an anchor: the place in it whose next
   `GRAM` bytes have the smallest hash. Equal strings have the same anchor, and
   neighbouring strings mostly share theirs, so one anchor stands for a
   run of some 35 start places.
2. Spark's external sort brings equal anchors together, wherever they are.
   Anchors that occur once end here; their strings are unique.
3. Runs get a name: the hash of all bytes that the run's strings cover. All
   strings of a run whose name stands earlier are repeats.
4. What is left are runs with equal anchors but other names, at the borders of
   repeats. They are cut into slices of up to `SLICE` places, and sorted again by
   the bytes that all strings of a slice have in common. Slices have names too.
5. Only where equal slices have other names, each string is compared for itself.

Sorting, grouping and joins are Spark's and spill to disk, so no shard has to
fit into memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assocnet.llm.text import prefix_hashes, mix, read_table, stored

LENGTH = 100
GRAM = 32
SLICE = 8  # start places of a slice
BLOCK = 1 << 22  # start places handled at a time, for very long texts
RUNS = 1 << 14  # runs or slices of a text handled at a time
PIECE = "key long, name long, start int, n int, ahead int"


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the `GRAM` bytes from each place on."""
    return mix(prefix_hashes(data, slice(0, len(data) - GRAM + 1), slice(GRAM, len(data) + 1)))


def smallest_ahead(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of each window of `size` values, by doubling."""
    reach = 1
    while 2 * reach <= size:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = size - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def anchored_runs(data: bytes) -> np.ndarray:
    """Runs of start places with one anchor: columns key (of the anchor), name, start, number of places, way to the anchor."""
    whole, found = np.frombuffer(data, np.uint8), []
    for first in range(0, len(whole) - LENGTH + 1, BLOCK):
        part = whole[first : first + BLOCK + LENGTH - 1]
        grams = gram_hashes(part)
        ranked = (grams >> np.uint64(32) << np.uint64(32)) | np.arange(len(grams), dtype=np.uint64)
        anchors = (smallest_ahead(ranked, LENGTH - GRAM + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        starts = np.flatnonzero(np.diff(anchors, prepend=-1))
        numbers, ahead = np.diff(np.append(starts, len(anchors))), anchors[starts] - starts
        names = mix(prefix_hashes(part, starts, starts + numbers + LENGTH - 1) + ahead.astype(np.uint64))
        found.append(np.stack([grams[anchors[starts]].view(np.int64), names.view(np.int64), starts + first, numbers, ahead]))
    return np.concatenate(found, axis=1) if found else np.empty((5, 0), np.int64)


def stretches(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The given stretches of an array one behind another, and where each begins."""
    begins = np.cumsum(sizes) - sizes
    return data[np.repeat(starts - begins, sizes) + np.arange(sizes.sum())], begins


def slices(data: np.ndarray, keys: np.ndarray, starts: np.ndarray, numbers: np.ndarray, ahead: np.ndarray) -> np.ndarray:
    """Cut runs where the way to the anchor passes a multiple of `SLICE`: columns as of `anchored_runs`.

    The key covers the bytes that all strings of a whole slice share, so that equal strings have equal keys.
    """
    part, begins = stretches(data, starts, numbers + LENGTH - 1)
    nearest = ahead - numbers + 1
    counts = ahead // SLICE - nearest // SLICE + 1
    run = np.repeat(np.arange(len(keys)), counts)
    low = (ahead[run] // SLICE - np.arange(len(run)) + np.repeat(np.cumsum(counts) - counts, counts)) * SLICE
    far, near = np.minimum(ahead[run], low + SLICE - 1), np.maximum(nearest[run], low)
    core, first = (begins[run] + ahead[run] - way for way in (low, far))
    shared = prefix_hashes(part, core, core + LENGTH - SLICE + 1) + low.astype(np.uint64)
    names = prefix_hashes(part, first, first + far - near + LENGTH) + far.astype(np.uint64)
    made = mix(mix(shared) + keys[run].view(np.uint64)), mix(names)
    return np.stack([*(x.view(np.int64) for x in made), starts[run] + ahead[run] - far, far - near + 1, far])


def strings(data: np.ndarray, keys: np.ndarray, starts: np.ndarray, numbers: np.ndarray, ahead: np.ndarray) -> np.ndarray:
    """Every string of the given slices for itself: columns as of `anchored_runs`."""
    part, begins = stretches(data, starts, numbers + LENGTH - 1)
    piece = np.repeat(np.arange(len(keys)), numbers)
    step = np.arange(len(piece)) - np.repeat(np.cumsum(numbers) - numbers, numbers)
    names = mix(prefix_hashes(part, begins[piece] + step, begins[piece] + step + LENGTH)).view(np.int64)
    return np.stack([keys[piece], names, starts[piece] + step, np.ones_like(piece), ahead[piece] - step])


def without_spans(data: bytes, starts, ends) -> tuple[bytes, int]:
    """The bytes outside all spans, and the number of separate stretches removed."""
    kept, at, stretches = [], 0, 0
    for start, end in sorted(zip(starts, ends)):
        if start > at or not stretches:
            kept.append(data[at:start])
            stretches += 1
        at = max(at, end)
    return b"".join([*kept, data[at:]]), stretches


def numbered(doc_id: pa.Scalar, pieces: np.ndarray) -> pa.RecordBatch:
    """Pieces of one document as rows beside its id."""
    key, name, *places = pieces
    arrays = [pa.array(key), pa.array(name), *(pa.array(x.astype(np.int32)) for x in places)]
    return pa.RecordBatch.from_arrays([pa.repeat(doc_id, len(key)), *arrays], ["doc_id", "key", "name", "start", "n", "ahead"])


def text_runs(docs: DataFrame) -> DataFrame:
    """`anchored_runs` of every document: doc_id, key, name, start, n and ahead."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [numbered(i, anchored_runs((t.as_py() or "").encode())) for i, t in zip(batch["doc_id"], batch["text"])]
            yield from pa.Table.from_batches(made).combine_chunks().to_batches() if made else ()

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {doc_id}, {PIECE}")


def cut_pieces(docs: DataFrame, pieces: DataFrame, cut: Callable[..., np.ndarray]) -> DataFrame:
    """Apply `cut` to pieces of the documents' texts."""
    by_document = pieces.groupBy("doc_id").agg(F.collect_list(F.struct("key", "start", "n", "ahead")).alias("pieces"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, pieces in zip(batch["doc_id"], batch["text"], batch["pieces"]):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                columns = [pieces.values.field(k).to_numpy().astype(np.int64) for k in ("key", "start", "n", "ahead")]
                for at in range(0, len(columns[0]), RUNS):
                    yield numbered(doc_id, cut(data, *(c[at : at + RUNS] for c in columns)))

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").join(by_document, "doc_id").mapInArrow(find, f"doc_id {doc_id}, {PIECE}")


def settle(pieces: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Spans of the pieces whose name stands earlier, and the first pieces of names that share their key with others."""
    place = F.struct("doc_id", "start", "n", "ahead")
    names = stored(pieces.groupBy("key", "name").agg(F.min(place).alias("first"), F.count("*").alias("places")), "names")
    later = pieces.join(names.where("places > 1").select("key", "name", "first"), ["key", "name"]).where(place > F.col("first"))
    several = names.groupBy("key").agg(F.count("*").alias("names")).where("names > 1").select("key")
    spans = later.select("doc_id", "start", (F.col("start") + F.col("n") + LENGTH - 1).alias("end"))
    return spans, names.join(several, "key").select("key", "first.*")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Spans of bytes covered by strings of `LENGTH` bytes that also start earlier.

    Earlier means a smaller doc_id, or the same document further up. Returns
    doc_id, start and end (exclusive); spans may overlap.
    """
    runs = text_runs(docs)
    shared = runs.groupBy("key").agg(F.count("*").alias("places")).where("places > 1").select("key")
    whole, open_runs = settle(stored(runs.join(shared, "key"), "shared-anchors"))
    sliced, open_slices = settle(stored(cut_pieces(docs, open_runs, slices), "slices"))
    single, _ = settle(stored(cut_pieces(docs, open_slices, strings), "strings"))
    return whole.union(sliced).union(single)


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """Remove every byte that `repeated_spans` covers.

    Texts count as UTF-8 bytes; a null text is empty, and matches never cross
    documents. All strings are judged on the input. Returns doc_id, n_bytes,
    n_removed, n_spans (separate stretches removed), `kept` (the remaining
    bytes, which may cut through a letter) and its kept_sha256. doc_id must be
    unique; other columns are dropped.
    """
    spans = repeated_spans(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    @F.udf("struct<n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string>", useArrow=True)
    def cut(text, spans):
        data, spans = (text or "").encode(), spans or ()
        kept, stretches = without_spans(data, [s["start"] for s in spans], [s["end"] for s in spans])
        return len(data), len(data) - len(kept), stretches, kept, hashlib.sha256(kept).hexdigest()

    joined = docs.select("doc_id", "text").join(spans, "doc_id", "left")
    return joined.select("doc_id", cut("text", "spans").alias("made")).select("doc_id", F.col("made.*"))


def repeated_string_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes removed from every document, and a digest of the rest."""
    return remove_repeated_strings(read_table(spark, folder, "documents")).drop("kept")
