"""Remove passages that repeat across documents, sentence by sentence.

A window slides over the sentences of every document and hashes the shortest
runs of consecutive sentences that start or end with each of them. Together
these cover every sentence of any longer run. Runs are joined over the whole
corpus; the first place of a run stays, and the sentences that any later place
covers are removed.
"""

from __future__ import annotations

import re

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assocnet.llm.text import read_table, stored, text_function

SENTENCE = re.compile(r"[^.!?\n]*(?:[.!?\n]+|$)\s*")
MIN_SENTENCES = 2
MIN_WORDS = 20  # of a run, so that short set phrases stay
LONG_SENTENCE = 50  # words of a sentence that counts as a run by itself


def sentence_runs(text: str, min_sentences: int = MIN_SENTENCES, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """Hash, start and end of the shortest runs with enough sentences and words, and of long sentences.

    There is one run from each sentence on and one up to each sentence, if the text has enough there.
    """
    found = [(m.start(), m.end(), m[0].split()) for m in SENTENCE.finditer(text) if m.end() > m.start()]
    found = [x for x in found if x[2]]
    counts = [len(x[2]) for x in found]
    runs = {(k, k + 1) for k, n in enumerate(counts) if n >= max(LONG_SENTENCE, min_words)}
    last, words = 0, 0
    for first in range(len(found)):
        while last < len(found) and (last - first < min_sentences or words < min_words):
            words += counts[last]
            last += 1
        if last - first < min_sentences or words < min_words:
            break
        runs.add((first, last))
        words -= counts[first]
    first, words = 0, 0
    for last in range(1, len(found) + 1):
        words += counts[last - 1]
        while last - first > min_sentences and words - counts[first] >= min_words:
            words -= counts[first]
            first += 1
        if last - first >= min_sentences and words >= min_words:
            runs.add((first, last))
    joined = [" ".join(x[2]) for x in found]
    return [
        (xxhash.xxh64_intdigest(" ".join(joined[a:b])) - (1 << 63), found[a][0], found[b - 1][1]) for a, b in sorted(runs)
    ]


def later_places(places: DataFrame, key: list[str], at: str) -> DataFrame:
    """Rows of `places` whose key also stands at an earlier place.

    `at` is a column that orders doc_id and start. First places are found by an
    aggregation that combines before its shuffle; only keys with two places or
    more are joined back, where adaptive execution can split frequent ones.
    """
    first = places.groupBy(*key).agg(F.min(at).alias("_first"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    return places.join(first, key).where(F.col(at) > F.col("_first")).drop("_first")


def cut_spans(text: str, starts, ends) -> tuple[str, int]:
    """The text without the given spans, and how many letters went."""
    out, at, gone = [], 0, 0
    for start, end in sorted(zip(starts, ends)):
        if end > at:
            out.append(text[at : max(at, start)])
            gone += end - max(at, start)
            at = end
    return "".join([*out, text[at:]]), gone


def remove_repeated_passages(
    docs: DataFrame, min_sentences: int = MIN_SENTENCES, min_words: int = MIN_WORDS
) -> DataFrame:
    """Remove from each document the sentences of repeated runs that stand elsewhere before.

    A run has `min_sentences` and `min_words` at least, or is one sentence of
    50 words or more. Before means a smaller
    doc_id, or the same document further up. Returns doc_id, text (what is
    left), n_removed (letters) and n_spans (repeated runs). A null text stays
    null and an empty one empty; blanks and line ends between words don't count
    when runs are compared. doc_id should be unique: rows that repeat it and
    hold the same text lose nothing to each other.
    """
    runs = text_function(
        lambda text: (sentence_runs(text, min_sentences, min_words),), "runs array<struct<run long, start int, end int>>"
    )
    places = stored(docs.select("doc_id", runs("text")["runs"].alias("runs")).select("doc_id", F.inline("runs")), "runs")
    places = places.withColumn("at", F.struct("doc_id", "start"))
    spans = (
        later_places(places, ["run"], "at")
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    )

    @F.udf("struct<text string, n_removed long>", useArrow=True)
    def cut(text, spans):
        return cut_spans(text or "", [s["start"] for s in spans or ()], [s["end"] for s in spans or ()])

    joined = docs.select("doc_id", "text").join(spans, "doc_id", "left")
    made = joined.withColumn("made", F.when(F.col("spans").isNotNull(), cut("text", "spans")))
    return made.select(
        "doc_id",
        F.when(F.col("spans").isNull(), F.col("text")).otherwise(F.col("made.text")).alias("text"),
        F.coalesce("made.n_removed", F.lit(0)).alias("n_removed"),
        F.when(F.col("spans").isNull(), 0).otherwise(F.size("spans")).cast("long").alias("n_spans"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that repeat passages of earlier ones, with what is left of their texts."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).where("n_spans > 0")
