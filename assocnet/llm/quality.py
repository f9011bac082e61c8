"""Quality rules for documents, with line counts over the whole corpus.

Lines are normalised (lower case, digits as 0, signs dropped) and hashed. For
each host the documents that hold a line are counted; a line above the limit
is page furniture and is removed, and a document that has too little left is
rejected. Copies of one page also share all their lines, so documents with the
same set of normalised lines count once.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assocnet.llm.text import NOT_SPACE, read_table, stored, text_function, word_hashes

SPACE = "\x20\t\n\x0b\x0c\r"
SYMBOLS = re.compile(r"[#*$%&|<>]")
LINE_NOISE = re.compile(r"[\W_]+")
DIGITS = re.compile(r"\d")

MIN_WORDS = 10  # of a document, and of what is left without frequent lines
MAX_REPEAT_PERCENT = 20  # words in repeated 5-word windows
MAX_LINE_PERCENT = 5  # of a host's different documents that may share a line
MAX_LINE_DOCS = 30  # that may share a line on any host, however small
WINDOW = 5


def repeated_words(hashes: np.ndarray, size: int = WINDOW) -> int:
    """Words that stand in windows of `size` words found twice or more in the text."""
    n = len(hashes) - size + 1
    if n < 2:
        return 0
    windows = np.zeros(n, np.uint64)
    for k in range(size):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + n]
        windows ^= windows >> np.uint64(31)
    order = np.argsort(windows, kind="stable")
    same = np.zeros(n + 1, bool)
    same[1:-1] = windows[order[1:]] == windows[order[:-1]]
    twice = order[same[1:] | same[:-1]]
    edges = np.zeros(len(hashes) + 1, np.int64)
    edges[twice] += 1
    edges[twice + size] -= 1
    return int(np.count_nonzero(np.cumsum(edges)[:-1]))


def line_hash(line: str) -> int:
    """Signed 64-bit hash of the normalised line."""
    text = LINE_NOISE.sub(" ", DIGITS.sub("0", line.lower())).strip() or line.strip(SPACE)
    return xxhash.xxh64_intdigest(text) - (1 << 63)


def measure(text: str) -> tuple:
    """Counts of one text, a hash of its set of lines, and hash and words of each distinct line with words."""
    data = text.encode()
    hashes = word_hashes(data)
    n_words = len(hashes)
    spaces = int(np.count_nonzero(~NOT_SPACE[np.frombuffer(data, np.uint8)]))
    lines = [x for x in text.split("\n") if x.strip(SPACE)]
    counted: dict[int, int] = {}
    for x in lines:
        key = line_hash(x)
        counted[key] = counted.get(key, 0) + len([w for w in re.split(r"[\x20\t\n\x0b\x0c\r]+", x) if w])
    page = xxhash.xxh64_intdigest(np.array(sorted(counted), np.int64).tobytes()) - (1 << 63)
    return (
        n_words, len(text) - spaces, len(SYMBOLS.findall(text)), len(lines) - len(set(lines)),
        repeated_words(hashes), page, [*counted.items()],
    )


MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "page long, lines array<struct<line long, words int>>"
)


def frequent_lines(measured: DataFrame, max_line_docs: int = MAX_LINE_DOCS) -> DataFrame:
    """Host and hash of lines above the limit.

    `measured` has host, page and lines of each document. All counts combine
    before their shuffle, so a line that most documents hold costs no more than
    any other.
    """
    pages = measured.groupBy("host", "page").agg(F.count("*")).groupBy("host").agg(F.count("*").alias("pages"))
    lines = measured.select("host", "page", F.inline("lines")).groupBy("host", "line", "page").agg(F.count("*"))
    by_line = lines.groupBy("host", "line").agg(F.count("*").alias("different")).where(f"different > {int(max_line_docs)}")
    return by_line.join(pages, "host").where(f"100 * different > {MAX_LINE_PERCENT} * pages").select("host", "line")


def judge_documents(docs: DataFrame, host: str = "source", max_line_docs: int = MAX_LINE_DOCS) -> DataFrame:
    """Measure every document and judge it.

    Returns doc_id; n_words, word_chars (code points in words), n_symbols,
    n_dup_lines (lines with a word, equal to an earlier one), n_repeat_words;
    base_failed (under 10 words, or over 20 % of them in repeated windows);
    frequent (hashes of its lines above the limit of its host), words_left
    (without them) and kept. A document is kept unless base_failed, or depleted:
    under 10 words left. A null or empty text fails. A null host counts as a
    host of its own. Rows that repeat a doc_id are judged as one document with
    the longest of its texts' measures.
    """
    made = text_function(measure, MEASURES)("text")
    measured = stored(
        docs.select("doc_id", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), made.alias("made"))
        .select("doc_id", "host", "made.*"),
        "measured-documents",
    )
    lines = measured.select("doc_id", "host", F.inline("lines"))
    removed = (
        lines.join(frequent_lines(measured, max_line_docs), ["host", "line"])
        .groupBy("doc_id")
        .agg(F.sum("words").alias("removed"), F.collect_set("line").alias("frequent"))
    )
    counts = [F.max(c).alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    judged = measured.groupBy("doc_id").agg(*counts).join(removed, "doc_id", "left")
    failed = F.expr(f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words")
    left = F.col("n_words") - F.coalesce("removed", F.lit(0))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), F.coalesce("frequent", F.array().cast("array<long>")).alias("frequent"),
        left.alias("words_left"), (~failed & (left >= MIN_WORDS)).alias("kept"),
    )


def clean_text(text: str, frequent) -> str:
    """A text without the lines whose hashes are given."""
    gone = set(frequent)
    return "\n".join(x for x in text.split("\n") if not x.strip(SPACE) or line_hash(x) not in gone)


def quality_filter(docs: DataFrame, host: str = "source", max_line_docs: int = MAX_LINE_DOCS) -> DataFrame:
    """Keep good documents, without their frequent lines; all columns stay.

    Where the table has a column n_chars, it follows the changed texts. Only
    texts that hold frequent lines pass through Python.
    """
    verdicts = judge_documents(docs, host, max_line_docs).where("kept").select("doc_id", F.col("frequent").alias("_lines"))

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series, gone: pd.Series) -> pd.Series:
        return pd.Series([t if t is None else clean_text(t, g) for t, g in zip(texts, gone)], dtype=object)

    # one join, so that the texts move once; the others go to Python as nulls
    judged = docs.join(stored(verdicts, "kept-documents"), "doc_id")
    changed = F.size("_lines") > 0
    judged = judged.withColumn("_text", cleaned(F.when(changed, F.col("text")), "_lines"))
    new = {"text": F.when(changed, F.col("_text")).otherwise(F.col("text"))}
    if "n_chars" in docs.columns:
        length = F.length("_text").cast(docs.schema["n_chars"].dataType)
        new["n_chars"] = F.when(changed, length).otherwise(F.col("n_chars"))
    return judged.withColumns(new).select(docs.columns)


def document_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document."""
    return judge_documents(read_table(spark, folder, "documents")).drop("frequent")
