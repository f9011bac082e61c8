"""Group the spelling variants of a corpus' words: each rare word points to the frequent one that it was meant to be.

Words are decomposed into grams of variable length. The dictionary grows a gram
only while it is frequent, so common letter groups get long grams and rare ones
short grams. One edit can change only grams that it touches or that start right
behind it; all others stay, and no new ones appear among them. Two words within
one edit therefore have the same grams on both sides of it. Every word is listed
once for each of these affected ranges, under the grams that are left, and the
lists are merged by one join. Each pair is then verified.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assocnet.llm.text import stored

# Letters A-Z (lower-cased), a-z and U+00C0 to U+00FF as Latin-1 bytes; all others separate words.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))

MIN_LETTERS = 5
MIN_COUNT = 3
RATIO = 2  # how much more frequent the intended word is than its variant

SHORTEST, LONGEST = 2, 4  # letters of a gram
EDGE = LONGEST - SHORTEST  # signs put before and behind each word, so that its ends make grams as well
FREQUENT_SHARE = 2000  # a gram is frequent if it stands in more than one of so many words
CONTEXT = 40  # letters compared on each side of an edit before words are verified
HELD_WORDS = 100_000  # different words that a task holds before it passes their counts on


def count_words(docs: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """Words of the whole texts and how often they occur: word, n."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            long = [(w.decode("latin-1"), n) for w, n in counts.items() if len(w) >= min_letters]
            return pa.RecordBatch.from_arrays([pa.array([x[k] for x in long], t) for k, t in enumerate((pa.string(), pa.int64()))], ["word", "n"])

        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update((text.as_py() or "").encode("latin-1", "replace").translate(LETTERS).split())
                if len(counts) > HELD_WORDS:
                    yield rows()
                    counts.clear()
        yield rows()

    return docs.select("text").mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_grams(words: DataFrame, share: int = FREQUENT_SHARE) -> frozenset[str]:
    """Grams that stand in more than one of `share` words: some `share` times the letters of an average word, at most."""
    framed = F.concat(F.lit("^" * EDGE), "word", F.lit("$" * EDGE))
    of_size = lambda size: F.transform(F.sequence(F.lit(1), F.length(framed) - size + 1), lambda at: framed.substr(at, F.lit(size)))
    grams = F.flatten(F.array(*map(of_size, range(SHORTEST, LONGEST))))
    least = words.count() // share
    found = words.select(F.explode(grams).alias("gram")).groupBy("gram").count().where(F.col("count") > least)
    return frozenset(r.gram for r in found.select("gram").collect())


def decompose(framed: str, frequent: frozenset[str]) -> list[tuple[int, int]]:
    """Grams of a framed word as start and end: at each place the shortest that isn't frequent, unless inside an earlier one."""
    grams, reach = [], 0
    for start in range(len(framed) - SHORTEST + 1):
        end = start + SHORTEST
        while end < len(framed) and end - start < LONGEST and framed[start:end] in frequent:
            end += 1
        if end > reach:
            grams.append((start, end))
            reach = end
    return grams


def remainders(word: str, frequent: frozenset[str]) -> set[str]:
    """What the grams left intact spell on both sides of an edit, for every place of an edit.

    An edit changes the grams that it touches and one that starts right behind it.
    Of very long words only the letters next to the edit are compared here.
    """
    framed = "^" * EDGE + word + "$" * EDGE
    starts, ends = zip(*decompose(framed, frequent))
    found = set()
    for at in range(EDGE, len(framed) - EDGE + 1):
        before = bisect_right(ends, at)
        left = ends[before - 1] if before else 0
        for untouched in (at + 1, at + 2):  # a letter added before `at`; the letter at `at` dropped or replaced
            after = bisect_left(starts, untouched)
            right = starts[after] if after < len(starts) else len(framed)
            found.add(f"{framed[max(0, left - CONTEXT) : left]} {framed[right : right + CONTEXT]}")
    return found


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words that differ by exactly one added, dropped or replaced letter: word, near and the counts of both.

    `words` has distinct words and n. Each pair appears in both orders. The lists
    are many times larger than the stored words that Spark judges them by, so they
    are joined by moving both sides, never broadcast.
    """
    frequent = frequent_grams(words)

    @F.pandas_udf("array<string>")
    def rest(column: pd.Series) -> pd.Series:
        return pd.Series([list(remainders(w, frequent)) for w in column], dtype=object)

    lists = words.select("word", "n", F.explode(rest("word")).alias("rest")).select("word", "n", F.xxhash64("rest").alias("rest"))
    other = lists.select(F.col("word").alias("near"), F.col("n").alias("near_n"), "rest")
    one_edit = (F.col("word") < F.col("near")) & (F.levenshtein("word", "near", 1) == 1)
    pairs = lists.join(other.hint("merge"), "rest").where(one_edit).select("word", "near", "n", "near_n").distinct()
    return pairs.union(pairs.select("near", "word", "near_n", "n"))


def last_forms(links: DataFrame) -> DataFrame:
    """Follow `form` from word to word up to the last one: word, root.

    Every pass doubles the steps that are done; the words' counts grow along a
    chain, so there are few.
    """
    reached = stored(links.select("word", F.col("form").alias("root")), "word-forms")
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(reached.join(ahead.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "word-forms")
        reached = step.select("word", "root")
        if step.where("next is not null").isEmpty():
            return reached


def group_spellings(docs: DataFrame, min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """The words of all documents with the form that each is a variant of.

    Only `text` is read; a null or empty text has no words, repeated rows count
    each. Words are runs of letters up to U+00FF with A to Z lower-cased, of five
    letters and `min_count` occurrences at least. Returns word; form, the most
    frequent word within one edit if it occurs `ratio` times as often, else null
    (ties: the first in code-point order); root, where the forms end; n; n_near,
    the words within one edit; form_n.
    """
    words = stored(count_words(docs).where(F.col("n") >= min_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.less") >= ratio * F.col("n")
    formed = stored(
        words.join(near.hint("merge"), "word", "left").select(
            "word", F.when(is_form, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, -F.col("best.less")).alias("form_n"),
        ),
        "word-variants",
    )
    roots = last_forms(formed.where("form is not null"))
    return formed.join(roots.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
