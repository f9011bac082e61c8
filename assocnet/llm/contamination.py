"""Find benchmark items in documents, also when some of their words were changed.

An item stands in a document if a stretch of it, of any length, turns into the
item by few enough changed, added and missing words. Each such edit touches two
pairs of neighbouring words at most, so the stretch keeps most of the item's
word pairs. Hence three steps, none of which loses a match: items are looked up
by their rarest pairs, so many that one must be left; their pairs are counted
inside stretches; and where enough stand together, the edits are computed.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assocnet.llm.licenses import WORD
from assocnet.llm.text import read_table, text_function

EDIT_PERCENT = 20  # words of an item that may be changed, missing or added
MIN_WORDS = 8  # shorter items are ordinary phrases: found word for word only, and no reason to drop a document
BLOCK_CHARS = 20_000_000  # benchmark text indexed at a time; more is searched in several passes


def edits_by_end(item: np.ndarray, words: np.ndarray, anywhere: bool) -> np.ndarray:
    """Fewest edits between the item and a stretch that ends after 0, 1, 2... of the words.

    The stretch starts at the first word or, if `anywhere`, where it fits best.
    """
    steps = np.arange(len(item) + 1)
    column, out = steps, [len(item)]
    for n, word in enumerate(words.tolist(), 1):
        now = np.append(0 if anywhere else n, np.minimum(column[:-1] + (item != word), column[1:] + 1))
        column = np.minimum.accumulate(now - steps) + steps
        out.append(column[-1])
    return np.array(out)


def nearest_stretch(item: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """Edits, start and end of the first stretch of fewest edits; of overlapping ones the widest."""
    by_end = edits_by_end(item, words, True)
    end = int(np.argmin(by_end))
    edits = int(by_end[end])
    while end < len(words) and by_end[end + 1] == edits:
        end += 1
    before = words[max(0, end - len(item) - edits) : end]
    by_length = edits_by_end(item[::-1], before[::-1], False)
    return edits, end - int(np.flatnonzero(by_length == edits)[-1]), end


class BenchmarkIndex:
    """Items by their rarest word pairs, for one block of a benchmark."""

    def __init__(self, items: list[tuple[int, str]], percent: int = EDIT_PERCENT):
        self.numbers, self.items, self.by_pair, self.always = {}, [], defaultdict(list), []
        self.single = defaultdict(list)  # items of one word, by its number
        for item_id, text in items:
            words = WORD.findall((text or "").encode().lower())
            ids = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words], np.int64)
            if len(words) == 1:
                self.single[int(ids[0])].append(item_id)
            elif words:
                most = len(ids) * percent // 100 if len(ids) >= MIN_WORDS else 0
                self.items.append((item_id, ids, set(self.pairs(ids).tolist()), most))
        held = Counter(pair for _, _, own, _ in self.items for pair in own)
        for k, (_, ids, _, most) in enumerate(self.items):
            rarest = sorted(self.pairs(ids).tolist(), key=held.__getitem__)[: 2 * most + 1]
            for pair in set(rarest):
                self.by_pair[pair].append(k)
            if len(rarest) <= 2 * most:  # so many edits may leave no pair
                self.always.append(k)
        self.known_pairs = np.array(sorted(held), np.int64)
        self.fewest = min((len(ids) - 1 - 2 * most for _, ids, _, most in self.items), default=0)

    @staticmethod
    def pairs(ids: np.ndarray) -> np.ndarray:
        """A number for each pair of neighbouring words."""
        return ids[:-1] << 32 | ids[1:]

    def search(self, text: str) -> list[tuple[int, int, int, int]]:
        """Items found in a text: item, first word, end and edits, one place of each, that with fewest edits."""
        words = WORD.findall(text.encode().lower())
        if not self.numbers or not words:
            return []
        number = self.numbers.get
        ids = np.array([number(w, 0) for w in words], np.int64)
        found = []
        if self.single:
            for word, place in zip(*(x.tolist() for x in np.unique(ids, return_index=True))):
                found += [(item_id, place, place + 1, 0) for item_id in self.single.get(word, ())]
        if not self.items:
            return found
        pairs = self.pairs(ids)
        places = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))
        at = np.minimum(np.searchsorted(self.known_pairs, pairs[places]), len(self.known_pairs) - 1)
        places = places[self.known_pairs[at] == pairs[places]]
        if len(places) < self.fewest:
            return found
        standing = defaultdict(list)
        for place, pair in zip(places.tolist(), pairs[places].tolist()):
            standing[pair].append(place)
        for k in sorted({k for pair in standing for k in self.by_pair.get(pair, ())}.union(self.always)):
            item_id, item, own, most = self.items[k]
            spots = [nearest_stretch(item, ids[a:b]) + (a,) for a, b in self._areas(item, own, most, standing, len(ids))]
            edits, start, end, a = min(spots, default=(most + 1, 0, 0, 0), key=lambda spot: spot[0])
            if edits <= most:
                found.append((item_id, a + start, a + end, edits))
        return found

    @staticmethod
    def _areas(item, own: set, most: int, standing: dict, n_words: int) -> list[tuple[int, int]]:
        """Parts of a text, apart from each other, that hold every stretch with enough of the item's pairs."""
        needed, longest = len(item) - 1 - 2 * most, len(item) + most
        if needed < 1:
            return [(0, n_words)]
        shared = own.intersection(standing)
        if sum(len(standing[pair]) for pair in shared) < needed:
            return []
        places = sorted(place for pair in shared for place in standing[pair])
        areas = []
        for first, last in zip(places, places[needed - 1 :]):
            if last + 2 - first <= longest:
                start, end = max(0, last + 2 - longest), min(n_words, first + longest)
                if areas and start <= areas[-1][1]:
                    start = areas.pop()[0]
                areas.append((start, end))
        return areas


def find_contamination(docs: DataFrame, benchmark: DataFrame, percent: int = EDIT_PERCENT) -> DataFrame:
    """Benchmark items that stand in documents.

    `benchmark` has item_id and text. Words are compared without case and
    signs. Returns a row for each document and item found: doc_id, item_id,
    first_word, end_word (exclusive) and edits, at most `percent` of the item's
    words, none in items under 8 words. Null and empty texts match nothing;
    items with equal texts are all reported; other columns are dropped.

    The benchmark goes to the executors in blocks of bounded size, each with a
    pass over the documents, so any number of items can be searched.
    """
    letters = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(letters // BLOCK_CHARS) + 1
    kind, found = benchmark.schema["item_id"].dataType.simpleString(), []
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).select("item_id", "text")
        index = docs.sparkSession.sparkContext.broadcast(BenchmarkIndex([tuple(r) for r in rows.collect()], percent))
        schema = f"found array<struct<item_id {kind}, first_word int, end_word int, edits int>>"
        search = text_function(lambda text, index=index: (index.value.search(text),), schema)
        found.append(docs.select("doc_id", search("text")["found"].alias("found")).select("doc_id", F.inline("found")))
    return reduce(DataFrame.union, found)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, percent: int = EDIT_PERCENT) -> DataFrame:
    """Keep the documents that hold no benchmark item of 8 words or more; all columns stay."""
    found = find_contamination(docs, benchmark, percent)
    telling = found.where((F.col("edits") > 0) | (F.col("end_word") - F.col("first_word") >= MIN_WORDS))
    return docs.join(telling.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
