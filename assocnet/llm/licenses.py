"""Find licence notices in documents, also when some of their letters were changed.

Texts are compared as lower-case words joined by single blanks. A notice that
may differ in k letters is cut into k + 1 seeds: with at most k edits one seed
stands in the text unchanged, so an exact search for the seeds finds every
place worth a look. There the regex library matches the whole notice with at
most k errors and reports its span.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assocnet.llm.text import read_table, text_function

# Words: digits, lower-case ASCII letters and everything beyond ASCII.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# Exact phrases and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Short notices, searched with errors, and their labels.
NOTICES = {
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "licensed under the apache license version 2 0": "apache",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "mozilla public license": "mpl",
    "licensed under a creative commons attribution": "cc-by",
    "this work is dedicated to the public domain": "public-domain",
}

# Letters that may differ, as a share of a notice's length.
ERROR_SHARE = 0.12


def seeds(notice: str, errors: int) -> list[tuple[int, str]]:
    """Cut a notice into errors + 1 parts of nearly equal length, with their offsets."""
    cuts = [len(notice) * k // (errors + 1) for k in range(errors + 2)]
    return [(a, notice[a:b]) for a, b in zip(cuts, cuts[1:])]


@lru_cache(maxsize=8)
def _search_plan(error_share: float):
    """By notice: label, allowed errors, seeds as bytes, pattern with bounded errors."""
    plan = []
    for notice, label in NOTICES.items():
        errors = int(len(notice) * error_share)
        pattern = regex.compile(rf"(?b)\b(?:{regex.escape(notice, literal_spaces=True)}){{e<={errors}}}\b".encode())
        plan.append((notice, label, errors, [(a, s.encode()) for a, s in seeds(notice, errors)], pattern))
    return plan


def find_notices(words: bytes, error_share: float = ERROR_SHARE) -> list[tuple[str, int, int, int]]:
    """Notices in blank-joined lower-case words: (label, start, end, errors), offsets in bytes."""
    found, framed = {}, b" " + words + b" "
    for notice, label, errors, parts, pattern in _search_plan(error_share):
        windows = []
        for offset, seed in parts:
            at = words.find(seed)
            while at >= 0:
                start = at - offset
                windows.append((max(0, start - errors - 1), min(len(words), start + len(notice) + errors + 1)))
                at = words.find(seed, at + 1)
        reached = -1
        for start, end in sorted(set(windows)):
            if end <= reached:
                continue
            at = framed.find(f" {notice} ".encode(), start, end + 2)
            if at >= 0:
                hit = (at, at + len(notice), 0)
            elif fuzzy := pattern.search(words, start, end):
                hit = (*fuzzy.span(), sum(fuzzy.fuzzy_counts))
            else:
                continue
            if hit[1] > reached:
                reached = hit[1]
                found[label, hit[0]] = (label, *hit)
    return sorted(found.values(), key=lambda x: (x[1], x[0]))


def scan(text: str, error_share: float = ERROR_SHARE) -> tuple:
    """Words, exact phrases, labels, score and notice spans of one text; see `scan_licenses`."""
    words = WORD.findall(text.encode().lower())
    joined = b" ".join(words)
    framed = b" " + joined + b" "
    first_letters = np.cumsum([0, *(len(w) + 1 for w in words)])
    word_at = lambda at: int(np.searchsorted(first_letters, at, "right")) - 1
    starts, base = [], set()
    for phrase, label in PHRASES.items():
        phrase = f" {phrase} ".encode()
        at = framed.find(phrase)
        while at >= 0:
            starts.append(word_at(at))
            base.add(label)
            at = framed.find(phrase, at + 1)
    notices = find_notices(joined, error_share)
    spans = [(label, word_at(a), word_at(b) + 1, errors) for label, a, b, errors in notices]
    score = 1.0 if base else max((1 - errors / (b - a) for _, a, b, errors in notices), default=0.0)
    return (
        len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)),
        ",".join(sorted(base | {n[0] for n in notices})), max(0.0, score), spans,
    )


SCHEMA = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
    "notices array<struct<label string, first_word int, end_word int, errors int>>"
)


def scan_licenses(docs: DataFrame, error_share: float = ERROR_SHARE) -> DataFrame:
    """Scan each document's whole text for licence phrases and notices.

    Returns doc_id; n_words; n_base, first_word and last_word (places of exact
    phrases: how many, smallest and largest word number, null without any);
    base_labels and labels (distinct, sorted, comma-joined; `labels` also has
    those of notices found with errors); score (1 for an exact phrase, else the
    best share of unchanged letters, 0 without any notice); notices (label,
    word span and errors of each). A null or empty text has no words and an
    empty string for labels. Repeated rows are scanned alike, other columns
    dropped.
    """
    made = text_function(lambda text: scan(text, error_share), SCHEMA)("text")
    return docs.select("doc_id", made.alias("made")).select("doc_id", F.col("made.*"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels and phrase positions of every document."""
    return scan_licenses(read_table(spark, folder, "documents")).drop("notices")
