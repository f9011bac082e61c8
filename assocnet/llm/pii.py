"""Find and mask personal data: strict patterns plus a semi-Markov random field.

The strict patterns report well-formed e-mail and IP addresses, card and phone
numbers. The field adds what they miss, such as phone numbers without a country
code or addresses written with "(at)". It scores whole candidate spans, not
single words: digits, groups, separators, check sums and the words before. For
each stretch of text that could hold personal data, dynamic programming over
spans of bounded length chooses boundaries and kinds together.

The weights are trained on sentences made up by `training_texts`, so nothing
of the corpus is needed to fit them.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assocnet.llm.text import read_table, text_function

KINDS = ("email", "ip", "card", "phone")
LOCAL_SIGNS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Stretches that may hold personal data: eight digits or more with short gaps, or an at sign in any form.
REGION = re.compile(
    r"(?<![0-9A-Za-z])[+(]?[0-9](?:[\x20().:/-]{0,3}[0-9]){7,}"
    r"|(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}\x20?(?:@|[(\[]at[)\]])\x20?"
    r"[A-Za-z0-9-]{1,64}(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[A-Za-z0-9-]{1,64}){1,6}"
)
ATOM = re.compile(r"[0-9]+|[A-Za-z]+|[^0-9A-Za-z]")
MAX_ATOMS = 24  # of one entity
BLOCK_ATOMS = 1000  # scored at a time
CONTEXT = 24  # letters before a stretch that may name its kind
CUES = {
    "email": ("mail", "contact", "write"),
    "ip": ("ip", "host", "server", "address"),
    "card": ("card", "visa", "credit"),
    "phone": ("phone", "tel", "call", "mobile", "fax"),
}


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number fits."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def only_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def email_spans(text: str) -> list[tuple[int, int]]:
    """Leftmost e-mail addresses, found from their at signs in time linear in the text."""
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL_SIGNS))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            found.append((start, free))
        at = text.find("@", free)
    return found


def strict_spans(text: str) -> list[tuple[str, int, int]]:
    """Well-formed personal data: (kind, start, end), by kind, then start."""
    found = [("email", *span) for span in email_spans(text)]
    for m in IP.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m[0].split("."))):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = only_digits(m[0]) if len(m[0]) < 40 else ""
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= sum(map(m[0].count, "0123456789")) <= 15:
            found.append(("phone", *m.span()))
    return found


def span_features(span: str, before: str) -> list[float]:
    """What the field sees of a whole candidate span and the letters before it."""
    digits = only_digits(span)
    groups = re.findall("[0-9]+", span)
    signs = set(re.sub("[0-9A-Za-z]", "", span))
    n = len(digits)
    octets = len(groups) == 4 and signs == {"."} and all(len(g) <= 3 and int(g) <= 255 for g in groups)
    at_sign = bool(re.search(r"@|[(\[]at[)\]]", span))
    dotted = bool(re.search(r"(?:@|[(\[]at[)\]]).*[A-Za-z0-9](?:\.|\x20?[(\[]dot[)\]]\x20?)[A-Za-z]{2,}$", span))
    before = before.lower()
    return [
        1.0, at_sign, dotted, octets, 13 <= n <= 19 and luhn(digits), 13 <= n <= 19, 9 <= n <= 12, n < 7 and not at_sign,
        span[0] == "+", span[0] == "(" or ")" in span, len(groups) >= 3 and all(len(g) == 4 for g in groups[:-1]),
        "/" in signs or ":" in signs, len(groups) == 1, "." in signs, span[0] in " .-" or span[-1] in " .-(",
        bool(re.fullmatch(r"(19|20)[0-9]{2}[-/. ][0-9]{2}[-/. ][0-9]{2}.*", span)),
        *(any(cue in before for cue in CUES[kind]) for kind in KINDS),
    ]


def atom_borders(text: str, start: int, end: int) -> list[int]:
    return [start + m.start() for m in ATOM.finditer(text[start:end])] + [end]


def candidates(text: str, borders: list[int], first: int, last: int) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Candidate spans that start at the borders `first` to `last` (exclusive), as pairs of borders, and their features."""
    before = text[max(0, borders[0] - CONTEXT) : borders[0]]
    spans = [
        (i, j)
        for i in range(first, min(last, len(borders) - 1))
        for j in range(i + 1, min(len(borders), i + MAX_ATOMS + 1))
        if borders[j] - borders[i] >= 7 and text[borders[i]] not in " .-/:)" and text[borders[j] - 1] not in " .-/:(+"
    ]
    features = [span_features(text[borders[i] : borders[j]], before) for i, j in spans]
    return spans, np.array(features, float).reshape(len(spans), -1)


def lattice(text: str, start: int, end: int) -> tuple[list[int], list[tuple[int, int]], np.ndarray]:
    """Borders of the atoms of a stretch, candidate spans as pairs of borders, and their features."""
    borders = atom_borders(text, start, end)
    return borders, *candidates(text, borders, 0, len(borders))


def best_path(borders: list[int], blocks: Iterable[tuple[list[tuple[int, int]], np.ndarray]]) -> list[tuple[str, int, int]]:
    """The segmentation of highest total score; atoms outside entities score nothing.

    `blocks` are spans and their scores, ordered by the spans' starts.
    """
    best, back, settled = [0.0] * len(borders), [None] * len(borders), 0

    def settle(to: int) -> None:
        for j in range(settled + 1, to + 1):
            if best[j] <= best[j - 1]:
                best[j], back[j] = best[j - 1], None

    for spans, scores in blocks:
        for (i, j), row in zip(spans, scores):
            settle(i)
            settled = max(settled, i)
            kind = int(np.argmax(row))
            if best[i] + row[kind] > best[j]:
                best[j], back[j] = best[i] + row[kind], (i, kind)
    settle(len(borders) - 1)
    found, j = [], len(borders) - 1
    while j > 0:
        if back[j] is None:
            j -= 1
        else:
            i, kind = back[j]
            found.append((KINDS[kind], borders[i], borders[j]))
            j = i
    return found[::-1]


def best_segments(borders: list[int], spans: list[tuple[int, int]], scores: np.ndarray) -> list[tuple[str, int, int]]:
    """The best segmentation of a stretch whose spans are all scored."""
    return best_path(borders, [(spans, scores)])


def segments(text: str, start: int, end: int, weights: np.ndarray) -> list[tuple[str, int, int]]:
    """The best segmentation of a stretch of any length; spans are scored in blocks, so memory stays small."""
    borders = atom_borders(text, start, end)
    blocks = (candidates(text, borders, at, at + BLOCK_ATOMS) for at in range(0, len(borders) - 1, BLOCK_ATOMS))
    return best_path(borders, ((spans, features @ weights) for spans, features in blocks if spans))


def training_texts(n: int, seed: int = 0) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """Made-up sentences with the personal data that they hold."""
    r = random.Random(seed)
    digits = lambda k: "".join(r.choice("0123456789") for _ in range(k))
    name = lambda: "".join(r.choice("abcdefghiklmnoprstuvw") for _ in range(r.randint(3, 8)))

    def card() -> str:
        body = r.choice("3456") + digits(14)
        body += next(d for d in "0123456789" if luhn(body + d))
        gap = r.choice(["", " ", "-", "."])
        return gap.join(body[k : k + 4] for k in range(0, 16, 4))

    makers = {
        "email": lambda: name() + r.choice(["@", " @ ", "(at)", " (at) ", "[at]"]) + name() + r.choice([".", "(dot)"]) + "com",
        "ip": lambda: ".".join(str(r.randint(0, 255)) for _ in range(4)),
        "card": card,
        "phone": lambda: r.choice([
            f"+{r.randint(1, 99)} ({digits(3)}) {digits(3)}-{digits(4)}", f"({digits(3)}) {digits(3)}-{digits(4)}",
            f"{digits(3)}-{digits(3)}-{digits(4)}", f"+{r.randint(1, 99)} {digits(3)} {digits(7)}",
        ]),
        "": lambda: r.choice([
            f"20{digits(2)}-0{r.randint(1, 9)}-1{digits(1)} 1{digits(1)}:{r.randint(10, 59)}", digits(r.randint(8, 12)),
            f"{digits(2)}.{digits(3)}.{digits(3)},{digits(2)}", f"{digits(4)}/{digits(6)}", digits(r.randint(20, 24)),
            f"{r.randint(300, 999)}.{digits(3)}.{digits(3)}.{digits(3)}", " ".join(digits(2) for _ in range(9)),
        ]),
    }
    out = []
    for k in range(n):
        kind = [*makers][k % len(makers)]
        cue = r.choice(CUES[kind]) + r.choice([": ", " "]) if kind and r.random() < 0.5 else ""
        text, value = f"{name()} {name()} {cue}", makers[kind]()
        out.append((f"{text}{value} {name()}.", [(kind, len(text), len(text) + len(value))] if kind else []))
    return out


def _log_sum(values: list[float]) -> float:
    top = max(values)
    return top + math.log(sum(math.exp(v - top) for v in values))


def expected_use(n: int, spans: list[tuple[int, int]], scores: np.ndarray) -> np.ndarray:
    """Probability of every span and kind over all segmentations (forward-backward)."""
    total = np.logaddexp.reduce(scores, axis=1).tolist()
    ahead, behind = [0.0] * n, [0.0] * n
    starts, ends = [[] for _ in range(n)], [[] for _ in range(n)]
    for k, (i, j) in enumerate(spans):
        starts[i].append((j, k))
        ends[j].append((i, k))
    for j in range(1, n):
        ahead[j] = _log_sum([ahead[j - 1], *(ahead[i] + total[k] for i, k in ends[j])])
    for i in range(n - 2, -1, -1):
        behind[i] = _log_sum([behind[i + 1], *(behind[j] + total[k] for j, k in starts[i])])
    outer = np.array([ahead[a] + behind[b] for a, b in spans]) - ahead[n - 1]
    return np.exp(scores + outer[:, None])


@lru_cache(maxsize=4)
def trained_weights(n: int = 400, steps: int = 60, seed: int = 0) -> np.ndarray:
    """Weights by feature and kind, fitted to `n` made-up sentences by gradient ascent."""
    cases = []
    for text, truth in training_texts(n, seed):
        for m in REGION.finditer(text):
            borders, spans, features = lattice(text, *m.span())
            if spans:
                wanted = np.zeros((len(spans), len(KINDS)))
                for kind, a, b in truth:
                    for k, (i, j) in enumerate(spans):
                        if (borders[i], borders[j]) == (a, b):
                            wanted[k, KINDS.index(kind)] = 1
                cases.append((len(borders), spans, features, wanted))
    weights = np.zeros((cases[0][2].shape[1], len(KINDS)))
    squares = np.full_like(weights, 1e-6)
    for _ in range(steps):
        slope = -0.02 * weights
        for size, spans, features, wanted in cases:
            slope += features.T @ (wanted - expected_use(size, spans, features @ weights))
        squares += slope**2
        weights += 0.5 * slope / np.sqrt(squares)
    return weights


def find_spans(text: str, weights: np.ndarray) -> tuple[list, list]:
    """Strict spans, and all spans: the field adds those that it finds between strict ones."""
    strict = strict_spans(text)
    added, free = [], 0
    for start, end in [*sorted((a, b) for _, a, b in strict), (len(text), len(text))]:
        for m in REGION.finditer(text, free, max(free, start)):
            added += segments(text, *m.span(), weights)
        free = max(free, end)
    order = {kind: k for k, kind in enumerate(KINDS)}
    return strict, sorted(strict + added, key=lambda x: (order[x[0]], x[1]))


def _joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in each document's whole text.

    Returns doc_id, `strict` and `spans`: arrays of kind, start and end (code
    points, end exclusive), by kind, then start. A null or empty text has no
    spans; repeated rows are scanned alike; other columns are dropped.
    """
    weights = trained_weights()
    kind = "array<struct<kind string, start int, end int>>"
    made = text_function(lambda text: find_spans(text, weights), f"strict {kind}, spans {kind}")("text")
    return docs.select("doc_id", made.alias("made")).select("doc_id", F.col("made.*"))


def mask_text(text: str, weights: np.ndarray) -> str:
    """The text with each span replaced by its kind in brackets; of overlapping spans the first and longest."""
    out, at = [], 0
    for kind, start, end in sorted(find_spans(text, weights)[1], key=lambda x: (x[1], -x[2])):
        if end > at:
            out += [text[at : max(at, start)], f"[{kind.upper()}]" if start >= at else ""]
            at = end
    return "".join([*out, text[at:]])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace personal data in `text` by its kind, such as [EMAIL]; all rows and columns stay.

    Null texts stay null. Where the table has a column n_chars, it follows the
    changed texts.
    """
    weights = trained_weights()
    masked = text_function(lambda text: (mask_text(text, weights),), "text string")("text")["text"]
    out = docs.withColumn("text", F.when(F.col("text").isNotNull(), masked))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("text").isNotNull(), F.length("text")).cast(docs.schema["n_chars"].dataType))
    return out.select(docs.columns)


def personal_data_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and spans of personal data for every document."""
    weights = trained_weights()

    def digest(text: str):
        strict, spans = find_spans(text, weights)
        counts = [sum(s[0] == kind for s in strict) for kind in KINDS]
        return *counts, hashlib.sha256(_joined(strict).encode()).hexdigest(), _joined(spans)

    schema = "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    docs = read_table(spark, folder, "documents")
    return docs.select("doc_id", text_function(digest, schema)("text").alias("made")).select("doc_id", F.col("made.*"))
