"""The digest queries against plain regular expressions, on texts and credentials made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from assocnet.llm import credentials, licenses, pii, quality, urls
from oracle_compare import duckdb_rows

PIECES = [
    "ann@example.com", "a.b@c", "x@@y.org", "10.0.0.1", "1.2.3.256", "1.2.3." + "0" * 5000, "4111 1111 1111 1111", "4111111111111112",
    "+1 (555) 010-0199", "+12", "password = 'abcdef9'", "API-KEY: 12345", "token=" + "ab12" * 8, "AKIA" + "A1B2" * 4, "AKIA12",
    "0123456789abcdef" * 2, "deadbeef", "GNU General Public License", "mit license.", "apache, license", "cc by", "é", "😀", "\n", "\n\n",
    "Some words here", "one two three four five", "# * $", "\x1c", "\x85", "\t",
]
R = random.Random(11)
TEXTS = [None, "", " \n", *PIECES, *("".join(R.choice(PIECES) + R.choice(["", " ", "\n"]) for _ in range(R.randint(2, 14))) for _ in range(300))]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("digests"))
    rows = [(i, t, "en", f"host{i % 3}", len(t or "")) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    return path


def digest(spans) -> str:
    return hashlib.sha256(",".join(f"{kind}:{a}:{b}" for kind, a, b in spans).encode()).hexdigest()


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def personal_data(text: str) -> list[tuple]:
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p.lstrip("0") or 0) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    }
    return [(kind, *m.span()) for kind, (pattern, good) in rules.items() for m in re.finditer(pattern, text) if good(m[0])]


def test_personal_data(spark, folder):
    for r in pii.personal_data_digests(spark, folder).collect():
        spans = personal_data(TEXTS[r.doc_id] or "")
        counts = [sum(s[0] == kind for s in spans) for kind in ("email", "ip", "card", "phone")]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone, r.base_sha256] == [*counts, digest(spans)], TEXTS[r.doc_id]
        assert {f"{k}:{a}:{b}" for k, a, b in spans} <= set(r.spans.split(","))


def secrets(text: str) -> list[tuple]:
    kinds = ["assign", "access", "hex"]
    assign = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [("assign", *m.span()) for m in re.finditer(assign, text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found, key=lambda s: (s[1], kinds.index(s[0])))


def test_secrets(spark, folder):
    seen = set()
    for r in credentials.secret_digests(spark, folder).collect():
        spans = secrets(TEXTS[r.doc_id] or "")
        counts = tuple(sum(s[0] == kind for s in spans) for kind in ("assign", "access", "hex"))
        assert (r.n_assign, r.n_access, r.n_hex, r.base_sha256) == (*counts, digest(spans)), TEXTS[r.doc_id]
        seen.add(counts)
    assert (0, 1, 0) in seen and (0, 0, 1) in seen


def test_quality_counts(spark, folder):
    for r in quality.document_verdicts(spark, folder).collect():
        text = TEXTS[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        repeated = {k + i for k, w in enumerate(windows) if windows.count(w) > 1 for i in range(5)}
        want = [len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)]
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        assert [r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed] == [*want, failed]
        assert not (failed and r.kept)


def test_licence_phrases(spark, folder):
    lower = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text)
    for r in licenses.license_labels(spark, folder).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(TEXTS[r.doc_id] or ""))
        places = [
            (k, label) for phrase, label in licenses.PHRASES.items() for k in range(len(words))
            if words[k : k + len(phrase.split())] == phrase.split()
        ]
        starts, labels = [k for k, _ in places], sorted({x for _, x in places})
        want = [len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(labels)]
        assert [r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels] == want, TEXTS[r.doc_id]
        assert set(labels) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_page_verdicts_equal_their_reference_sql(spark, data_dir):
    for scale in ("sf0.001", "odd"):
        folder = f"{data_dir}/{scale}"
        got = [tuple(r) for r in urls.page_verdicts(spark, folder).collect()]
        assert sorted(got, key=repr) == sorted(duckdb_rows(folder, urls.PAGE_VERDICTS_SQL), key=repr)
