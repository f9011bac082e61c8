"""Corpus operators against plain versions, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from assocnet.llm import bpe, contamination, credentials, licenses, near_duplicates, passages, pii, quality, substrings, urls
from assocnet.llm.text import SLICE, text_function

random.seed(4)
WORDS = ["".join(random.choice("abcdefghijkl") for _ in range(random.randint(2, 7))) for _ in range(900)]


def prose(seed: int, n: int = 60) -> str:
    r = random.Random(seed)
    return "\n".join(" ".join(r.choice(WORDS) for _ in range(12)).capitalize() + "." for _ in range(n // 12))


ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "one"), (904, "é😀 " * 300), (905, "x" * 5000)]


@pytest.fixture()
def table(spark):
    """Documents with clashing extra columns."""

    def build(rows):
        extra = "start long, end string, kind string, n_words string, made string, runs string"
        data = [(i, t, "en", "host", len(t or ""), 1, "", "", "", "", "") for i, t in rows]
        return spark.createDataFrame(data, f"doc_id long, text string, lang string, source string, n_chars long, {extra}")

    return build


OPERATORS = [
    bpe.encode_documents, licenses.scan_licenses, pii.find_personal_data, pii.mask_personal_data, quality.judge_documents,
    quality.quality_filter, credentials.find_secrets, near_duplicates.group_documents, near_duplicates.drop_near_duplicates,
    passages.remove_repeated_passages, substrings.remove_repeated_strings,
]


@pytest.mark.parametrize("operator", OPERATORS, ids=lambda f: f.__name__)
def test_odd_and_empty_tables(table, operator):
    assert operator(table([])).collect() == []
    got = [r.doc_id for r in operator(table(ODD)).collect()]
    assert set(got) <= {i for i, _ in ODD} and len(got) == len(set(got))
    if operator not in (quality.quality_filter,):
        assert len(got) == len(ODD)


def test_encoding_equals_the_tokenizers_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)
    theirs, ours = Tokenizer.from_file(path), bpe.codec(path)
    parts = ["the ", "ation", "'ll", "  ", "\n\n", "<|endoftext|>", "é", "😀", "\x1c", "\x85", "12", "_-", "ЖИ", "x" * 40]
    for _ in range(2000):
        text = "".join(random.choice(parts) for _ in range(random.randint(0, 9)))
        ids = theirs.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ours.encode(text), "<u4").tolist() == ids
        assert ours.decode(ours.encode(text)) == theirs.decode(ids, skip_special_tokens=False)


def test_encoded_documents_decode_to_their_texts(table):
    back = bpe.decode_documents(bpe.encode_documents(table(ODD)))
    assert dict(back.collect()) == {i: t or "" for i, t in ODD}


def test_near_duplicate_groups_equal_brute_force(table):
    texts = [prose(k) for k in range(12)]
    for k in range(12):  # copies with one to six changed words
        changed = texts[k % 3].split(" ")
        for at in random.sample(range(len(changed)), k % 6 + 1):
            changed[at] = f"new{k}"
        texts.append(" ".join(changed))
    rows = list(enumerate([*texts, texts[0], texts[5]])) + ODD
    sets = {i: set(near_duplicates.shingles_of(t or "", 5).tolist()) for i, t in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = near_duplicates.group_documents(table(rows)).collect()
    assert {r.doc_id: r.component_id for r in got} == group
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(s) for i, s in sets.items()}


def test_pairs_among_many_pages_of_one_template_are_found(table):
    """Two pages have little text besides the template and are linked by it; the others differ too much."""
    template = prose(700, 240)
    rows = [(k, f"{template} {prose(1000 + k, 24 if k in (150, 220) else 48)}") for k in range(300)]
    got = near_duplicates.group_documents(table(rows)).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: 150 if i == 220 else i for i, _ in rows}


def test_a_large_bucket_loses_no_similar_pair(spark):
    """300 sets of one bucket, of common and own shingles; those of one group need not meet."""
    r = random.Random(6)
    sets = {0: set(range(40))}
    for k in range(1, 300):
        near = sorted(sets[r.randrange(k)])
        sets[k] = set(r.sample(near, len(near) - r.randint(0, 4))) | {1000 * k + x for x in range(r.randint(0, 6))}
    group = {k: k if k % 3 else 0 for k in sets}
    placed = spark.createDataFrame([(k, 1, group[k]) for k in sets], "doc_id long, band long, component_id long")
    held = spark.createDataFrame([(k, sorted(x)) for k, x in sets.items()], "doc_id long, shingles array<long>")
    pairs = near_duplicates.pairs_between_groups(placed, held, 80)
    got = {tuple(x) for x in near_duplicates.confirmed(pairs, held, 80).collect()}
    alike = lambda a, b: 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    want = {(a, b) for b in sets for a in range(b) if group[a] != group[b] and alike(a, b)}
    assert got == want and len(want) > 100


def test_short_texts_are_not_ruled_out_by_their_signatures(spark):
    """Sets of five and four shingles with four in common, whose signatures happen to differ in many bins."""
    r, rows = np.random.default_rng(1), []
    while not rows:
        one = np.sort(r.integers(0, 2**63, 5, dtype=np.uint64) * np.uint64(2))
        marks = [near_duplicates.marks(x) for x in (one, one[1:])]
        if np.count_nonzero(marks[0] == marks[1]) < near_duplicates.LEAST_MARKS:
            rows = [(k, 5 - k, m.tolist()) for k, m in enumerate(marks)]
    members = spark.createDataFrame(rows, "doc_id long, n_shingles long, marks array<int>")
    assert near_duplicates.likely(spark.createDataFrame([(0, 1)], "a long, b long"), members).count() == 1


def test_removed_strings_equal_brute_force(table):
    base, rows = "".join(random.choice("abcdef \n") for _ in range(1500)), [(0, "y" * 300), (1, "ab" * 200), *ODD[:4]]
    for i in range(2, 60):
        cuts = [random.randrange(1300) for _ in range(3)]
        rows.append((i, "".join(base[a : a + random.choice([60, 99, 100, 101, 180])] + random.choice("pqr") for a in cuts)))
    seen, want = set(), {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(data[at : at + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        want[i] = (sum(gone), hashlib.sha256(kept).hexdigest())
    got = substrings.remove_repeated_strings(table(rows)).collect()
    assert {r.doc_id: (r.n_removed, r.kept_sha256) for r in got} == want


def test_repeated_passage_goes_from_later_documents(table):
    shared = prose(77, 60)
    rows = [(1, prose(1) + "\n" + shared), (2, prose(2) + "\n" + shared + "\n" + prose(3)), (3, prose(4)), (4, "Yes. No.")]
    got = {r.doc_id: r for r in passages.remove_repeated_passages(table([*rows, (5, "Yes. No.")])).collect()}
    assert shared in got[1].text and shared.split("\n")[2] not in got[2].text and prose(3) in got[2].text
    assert [i for i, r in got.items() if r.n_removed] == [2]


def test_repeated_passages_go_to_their_last_sentence(table):
    """The end of a passage goes although it is short, and so does a single long sentence."""
    long = " ".join(WORDS[:60]) + "."
    shared = " ".join(WORDS[100:130]) + ". " + " ".join(WORDS[130:160]) + ". Short end here."
    rows = [(1, f"{shared} {prose(1)}"), (2, f"{prose(2)}\n{shared} {prose(3)}"), (3, f"{long} {prose(4)}"), (4, f"{prose(5)}\n{long}")]
    got = {r.doc_id: r.text for r in passages.remove_repeated_passages(table(rows)).collect()}
    assert got == {1: rows[0][1], 2: f"{prose(2)}\n{prose(3)}", 3: rows[2][1], 4: prose(5) + "\n"}
    for seed in range(200):
        r = random.Random(seed)
        sentences = [" ".join(["w"] * r.choice([1, 4, 9, 15, 30])) + ". " for _ in range(r.randint(2, 9))]
        text = "".join(sentences)
        covered = {k for _, start, end in passages.sentence_runs(text) for k in range(start, end)}
        assert len(covered) == (len(text) if len(text.split()) >= 20 else 0)


def test_benchmark_items_are_found_with_edits(spark, table):
    items = [(k, prose(500 + k, 36)) for k in range(20)] + [(98, None), (99, "too short")]
    rows = [(k, prose(k)) for k in range(20)] + ODD
    for k in range(20):
        words = items[k][1].split()
        words[5], words[20] = "changed", "words"
        del words[12]
        rows.append((100 + k, f"{prose(k, 24)} {' '.join(words)} {prose(60 + k, 24)}"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = contamination.find_contamination(table(rows), benchmark)
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(100 + k, k) for k in range(20)}
    assert contamination.find_contamination(table(rows), benchmark.where("item_id > 97")).collect() == []


def test_short_benchmark_items_are_found_word_for_word(spark, table):
    """Items of one to seven words, with text ids; they are no reason to drop a document."""
    items = [("a", "Lisbon"), ("b", "who wrote it"), ("c", "one two three four five six seven"), ("d", None), ("e", "?!")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    docs = table([(1, "He asked: who wrote it? In lisbon!"), (2, "who really wrote it"), (3, "one two three four five six seven"), (4, None)])
    found = {(r.doc_id, r.item_id, r.first_word, r.end_word, r.edits) for r in contamination.find_contamination(docs, benchmark).collect()}
    assert found == {(1, "a", 6, 7, 0), (1, "b", 2, 5, 0), (3, "c", 0, 7, 0)}
    assert contamination.drop_contaminated(docs, benchmark).count() == 4


def test_benchmark_items_are_found_with_every_allowed_edit():
    """Items with as many words dropped, added or replaced as allowed, inside longer texts."""
    r = random.Random("items")
    for size in (8, 15, 40, 59, 200, 500):
        items = [(k, " ".join(r.choice(WORDS) for _ in range(size))) for k in range(8)]
        index = contamination.BenchmarkIndex(items)
        for k, text in items:
            for kind in ("dropped", "added", "replaced"):
                words, most = text.split(), size // 5
                for at in sorted(r.sample(range(1, size - 1), most), reverse=True):
                    words[at : at + (kind != "added")] = [] if kind == "dropped" else ["new"]
                found = index.search(f"{prose(k, 48)} {' '.join(words)} {prose(k + 50, 48)}")
                assert [x[0] for x in found] == [k] and found[0][3] <= most
                assert found[0][1] <= 48 + 1 and found[0][2] >= 48 + len(words) - 1


def test_personal_data_model_on_held_out_sentences():
    weights, right = pii.trained_weights(), 0
    cases = pii.training_texts(300, seed=9)
    for text, truth in cases:
        found = []
        for m in pii.REGION.finditer(text):
            borders, spans, features = pii.lattice(text, *m.span())
            found += pii.best_segments(borders, spans, features @ weights)
        right += found == truth
    assert right >= 0.9 * len(cases)


def test_strict_personal_data_equals_plain_patterns():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for _ in range(5000):
        text = "".join(random.choice("a_b.@@..-+1234 4(9)") for _ in range(40))
        assert pii.email_spans(text) == [m.span() for m in email.finditer(text)]


def test_masked_texts_hold_no_personal_data(table):
    masked = pii.mask_personal_data(table([(1, "Write to ann@example.com or call +1 (555) 010-0199 now."), (2, None)]))
    assert {r.doc_id: r.text for r in masked.collect()} == {1: "Write to [EMAIL] or call [PHONE] now.", 2: None}


def test_every_number_of_a_stretch_is_masked():
    """Numbers beside well-formed ones, and long lists of numbers; all are made up for the test."""
    weights = pii.trained_weights()
    assert pii.mask_text("Call +1 555 010 0199 / 555 010 0142 now", weights) == "Call [PHONE] / [PHONE] now"
    assert pii.mask_text("Call 10.0.0.1 (555) 010-0142 now", weights) == "Call [IP] [PHONE] now"
    numbers = [f"555-010-{k:04}" for k in range(300)]
    assert pii.mask_text("Call " + " / ".join(numbers), weights) == "Call " + " / ".join(["[PHONE]"] * 300)


def test_secrets_and_random_strings(table):
    """The credentials are made up for the test."""
    r = random.Random(1)
    key = lambda: "".join(r.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789") for _ in range(40))
    keys = [key() for _ in range(20)]
    rows = [(k, f"é see {value} here") for k, value in enumerate(keys)]
    rows += [(50, "Password = 'abc123' and token: x"), (51, "AKIA" + "A1" * 8), (52, "the_long_name_of_a_function/in/some/file")]
    got = {r.doc_id: r for r in credentials.find_secrets(table(rows)).collect()}
    found = sum([(s.start, s.end) for s in got[k].spans] == [(6, 46)] for k in range(20))
    assert found >= 17
    assert [(s.start, s.kind, s.end) for s in got[50].strict] == [(0, 0, 18)]
    assert [s.kind for s in got[51].strict] == [1] and got[52].spans == []


def test_licence_notice_with_changed_letters():
    text = "Intro. Permision is hereby granted, free of charge, to any persn obtaining a copy. CC  by!"
    n_words, n_base, first, last, base, labels, score, spans = licenses.scan(text)
    assert (n_words, n_base, first, last, base, labels, score) == (16, 1, 14, 14, "cc-by", "cc-by,mit", 1.0)
    assert spans[0][:3] == ("mit", 1, 14)


def test_lines_of_a_host_go_and_copies_stay(table):
    """A menu line on many different pages is removed; many copies of one page keep their lines."""
    menu = "Home - News - Contact - About this page"
    rows = [(k, f"{menu}\n{prose(k)}") for k in range(40)] + [(100 + k, prose(99)) for k in range(50)] + [(200, menu)]
    kept = {r.doc_id: r.text for r in quality.quality_filter(table(rows)).collect()}
    assert kept == {k: prose(k) for k in range(40)} | {100 + k: prose(99) for k in range(50)}


def test_several_frequent_lines_of_one_page_go(table):
    """Pages with a heading and two menu lines keep the rest, and n_chars follows the text."""
    rows = [(k, f"Welcome to this page\n{prose(k)}\nHome - News - Contact\nAll rights reserved here") for k in range(40)]
    rows.append((100, prose(100)))
    got = {r.doc_id: (r.text, r.n_chars) for r in quality.quality_filter(table(rows)).collect()}
    assert got == {k: (prose(k), len(prose(k))) for k, _ in rows}


def test_menus_of_many_lines_go_and_lines_of_few_pages_stay(table):
    """A menu longer than its pages is removed; a line on 40 of 1,000 pages is kept."""
    menu = "\n".join(f"{WORDS[2 * k]} {WORDS[2 * k + 1]} menu" for k in range(20))
    rows = [(k, f"{menu}\nshort {WORDS[k]}\nnote {WORDS[k + 1]}") for k in range(60)]
    assert quality.quality_filter(table(rows)).collect() == []
    rows = [(k, ("See also the next page.\n" if k < 40 else "") + prose(k, 24)) for k in range(1000)]
    assert {r.doc_id: r.text for r in quality.quality_filter(table(rows)).collect()} == dict(rows)


def test_addresses(spark):
    found = {
        "http://www.Example.com/en/a?x=/en/": ("www.example.com", "/en/a", "www.example.com/en/", "allow"),
        "https://m.example.com/en/1#t": ("m.example.com", "/en/1", "example.com/en/", "block"),
        "https://example.com": ("example.com", "", None, "allow"), "a.net/es/": ("", "", None, "allow"),
        "ftp://a.net/es/": ("a.net", "/es/", "net/es/", "block"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(found)), "page_id long, url string")
    got = {r.page_id: tuple(r)[1:] for r in urls.judge_addresses(pages).collect()}
    assert got == dict(enumerate(found.values()))
    assert urls.judge_addresses(pages.where("page_id < 0")).collect() == []


def test_pipeline(spark, tmp_path, table):
    item = prose(1000, 36)
    rows = [(1, prose(1)), (2, prose(1)), (3, prose(3) + " " + item), (4, "short"), (5, prose(5) + " ann@example.com"), *ODD]
    table(rows).select("doc_id", "text", "lang", "source", "n_chars").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    texts = {r.doc_id: r.text for r in bpe.decode_documents(encoded).collect()}
    assert texts == {1: prose(1), 5: prose(5) + " [EMAIL]"}


def test_components_follow_chains_to_their_smallest_id(spark):
    r = random.Random(1)
    links = [(i, i + 1) for i in range(1000, 1060)] + [(5, 3), (3, 1)]
    links += [(a, b) for a, b in ((r.randint(10, 300), r.randint(10, 300)) for _ in range(200)) if a != b]
    lowest = {x: x for link in links for x in link}
    while any(lowest[a] != lowest[b] for a, b in links):
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    got = near_duplicates.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.id: r.component_id for r in got} == {k: v for k, v in lowest.items() if k != v}


def test_texts_become_objects_in_small_slices(spark):
    class Words(list):
        alive = 0

        def __init__(self, words):
            super().__init__(words)
            Words.alive += 1

        def __del__(self):
            Words.alive -= 1

    def split(text):
        words = Words(text.split())
        return words, Words.alive

    docs = spark.range(0, 3000, 1, 1).selectExpr("concat('word ', id) AS text")
    made = docs.select(text_function(split, "words array<string>, alive int")("text").alias("made"))
    found = made.selectExpr("count(DISTINCT made.words) AS n", "max(made.alive) AS alive").first()
    assert found.n == 3000 and found.alive <= 2 * SLICE
