"""Byte-pair encoding and decoding of documents with a public tokenizer file.

The encoder walks each piece of text from left to right with the longest
vocabulary entry an Aho-Corasick automaton finds at the place. A token stays
only if a pair-compatibility table says that merging its bytes together with
those of the token before yields just these two tokens; else the next shorter
entry is tried, or the walk steps back. A sequence whose neighbours are all
compatible is the one that merging by rank gives, and places proven hopeless
are never entered again, so the work stays linear in the text.

Decoding copies slices of one byte string that holds the whole vocabulary,
addressed by an offset table.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assocnet.llm.text import read_table, text_function

TOKENIZER_FILE = "byte_bpe_50k.json"

# The byte-level split pattern of the vocabulary: contractions, letters, numbers, other signs, blanks.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)

# Pieces never cross from a sign into white space, so texts are cut here first and each chunk is split once.
BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNKS = re.compile(rf" ?[^{BLANK}]+|[{BLANK}]+(?![^{BLANK}])|[{BLANK}]+")

# Encoded chunks and checked pairs kept per worker, some 350 bytes each; both caches start anew beyond this many entries.
CACHE_ENTRIES = 100_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabulary files.

    Printable bytes stand for themselves, the others take letters from 256 on.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(rest)}


class _Encoded(dict):
    """Token ids by chunk or piece of text, filled on first use."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        pieces = PIECES.findall(chunk)
        if len(pieces) > 1:
            ids = b"".join([self[p] for p in pieces])
        else:
            ids = array("I", self.encode(chunk.encode())).tobytes()
        if len(chunk) <= 64:
            self[chunk] = ids
        return ids


class BytePairCodec:
    """Encoder and decoder for one byte-level vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters = byte_letters()
        vocab = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items()}
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        as_id = spec["model"]["vocab"]
        self.rank = {(as_id[a], as_id[b]): rank for rank, (a, b) in enumerate(merges)}
        # by token: rank of the merge that makes it (single bytes: -1), and the two tokens merged
        self.parts = {i: (-1, i, i) for i in as_id.values()} | {
            as_id[a + b]: (rank, as_id[a], as_id[b]) for rank, (a, b) in enumerate(merges)
        }
        self.bytes_of = {i: token for token, i in vocab.items()}
        self.length = {i: len(token) for token, i in vocab.items()}
        self.whole = vocab
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}

        self.found = ahocorasick.Automaton()
        for token, i in vocab.items():
            self.found.add_word(token.decode("latin-1"), (i, len(token)))
        self.found.make_automaton()
        self.shorter = {
            i: next((vocab[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in vocab), None)
            for token, i in vocab.items()
        }
        self.pairs: dict[int, bool] = {}
        self.encoded = _Encoded(self.encode_piece)
        self.specials = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")

        everything = self.bytes_of | {i: t.encode() for t, i in self.special.items()}
        lengths = np.zeros(max(everything) + 2, np.int64)
        for i, token in everything.items():
            lengths[i + 1] = len(token)
        self.offsets = np.cumsum(lengths)
        self.blob = np.frombuffer(b"".join(everything[i] for i in sorted(everything)), np.uint8)

    def compatible(self, left: int | None, right: int) -> bool:
        """Whether the bytes of both tokens together encode to just these tokens.

        Merges on both sides of the border are undone from the last to the
        first. Each pair of tokens that met at the border must not have merged
        before one of them went into its own side's next merge.
        """
        if left is None:
            return True
        known = self.pairs.get(left << 20 | right)
        if known is not None:
            return known
        if len(self.pairs) >= CACHE_ENTRIES:
            self.pairs.clear()
        a, b, a_ends, b_ends = left, right, len(self.rank), len(self.rank)
        while True:
            across = self.rank.get((a, b))
            if across is not None and across < a_ends and across <= b_ends:
                fits = False
                break
            a_made, b_made = self.parts[a][0], self.parts[b][0]
            if a_made > b_made:
                a_ends, a = a_made, self.parts[a][2]
            elif b_made >= 0:
                b_ends, b = b_made, self.parts[b][1]
            else:
                fits = True
                break
        self.pairs[left << 20 | right] = fits
        return fits

    def encode_piece(self, data: bytes) -> list[int]:
        """Tokens of one piece of text."""
        whole = self.whole.get(data)
        if whole is not None:
            return [whole]
        longest: list[int] = [0] * len(data)
        for end, (i, length) in self.found.iter(data.decode("latin-1")):
            if length > 1 or not longest[end]:
                longest[end - length + 1] = i
        open_at, tokens, at, size = bytearray(b"\1") * (len(data) + 1), [], 0, self.length
        token = longest[0] if data else None
        while at < len(data):
            before = tokens[-1] if tokens else None
            while token is not None:
                end = at + size[token]
                if open_at[end] and self.compatible(before, token):
                    break
                token = self.shorter[token]
            if token is None:
                open_at[at] = 0
                token = tokens.pop()
                at -= size[token]
            else:
                tokens.append(token)
                at = end
                token = longest[at] if at < len(data) else None
        return tokens

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text as little-endian unsigned 32-bit integers."""
        out, at = [], 0
        for hit in self.specials.finditer(text):
            out += map(self.encoded.__getitem__, CHUNKS.findall(text[at : hit.start()]))
            out.append(np.array([self.special[hit[0]]], "<u4").tobytes())
            at = hit.end()
        out += map(self.encoded.__getitem__, CHUNKS.findall(text[at:] if at else text))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The text of little-endian unsigned 32-bit token ids."""
        tokens = np.frombuffer(ids, "<u4").astype(np.int64)
        first = self.offsets[tokens]
        lengths = self.offsets[tokens + 1] - first
        shift = np.repeat(first - (np.cumsum(lengths) - lengths), lengths)
        return self.blob[shift + np.arange(len(shift))].tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=4)
def codec(path: str) -> BytePairCodec:
    """The codec of a vocabulary file, loaded once per Python process."""
    return BytePairCodec(path)


def _path(tokenizer: str | None) -> str:
    return tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def encode_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add the token ids of each document's whole text.

    Returns doc_id and `token_ids` (array of int, in text order), other columns
    dropped. A null or empty text gives an empty array; rows that repeat are
    encoded alike; an empty table gives no rows. `tokenizer` is the path of a
    byte-level vocabulary file that every executor can read; by default the
    50k file in the folder named by TOKENIZER_DIR.
    """
    path = _path(tokenizer)

    def ids(text: str):
        return (np.frombuffer(codec(path).encode(text), "<i4"),)

    return docs.select("doc_id", text_function(ids, "token_ids array<int>")("text")["token_ids"].alias("token_ids"))


def decode_documents(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Turn doc_id and token_ids back into doc_id and text; null ids give an empty text."""
    path = _path(tokenizer)

    def text(ids):
        return (codec(path).decode(np.asarray([] if isinstance(ids, str) else ids, "<u4").tobytes()),)

    return encoded.select("doc_id", text_function(text, "text string")("token_ids")["text"].alias("text"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of ids and of the decoded text for every document."""
    path = _path(None)

    def digest(text: str):
        ids = codec(path).encode(text)
        back = codec(path).decode(ids).encode()
        return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(back).hexdigest()

    made = text_function(digest, "n_tokens long, ids_sha256 string, decoded_sha256 string")("text")
    return read_table(spark, folder, "documents").select("doc_id", made.alias("made")).select("doc_id", F.col("made.*"))
