"""Shared text helpers: vectorised words and hashes, per-document functions, stored steps."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from assocnet.session import checkpoint_dir

# Bytes that belong to a word when words are separated by white space only.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

# Long texts are hashed in blocks of about this many bytes, cut between words.
BLOCK = 1 << 20

SLICE = 256  # texts that a worker turns into Python objects at a time

_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20260110).integers(1, 2**63, 256, dtype=np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table `name` of a folder of tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new folder under the shared checkpoint folder and read it back.

    Later steps start from the files, so they survive lost executors and never
    repeat the work that made `df`.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_function(fn: Callable, schema: str) -> Callable[[Column | str], Column]:
    """A column function that applies `fn` to each whole text (null: empty) in Arrow batches.

    `fn` returns one tuple in the order of `schema`. Only `SLICE` texts and their
    results are Python objects at a time, so a worker needs little more than the
    batch itself.
    """
    fields = list(to_arrow_type(StructType.fromDDL(schema)))

    def run(texts: pa.Array) -> pa.Array:
        made = []
        for at in range(0, len(texts), SLICE):
            columns = zip(*[fn("" if t is None else t) for t in texts.slice(at, SLICE).to_pylist()])
            made.append(pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], fields=fields))
        return pa.concat_arrays(made) if made else pa.array([], pa.struct(fields))

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, schema)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit hashes so that every bit depends on all others."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2^64, n of each at least."""
    if len(_powers["up"]) < n:
        for key, base in (("up", _MULTIPLIER), ("down", pow(_MULTIPLIER, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[key] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def prefix_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the given stretches of a byte array, equal for equal bytes anywhere; not yet scrambled."""
    up, down = _powers_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return (sums[ends] - sums[starts]) * down[starts]


def word_bounds(data: np.ndarray, inside: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends (exclusive) of the words of a byte array."""
    flags = np.zeros(len(data) + 2, bool)
    flags[1:-1] = inside[data]
    edges = np.flatnonzero(flags[1:] != flags[:-1])
    return edges[::2], edges[1::2]


def _blocks(data: np.ndarray, inside: np.ndarray) -> Iterator[np.ndarray]:
    """Cut a long byte array after separators."""
    at = 0
    while len(data) - at > BLOCK:
        cut = at + BLOCK
        while cut < len(data):
            gaps = np.flatnonzero(~inside[data[cut : cut + BLOCK]])
            if len(gaps):
                cut += int(gaps[0])
                break
            cut = min(len(data), cut + BLOCK)
        yield data[at:cut]
        at = cut
    yield data[at:]


def word_hashes(data: bytes, inside: np.ndarray = NOT_SPACE) -> np.ndarray:
    """A 64-bit hash of every word, equal for equal words of any text."""
    found = []
    for block in _blocks(np.frombuffer(data, np.uint8), inside):
        found.append(mix(prefix_hashes(block, *word_bounds(block, inside))))
    return np.concatenate(found)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes of all runs of `size` words, sorted; fewer words make one run; none, no run."""
    size = min(size, len(words))
    if not size:
        return np.empty(0, np.uint64)
    out = words[: len(words) - size + 1]
    for k in range(1, size):
        out = mix(out) + words[k : len(words) - size + 1 + k]
    return np.unique(mix(out))
