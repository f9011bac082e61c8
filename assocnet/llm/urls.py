"""Judge page addresses by lists of hosts and paths, held in Bloom filter cascades.

The first level of a cascade is a Bloom filter of the listed keys. Its false
positives among all keys that the corpus can ask for are known, as the corpus
is at hand: they go into the second level, the listed keys which that level
would wrongly take into the third, and so on until nothing is left to correct.
For every key of the corpus the cascade then answers exactly, from a few bits
per listed key, and judging a page needs no join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assocnet.llm.text import read_table, stored

# Host and path prefixes and their verdicts; the longest that fits an address decides.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
DEFAULT_VERDICT = "allow"

# A list of this many keys needs a few MB of filter bits, which every task gets with the plan.
MAX_LISTED = 1_000_000


def host_of(url: Column) -> Column:
    """Letters after the first '://' up to '/', '?', '#' or the end, A-Z as a-z; else empty."""
    found = F.regexp_extract(url, r"^(?s).*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to '?', '#' or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s).*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address_keys(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """All keys that could be a rule for an address, the longest first (of equal length the longest host).

    A key is the host's last labels with a start of the path, in the numbers
    of labels and path letters that occur in the rules.
    """
    shapes = {(r.partition("/")[0].count(".") + 1, len(r) - r.index("/")) for r in rules}
    keys = [
        F.when(F.length(path) >= n, F.concat(F.substring_index(host, ".", -labels), F.substring(path, 1, n)))
        for labels, n in sorted(shapes, reverse=True)
    ]
    sized = F.array(*[F.struct((-F.length(k)).alias("n"), F.lit(at).alias("at"), k.alias("key")) for at, k in enumerate(keys)])
    return F.transform(F.array_sort(F.filter(sized, lambda x: x["key"].isNotNull())), lambda x: x["key"])


@dataclass
class Level:
    """One Bloom filter: 64-bit words of its bits and the number of hash functions."""

    words: list[int]
    hashes: int
    seed: int

    def holds(self, key: Column) -> Column:
        bits = F.lit(self.words) if self.words else F.array().cast("array<long>")
        found = F.lit(True)
        for k in range(self.hashes):
            at = bit_place(key, self.seed, k, 64 * len(self.words))
            found &= F.getbit(F.element_at(bits, (F.shiftright(at, 6) + 1).cast("int")), at.bitwiseAND(63).cast("int")) == 1
        return found


def bit_place(key: Column, seed: int, k: int, bits: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(seed), F.lit(k)), F.lit(bits).cast("long"))


def build_level(keys: DataFrame, n: int, false_positives: float, seed: int) -> Level:
    """A Bloom filter of the `n` values of column `key`; bits are gathered by 64-bit word."""
    hashes = max(1, round(-math.log2(false_positives)))
    words = max(1, math.ceil(n * hashes / math.log(2) / 64))
    places = F.explode(F.array(*[bit_place(F.col("key"), seed, k, 64 * words) for k in range(hashes)]))
    set_bits = (
        keys.select(places.alias("at"))
        .groupBy(F.shiftright("at", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(at & 63 as int))")).alias("bits"))
    )
    found = dict(set_bits.collect())
    return Level([found.get(w, 0) for w in range(words)], hashes, seed)


@dataclass
class Cascade:
    """Alternating levels; a key is listed if it drops out at an even level, or passes an odd number of them."""

    levels: list[Level]

    def lists(self, key: Column) -> Column:
        """Whether a key of the universe is on the list, exactly."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for depth in range(len(self.levels) - 1, -1, -1):
            answer = F.when(self.levels[depth].holds(key), answer).otherwise(F.lit(depth % 2 == 1))
        return answer


def build_cascade(listed: list[str], universe: DataFrame) -> Cascade:
    """A cascade that tells the `listed` keys from all others in column `key` of `universe`.

    The first level's error rate is set so that it passes about as many
    unlisted keys as there are listed ones, however large the corpus; each
    further level halves what is left.
    """
    listed = sorted(set(listed))
    if len(listed) > MAX_LISTED:
        raise ValueError(f"{len(listed)} keys are too many to send with the plan; at most {MAX_LISTED}")
    inside = universe.sparkSession.createDataFrame([(k,) for k in listed], "key string")
    outside = universe.join(inside, "key", "left_anti")
    sets, levels, n = [inside, outside], [], len(listed)
    rate = min(0.5, n / max(1, outside.count()) / math.sqrt(2))
    while n:
        own, other = len(levels) % 2, (len(levels) + 1) % 2
        levels.append(build_level(sets[own], n, rate, len(levels)))
        sets[other] = sets[other].where(levels[-1].holds(F.col("key")))
        n, rate = sets[other].count(), 0.5
    return Cascade(levels)


def judge_addresses(pages: DataFrame, rules: dict[str, str] = RULES, default: str = DEFAULT_VERDICT) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's `url`.

    Returns page_id, host, path, rule and verdict. A rule is a host and the
    start of a path, such as `example.com/en/`; it fits the host and all its
    subdomains, and the longest that fits decides. Without one, rule is null
    and the verdict is `default`. A null address, or one without '://', has an
    empty host and path. Repeated rows are judged alike, other columns dropped.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    keys = address_keys(F.col("host"), F.col("path"), rules)
    universe = stored(parts.select(F.explode(keys).alias("key")).distinct(), "address-keys")
    lists = {
        verdict: build_cascade([r for r, v in rules.items() if v == verdict], universe)
        for verdict in sorted(set(rules.values()))
    }

    def fits(key: Column) -> Column:
        return reduce(or_, [cascade.lists(key) for cascade in lists.values()])

    ruled = parts.withColumn("rule", F.get(F.filter(keys, fits), F.lit(0)))
    verdict = F.coalesce(*[F.when(c.lists(F.col("rule")), F.lit(v)) for v, c in lists.items()], F.lit(default))
    return ruled.select(
        "page_id", "host", "path", "rule", F.when(F.col("rule").isNull(), F.lit(default)).otherwise(verdict).alias("verdict")
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict for the address of every page."""
    return judge_addresses(read_table(spark, folder, "pages"))


# Reference statement over the view `pages`: the rules tried one by one.
PAGE_VERDICTS_SQL = """
WITH cut AS (
    SELECT page_id,
           CASE WHEN contains(url, '://') THEN substr(url, strpos(url, '://') + 3) ELSE '' END AS rest
    FROM pages
), parts AS (
    SELECT page_id,
           translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(substr(rest, length(regexp_extract(rest, '^[^/?#]*')) + 1), '^[^?#]*') AS path
    FROM cut
), rules(rule, rule_host, rule_path, verdict) AS (
    VALUES ('com/', 'com', '/', 'allow'), ('example.com/en/', 'example.com', '/en/', 'block'),
           ('www.example.com/en/', 'www.example.com', '/en/', 'allow'), ('net/es/', 'net', '/es/', 'block'),
           ('net/fr/', 'net', '/fr/', 'block')
), fitting AS (
    SELECT page_id, host, path, rule, verdict,
           row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC NULLS LAST) AS place
    FROM parts LEFT JOIN rules
      ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict FROM fitting WHERE place = 1
"""
