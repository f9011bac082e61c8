"""Find credentials in documents with column functions only.

Strict patterns report assigned passwords and tokens, access keys and long
hexadecimal strings. Other long strings go through a battery of randomness
tests for their inferred encoding:

* chi-squared: are the alphabet's symbols used evenly?
* serial correlation: does a symbol say nothing about the next one?
* runs: do letters, capitals, digits and signs change places far more often
  than in names, paths and words?

The first two must not speak against chance. The third gives a p-value under
the assumption that the string is an ordinary name, and the false-discovery
rate is controlled over all strings of the corpus, apart for each class of
lengths, since short strings are many and prove little.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assocnet.llm.text import read_table, stored

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Patterns by kind; a match of `assign` counts if its value has 6 letters at least.
PATTERNS = {
    "assign": ASSIGN,
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"(?<![0-9a-f])[0-9a-f]{24,}",
}
KINDS = [*PATTERNS, "random"]
STRING = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}"

ALPHABETS = {
    "hex": ("^(?:[0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef"),
    "base32": ("^[A-Z2-7]+=*$", "abcdefghijklmnopqrstuvwxyz234567"),
    "base64": ("", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
}
CLASS_RUNS = "[A-Z]+|[a-z]+|[0-9]+|[^A-Za-z0-9]+"
NAME_CHANGES = 0.2  # most changes of letter class between neighbours in ordinary names, as a share
DEVIATIONS = 3.5  # standard deviations that a random string may be off in the first two tests
FALSE_DISCOVERIES = 0.01
LENGTH_CLASSES = (16, 24, 32, 48, 64)
BLOCK = 256


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a + x)


def let(value: Column, body) -> Column:
    """`body(value)` with the value computed once, also where the body uses it for every element of an array."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running_sums(values: Column) -> Column:
    """Sums of an array of numbers up to each element, by blocks so that long arrays stay cheap."""
    blocks = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(values) - 1) / BLOCK).cast("int")),
        lambda b: _sum(F.slice(values, b * BLOCK + 1, F.lit(BLOCK))),
    )
    before = F.aggregate(
        blocks, F.array(F.lit(0).cast("long")), lambda done, x: F.array_append(done, F.element_at(done, -1) + x)
    )

    def sums(done: Column) -> Column:
        block = lambda i: F.floor(i / BLOCK).cast("int")
        return F.transform(
            values, lambda x, i: F.get(done, block(i)) + _sum(F.slice(values, block(i) * BLOCK + 1, i % BLOCK)) + x
        )

    return let(before, sums)


def matches(text: Column, pattern: str) -> Column:
    """The matches of a pattern in a text: an array of start, end and value.

    What stands between the matches comes from splitting by the same pattern;
    the lengths of both give the places, in code points.
    """

    def placed(hits: Column) -> Column:
        gaps = F.slice(F.transform(F.split(text, pattern, -1), F.length), F.lit(1), F.size(hits))
        ahead = F.slice(F.concat(F.array(F.lit(0)), F.transform(hits, F.length)), F.lit(1), F.size(hits))
        steps = F.zip_with(gaps, ahead, lambda a, b: (a + b).cast("long"))
        return F.zip_with(
            hits, let(steps, running_sums),
            lambda h, s: F.struct(s.alias("start"), (s + F.length(h)).alias("end"), h.alias("value")),
        )

    none = F.array().cast("array<struct<start:long,end:long,value:string>>")
    return let(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda hits: F.when(F.size(hits) > 0, placed(hits)).otherwise(none)
    )


def name_likeness(value: Column) -> Column:
    """Upper bound of the chance that an ordinary name looks as random as `value`; null if a test speaks against chance."""
    n = F.length(value).cast("double")
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, x: a + x)

    def battery(alphabet: str, fold: bool) -> Column:
        size = len(alphabet)
        symbols = F.split(value, "")

        def tests(symbols: Column) -> Column:
            counts = F.transform(F.array_distinct(symbols), lambda s: n - F.length(F.replace(value, s)))
            squares = total(F.transform(counts, lambda c: c * c))
            even = squares * size / n - n <= size - 1 + DEVIATIONS * (2 * (size - 1)) ** 0.5
            codes = F.transform(symbols, lambda s: F.instr(F.lit(alphabet), F.lower(s) if fold else s).cast("double"))
            centred = let(codes, lambda c: let(total(c) / n, lambda m: F.transform(c, lambda x: x - m)))
            return even & let(centred, unrelated)

        def unrelated(c: Column) -> Column:
            following = F.zip_with(F.slice(c, F.lit(1), F.size(c) - 1), F.slice(c, F.lit(2), F.size(c) - 1), lambda a, b: a * b)
            return F.abs(total(following)) <= DEVIATIONS * total(F.transform(c, lambda x: x * x)) / F.sqrt(n)

        return let(symbols, tests)

    random = F.when(value.rlike(ALPHABETS["hex"][0]), battery(ALPHABETS["hex"][1], True))
    random = random.when(value.rlike(ALPHABETS["base32"][0]), battery(ALPHABETS["base32"][1], True))
    random = random.otherwise(battery(ALPHABETS["base64"][1], False))

    def chance(changes: Column) -> Column:
        rest = F.greatest(1 - changes, F.lit(1e-9))
        surprise = changes * F.log(changes / NAME_CHANGES) + rest * F.log(rest / (1 - NAME_CHANGES))
        return F.when(changes > NAME_CHANGES, F.when(random, F.exp(-(n - 1) * surprise)))

    return let((F.regexp_count(value, F.lit(CLASS_RUNS)) - 1) / (n - 1), chance)


def length_class(value: Column) -> Column:
    out = F.lit(LENGTH_CLASSES[0])
    for n in LENGTH_CLASSES[1:]:
        out = F.when(F.length(value) >= n, n).otherwise(out)
    return out


def discovery_limits(strings: DataFrame, rate: float = FALSE_DISCOVERIES) -> dict[int, int]:
    """For each length class the least strength (tenths of a power of ten of p) that is a discovery.

    `strings` has `size` (length class) and `strength`. The step-up rule of
    Benjamini and Hochberg runs over counts by strength, a table of bounded size.
    """
    counts = strings.groupBy("size", "strength").count()
    of_class = Window.partitionBy("size")
    ranked = counts.withColumn("all", F.sum("count").over(of_class)).withColumn(
        "rank", F.sum("count").over(of_class.orderBy(F.desc("strength")))
    )
    kept = ranked.where(F.pow(F.lit(10.0), -F.col("strength") / 10) <= rate * F.col("rank") / F.col("all"))
    return dict(kept.where("strength > 0").groupBy("size").agg(F.min("strength")).collect())


def find_secrets(docs: DataFrame, rate: float = FALSE_DISCOVERIES) -> DataFrame:
    """Credentials in each document's whole text.

    Returns doc_id, `strict` and `spans`: arrays of start, kind (place in
    KINDS) and end (code points, end exclusive), sorted. `spans` also has the
    random-looking strings that touch no strict one. A null or empty text has
    none; repeated rows are scanned alike; other columns are dropped.
    """
    text = F.coalesce("text", F.lit(""))
    places = {**{kind: matches(text, pattern) for kind, pattern in PATTERNS.items()}, "strings": matches(text, STRING)}
    long_value = lambda x: F.length(F.regexp_extract(x["value"], ASSIGN, 1)) >= 6
    places["assign"] = F.filter(places["assign"], long_value)
    found = docs.select("doc_id", *[c.alias(name) for name, c in places.items()])
    span = lambda kind: lambda x: F.struct(x["start"], F.lit(KINDS.index(kind)).alias("kind"), x["end"])
    found = found.withColumn("strict", F.array_sort(F.concat(*[F.transform(k, span(k)) for k in PATTERNS])))
    apart = lambda x: ~F.exists("strict", lambda s: (s["start"] < x["end"]) & (x["start"] < s["end"]))
    strength = lambda x: F.least(F.floor(-10 * F.log10(F.coalesce(name_likeness(x["value"]), F.lit(1.0)))), F.lit(3000))
    tested = lambda x: F.struct(
        x["start"], F.lit(KINDS.index("random")).alias("kind"), x["end"],
        length_class(x["value"]).alias("size"), strength(x).cast("int").alias("strength"),
    )
    scanned = stored(
        found.select("doc_id", "strict", F.transform(F.filter("strings", apart), tested).alias("strings")), "scanned-strings"
    )
    limits = discovery_limits(scanned.select(F.inline("strings")).select("size", "strength"), rate)
    is_random = lambda x: F.coalesce(*[F.when(x["size"] == n, x["strength"] >= s) for n, s in limits.items()], F.lit(False))
    random = F.transform(F.filter("strings", is_random), lambda x: F.struct(x["start"], x["kind"], x["end"]))
    return scanned.select("doc_id", "strict", F.array_sort(F.concat("strict", random)).alias("spans"))


def joined_spans(spans: str) -> Column:
    """Spans as kind:start:end, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")


def spans_of_kind(spans: str, kind: str) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda x: x["kind"] == KINDS.index(kind))).cast("long")


def secret_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and spans of credentials for every document."""
    found = find_secrets(read_table(spark, folder, "documents"))
    counts = [spans_of_kind("strict", kind).alias(f"n_{kind}") for kind in PATTERNS]
    return found.select(
        "doc_id", *counts, F.sha2(joined_spans("strict"), 256).alias("base_sha256"), joined_spans("spans").alias("spans")
    )
