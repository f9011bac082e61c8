"""Expressions over lineages: label cleaning and merged-taxon ids."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from assocnet.schemas import RANKS, rank_column, rank_title


def clean_label(col: Column | str) -> Column:
    """A rank label, or NULL when it is NULL, empty or ends in '_' ('g__')."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNotNull() & (c != "") & ~c.endswith("_"), c)


def kept_ranks(level: str) -> list[str]:
    """Rank columns from kingdom down to `level`."""
    return RANKS[: RANKS.index(rank_column(level)) + 1]


def lineage_id(level: str, prefix: str = "") -> Column:
    """Deterministic id of the merged taxon at `level`.

    The capitalised rank, ':' and the cleaned labels from kingdom to the
    rank joined by ';', an unassigned rank as empty text, for example
    'Family:k__A;p__B;;o__D;f__E'. `array_join` with a replacement keeps the
    empty slots, so different lineages never share an id.
    """
    labels = F.array(*[clean_label(F.col(prefix + r)) for r in kept_ranks(level)])
    return F.concat(F.lit(rank_title(level) + ":"), F.array_join(labels, ";", ""))
