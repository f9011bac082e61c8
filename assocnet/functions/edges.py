"""Expressions over edge rows: canonical endpoints, weights and signs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def clean_weight(col: Column | str = "weight") -> Column:
    """The weight with NaN read as NULL (unweighted)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def sign_of(col: Column | str = "weight") -> Column:
    """Sign of a weight as int: -1, 0 (also -0.0), +1, or NULL for NULL or NaN."""
    w = clean_weight(col)
    return F.when(w.isNotNull(), F.signum(w).cast("int"))


def sign_rank(sign: Column | str = "sign") -> Column:
    """Order of sign groups when one must win: +1 > 0 > -1 > NULL."""
    s = F.col(sign) if isinstance(sign, str) else sign
    return F.coalesce(s, F.lit(-2))


def canonical(df: DataFrame, keep: tuple = ("network_id",)) -> DataFrame:
    """Rows with endpoints sorted by binary string order and NaN weights cleared.

    `least`/`greatest` on strings compare UTF-8 bytes, so 'OTU_10' sorts
    before 'OTU_2' and upper case before lower case. Endpoints are never
    NULL in stored edges; validation refuses NULL endpoints earlier.
    """
    return df.select(
        *keep,
        F.least("source", "target").alias("source"),
        F.greatest("source", "target").alias("target"),
        clean_weight("weight").alias("weight"),
    )
