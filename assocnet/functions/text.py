"""Text expressions: file names and weight formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def file_stem(path: Column | str = "path") -> Column:
    """File name after the last '/' up to its first dot (all of it without a dot)."""
    p = F.col(path) if isinstance(path, str) else path
    return F.substring_index(F.substring_index(p, "/", -1), ".", 1)


def file_extension(path: Column | str = "path") -> Column:
    """Text after the last dot of the file name, lower-cased ('' without a dot)."""
    p = F.col(path) if isinstance(path, str) else path
    name = F.substring_index(p, "/", -1)
    return F.when(name.contains("."), F.lower(F.substring_index(name, ".", -1))).otherwise(F.lit(""))


def weight_text(col: Column | str) -> Column:
    """A double as text: whole numbers without a decimal point ('1', '-1').

    Other values use Spark's shortest round-trip form ('0.25').
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == F.rint(c), F.format_string("%.0f", c + F.lit(0.0))).otherwise(c.cast("string"))
