"""Column expressions shared by the operators; all are Spark built-ins."""

from assocnet.functions.edges import canonical, clean_weight, sign_of, sign_rank
from assocnet.functions.taxonomy import clean_label, lineage_id
from assocnet.functions.text import file_stem, weight_text

__all__ = [
    "canonical",
    "clean_weight",
    "sign_of",
    "sign_rank",
    "clean_label",
    "lineage_id",
    "file_stem",
    "weight_text",
]
