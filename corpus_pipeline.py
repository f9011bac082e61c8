"""Prepare a corpus for training: five stages, each stored before the next one reads it.

Run all of them with `run(spark, folder)`, where the folder holds the tables
`documents` and `benchmark`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from assocnet.llm.bpe import encode_documents
from assocnet.llm.contamination import drop_contaminated
from assocnet.llm.near_duplicates import drop_near_duplicates
from assocnet.llm.pii import mask_personal_data
from assocnet.llm.quality import quality_filter
from assocnet.llm.text import read_table, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules, and lines that a host repeats everywhere."""
    return quality_filter(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates (five-word shingles, similarity 0.8)."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold items of the table `benchmark`."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mask_people(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind."""
    return mask_personal_data(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return encode_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", keep_uncontaminated),
    ("personal data", mask_people),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to `documents`; every stage but the last is stored in the shared checkpoint folder."""
    *first, (_, last) = STAGES
    docs = reduce(
        lambda docs, stage: stored(stage[1](spark, docs, folder), "stage"), first, read_table(spark, folder, "documents")
    )
    return last(spark, docs, folder)
