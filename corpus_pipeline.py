"""From raw documents to packed training windows.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is
written and read back as the next stage's documents. All but the last return
the columns they were given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.llm import packing, quality_rules, secret_scan, simhash, source_mixing
from loomwork.llm.common import staged
from loomwork.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one_per_group(docs, shingle=3, radius=3)


def masked_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets by their kind; the character count follows the text."""
    return secret_scan.without_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source's documents as often as its weight asks."""
    return source_mixing.mixed_documents(docs)


def packed_windows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the mix into training windows."""
    return packing.packed_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("secrets", masked_documents),
    ("source mix", mixed_documents),
    ("packing", packed_windows),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
