"""Prepare a training corpus: from raw documents to packed sequences of tokens.

Each stage takes (spark, docs, sf_dir) and returns a table that is written before
the next one reads it. All stages but the last return rows of ``docs`` unchanged,
without the documents that they reject.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.llm import benchmark_leaks, exact_copies, near_copies, packing, quality_model
from panelcast.llm.encoding import tokenizer_path
from panelcast.llm.tables import read_table, stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject texts of low quality, by a model learned from the stored labels."""
    model = quality_model.fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return quality_model.keep_good_documents(docs, model)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of all documents whose texts differ in white space only."""
    return exact_copies.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by similar texts."""
    return near_copies.keep_one_near_copy(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that contain a passage of the stored benchmark."""
    return benchmark_leaks.drop_leaking_documents(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the remaining texts and pack them into sequences with an even mixture of sources."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), "corpus")
    return STAGES[-1][1](spark, docs, sf_dir)
