"""Clean and pack the documents of a corpus for language-model training.

Each stage takes all documents that the stage before it kept. Its result is written as
Parquet and read again, so a stage that fails is the only one to repeat.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotcast.llm.decontamination import benchmark_overlaps
from lotcast.llm.packing import pack_documents
from lotcast.llm.quality import quality_verdicts
from lotcast.llm.simhash import near_duplicates
from lotcast.llm.staging import corpus_table, written

LEAST_PASSAGE = 6


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules. Rows that share a ``doc_id`` stay or go
    together, here and in the next two stages."""
    return docs.join(quality_verdicts(docs).where("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies. Null, empty and blank
    texts are copies of each other."""
    groups = near_duplicates(docs, shingle=4, distance=4)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark. Whole items of fewer than LEAST_PASSAGE
    words don't count: clean texts hold them by chance. Null and empty texts stay."""
    leaks = benchmark_overlaps(docs, corpus_table(spark, sf_dir, "benchmark")).where(F.col("n_equal") >= LEAST_PASSAGE)
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents' tokens in training sequences of 2048 tokens. A null or empty
    text takes one token, the end mark."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
