"""Preparation of a document corpus for training, in stages.

Each stage takes the documents that the one before kept.  All but the last
return the columns of the documents; the last returns where their pieces lie in
the training sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tablewright.llm.bpe import read_tokenizer
from tablewright.llm.decontaminate import drop_contaminated
from tablewright.llm.exact_dedup import drop_copies
from tablewright.llm.near_dedup import drop_near_copies
from tablewright.llm.packing import pack
from tablewright.llm.texts import read_table
from tablewright.llm.toxicity import learn_toxicity, score_toxicity
from tablewright.sources.warehouse import checkpoint_root

#: Documents scored at least this high are rejected.
TOXIC_SCORE = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject toxic documents, as learned from all labels."""
    model = learn_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return score_toxicity(docs, model, score="_toxicity").where(f"_toxicity < {TOXIC_SCORE}").drop("_toxicity")


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of all documents with the same text."""
    return drop_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_copies(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that repeat benchmark items."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the rest into training sequences."""
    return pack(docs, read_tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", keep_one_copy),
    ("near_dedup", keep_one_near_copy),
    ("decontamination", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read again."""
    docs, folder = read_table(spark, sf_dir, "documents"), f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
