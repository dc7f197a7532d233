"""From raw documents to packed training sequences, one stage after another.

Each stage reads what the one before has written. All but the last return the
columns of ``documents``; the last returns pieces of training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.exact import without_exact_copies
from daybook.llm.nearcopies import without_near_copies
from daybook.llm.packing import pack_documents
from daybook.llm.quality import fitted_on_labels, score_quality
from daybook.llm.repeats import remove_repeats
from daybook.llm.stored import stored

#: Documents with a lower quality score are rejected.
LEAST_QUALITY = 0.3


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on ``labels``, doesn't reject."""
    model = fitted_on_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(docs, model).where(F.col("score") >= LEAST_QUALITY).select(docs.columns)


def one_of_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return without_exact_copies(docs)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return without_near_copies(docs)


def repeats_removed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold; their lengths follow."""
    return remove_repeats(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of training sequences, with their tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", one_of_equal_texts),
    ("near dedup", one_of_near_copies),
    ("substring dedup", repeats_removed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each one's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
