"""Turn raw documents into a training corpus.

Each stage takes the documents that the one before it kept. ``run`` writes them to the shared checkpoint
folder between stages, so a lost executor never sets the work back by more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm import decontamination, exact_dedup, jobs, mixing, simhash, toxicity
from tillflow.llm.names import free_names
from tillflow.operators.keys import row_key
from tillflow.session import materialize, small_batches


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model learned from the labels calls toxic. Rows equal in id and text stay or go together."""
    key, (toxic_key,) = row_key("doc_id", "text"), free_names(docs, "toxic_key")
    with small_batches(spark):
        model = toxicity.fit_toxicity(docs, jobs.read(spark, sf_dir, "labels"))
        scores = model.score(docs.select(key.alias("doc_id"), "text"))
        toxic = materialize(scores.where("score >= 0.7").select(F.col("doc_id").alias(toxic_key)).distinct(), "toxic")
    return docs.join(toxic, key == F.col(toxic_key), "left_anti")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of documents with equal texts."""
    with small_batches(spark):
        return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of near duplicates: three-word shingles, at most three differing bits."""
    with small_batches(spark):
        return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    return decontamination.drop_contaminated(docs, jobs.read(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Choose how often each document is repeated so that the sources reach their target weights."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents of ``sf_dir``."""
    docs = jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
