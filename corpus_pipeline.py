"""Cleans a folder's ``documents`` and packs them for training, one stored stage after the other.

Toxic documents, exact copies and near copies go; secrets are masked in the
texts that stay; what is left is cut into sequences of token ids and packed into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm import exact, secrets, simhash, toxicity
from kassa.llm.common import free_name, stored
from kassa.llm.queries import held_out, packed_tokens
from kassa.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that score below one half, by a model fitted to the folder's labels."""
    labels = read_table(spark, root, "labels").where(~held_out(F.col("doc_id")))
    model, score = toxicity.fit(spark, docs, labels), free_name(docs, "toxicity")
    scored = docs.withColumn(score, toxicity.toxicity(spark, model, F.col("text"))["score"])
    return scored.where(F.col(score) < 0.5).drop(score)


def without_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each text, white space aside."""
    return exact.drop_duplicates(spark, docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group with fingerprints of 3-word shingles linked at two bits or fewer."""
    return simhash.drop_near_duplicates(spark, docs, shingle=3, max_bits=2)


def with_masked_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with secrets masked and the length brought up to date."""
    masked = docs.withColumn("text", secrets.redacted(F.col("text")))
    return masked.withColumn("n_chars", F.char_length("text").cast("bigint")) if "n_chars" in docs.columns else masked


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document's sequences of token ids with their bucket, batch and place."""
    return packed_tokens(spark, docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("secrets", with_masked_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``; each is written and read back as the next one's input."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, root), f"pipeline-{name.replace(' ', '-')}")
    return docs
