"""Prepare a document corpus for training: filter, deduplicate, mask, mix and tokenize.

Every stage takes (spark, docs, sf_dir) and works on the documents that the one before kept.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from skillscope.llm import piece_encoding, secret_scan, simhash, source_mix, toxicity
from skillscope.llm.storage import stored


def packed(docs: DataFrame) -> Column:
    """All columns of the documents as one, ``doc``, so that a stage's own columns can't clash with them."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, learned from the labelled ones.

    Null and empty texts are scored like any other text without known words.
    """
    model = toxicity.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity.score(F.col("text"), model) < 0.5)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Ids may repeat or be null, so rows are told apart by a key of their own; of equal ids the
    smallest key stays, and a null id only where the group has no other.
    """
    keyed = stored(docs.select(packed(docs), F.monotonically_increasing_id().alias("row")), "keyed_documents")
    place = F.struct(F.col("doc.doc_id").isNull().alias("no_id"), F.col("doc.doc_id").alias("doc_id"), "row")
    groups = simhash.near_groups(keyed.select(place.alias("doc_id"), "doc.text"), words_per_shingle=3, most=2)
    copies = groups.where("doc_id.row <> component_id.row").select("doc_id.row")
    return keyed.join(copies, "row", "left_anti").select("doc.*")


def with_masked_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mask; every document stays, null and empty texts as they are."""
    found = secret_scan.with_secrets(docs.select(packed(docs), "text"), secret_scan.fit(secret_scan.labelled_tokens(docs)))
    return source_mix.with_texts(found.select("doc", secret_scan.masked(F.col("text"), F.col("secrets")).alias("text")), docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take as much of each source as its weight asks for, up to twice its words.

    Null and empty texts have no words to take and are left out.
    """
    return source_mix.mixed_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text; null and empty texts have none."""
    model = piece_encoding.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return docs.select("doc_id", "source", piece_encoding.encode(F.col("text"), model).alias("ids"))


STAGES = [
    ("toxicity", without_toxic),
    ("near copies", without_near_copies),
    ("secrets", with_masked_secrets),
    ("source mix", mixed_sources),
    ("token ids", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each stored before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline_{name.replace(' ', '_')}")
    return docs
