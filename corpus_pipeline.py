"""From raw documents to token ids: the preparation of a training corpus in five steps.

Each step takes what the one before kept and is written before the next begins, so a
lost executor costs at most one step.

    spark-submit corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from prodlens.llm.exact_dedup import distinct_documents
from prodlens.llm.mixing import mixed_documents
from prodlens.llm.near_dedup import without_near_duplicates
from prodlens.llm.pieces import load_vocabulary
from prodlens.llm.tables import read_corpus, stored
from prodlens.llm.tokens import decoded, encoded
from prodlens.llm.toxicity import clean_documents


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the classifier chain does not call toxic."""
    return clean_documents(docs, read_corpus(spark, sf_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return distinct_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares most five-word shingles."""
    return without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the sources to their target weights; a document may come more than once."""
    return mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the text as decoded from them."""
    vocabulary = load_vocabulary()
    ids = encoded(docs.select("doc_id", "source", "lang", "text"), vocabulary).drop("text")
    return decoded(ids, vocabulary, column="text")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus").getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
