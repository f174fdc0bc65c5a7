"""Clean a table of documents for language-model training.

``run`` applies the stages in order.  Each is written as Parquet before the
next reads it, so a stopped run repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmarket.llm import byte_bpe, decontamination, exact_dedup, language_id, near_dedup
from jobmarket.llm.queries import table, tokenizer_file
from jobmarket.llm.storage import written


def without_copies(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` without those that ``found`` doesn't keep.

    Rows that share an id stay if one of them is kept, and rows without an id
    always stay, so no text is lost to another row's copy.
    """
    dropped = found.groupBy("doc_id").agg(F.bool_or("kept").alias("kept")).where("NOT kept")
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def identified_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language: no text, no letter in it, or nothing that occurs in the labelled documents.

    If no document is labelled, there is nothing to tell languages by, and all documents with a letter stay.
    """
    model = language_id.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return language_id.with_known_language(docs, model)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with equal texts, keep the one with the smallest id."""
    return without_copies(docs, exact_dedup.equal_texts(docs))


def distinct_contents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near-duplicate documents, keep the one with the smallest id."""
    return without_copies(docs, near_dedup.near_duplicates(docs))


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return decontamination.without_contamination(docs, table(spark, sf_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, checked by decoding them."""
    return byte_bpe.encode(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"), keep=["doc_id"], check=True)


STAGES = [
    ("language ID", identified_language),
    ("exact deduplication", distinct_texts),
    ("near deduplication", distinct_contents),
    ("benchmark decontamination", clean_of_benchmarks),
    ("byte-level BPE", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return ``doc_id`` and ``token_ids`` of what is left."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs
