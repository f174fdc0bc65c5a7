"""Corpus reports: each operator over its whole table, reduced to one short row per document."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmarket.llm import (
    byte_bpe,
    chat,
    decontamination,
    divergence,
    exact_dedup,
    extraction,
    language_id,
    near_dedup,
    packing,
    shards,
    token_counts,
    vector_codes,
    warc,
)
from jobmarket.llm.storage import written
from jobmarket.session import shared_work_dir

#: Documents with more tokens than this don't fit a context window.
CONTEXT_TOKENS = 4096
END_ID = 2
#: Closes each document in packed sequences.
PACKED_END_ID = 1


def tokenizer_file(name: str) -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def token_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as compressed token shards and describe what is read back from them."""
    path = shared_work_dir(spark)
    shards.write_token_shards(table(spark, tables_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), END_ID)
    return shards.read_token_shards(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with equal texts; of each group the newest one, with the largest id, stays."""
    return exact_dedup.equal_texts(table(spark, tables_dir, "documents"), keep="largest")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extraction.extract_main_text(table(spark, tables_dir, "pages"), keep=["page_id", "url"])


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model that has not seen the held-out quarter of them."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language_id.train(docs.where(~held_out))
    return language_id.identify(docs.withColumn("held_out", held_out), model, keep=["doc_id", "held_out"])


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document and what they decode to, as digests."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode(table(spark, tables_dir, "documents"), ranks, keep=["doc_id"])
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        sha256(F.concat_ws(",", F.col("token_ids").cast("array<string>"))).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many of its words stand in benchmark passages, and of which items."""
    found = decontamination.find_contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), keep=["doc_id"])
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), sha256(F.concat_ws(",", "items")).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    found = near_dedup.near_duplicates(table(spark, tables_dir, "documents"), shingle_words=2, percent=80)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, and which of them exceed the context window."""
    counted = token_counts.count_tokens(table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"), keep=["doc_id"])
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives and list the records read back."""
    path = shared_work_dir(spark)
    warc.write_warc(table(spark, tables_dir, "pages"), path)
    return warc.read_warc(spark, path).where("problem IS NULL").select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to")
    )


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations as training text and describe what is read back from it."""
    formatted = chat.format_conversations(conversations)
    turns = formatted.select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"), chat.learned_texts(F.col("formatted"), F.col("loss_runs")).alias("learned"))
    loss = F.array_join("learned", "")
    return turns.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        sha256(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        sha256(loss).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document stands in the training sequences."""
    sequences = packing.pack_documents(table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), PACKED_END_ID)
    pieces = sequences.select("sequence_id", "tokens", F.explode("pieces").alias("p"))
    ids = F.substring("tokens", (4 * F.col("p.offset") + 1).cast("int"), (4 * F.col("p.length")).cast("int"))
    return pieces.select("p.doc_id", "p.piece", "p.start", "p.length", F.crc32(ids).alias("ids_crc32"), "sequence_id", "p.offset")


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source, how far its words are from every other source's of the language, and which terms are typical of it."""
    return divergence.audit_sources(table(spark, tables_dir, "documents"))


def vector_codes_and_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding as eight codes, with its error and that of all embeddings with its label."""
    coded, books = vector_codes.compress_vectors(table(spark, tables_dir, "embeddings"))
    coded = written(coded)
    labels = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(vector_codes.codebooks_digest(books)).alias("codebooks_sha256")
    )
