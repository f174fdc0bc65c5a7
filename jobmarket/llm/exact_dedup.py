"""Exact deduplication by sorting the texts themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from jobmarket.llm.storage import written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A text with more copies than this is sorted in several runs, so no task gets all copies of a frequent text.
RUN_COPIES = 1000
#: Characters of a text by which its range is found before its digest decides; whole texts would fill the driver with samples.
PREFIX = 16


def ascii_lower(text):
    """Lower-case A-Z only."""
    return F.translate(text, UPPER, LOWER)


def equal_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", keep: str = "smallest", run_copies: int = RUN_COPIES) -> DataFrame:
    """Find documents whose texts are equal apart from the case of A-Z.

    Sampled splitters deal the texts out by range, an external sort puts equal
    texts side by side, and each row is compared with its neighbour in full.
    A text with more than ``run_copies`` copies is sorted in several runs, whose
    results are then joined.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the smallest or
    largest id among equal texts), ``group_size``, ``kept`` and
    ``text_sha256``.  A null text counts as empty, and texts of any length are
    compared whole.  Rows that repeat an id and its text are both ``kept``; a
    null id is never kept unless all ids of its group are null.  An empty table
    gives no rows.  Further columns are not read.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    best = F.min if keep == "smallest" else F.max
    order = F.col("doc_id").asc_nulls_last() if keep == "smallest" else F.col("doc_id").desc_nulls_last()
    text = ascii_lower(F.coalesce(F.col(text_column), F.lit("")))
    texts = docs.select(F.col(id_column).alias("doc_id"), text.alias("text")).withColumn("digest", F.unhex(F.sha2("text", 256)))
    frequent = written(texts.groupBy("digest").agg(F.count("*").alias("copies")).where(F.col("copies") > run_copies))
    runs = F.coalesce(F.ceil(F.col("copies") / run_copies), F.lit(1))
    dealt = texts.join(frequent, "digest", "left").select(
        "doc_id", "text", "digest", F.substring("text", 1, PREFIX).alias("prefix"), F.pmod(F.xxhash64("doc_id"), runs).alias("run")
    )
    # The range partitioning satisfies this window, so the texts are moved once.
    equals = Window.partitionBy("prefix", "digest", "run", "text").orderBy(order)
    whole = equals.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    compared = written(
        dealt.repartitionByRange("prefix", "digest", "run").select(
            "doc_id", F.first("doc_id").over(whole).alias("best"), F.count("*").over(whole).alias("copies"), F.row_number().over(equals).alias("place"), "digest", "run"
        )
    )
    joined = compared.where("place = 1").join(frequent.select("digest"), "digest").groupBy("digest").agg(best("best").alias("keep_id"), F.sum("copies").alias("all_copies"))
    keep_id = F.when(F.col("all_copies").isNull(), F.col("best")).otherwise(F.col("keep_id"))
    return compared.join(joined, "digest", "left").select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("all_copies", "copies").alias("group_size"), F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
