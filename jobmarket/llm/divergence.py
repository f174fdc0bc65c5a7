"""How the sources of a corpus differ in the words they use, per language.

Every source of a language gets smoothed frequencies of all its terms.  The
divergence of source A from B sums ``(p - q)² / q`` over the terms, with p the
frequency in A and q that in B.

Sources are compared in pairs.  A pair task gets two sorted arrays of (term id,
count), one of each source, finds the terms that both have by a galloping
search, and prices shared and one-sided terms in both directions.  Terms that
neither source has all cost the same, so they are only counted.  Arrays are cut
into blocks of term ids, so no task holds a whole vocabulary.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from jobmarket.llm.storage import written

#: Frequencies are whole multiples of one in this many.
SCALE = 1_000_000_000
#: A term counts for a language when at least this many of its documents hold it.
LEAST_DOCUMENTS = 3
#: The terms listed per source.
LISTED_TERMS = 200
#: Term ids in one block of an array.
BLOCK_IDS = 1 << 20
#: Counted terms that a task holds before it hands them to Spark.
HELD_TERMS = 400_000
#: Terms of the shorter array looked up in one stretch of the longer one.
STRIDE = 256

#: Letters a-z and everything beyond ASCII, in UTF-8, after lower-casing A-Z.
_TERM = re.compile(rb"[a-z\x80-\xff]+")
_SUMS = "lang string, a string, b string, a_from_b long, b_from_a long, present long"
_ARRAY = "lang string, source string, block long, ids binary, counts binary"


def split_terms(text: str) -> list[bytes]:
    """Runs of letters and characters beyond ASCII, A-Z in lower case."""
    return _TERM.findall(text.encode().lower())


def count_terms(docs: DataFrame, text_column: str, language_column: str, source_column: str) -> DataFrame:
    """``lang``, ``source``, ``term`` with its occurrences ``n`` and documents ``docs``, partitioned by language and term."""
    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((language_column, "lang"), (source_column, "source"), (text_column, "text"))))

    def run(batches):
        found: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

        def handed_over():
            for (lang, source), (counts, holding) in found.items():
                size = len(counts)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([lang], pa.string()).take(pa.array(np.zeros(size, np.int32))), pa.array([source], pa.string()).take(pa.array(np.zeros(size, np.int32))),
                        pa.array(list(counts), pa.binary()).cast(pa.string()), pa.array(list(counts.values()), pa.int64()), pa.array([holding[t] for t in counts], pa.int64()),
                    ],
                    names=["lang", "source", "term", "n", "docs"],
                )
            found.clear()

        for batch in batches:
            for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), batch.column("text"), strict=True):
                counts, holding = found[lang, source]
                terms = split_terms(text.as_py())
                counts.update(terms)
                holding.update(set(terms))
            if sum(len(c) for c, _ in found.values()) > HELD_TERMS:
                yield from handed_over()
        yield from handed_over()

    counted = rows.mapInArrow(run, "lang string, source string, term string, n long, docs long")
    return counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def frequency(count, total):
    """``1 + floor(SCALE * (count + 1) / total)`` of a number or an array, by long division in three steps, which never leaves 64 bits."""
    rest, quotient = count + 1, 0
    for _ in range(3):
        digit, rest = divmod(rest * 1000, total)
        quotient = quotient * 1000 + digit
    return quotient + 1


def _column_frequency(count: Column, total: Column) -> Column:
    scaled = (count + 1).cast("decimal(19,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.call_function("div", scaled, total.cast("decimal(19,0)")) + 1


def divergence(p, q):
    """The cost of a term with frequency ``p`` where ``q`` is expected, rounded down."""
    return (p - q) * (p - q) // q


def shared_places(short: np.ndarray, long: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in two sorted arrays of the values that both have.

    From the place of the last match on, doubling steps find a stretch of the
    longer array that covers the next values of the shorter one; only that
    stretch is searched.
    """
    left, right, low = [], [], 0
    for start in range(0, len(short), STRIDE):
        part, step = short[start : start + STRIDE], STRIDE
        while low + step < len(long) and long[low + step] < part[-1]:
            step *= 2
        stretch = long[low : low + step + 1]
        at = np.searchsorted(stretch, part)
        inside = np.flatnonzero(at < len(stretch))
        same = inside[stretch[at[inside]] == part[inside]]
        left.append(same + start)
        right.append(at[same] + low)
        low += int(at[-1])
    return (np.concatenate(left), np.concatenate(right)) if left else (np.empty(0, np.int64),) * 2


def compare(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], total_a: int, total_b: int) -> tuple[int, int, int]:
    """Costs of the terms that at least one of two (ids, counts) has, from each side, and how many terms these are."""
    if len(a[0]) > len(b[0]):
        from_b, from_a, present = compare(b, a, total_b, total_a)
        return from_a, from_b, present
    in_a, in_b = shared_places(a[0], b[0])
    only_a, only_b = np.delete(a[1], in_a), np.delete(b[1], in_b)
    p = np.concatenate([frequency(a[1][in_a], total_a), frequency(only_a, total_a), np.full(len(only_b), frequency(0, total_a))])
    q = np.concatenate([frequency(b[1][in_b], total_b), np.full(len(only_a), frequency(0, total_b)), frequency(only_b, total_b)])
    return int(divergence(p, q).sum()), int(divergence(q, p).sum()), len(p)


def _arrays(counts: DataFrame) -> DataFrame:
    """Per source and block of term ids the sorted ids and their counts, as little-endian 64-bit integers."""

    def pack(key, table):
        ids, counts = table.column("id").to_numpy(), table.column("n").to_numpy()
        order = np.argsort(ids)
        values = [*(k.as_py() for k in key), ids[order].astype("<i8").tobytes(), counts[order].astype("<i8").tobytes()]
        return pa.table([pa.array([v], t) for v, t in zip(values, (pa.string(), pa.string(), pa.int64(), pa.binary(), pa.binary()), strict=True)], names=["lang", "source", "block", "ids", "counts"])

    blocks = counts.withColumn("block", F.call_function("div", F.col("id"), F.lit(BLOCK_IDS)))
    return blocks.select("lang", "source", "block", "id", "n").groupBy("lang", "source", "block").applyInArrow(pack, _ARRAY)


def _pair_costs(arrays: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per pair (a, b) the costs in both directions of the terms that one of them has, and the number of those terms."""

    def side(name: str) -> DataFrame:
        placed = pairs.select("lang", "a", "b", "total_a", "total_b").join(arrays.withColumnRenamed("source", name), ["lang", name])
        return placed.select(*(F.col(c).alias(c) for c in placed.columns))  # columns of its own, to tell the two sides apart

    def one(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        if not table.num_rows:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        return tuple(np.frombuffer(table.column(c)[0].as_py(), "<i8") for c in ("ids", "counts"))

    def merge(key, left, right):
        known = left if left.num_rows else right
        costs = compare(one(left), one(right), known.column("total_a")[0].as_py(), known.column("total_b")[0].as_py())
        values = [k.as_py() for k in key[:3]]
        return pa.table([*(pa.array([v], pa.string()) for v in values), *(pa.array([c], pa.int64()) for c in costs)], names=["lang", "a", "b", "a_from_b", "b_from_a", "present"])

    keys = ["lang", "a", "b", "block"]
    costs = side("a").groupBy(*keys).cogroup(side("b").groupBy(*keys)).applyInArrow(merge, _SUMS)
    return costs.groupBy("lang", "a", "b").agg(*(F.sum(c).alias(c) for c in ("a_from_b", "b_from_a", "present")))


def audit_sources(
    docs: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    source_column: str = "source",
    least_documents: int = LEAST_DOCUMENTS,
    listed_terms: int = LISTED_TERMS,
) -> DataFrame:
    """Rank the other sources and the typical terms of every source, by divergence.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    Part ``pair`` has each other source of the language, farthest first.  Part
    ``term`` has up to ``listed_terms`` terms that are more frequent in the
    source than in its whole language, most typical first.  Equal values are
    ranked by item.

    Only terms in at least ``least_documents`` documents of the language count.
    Null texts, languages and sources count as empty strings.  A source without
    terms is compared like any other; in a language without terms all values
    are 0.  An empty table gives no rows, repeated rows count each time, and
    further columns are not read.
    """
    by_language = Window.partitionBy("lang", "term")
    counted = count_terms(docs, text_column, language_column, source_column)
    kept = written(
        counted.withColumns({"holding": F.sum("docs").over(by_language), "n_lang": F.sum("n").over(by_language)}).where(F.col("holding") >= least_documents)
        # A term is numbered by the place of its first row in the partition.
        .withColumn("place", F.monotonically_increasing_id())
        .select("lang", "source", "term", "n", "n_lang", F.min("place").over(by_language).alias("place"), F.spark_partition_id().alias("part"))
    )
    # One row per partition, so this window is bounded by their number.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = kept.groupBy("part").agg(F.count("*").alias("size"), F.min("place").alias("least"))
    parts = parts.select("part", (F.coalesce(F.sum("size").over(before), F.lit(0)) - F.col("least")).alias("shift"))
    numbered = kept.join(F.broadcast(parts), "part").withColumn("id", F.col("place") + F.col("shift"))

    named = docs.select(F.coalesce(F.col(language_column).cast("string"), F.lit("")).alias("lang"), F.coalesce(F.col(source_column).cast("string"), F.lit("")).alias("source")).distinct()
    languages = kept.groupBy("lang", "term").agg(F.first("n_lang").alias("n")).groupBy("lang").agg(F.sum("n").alias("n_lang"), F.count("*").alias("terms"))
    sizes = kept.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    groups = written(
        named.join(sizes, ["lang", "source"], "left").join(languages, "lang", "left").fillna(0)
        .select("lang", "source", "terms", (F.col("size") + F.col("terms")).alias("total"), (F.col("n_lang") + F.col("terms")).alias("total_lang"))
    )

    others = groups.select("lang", F.col("source").alias("b"), F.col("total").alias("total_b"))
    pairs = groups.select("lang", F.col("source").alias("a"), F.col("total").alias("total_a"), "terms").join(others, "lang").where("a < b")
    arrays = written(_arrays(numbered))
    priced = pairs.join(_pair_costs(arrays, pairs), ["lang", "a", "b"], "left").fillna(0)
    none = F.lit(0).cast("long")
    absent = F.col("terms") - F.col("present")
    rare_a, rare_b = (F.when(F.col("terms") > 0, _column_frequency(none, F.col(t))).otherwise(1) for t in ("total_a", "total_b"))
    whole = written(priced.select("lang", "a", "b", "a_from_b", "b_from_a", absent.alias("absent"), rare_a.alias("p"), rare_b.alias("q")))

    def one_way(source: str, other: str, cost: str, p: str, q: str) -> DataFrame:
        rest = F.expr(f"absent * (({p} - {q}) * ({p} - {q}) div {q})")
        return whole.select("lang", F.col(source).alias("source"), F.lit("pair").alias("part"), F.col(other).alias("item"), (F.col(cost) + rest).alias("value"))

    sources = one_way("a", "b", "a_from_b", "p", "q").unionByName(one_way("b", "a", "b_from_a", "q", "p"))
    terms = (
        kept.join(groups, ["lang", "source"])
        .select("lang", "source", "term", _column_frequency(F.col("n"), F.col("total")).alias("p"), _column_frequency(F.col("n_lang"), F.col("total_lang")).alias("q"))
        .where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return sources.withColumn("rank", rank).unionByName(terms.withColumn("rank", rank).where(F.col("rank") <= listed_terms))
