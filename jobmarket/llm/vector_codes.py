"""Compress vectors to one byte per part, with codebooks fitted in whole numbers.

A vector is cut into equal parts.  Each part position has a codebook, and a part
is stored as the number of the nearest entry.  Codebooks are fitted in rounds:
assign every part, then move each entry to the mean of its parts.

Distances to a few fixed pivots are computed once per part.  By the triangle
inequality the distance of a part from an entry is at least the difference of
their distances from any pivot.  Entries are tried in the order of these lower
bounds, and those that can't be nearest are never compared in full.  All
comparisons that decide are in integers, so the result doesn't depend on how the
table is cut into tasks.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmarket.llm.storage import written

PARTS = 8
ENTRIES = 16
ROUNDS = 6
PIVOTS = 4
#: A component becomes the whole number below this many times its value.
SCALE = 4096
#: Components must be smaller than this, so that squared distances fit 64 bits.
MOST = 2.0**16
#: Vectors handled at once.
SLICE = 2048


def _whole(vectors: DataFrame, id_column: str, vector_column: str, label_column: str) -> DataFrame:
    """``vec_id``, ``label``, ``size`` and ``whole`` (64-bit integers) of the vectors that are complete and finite."""
    vector = F.col(vector_column).cast("array<double>")
    rows = vectors.select(F.col(id_column).alias("vec_id"), F.col(label_column).alias("label"), vector.alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    small = F.forall("vector", lambda x: F.abs(x) < MOST)
    checked = F.when(small, F.transform("vector", lambda x: F.floor(x * SCALE))).otherwise(F.raise_error(F.lit(f"a component is {MOST:.0f} or more in size")))
    return rows.where(F.col("vector").isNotNull() & finite).select("vec_id", "label", F.size("vector").alias("size"), checked.alias("whole"))


def squared(parts: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Exact squared distances of each part from its point."""
    apart = parts - points
    return np.einsum("ij,ij->i", apart, apart)


def choose_pivots(entries: np.ndarray) -> np.ndarray:
    """Up to ``PIVOTS`` of the first entries, each the farthest from those before it."""
    chosen = [0]
    nearest = squared(entries, entries[:1])
    while len(chosen) < min(PIVOTS, len(entries)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, squared(entries, entries[chosen[-1:]]))
    return entries[chosen]


def pivot_distances(parts: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances of all parts (rows) from all pivots (columns)."""
    return np.sqrt(np.stack([squared(parts, p[None]) for p in pivots], 1).astype(np.float64))


def nearest(parts: np.ndarray, from_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The nearest entry of each part (the first of equally near ones), its squared distance, and how many distances were computed."""
    bounds = np.abs(from_pivots[:, None, :] - pivot_distances(entries, pivots)[None]).max(2)
    # Rounding must never prune the nearest entry, so bounds are taken a little lower.
    bounds = np.maximum(bounds * (1 - 1e-9) - 1e-6, 0) ** 2
    order = np.argsort(bounds, axis=1, kind="stable")
    best = np.full(len(parts), np.iinfo(np.int64).max)
    codes = np.zeros(len(parts), np.int64)
    rows, computed = np.arange(len(parts)), 0
    for k in range(len(entries)):
        tried = order[rows, k]
        open_ = bounds[rows, tried] <= best[rows]  # later entries have higher bounds, so a closed row stays closed
        rows, tried = rows[open_], tried[open_]
        if not len(rows):
            break
        found = squared(parts[rows], entries[tried])
        computed += len(rows)
        better = (found < best[rows]) | (found == best[rows]) & (tried < codes[rows])
        best[rows[better]], codes[rows[better]] = found[better], tried[better]
    return codes, best, computed


def _matrix(column: pa.Array, width: int, kind=np.int64) -> np.ndarray:
    return np.asarray(column.flatten(), kind).reshape(len(column), width)


def _slices(batches):
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE):
            yield batch.slice(start, SLICE)


def _moved(prepared: DataFrame, books: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The codebooks after one round.  Spark adds up sums of bounded size, one set per task."""
    parts, entries, width = books.shape

    def run(batches):
        sums, counts = np.zeros_like(books), np.zeros((parts, entries), np.int64)
        for batch in _slices(batches):
            vectors, known = _matrix(batch.column("whole"), parts * width), _matrix(batch.column("pivots"), parts * pivots.shape[1], np.float64)
            for p, (own, far) in enumerate(zip(np.split(vectors, parts, 1), np.split(known, parts, 1), strict=True)):
                codes, _, _ = nearest(own, far, books[p], pivots[p])
                np.add.at(sums[p], codes, own)
                counts[p] += np.bincount(codes, minlength=entries)
        used = np.flatnonzero(np.repeat(counts.ravel(), width))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums.ravel()[used]), pa.array(np.repeat(counts.ravel(), width)[used])], names=["place", "total", "n"])

    summed = prepared.select("whole", "pivots").mapInArrow(run, "place long, total long, n long")
    moved = books.ravel().copy()
    for r in summed.groupBy("place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():  # one row per number in the codebooks
        moved[r["place"]] = r["total"] // r["n"]
    return moved.reshape(books.shape)


def compress_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
) -> tuple[DataFrame, np.ndarray]:
    """Fit codebooks to all vectors and encode every one.

    Codebooks begin with the parts of the vectors with the smallest ids; an
    entry that is nearest to no part stays where it is.  Returns the encoded
    vectors (``vec_id``, ``label``, ``codes``, one byte per part, and
    ``error``, the squared distance from what the codes stand for) and the
    codebooks, by part, entry and position within the part.

    Vectors that are null or hold a null, NaN or infinite component are left
    out, and so are those whose length differs from the most frequent one.
    That length must be a multiple of ``parts`` and components must be smaller
    than 65,536, or the job stops with an error.  Fewer vectors than entries
    make smaller codebooks.  Vectors without an id are encoded but begin no
    codebook; repeated rows count each time.  An empty table gives no rows and
    empty codebooks.  Further columns are not read.
    """
    whole = written(_whole(vectors, id_column, vector_column, label_column))
    size = whole.groupBy("size").count().orderBy(F.desc("count"), F.desc("size")).select("size").first()
    size = size["size"] if size else 0
    if size % parts:
        raise ValueError(f"vectors of {size} components can't be cut into {parts} equal parts")
    width = size // parts
    whole = whole.where(F.col("size") == size)
    first = whole.where("vec_id IS NOT NULL").orderBy("vec_id", "whole").limit(entries).select("whole").collect()
    none = whole.select("vec_id", "label", F.lit(b"").alias("codes"), F.lit(0).cast("long").alias("error"))
    if not first or not width:
        return none, np.empty((parts, 0, width), np.int64)
    books = np.array([r["whole"] for r in first], np.int64).reshape(len(first), parts, width).swapaxes(0, 1).copy()
    pivots = np.stack([choose_pivots(b) for b in books])

    def measured(batches):
        for batch in _slices(batches):
            own = np.split(_matrix(batch.column("whole"), size), parts, 1)
            far = np.concatenate([pivot_distances(o, p) for o, p in zip(own, pivots, strict=True)], 1)
            offsets = pa.array(np.arange(len(far) + 1, dtype=np.int32) * far.shape[1])
            columns = [*(batch.column(c) for c in ("vec_id", "label", "whole")), pa.ListArray.from_arrays(offsets, pa.array(far.ravel()))]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "label", "whole", "pivots"])

    known = whole.select("vec_id", "label", "whole")
    prepared = written(known.mapInArrow(measured, known.withColumn("pivots", F.array(F.lit(0.0))).schema))
    for _ in range(rounds):
        books = _moved(prepared, books, pivots)

    def encoded(batches):
        for batch in _slices(batches):
            vectors, known = _matrix(batch.column("whole"), size), _matrix(batch.column("pivots"), parts * pivots.shape[1], np.float64)
            codes, error = np.empty((len(vectors), parts), np.uint8), np.zeros(len(vectors), np.int64)
            for p, (own, far) in enumerate(zip(np.split(vectors, parts, 1), np.split(known, parts, 1), strict=True)):
                codes[:, p], distances, _ = nearest(own, far, books[p], pivots[p])
                error += distances
            columns = [batch.column("vec_id"), batch.column("label"), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "label", "codes", "error"])

    return prepared.mapInArrow(encoded, none.schema), books


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all numbers of the codebooks in order, in decimal and joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
