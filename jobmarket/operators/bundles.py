"""Technology stacks: sets of skills that postings ask for together."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from math import ceil, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmarket.session import written

#: Skill sets whose postings are counted in one pass, and arrays compared with them at once; both bound a task's memory.
PASS_SETS = 1024
SLICE_ROWS = 4096

BUNDLE_SCHEMA = "skills array<string>, postings long, lift double"


@dataclass(frozen=True)
class _Candidate:
    """A closed set and the skill to add to it, both as places in the list of frequent skills."""

    closed: frozenset[int]
    added: int

    def members(self) -> list[int]:
        return [*self.closed, self.added] if self.added >= 0 else [*self.closed]


def _companions(arrays: DataFrame, candidates: list[_Candidate], skills: int) -> np.ndarray:
    """For each candidate and skill, the postings that hold both; the last column is all the candidate's postings."""
    wanted = np.zeros((len(candidates), skills), np.float32)
    for row, candidate in zip(wanted, candidates, strict=True):
        row[candidate.members()] = 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(wanted), skills + 1), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                places, weights = part.column("places"), part.column("postings").to_numpy()
                held = np.zeros((part.num_rows, skills + 1), np.float64)
                held[np.repeat(np.arange(part.num_rows), places.value_lengths().to_numpy()), places.flatten().to_numpy()] = 1
                held[:, -1] = 1
                matches = held[:, :-1].astype(np.float32) @ wanted.T == wanted.sum(1)
                total += np.rint(matches.T.astype(np.float64) @ (held * weights[:, None])).astype(np.int64)
        found, with_skill = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(with_skill), pa.array(total[found, with_skill])], names=["candidate", "skill", "postings"])

    counted = arrays.mapInArrow(count, "candidate long, skill long, postings long").groupBy("candidate", "skill").agg(F.sum("postings").alias("postings"))
    result = np.zeros((len(candidates), skills + 1), np.int64)
    table = counted.toArrow()
    result[table["candidate"].to_numpy(), table["skill"].to_numpy()] = table["postings"].to_numpy()
    return result


def skill_bundles(postings: DataFrame, min_percent: float = 1) -> DataFrame:
    """Sets of two or more skills that recur across postings, each as large as its postings allow.

    A posting supports a set if its ``skills`` hold all of it; null elements
    and repeats don't count.  A set is returned if at least two postings and
    ``min_percent`` percent of all rows support it, and no further skill is held
    by all of these.  ``lift`` is how many times more postings support it than
    if its skills were independent.  An empty table has no sets.

    Closed sets are grown one skill at a time.  An extension counts only if
    closing it adds no skill that comes before the added one, so each set is
    found once, and no smaller sets that always occur within a larger one are
    listed on the way.  Spark counts all extensions of many sets in one pass
    over the distinct skill arrays.  The sets themselves are kept by the
    caller's process: how many there are depends on ``min_percent``, not on the
    number of postings.
    """
    held = postings.select(F.array_sort(F.array_distinct(F.array_compact("skills"))).alias("skills"))
    distinct = written(held.groupBy("skills").agg(F.count(F.lit(1)).alias("postings")))
    rows = distinct.agg(F.sum("postings")).first()[0] or 0
    least = max(2, ceil(Fraction(str(min_percent)) * rows / 100))
    frequent = distinct.select(F.explode("skills").alias("skill"), "postings").groupBy("skill").agg(F.sum("postings").alias("postings")).where(F.col("postings") >= least)
    support = {r["skill"]: r["postings"] for r in frequent.collect()}
    names = sorted(support)
    if len(names) < 2:
        return postings.sparkSession.createDataFrame([], BUNDLE_SCHEMA)
    numbers = postings.sparkSession.createDataFrame(list(enumerate(names)), "place long, skill string")
    places = F.array_sort(F.collect_list("place"))
    # Arrays that differ only in rare skills become one.
    numbered = distinct.withColumn("array", F.monotonically_increasing_id()).select("array", F.explode("skills").alias("skill"), "postings").join(F.broadcast(numbers), "skill")
    arrays = written(numbered.groupBy("array", "postings").agg(places.alias("places")).groupBy("places").agg(F.sum("postings").alias("postings")))

    bundles = []
    waiting = [_Candidate(frozenset(), i) for i in range(len(names))]
    while waiting:
        candidates, waiting = waiting[-PASS_SETS:], waiting[:-PASS_SETS]
        for candidate, counts in zip(candidates, _companions(arrays, candidates, len(names)), strict=True):
            size = int(counts[-1])
            closed = frozenset(np.flatnonzero(counts[:-1] == size).tolist())
            if any(i < candidate.added for i in closed - candidate.closed):
                continue
            if len(closed) > 1:
                found = [names[i] for i in sorted(closed)]
                bundles.append((found, size, size / rows / prod(support[s] / rows for s in found)))
            further = np.flatnonzero(counts[:-1] >= least).tolist()
            waiting += [_Candidate(closed, i) for i in further if i > candidate.added and i not in closed]
    return postings.sparkSession.createDataFrame(bundles, BUNDLE_SCHEMA)
