"""Pack documents into sequences of a fixed number of tokens.

Every task packs the documents that it reads as they come: a piece goes into
the open sequence in which it leaves the least space.  A fixed number of
sequences is open at a time, found by free space in a bitset; when a piece fits
into none of them, the fullest one closes.  What a task still has open at its
end is packed once more, together with that of the other tasks, so a table in
many small files wastes no space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmarket.llm.batches import SLICE_ROWS
from jobmarket.llm.shards import word_encoder
from jobmarket.llm.storage import written

SEQUENCE_TOKENS = 4096
#: Sequences that a task keeps open.  More of them hardly fill the sequences better and leave more to pack again.
OPEN_SEQUENCES = 64
#: Tokens of unfinished sequences that one task packs again.
REPACKED_TOKENS = 1_000_000

PIECES = "array<struct<doc_id:bigint, piece:int, start:bigint, length:bigint, offset:bigint>>"
SEQUENCES = f"sequence_id long, open boolean, tokens binary, pieces {PIECES}"
_ARROW = pa.schema({
    "sequence_id": pa.int64(), "open": pa.bool_(), "tokens": pa.binary(),
    "pieces": pa.list_(pa.struct({"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "offset": pa.int64()})),
})


class OpenSequences:
    """Open sequences by free space: bit ``f`` of ``spaces`` is set while one with room for exactly ``f`` tokens is open."""

    def __init__(self, size: int, most: int):
        self.size, self.most, self.count, self.spaces = size, most, 0, 0
        self.by_space: dict[int, list[list]] = {}

    def _take(self, space: int) -> list:
        found = self.by_space[space]
        sequence = found.pop()
        if not found:
            del self.by_space[space]
            self.spaces ^= 1 << space
        self.count -= 1
        return sequence

    def _put(self, space: int, sequence: list) -> None:
        self.by_space.setdefault(space, []).append(sequence)
        self.spaces |= 1 << space
        self.count += 1

    def add(self, length: int, piece) -> list | None:
        """Place a piece of ``length`` tokens; returns the sequence that closes, if one does."""
        closed = None
        if fitting := self.spaces >> length:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            if length < self.size and self.count == self.most:
                closed = self._take((self.spaces & -self.spaces).bit_length() - 1)
            space, sequence = self.size, []
        sequence.append(piece)
        if space == length:
            return sequence  # a full sequence is never kept open
        self._put(space - length, sequence)
        return closed

    def rest(self) -> Iterator[list]:
        """The sequences that are still open."""
        while self.count:
            yield self._take((self.spaces & -self.spaces).bit_length() - 1)


def _packed(pieces: Iterator[tuple], size: int, most: int, first_id: int, last_pass: bool) -> Iterator[pa.RecordBatch]:
    """Pack (doc_id, piece, start, ids) and yield batches of sequences; those left at the end are marked as open."""
    bins, number, rows = OpenSequences(size, most), first_id, []

    def row(sequence: list, is_open: bool) -> dict:
        nonlocal number
        number += 1
        offset, placed = 0, []
        for doc, piece, start, ids in sequence:
            placed.append({"doc_id": doc, "piece": piece, "start": start, "length": len(ids), "offset": offset})
            offset += len(ids)
        tokens = np.concatenate([p[3] for p in sequence]).astype("<u4").tobytes()
        return {"sequence_id": number - 1, "open": is_open, "tokens": tokens, "pieces": placed}

    for piece in pieces:
        if closed := bins.add(len(piece[3]), piece):
            rows.append(row(closed, False))
            if len(rows) == SLICE_ROWS:
                yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)
                rows = []
    for sequence in bins.rest():
        rows.append(row(sequence, not last_pass))
        if len(rows) == SLICE_ROWS:
            yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)
            rows = []
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    sequence_tokens: int = SEQUENCE_TOKENS,
    open_sequences: int = OPEN_SEQUENCES,
) -> DataFrame:
    """Tokenise every whole text and pack the documents into sequences.

    ``end_id`` closes each document.  A document longer than a sequence is cut
    into full ones and a last piece, which may be shorter; no other is cut.
    Returns one row per sequence: ``sequence_id``, ``tokens`` (little-endian
    unsigned 32-bit integers, at most ``sequence_tokens`` of them) and
    ``pieces`` (``doc_id``, ``piece``, ``start`` in the document, ``length`` and
    ``offset`` in the sequence), in their order there.

    A null text counts as empty and gives the end id alone.  Rows with equal or
    null ids are separate documents.  An empty table gives no sequences.
    Further columns are not read.
    """

    def tokenised(batches):
        encoder = word_encoder(tokenizer_path)
        end = np.array([end_id], encoder.dtype)
        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = np.concatenate([encoder.encode(text.as_py()), end])
                for piece, start in enumerate(range(0, len(ids), sequence_tokens)):
                    yield doc, piece, start, ids[start : start + sequence_tokens]

    def first_pass(batches):
        yield from _packed(tokenised(batches), sequence_tokens, open_sequences, TaskContext.get().partitionId() << 32, last_pass=False)

    def unpacked(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["tokens"], "<u4")
                for p in row["pieces"]:
                    yield p["doc_id"], p["piece"], p["start"], ids[p["offset"] : p["offset"] + p["length"]]

    def second_pass(batches):
        yield from _packed(unpacked(batches), sequence_tokens, open_sequences, 1 << 62 | TaskContext.get().partitionId() << 32, last_pass=True)

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    packed = written(rows.mapInArrow(first_pass, SEQUENCES))
    unfinished = packed.where("open")
    left = unfinished.agg(F.sum(F.length("tokens")).alias("bytes")).first()["bytes"] or 0
    again = unfinished.repartition(-(-left // (4 * REPACKED_TOKENS)) or 1).mapInArrow(second_pass, SEQUENCES)
    return packed.where("NOT open").unionByName(again).drop("open")
