"""Exact token counts of documents of any length.

A long text is encoded in overlapping chunks.  Inside an overlap both chunks
are cut at the same stable boundary: a place where a word ends and white space
begins, which no piece of the vocabulary can span, so that the tokens on either
side don't depend on each other.  Without such a place in the overlap, the
overlap is widened.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import DataFrame

from jobmarket.llm.batches import map_column

#: Characters encoded at once.
CHUNK = 1 << 16
#: Characters that neighbouring chunks share at first.
OVERLAP = 256
SPACE = "▁"


class ChunkedCounter:
    """Counts tokens as a sentencepiece BPE model gives them for the whole text."""

    def __init__(self, model_path: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=model_path)
        self.chunk, self.overlap = chunk, overlap
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        # With a piece that goes on after a space, a word's end would not be stable; such a model gets whole texts.
        self.stable = not any(SPACE in piece.lstrip(SPACE) for piece in pieces)

    def offsets(self, text: str) -> list[tuple[int, int]]:
        """Where each token begins and ends in ``text``."""
        return self.model.encode(text, return_type="offset_mapping")["offsets"]

    def _boundary(self, text: str, low: int, high: int) -> int:
        """The last stable boundary after ``low`` and up to ``high``, or -1."""
        at = text.rfind(" ", low + 1, high + 1)
        while at > low and text[at - 1] in (" ", SPACE):
            at = text.rfind(" ", low + 1, at)
        return at if at > low else -1

    def count(self, text: str) -> int:
        if len(text) <= self.chunk or not self.stable:
            return len(self.model.encode(text))
        total, begin, splice, size = 0, 0, 0, self.chunk
        while True:
            end = min(begin + size, len(text))
            tokens = self.offsets(text[begin:end])
            starts = [begin + a for a, _ in tokens]
            first = bisect_left(starts, splice) if splice else 0
            if end == len(text):
                return total + len(tokens) - first
            overlap, boundary = self.overlap, -1
            while boundary < 0 and overlap < 2 * (end - splice):
                boundary = self._boundary(text, max(splice, end - overlap), end - 1)
                overlap *= 2
            if boundary < 0:  # no white space since the last splice: encode a longer chunk
                size *= 2
                continue
            total += bisect_left(starts, boundary) - first
            # The next chunk begins before the boundary, so that what its first characters change lies outside.
            begin, splice, size = max(boundary - self.overlap, 0), boundary, self.chunk


_counters: dict[str, ChunkedCounter] = {}


def count_tokens(docs: DataFrame, model_path: str, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text to the columns ``keep`` (default: all).

    No begin, end or padding tokens are counted.  A null text counts as empty and has 0 of both.
    """

    def setup():
        if model_path not in _counters:
            _counters[model_path] = ChunkedCounter(model_path)
        counter = _counters[model_path]

        def function(texts):
            sizes, short = [0] * len(texts), []
            for i, text in enumerate(texts):
                if text and len(text) > counter.chunk:
                    sizes[i] = counter.count(text)
                elif text:
                    short.append(i)
            for i, ids in zip(short, counter.model.encode([texts[i] for i in short], num_threads=1), strict=True):
                sizes[i] = len(ids)
            return [len(t.encode()) if t else 0 for t in texts], sizes

        return function

    return map_column(docs, text_column, setup, "n_bytes long, n_tokens long", docs.columns if keep is None else keep)
