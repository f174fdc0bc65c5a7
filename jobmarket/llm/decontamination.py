"""Find benchmark passages in documents with a multi-pattern search.

The patterns are windows of consecutive benchmark words.  The search is that
of Wu and Manber, with words for letters: a table says for each pair of
neighbouring words how far the next possible match is, so most positions are
skipped; where the distance is 0, the windows that end in that pair are
compared word by word.
"""

from __future__ import annotations

import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobmarket.llm.batches import accepted_by, slices
from jobmarket.llm.storage import written

WINDOW_WORDS = 10
#: Characters of benchmark text searched for in one pass over the documents; a larger benchmark takes several passes.
PASS_CHARACTERS = 20_000_000

#: Digits, letters a-z and everything beyond ASCII, in UTF-8.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")

_RANGE = T.StructType([T.StructField("start", T.LongType()), T.StructField("stop", T.LongType())])
SPANS = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("spans", T.ArrayType(_RANGE)), T.StructField("items", T.ArrayType(T.StringType()))])
ARROW_SPANS = {"n_words": pa.int64(), "spans": pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])), "items": pa.list_(pa.string())}


def split_words(text: str) -> list[bytes]:
    """Words of a text after lower-casing A-Z."""
    return _WORD.findall(text.encode().lower())


class _Length:
    """Shift table and suffix buckets of all patterns with one number of words."""

    def __init__(self, size: int, patterns: dict[tuple[int, ...], set[str]]):
        self.size, self.buckets = size, defaultdict(dict)
        self.most = size - 1 if size > 1 else 1
        self.shifts: dict[tuple[int, ...], int] = {}
        for pattern, items in patterns.items():
            if size == 1:
                self.shifts[pattern] = 0
                self.buckets[pattern][pattern] = items
                continue
            for i in range(1, size):
                pair = pattern[i - 1 : i + 1]
                self.shifts[pair] = min(self.shifts.get(pair, self.most), size - 1 - i)
            self.buckets[pattern[-2:]][pattern] = items

    def search(self, words: list[int]):
        size, most, shift, block = self.size, self.most, self.shifts.get, min(self.size, 2)
        end, n = size, len(words)
        while end <= n:
            suffix = tuple(words[end - block : end])
            step = shift(suffix, most)
            if step:
                end += step
                continue
            items = self.buckets[suffix].get(tuple(words[end - size : end])) if suffix in self.buckets else None
            if items:
                yield end - size, end, items
            end += 1


class Patterns:
    """All windows of a set of items; an item shorter than a window is one window."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        patterns: dict[int, dict[tuple[int, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            words = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in split_words(text)]
            size = min(window, len(words))
            for i in range(len(words) - size + 1 if size else 0):
                patterns[size][tuple(words[i : i + size])].add(item)
        self.lengths = [_Length(size, found) for size, found in sorted(patterns.items())]

    def find(self, text: str) -> tuple[int, list[tuple[int, int]], set[str]]:
        """Number of words, ranges of words inside occurrences, and the items that occur."""
        number = self.vocabulary.get
        words = [number(w, 0) for w in split_words(text)]
        spans, items = [], set()
        for length in self.lengths:
            for start, stop, owners in length.search(words):
                spans.append((start, stop))
                items |= owners
        return len(words), merge(spans), items


def merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Join overlapping and touching ranges."""
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], stop))
        else:
            merged.append((start, stop))
    return merged


def _passes(benchmark: DataFrame, id_column: str, text_column: str, most: int):
    """The items in groups of bounded size, each read when it is asked for."""
    items = benchmark.select(F.col(id_column).cast("string").alias("id"), F.col(text_column).alias("text")).where(F.length("text") > 0)
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    count = -(-size // most)
    for k in range(max(count, 1)):
        part = items if count <= 1 else items.where(F.pmod(F.xxhash64("id", "text"), F.lit(count)) == k)
        yield lambda part=part: [(r["id"] or "", r["text"]) for r in part.toLocalIterator()]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    keep: list[str] | None = None,
    window: int = WINDOW_WORDS,
    pass_characters: int = PASS_CHARACTERS,
) -> DataFrame:
    """Find every occurrence of a benchmark window in every whole document.

    Adds ``n_words``, ``spans`` (ranges of words inside occurrences, merged, in
    order) and ``items`` (sorted ids of the items that occur) to the columns
    ``keep`` (default: all).  Null texts and texts without words have no spans;
    such items are never found.  An empty benchmark leaves all documents clean.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c not in ARROW_SPANS]
    found = docs.select(*dict.fromkeys([*kept, text_column])).withColumns(
        {"n_words": F.lit(0).cast("long"), "spans": F.array().cast(SPANS["spans"].dataType), "items": F.array().cast("array<string>")}
    )
    for k, items in enumerate(_passes(benchmark, item_id_column, item_text_column, pass_characters)):
        if k:  # one pass at a time, so that the driver and each worker hold the items of one
            found = written(found)
        found = _search(found, text_column, items(), window)
    return found.select(*kept, *ARROW_SPANS)


def without_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    window: int = WINDOW_WORDS,
    pass_characters: int = PASS_CHARACTERS,
) -> DataFrame:
    """The rows whose text holds no benchmark window; null texts and all rows beside an empty benchmark stay."""
    clean = docs
    for k, read in enumerate(_passes(benchmark, item_id_column, item_text_column, pass_characters)):
        if k:
            clean = written(clean)
        shared = docs.sparkSession.sparkContext.broadcast(read())

        def setup(shared=shared):
            patterns = Patterns(shared.value, window)
            return lambda texts: [not text or not patterns.find(text)[1] for text in texts]

        clean = clean.where(accepted_by(text_column, setup))
    return clean


def _search(found: DataFrame, text_column: str, items: list[tuple[str, str]], window: int) -> DataFrame:
    """One pass: add the occurrences of ``items`` to those found before."""
    shared = found.sparkSession.sparkContext.broadcast(items)
    carried = [c for c in found.columns if c not in ARROW_SPANS]

    def run(batches):
        patterns = Patterns(shared.value, window)
        for batch in slices(batches):
            counts, spans, names = [], [], []
            before = zip(batch.column("spans"), batch.column("items"), strict=True)
            for text, (old_spans, old_items) in zip(batch.column(text_column), before, strict=True):
                n, ranges, owners = patterns.find(text.as_py() or "")
                if len(old_items):
                    ranges = merge([*ranges, *((s["start"], s["stop"]) for s in old_spans.as_py())])
                    owners = owners.union(old_items.as_py())
                counts.append(n)
                spans.append([{"start": a, "stop": b} for a, b in ranges])
                names.append(sorted(owners))
            arrays = [pa.array(v, kind) for v, kind in zip((counts, spans, names), ARROW_SPANS.values(), strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in carried), *arrays], names=[*carried, *ARROW_SPANS])

    return found.mapInArrow(run, T.StructType([*(found.schema[c] for c in carried), *SPANS.fields]))
