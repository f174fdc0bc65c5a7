"""Token shards: documents as token ids, compressed by a grammar.

``write_token_shards`` tokenises documents, lays them out in ascending id
order and compresses each block of ids with Re-Pair: the most frequent pairs
of neighbouring symbols are replaced by new symbols (nonterminals) again and
again.  A block stores the rules, the length that every rule expands to and
the compressed sequence, so any range of tokens can be decoded without
expanding what stands before it.

A shard file is Parquet with one row per block.  All symbols are little-endian
unsigned integers of ``width`` bytes.  Symbols below ``first_rule`` are token
ids; symbol ``first_rule + i`` expands to the i-th pair in ``rules``.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from jobmarket.llm.batches import WordCache

#: A block is closed when it holds this many tokens; a longer document has a block of its own.
BLOCK_TOKENS = 1 << 20
#: A pair must occur this often in a block to be worth a rule.
LEAST_USES = 64
#: Pairs are first counted in this many bins, a power of two; only pairs in well-filled bins are counted one by one.
PAIR_BINS = 1 << 18
#: Bytes that a worker's cache of word ids takes.
WORD_BYTES = 160_000_000

#: Letters a-z and À-ÿ in UTF-8, without the signs × and ÷.
_LETTERS = rb"[a-z\xc3\x80-\x96\x98-\xb6\xb8-\xbf]+"
#: Runs of letters before a comma, full stop or white space, else whatever stands between white space.
_UNITS = re.compile(_LETTERS + rb"(?=[., \n]|$)|[^\s]+")
_PLAIN = re.compile(_LETTERS)
#: Byte-level vocabularies write printable Latin-1 bytes as themselves and the others, in order, as characters from 256 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_CHARACTERS = {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}

SHARD_SCHEMA = (
    "shard int, block int, first_start long, n_tokens long, doc_ids array<bigint>, doc_tokens array<bigint>, "
    "width int, first_rule long, rules binary, rule_lengths binary, symbols binary"
)


class WordEncoder:
    """Encode texts with a tokenizer that lower-cases, drops white space and never joins tokens across it.

    For such a tokenizer the ids of a text are those of its words in order, so
    every distinct word goes through the tokenizers library once per worker.
    The library finds special-token strings in the text as written, so texts
    that hold one in any case go through it whole, before they are lower-cased.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.vocabulary = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.special = [t.content.encode().lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.dtype = np.dtype("<u2" if self.vocabulary < 1 << 15 or self.vocabulary <= 50_000 else "<u4")
        self.words = WordCache(WORD_BYTES)

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def _learn(self, word: bytes) -> bytes:
        if _PLAIN.fullmatch(word):  # normalisation only lower-cases these words, and they are not split
            units = word.decode().lower().encode().decode("latin-1").translate(_BYTE_CHARACTERS)
            ids = np.array([t.id for t in self.tokenizer.model.tokenize(units)], self.dtype).tobytes()
        else:
            ids = self._ids(word.decode())
        return self.words.keep(word, ids, len(ids))

    def encode(self, text: str | None) -> np.ndarray:
        if not text:
            return np.empty(0, self.dtype)
        lowered = text.encode().lower()
        if any(s in lowered for s in self.special):
            return np.frombuffer(self._ids(text), self.dtype)
        known, learn = self.words.get, self._learn
        return np.frombuffer(b"".join([known(w) or learn(w) for w in _UNITS.findall(lowered)]), self.dtype)


_encoders: dict[str, WordEncoder] = {}


def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file; its word cache outlives a task."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def compress(symbols: np.ndarray, last: np.ndarray, first_rule: int, most_rules: int) -> tuple[np.ndarray, np.ndarray]:
    """Re-Pair over one block: the shortened sequence and the rules, one pair per row.

    ``last`` marks the final token of each document; no rule spans two
    documents.  Each round counts all pairs and replaces those with enough
    uses, the leftmost first where two overlap.  Rounds end when no pair has
    enough uses or there are ``most_rules`` rules.
    """
    sequence, last = symbols.astype(np.int32), last.copy()
    rules = np.empty((0, 2), np.int32)
    while len(sequence) > 1 and len(rules) < most_rules:
        bins = (sequence[:-1] * np.int32(40503) + sequence[1:]) & np.int32(PAIR_BINS - 1)
        places = np.flatnonzero((np.bincount(bins, minlength=PAIR_BINS) >= LEAST_USES)[bins] & ~last[:-1])
        pairs = sequence[places].astype(np.int64) << 32 | sequence[places + 1]
        ordered = np.sort(pairs)
        begins = np.flatnonzero(np.diff(ordered, prepend=-1))
        counts = np.diff(begins, append=len(ordered))
        chosen = np.flatnonzero(counts >= LEAST_USES)
        if len(chosen) > most_rules - len(rules):
            chosen = np.sort(chosen[np.argsort(counts[chosen])[::-1][: most_rules - len(rules)]])
        if not len(chosen):
            break
        replaced = ordered[begins[chosen]]
        rule = np.minimum(np.searchsorted(replaced, pairs), len(replaced) - 1)
        found = replaced[rule] == pairs
        at, new = places[found], (first_rule + len(rules) + rule[found]).astype(np.int32)
        starts = np.ones(len(at), bool)
        starts[1:] = np.diff(at) != 1
        taken = (at - np.maximum.accumulate(np.where(starts, at, 0))) % 2 == 0
        at, new = at[taken], new[taken]
        rules = np.concatenate([rules, np.stack([replaced >> 32, replaced & 0xFFFFFFFF], 1).astype(np.int32)])
        sequence[at] = new
        last[at] = last[at + 1]
        stays = np.ones(len(sequence), bool)
        stays[at + 1] = False
        sequence, last = sequence[stays], last[stays]
    return sequence, rules


def expansion_lengths(rules: np.ndarray, first_rule: int) -> np.ndarray:
    """How many tokens each rule expands to; a rule only uses earlier rules."""
    lengths: list[int] = []
    for pair in rules.tolist():
        lengths.append(sum(1 if s < first_rule else lengths[s - first_rule] for s in pair))
    return np.array(lengths, np.int64)


class Block:
    """A compressed block of token ids with random access."""

    def __init__(self, width: int, first_rule: int, rules: bytes, rule_lengths: bytes, symbols: bytes):
        kind = np.dtype(f"<u{width}")
        self.first_rule = first_rule
        self.symbols = np.frombuffer(symbols, kind).astype(np.int64)
        self.lengths = np.frombuffer(rule_lengths, "<u4").astype(np.int64)
        expanded: list[list[int]] = []
        for pair in np.frombuffer(rules, kind).reshape(-1, 2).tolist():
            expanded.append([t for s in pair for t in ([s] if s < first_rule else expanded[s - first_rule])])
        self.tokens = np.array([t for e in expanded for t in e], np.uint32)
        self.offsets = np.cumsum(self.lengths) - self.lengths
        ruled = self.symbols >= first_rule
        self.sizes = np.ones(len(self.symbols), np.int64)
        self.sizes[ruled] = self.lengths[self.symbols[ruled] - first_rule]
        self.ends = np.cumsum(self.sizes)

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """The tokens from ``start`` up to ``stop``, expanding only the symbols that cover them."""
        stop = int(self.ends[-1]) if stop is None and len(self.ends) else min(stop or 0, int(self.ends[-1]) if len(self.ends) else 0)
        if start >= stop:
            return np.empty(0, np.uint32)
        a, b = np.searchsorted(self.ends, start, "right"), np.searchsorted(self.ends, stop, "left") + 1
        symbols, sizes = self.symbols[a:b], self.sizes[a:b]
        begins = np.cumsum(sizes) - sizes
        out = np.empty(int(sizes.sum()), np.uint32)
        ruled = symbols >= self.first_rule
        out[begins[~ruled]] = symbols[~ruled]
        if ruled.any():
            size = sizes[ruled]
            within = np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size)
            out[np.repeat(begins[ruled], size) + within] = self.tokens[np.repeat(self.offsets[symbols[ruled] - self.first_rule], size) + within]
        skipped = start - int(self.ends[a] - self.sizes[a])
        return out[skipped : skipped + stop - start]


def write_token_shards(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Tokenise every whole text and write the ids to ``path`` in ascending id order.

    ``end_id`` closes each document; a null text counts as empty, so its
    document holds the end id alone.  Rows with equal or null ids are all kept
    (nulls first).  An empty table gives a folder without blocks.  Further
    columns are not read.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))

    def run(batches):
        encoder, shard = word_encoder(tokenizer_path), TaskContext.get().partitionId()
        first_rule = encoder.vocabulary
        ids, parts, held, written, block = [], [], 0, 0, 0
        end = np.array([end_id], encoder.dtype)

        def close():
            nonlocal ids, parts, held, written, block
            lengths = np.array([len(p) for p in parts], np.int64)
            last = np.zeros(held, bool)
            last[np.cumsum(lengths) - 1] = True
            symbols, rules = compress(np.concatenate(parts), last, first_rule, (1 << 16) - first_rule if encoder.dtype.itemsize == 2 else 1 << 16)
            row = {
                "shard": [shard], "block": [block], "first_start": [written], "n_tokens": [held], "doc_ids": [ids], "doc_tokens": [lengths],
                "width": [encoder.dtype.itemsize], "first_rule": [first_rule], "rules": [rules.astype(encoder.dtype).tobytes()],
                "rule_lengths": [expansion_lengths(rules, first_rule).astype("<u4").tobytes()], "symbols": [symbols.astype(encoder.dtype).tobytes()],
            }
            written, block, ids, parts, held = written + held, block + 1, [], [], 0
            return pa.RecordBatch.from_pydict(row, schema=arrow)

        for batch in batches:
            names, texts = batch.column("doc_id").to_pylist(), batch.column("text")
            for i, name in enumerate(names):
                tokens = np.concatenate([encoder.encode(texts[i].as_py()), end])
                ids.append(name)
                parts.append(tokens)
                held += len(tokens)
                if held >= BLOCK_TOKENS:
                    yield close()
        if ids:
            yield close()

    integers = pa.list_(pa.int64())
    arrow = pa.schema({
        "shard": pa.int32(), "block": pa.int32(), "first_start": pa.int64(), "n_tokens": pa.int64(), "doc_ids": integers, "doc_tokens": integers,
        "width": pa.int32(), "first_rule": pa.int64(), "rules": pa.binary(), "rule_lengths": pa.binary(), "symbols": pa.binary(),
    })
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(run, SHARD_SCHEMA).write.parquet(path)


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Decode shards: ``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens`` and
    ``ids`` (little-endian unsigned 32-bit integers), one row per written document."""
    blocks = spark.read.schema(SHARD_SCHEMA).parquet(path)
    # One row per shard file, so this window is bounded by the number of files.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("total")).select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("shard_start"))

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row["width"], row["first_rule"], row["rules"], row["rule_lengths"], row["symbols"])
                tokens = block.decode().astype("<u4")
                sizes = np.array(row["doc_tokens"], np.int64)
                ends = np.cumsum(sizes)
                starts = ends - sizes
                ids = [tokens[a:b].tobytes() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                first = row["shard_start"] + row["first_start"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + first), pa.array(sizes), pa.array(ids, pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    return blocks.join(F.broadcast(starts), "shard").mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")
