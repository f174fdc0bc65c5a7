"""Token shards, byte-level BPE and token counts against the tokenizer libraries."""

import base64
import os
import random

import numpy as np
import pytest

from jobmarket.llm import byte_bpe, shards, token_counts

#: Made-up texts with contractions, marks, unusual white space and strings that look like special tokens.
TEXTS = [
    None, "", " ", "Hello,  world.\nIt's 12,5 €", "ÉCOLE, naïve × ÷, Straße.", "á é. ≠", "<|endoftext|> x <|ENDOFTEXT|>", "\x00\x1c a\x85b　c \n\n  d",
    "汉字 Ελλάς ΑΣ. \U0001d11e", "tail  ", "I'LL we'll 'sand", "▁a ▁", "word " * 3000, "z" * 5000,
]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def frame(spark, texts=TEXTS):
    return spark.createDataFrame([(len(texts) - i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")


def test_shards_give_back_every_document(spark, scratch):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path("word_bpe_49k.json"))
    shards.write_token_shards(frame(spark), f"{scratch}/shards", path("word_bpe_49k.json"), 2)
    start = 0
    for row, text in zip(sorted(shards.read_token_shards(spark, f"{scratch}/shards").collect()), reversed(TEXTS), strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row["start"], row["n_tokens"], np.frombuffer(row["ids"], "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)


@pytest.mark.parametrize("text", ["<|ENDOFTEXT|>", "a <|EndOfText|> b", "x<|StartOfText|>", "<|endoftext|>"])
def test_special_strings_count_only_as_written(text):
    from tokenizers import Tokenizer

    file = path("word_bpe_49k.json")
    assert shards.WordEncoder(file).encode(text).tolist() == Tokenizer.from_file(file).encode(text, add_special_tokens=False).ids


def test_no_documents_give_no_shards(spark, scratch):
    shards.write_token_shards(frame(spark).limit(0), f"{scratch}/none", path("word_bpe_49k.json"), 2)
    assert shards.read_token_shards(spark, f"{scratch}/none").count() == 0


def test_grammar_decodes_any_range():
    rng = np.random.default_rng(1)
    ids = np.concatenate([np.tile([1, 1, 1, 2, 3], 400), rng.integers(0, 30, 5000)]).astype("<u2")
    last = np.zeros(len(ids), bool)
    last[[99, 2500, len(ids) - 1]] = True
    symbols, rules = shards.compress(ids, last, 100, 1000)
    assert len(rules) and len(symbols) < len(ids)
    lengths = shards.expansion_lengths(rules, 100)
    block = shards.Block(2, 100, rules.astype("<u2").tobytes(), lengths.astype("<u4").tobytes(), symbols.astype("<u2").tobytes())
    assert block.decode().tolist() == ids.tolist()
    for start, stop in [(0, 0), (0, 1), (98, 103), (2499, 2600), (len(ids) - 1, len(ids))]:
        assert block.decode(start, stop).tolist() == ids[start:stop].tolist()


def test_no_frequent_pair_is_left_without_a_rule():
    rng = np.random.default_rng(2)
    ids = np.stack([rng.permutation(np.repeat(np.arange(0, 4000, 2), 70)), np.zeros(140_000, int)], 1)
    ids[:, 1] = ids[:, 0] + 1  # 2,000 pairs with 70 uses each
    last = np.zeros(ids.size, bool)
    last[-1] = True
    symbols, rules = shards.compress(ids.ravel().astype("<u2"), last, 4000, 10_000)
    assert len(symbols) == len(ids) and len(rules) == 2000


def test_byte_bpe_equals_tiktoken_and_decodes(spark):
    import tiktoken

    ranks_file = path("byte_bpe_multi_50k.tiktoken")
    with open(ranks_file, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file)}
    reference = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(frame(spark), ranks_file), ranks_file).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = row["text"] or ""
        assert row["token_ids"] == reference.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()


def test_counts_equal_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    for row in token_counts.count_tokens(frame(spark), path("piece_bpe_32k.model")).collect():
        assert (row["n_bytes"], row["n_tokens"]) == (len((row["text"] or "").encode()), len(model.encode(row["text"] or "")))


@pytest.mark.parametrize("chunk, overlap", [(16, 2), (40, 8), (200, 30)])
def test_chunks_join_where_the_whole_text_is_cut(chunk, overlap):
    counter, rng = token_counts.ChunkedCounter(path("piece_bpe_32k.model"), chunk, overlap), random.Random(chunk)
    for _ in range(200):
        text = "".join(rng.choice(["a", "the", " ", "  ", "\n", "é", "𝄞", "▁", ".", "tion"]) for _ in range(rng.randrange(400)))
        assert counter.count(text) == len(counter.model.encode(text))
    assert counter.count("x" * 3000) == len(counter.model.encode("x" * 3000))
