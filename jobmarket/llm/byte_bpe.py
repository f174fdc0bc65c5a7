"""Byte-level BPE: encode texts to token ids and decode them again.

The vocabulary is a rank file (a base64 token and its rank per line).  It is
serialised as a sentencepiece BPE model: every byte stands for one character,
a token's score is its negative rank and normalisation changes nothing, so
sentencepiece merges exactly the pairs that the ranks ask for.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from jobmarket.llm.batches import WordCache, map_column

#: How a text is cut before merging; no token spans two matches.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Unicode white space, as a character class without its brackets.
WHITE_SPACE = r"\t-\r \x85\xa0  -     　"
#: Bytes that a worker's cache of word ids takes.
WORD_BYTES = 64_000_000
#: The character that stands for byte 0; the other bytes follow.
FIRST_CHARACTER = 0x100

_BYTES_TO_CHARACTERS = {b: chr(FIRST_CHARACTER + b) for b in range(256)}


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file, in order of their ranks, which must be 0, 1, 2 and so on."""
    with open(path, "rb") as file:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in (line.split() for line in file if line.strip()))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"the ranks in {path} have gaps or repetitions")
    return [token for _, token in ranked]


def serialized_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece BPE model over byte characters; a piece's id is its rank."""
    from sentencepiece import sentencepiece_model_pb2 as model

    proto = model.ModelProto()
    for rank, token in enumerate(tokens):
        proto.pieces.add(piece=token.decode("latin-1").translate(_BYTES_TO_CHARACTERS), score=-rank, type=model.ModelProto.SentencePiece.NORMAL)
    proto.pieces.add(piece="<unk>", score=0, type=model.ModelProto.SentencePiece.UNKNOWN)
    proto.trainer_spec.model_type = model.TrainerSpec.BPE
    proto.trainer_spec.vocab_size = len(proto.pieces)
    proto.trainer_spec.unk_id = len(tokens)
    proto.trainer_spec.bos_id = proto.trainer_spec.eos_id = proto.trainer_spec.pad_id = -1
    proto.normalizer_spec.name = "identity"
    proto.normalizer_spec.add_dummy_prefix = False
    proto.normalizer_spec.remove_extra_whitespaces = False
    proto.normalizer_spec.escape_whitespaces = False
    return proto.SerializeToString()


class ByteBpe:
    """Encoder and decoder for one rank file."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.tokens = read_ranks(path)
        self.whole = {token: (rank,) for rank, token in enumerate(self.tokens)}
        self.model = SentencePieceProcessor(model_proto=serialized_model(self.tokens))
        split = SPLIT_PATTERN.replace(r"\S", f"[^{WHITE_SPACE}]").replace(r"[^\s", f"[^{WHITE_SPACE}").replace(r"\s", f"[{WHITE_SPACE}]")
        self.split = regex.compile(split)
        # Words with the white space before them.  Their edges are edges of the split pattern too, so each can be split and encoded once.
        self.words = regex.compile(f" ?[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+")
        self.known = WordCache(WORD_BYTES)
        self.sizes = np.array([len(t) for t in self.tokens], np.int64)
        self.offsets = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(self.tokens), np.uint8)

    def _learn(self, word: str) -> bytes:
        ids: list[int] = []
        for part in self.split.findall(word):
            data = part.encode()
            ids.extend(self.whole.get(data) or self.model.encode(data.decode("latin-1").translate(_BYTES_TO_CHARACTERS)))
        return self.known.keep(word, np.array(ids, np.int32).tobytes(), 4 * len(ids))

    def encode(self, text: str) -> np.ndarray:
        known, learn = self.known.get, self._learn
        return np.frombuffer(b"".join([known(w) or learn(w) for w in self.words.findall(text)]), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of the tokens ``ids``."""
        sizes = self.sizes[ids]
        within = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return self.bytes[np.repeat(self.offsets[ids], sizes) + within].tobytes()


_codecs: dict[str, ByteBpe] = {}


def codec(path: str) -> ByteBpe:
    """The worker's codec for a rank file; its word cache outlives a task."""
    if path not in _codecs:
        _codecs[path] = ByteBpe(path)
    return _codecs[path]


def encode(docs: DataFrame, ranks_path: str, text_column: str = "text", keep: list[str] | None = None, check: bool = False) -> DataFrame:
    """Add ``token_ids`` of every whole text to the columns ``keep`` (default: all).

    A null text counts as empty and has no ids.  Strings that look like special
    tokens are ordinary text.  With ``check`` all ids are decoded again, and the
    job stops with an error should they not give back the text.
    """

    def setup():
        bpe = codec(ranks_path)

        def function(texts):
            parts = [bpe.encode(t or "") for t in texts]
            if check and any(bpe.decode(ids) != (t or "").encode() for ids, t in zip(parts, texts, strict=True)):
                raise ValueError("token ids don't decode to the text")
            offsets = np.zeros(len(parts) + 1, np.int32)
            np.cumsum([len(p) for p in parts], out=offsets[1:])
            return (pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(parts) if parts else [], pa.int32())),)

        return function

    return map_column(docs, text_column, setup, "token_ids array<int>", docs.columns if keep is None else keep)


def decode(encoded: DataFrame, ranks_path: str, ids_column: str = "token_ids", keep: list[str] | None = None) -> DataFrame:
    """Add ``decoded``, the bytes that the ids stand for, to the columns ``keep`` (default: all).  Null ids give no bytes."""

    def setup():
        bpe = codec(ranks_path)

        def function(lists):
            ids, offsets = lists.values.to_numpy(), lists.offsets.to_numpy()
            return ([bpe.decode(ids[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)],)

        return function

    return map_column(encoded, ids_column, setup, "decoded binary", encoded.columns if keep is None else keep, arrow=True)
