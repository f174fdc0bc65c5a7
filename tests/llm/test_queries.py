"""Every corpus report on a table with odd rows, column by column, against plain Python."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from jobmarket.llm import queries

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def sha(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module")
def texts(data_root):
    rows = pq.read_table(f"{data_root}/odd/documents.parquet").to_pylist()
    return sorted((r["doc_id"], r["text"] or "") for r in rows)


def rows_of(query, spark, odd, columns):
    return sorted(tuple(r[c] for c in columns.split()) for r in query(spark, odd).collect())


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_shards(spark, odd, texts):
    from tokenizers import Tokenizer

    library, start, expected = Tokenizer.from_file(tokenizer("word_bpe_49k.json")), 0, []
    for k, text in texts:
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 2], "<u4")
        expected.append((k, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert rows_of(queries.token_shards, spark, odd, "doc_id start n_tokens ids_crc32") == expected


def test_exact_copies(spark, odd, texts):
    groups = defaultdict(list)
    for k, text in texts:
        groups[text.translate(LOWER)].append(k)
    expected = sorted((k, max(same), len(same), k == max(same), sha(text)) for text, same in groups.items() for k in same)
    assert rows_of(queries.exact_copies, spark, odd, "doc_id keep_id group_size kept text_sha256") == expected


def test_byte_bpe_round_trip(spark, odd, texts):
    import base64

    import tiktoken

    with open(tokenizer("byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    expected = [(k, len(ids := library.encode_ordinary(t)), sha(",".join(map(str, ids))), sha(t)) for k, t in texts]
    assert rows_of(queries.byte_bpe_round_trip, spark, odd, "doc_id n_tokens ids_sha256 decoded_sha256") == expected


def test_document_tokens(spark, odd, texts):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    expected = [(k, len(t.encode()), n := len(library.encode(t)), n > 4096) for k, t in texts]
    assert rows_of(queries.document_tokens, spark, odd, "doc_id n_bytes n_tokens over_limit") == expected


def test_contaminated_documents(spark, odd, texts, data_root):
    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    windows = defaultdict(set)
    for r in pq.read_table(f"{data_root}/odd/benchmark.parquet").to_pylist():
        words = split(r["text"])
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[i : i + size])].add(str(r["item_id"] if r["item_id"] is not None else ""))
    sizes, expected = sorted({len(w) for w in windows}), []
    for k, text in texts:
        words, hit, items = split(text), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if found := windows.get(tuple(words[i : i + size])):
                    hit.update(range(i, i + size))
                    items |= found
        expected.append((k, len(words), len(hit), len(items), sha(",".join(sorted(items))), bool(hit)))
    assert rows_of(queries.contaminated_documents, spark, odd, "doc_id n_words n_hit n_items items_sha256 contaminated") == expected


def test_near_copies(spark, odd, texts):
    holders, sets, group = defaultdict(list), {}, {}
    for k, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text.translate(LOWER))
        sets[k], group[k] = set(zip(words, words[1:], strict=False)) if len(words) > 1 else {tuple(words)} if words else set(), k

    def root(k):
        while group[k] != k:
            k = group[k]
        return k

    for k, own in sets.items():
        common = Counter(other for s in own for other in holders[s])
        for other, n in common.items():
            if 100 * n >= 80 * (len(own) + len(sets[other]) - n):
                a, b = sorted((root(k), root(other)))
                group[b] = a
        for s in own:
            holders[s].append(k)
    expected = [(k, len(own), root(k), root(k) == k) for k, own in sets.items()]
    assert rows_of(queries.near_copies, spark, odd, "doc_id n_shingles component_id kept") == expected


def test_archived_pages(spark, odd, data_root):
    pages = sorted((r["page_id"], (r["html"] or "").encode()) for r in pq.read_table(f"{data_root}/odd/pages.parquet").to_pylist())
    first, expected = {}, []
    for k, html in pages:
        original = first.setdefault(html, k) if len(html) >= 100 else k
        expected.append((k, len(html), sha(html), "response" if original == k else "revisit", None if original == k else original))
    assert rows_of(queries.archived_pages, spark, odd, "page_id payload_bytes payload_digest record_type refers_to") == expected


def test_languages(spark, odd, data_root):
    known = {r["doc_id"]: (r["lang"], r["text"]) for r in pq.read_table(f"{data_root}/odd/documents.parquet").to_pylist()}
    found = queries.languages(spark, odd).collect()
    assert {r["doc_id"]: r["held_out"] for r in found} == {k: zlib.crc32(str(k).encode()) % 4 == 2 for k in known}
    for r in found:
        assert (r["lang_pred"] == "und") == (not any(c.isalpha() for c in known[r["doc_id"]][1] or "")) and 0 <= r["score"] <= 1
    judged = [r["lang_pred"] == known[r["doc_id"]][0] for r in found if r["held_out"] and r["lang_pred"] != "und" and known[r["doc_id"]][0]]
    assert sum(judged) >= 0.95 * len(judged) > 0


def test_the_whole_pipeline(spark, odd, texts):
    """What is left is distinct, has letters, holds no benchmark passage and decodes to the documents' texts."""
    from jobmarket.llm.byte_bpe import codec

    bpe, known = codec(tokenizer("byte_bpe_multi_50k.tiktoken")), dict(texts)
    left = corpus_pipeline.run(spark, odd).collect()
    contaminated = {r["doc_id"] for r in queries.contaminated_documents(spark, odd).collect() if r["contaminated"]}
    decoded = {r["doc_id"]: bpe.decode(np.array(r["token_ids"], np.int64)).decode() for r in left}
    assert len(decoded) == len(left) > 0.5 * len({t.translate(LOWER) for t in known.values()}) and not decoded.keys() & contaminated
    assert all(known[k] == t and any(c.isalpha() for c in t) for k, t in decoded.items())
    assert len({t.translate(LOWER) for t in decoded.values()}) == len(decoded)
