"""Packed sequences, source differences and vector codes against brute force on small made-up rows."""

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from jobmarket.llm import divergence, packing, vector_codes

WORDS = ["data", "Spark", "SQL", "café", "naïve", "stream", "x1y", "汉字", "tables", "query", "lake", "ETL", "don't"]


def made_up_text(draw, words):
    return " ".join(draw.choice(WORDS) for _ in range(words))


def test_packed_documents_hold_every_token_once(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    draw = random.Random(5)
    texts = [None, "", " ", "data " * 64, "data " * 63, *(made_up_text(draw, draw.choice([1, 5, 20, 150])) for _ in range(200))]
    rows = [(k, t, 0) for k, t in enumerate(texts)] + [(3, texts[3], 0), (None, "no id", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens int").repartition(7)
    tokenizer = Tokenizer.from_file(path)
    expected = Counter((k, tuple([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1])) for k, t, _ in rows)

    sequences = packing.pack_documents(docs, path, end_id=1, sequence_tokens=64, open_sequences=8).collect()
    assert len({s["sequence_id"] for s in sequences}) == len(sequences)
    pieces, total = defaultdict(list), 0
    for s in sequences:
        tokens, end = np.frombuffer(s["tokens"], "<u4"), 0
        assert 0 < len(tokens) <= 64
        for p in s["pieces"]:
            assert p["offset"] == end
            end += p["length"]
            pieces[p["doc_id"]].append((p["piece"], p["start"], tuple(tokens[p["offset"] : end].tolist())))
        assert end == len(tokens)
        total += end
    found = Counter()
    for name, parts in pieces.items():
        opened: list[list[int]] = []
        for piece, start, ids in sorted(parts):  # rows that share an id have equal texts here
            if piece == 0:
                opened.append([])
            home = next(o for o in opened if len(o) == start)
            home.extend(ids)
        found.update((name, tuple(o)) for o in opened)
    assert found == expected
    assert len(sequences) <= 1.1 * total / 64


def test_the_fullest_sequence_closes_first():
    bins = packing.OpenSequences(size=10, most=2)
    assert bins.add(6, "a") is None and bins.add(7, "b") is None
    assert bins.add(4, "c") == ["a", "c"]  # fits exactly
    assert bins.add(8, "d") is None
    assert bins.add(5, "e") == ["d"]  # fits nowhere: of 7 and 8 tokens the latter closes
    assert sorted(map(tuple, bins.rest())) == [("b",), ("e",)]


def test_packing_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1).isEmpty()


def audited(rows, least, listed):
    """The audit by definition, with a full frequency table for each source."""
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts, holding = defaultdict(Counter), defaultdict(Counter)
    for _, lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))
        counts[lang or "", source or ""].update(terms)
        holding[lang or ""].update(set(terms))
    found = []
    for lang, documents in holding.items():
        kept = [t for t, n in documents.items() if n >= least]
        sources = {s: n for (of, s), n in counts.items() if of == lang}

        def frequencies(n, kept=kept):
            total = sum(n[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (n[t] + 1) // total for t in kept}

        whole = frequencies(sum(sources.values(), Counter()))
        tables = {s: frequencies(n) for s, n in sources.items()}
        cost = lambda p, q: (p - q) ** 2 // q
        for source, p in tables.items():
            others = [(s, sum(cost(p[t], q[t]) for t in kept)) for s, q in tables.items() if s != source]
            terms = [(t, cost(p[t], whole[t])) for t in kept if sources[source][t] and p[t] > whole[t]]
            for part, items, most in (("pair", others, None), ("term", terms, listed)):
                ranked = sorted(items, key=lambda i: (-i[1], i[0].encode()))[:most]
                found += [(lang, source, part, item, value, k) for k, (item, value) in enumerate(ranked, 1)]
    return sorted(found)


def test_source_differences_equal_their_definition(spark, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_IDS", 5)  # several blocks for a few terms
    draw = random.Random(11)
    rows = [(k, draw.choice(["en", "de", None]), draw.choice(["hot", "hot", "hot", "a", "b", None]), made_up_text(draw, draw.randrange(12))) for k in range(150)]
    rows += [(200, "en", "silent", None), (201, "fr", "a", "rare"), (202, "fr", "b", ""), rows[0], (None, "en", "a", "data")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, source string, text string").withColumnRenamed("doc_id", "term")
    got = divergence.audit_sources(docs, listed_terms=4)
    assert sorted(map(tuple, got.collect())) == audited(rows, 3, 4)
    assert divergence.audit_sources(docs.limit(0)).isEmpty()


@pytest.mark.parametrize("longer", [0, 1, 300, 5000])
def test_galloping_finds_all_shared_values(longer):
    draw = np.random.default_rng(3)
    a, b = np.unique(draw.integers(0, 9000, 700)), np.unique(draw.integers(0, 9000, longer))
    in_a, in_b = divergence.shared_places(a, b)
    assert a[in_a].tolist() == b[in_b].tolist() == np.intersect1d(a, b).tolist()


def test_frequencies_of_huge_counts_stay_exact():
    for count, total in ((0, 1), (6, 7), (3 * 10**15, 9 * 10**15), (8 * 10**15, 9 * 10**15)):
        assert divergence.frequency(np.array([count]), total)[0] == 1 + 10**9 * (count + 1) // total


def coded(vectors, parts, entries, rounds):
    """Codes, errors and codebooks with all distances computed."""
    whole = np.array([[math.floor(4096 * x) for x in v] for v in vectors], np.int64).reshape(len(vectors), parts, -1)
    books = whole[:entries].swapaxes(0, 1).copy()
    for k in range(rounds + 1):
        apart = ((whole[:, :, None] - books[None]) ** 2).sum(3)
        codes = apart.argmin(2)
        for p, e in np.ndindex(books.shape[:2]) if k < rounds else ():
            if (own := whole[codes[:, p] == e, p]).size:
                books[p, e] = own.sum(0) // len(own)
    return codes, apart.min(2).sum(1), books


def test_vector_codes_equal_full_comparison(spark):
    draw = np.random.default_rng(9)
    good = [v.tolist() for v in (draw.normal(0, 0.3, (300, 8)) + draw.integers(0, 3, (300, 1))).astype(np.float32)]
    good[40:60] = [good[2]] * 20  # repeated vectors, also among the first entries
    good[3] = good[2]
    bad = [None, [None] * 8, [float("nan")] * 8, [0.0] * 7 + [float("inf")], [0.5] * 4]
    rows = [(k, v, k % 3 or None) for k, v in enumerate(good)] + [(-9 + k, v, 1) for k, v in enumerate(bad)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(5)
    got, books = vector_codes.compress_vectors(table, parts=4, entries=6, rounds=3)
    codes, errors, expected = coded(good, 4, 6, 3)
    assert books.tolist() == expected.tolist()
    assert {(r["vec_id"], bytes(r["codes"]), r["error"], r["label"]) for r in got.collect()} == {
        (k, bytes(c.tolist()), int(e), k % 3 or None) for k, (c, e) in enumerate(zip(codes, errors, strict=True))
    }
    assert vector_codes.compress_vectors(table.limit(0))[0].isEmpty()


def test_pivots_save_distances_and_lose_no_nearest_entry():
    draw = np.random.default_rng(1)
    parts, entries = draw.integers(-4000, 4000, (2000, 8)), draw.integers(-4000, 4000, (16, 8))
    entries[5] = entries[1]
    pivots = vector_codes.choose_pivots(entries)
    codes, best, computed = vector_codes.nearest(parts, vector_codes.pivot_distances(parts, pivots), entries, pivots)
    apart = ((parts[:, None] - entries[None]) ** 2).sum(2)
    assert codes.tolist() == apart.argmin(1).tolist() and best.tolist() == apart.min(1).tolist()
    assert computed < 0.8 * apart.size
