"""Exact and near deduplication and decontamination against brute force."""

import itertools
import random

from pyspark.sql import functions as F

from jobmarket.llm import decontamination, exact_dedup, near_dedup

SCHEMA = "doc_id long, text string, keep_id string, spans int"  # the last two clash with result names


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)


def near_rows():
    """Made-up texts: families of edited copies, exact copies, short and empty texts."""
    rng, rows = random.Random(5), []
    for family in range(6):
        base = [f"w{rng.randrange(400)}" for _ in range(60)]
        for _ in range(12):
            words = list(base)
            for _ in range(rng.randrange(0, 8)):
                words[rng.randrange(60)] = f"x{rng.randrange(99)}"
            rows.append(" ".join(words))
    rows += [rows[0].upper(), "one", "One", "one two", "", " \n", None, "İ é one", "é"]
    ids = list(range(len(rows)))
    rng.shuffle(ids)
    return list(zip(ids, rows, strict=True))


def brute_components(rows, size, percent):
    sets = {i: near_dedup.shingle_set(t or "", size) for i, t in rows}
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(sets, 2):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]) and component[a] != component[b]:
                component[a] = component[b] = min(component[a], component[b])
                changed = True
    return {(i, len(sets[i]), component[i], component[i] == i) for i in sets}


def test_near_duplicates_equal_brute_force(spark):
    rows = near_rows()
    found = near_dedup.near_duplicates(frame(spark, rows), shingle_words=2)
    assert {tuple(r) for r in found.collect()} == brute_components(rows, 2, 80)


def test_block_search_links_groups_once():
    sets = [(0, 1, 1, {1, 2, 3, 4, 5}), (1, 2, 2, {1, 2, 3, 4, 5}), (1, 3, 2, {1, 2, 3, 4, 5}), (1, 4, 4, {9})]
    import numpy as np

    rows = [[side, node, group, np.array(sorted(s), np.uint32).tobytes()] for side, node, group, s in sets]
    assert near_dedup._joined(rows, 80) == [(2, 1)]


def test_near_duplicates_of_nothing(spark):
    assert near_dedup.near_duplicates(frame(spark, []).limit(0)).count() == 0


def test_exact_copies(spark):
    rows = [(1, "Abc"), (2, "abC"), (3, "abc "), (4, None), (5, ""), (6, "É"), (7, "é"), (8, "x" * 200_000), (9, "X" * 200_000), (9, "X" * 200_000)]
    for keep, expected in (("smallest", {1: 1, 2: 1, 3: 3, 4: 4, 5: 4, 6: 6, 7: 7, 8: 8, 9: 8}), ("largest", {1: 2, 2: 2, 3: 3, 4: 5, 5: 5, 6: 6, 7: 7, 8: 9, 9: 9})):
        found = exact_dedup.equal_texts(frame(spark, rows), keep=keep, run_copies=1).collect()
        assert len(found) == len(rows)
        assert {r["doc_id"]: r["keep_id"] for r in found} == expected
        assert {r["group_size"] for r in found if r["doc_id"] >= 8} == {3}
        assert all(r["kept"] == (r["doc_id"] == r["keep_id"]) for r in found)


def test_exact_copies_of_a_frequent_text(spark):
    draw = random.Random(2)
    rows = [(k, draw.choice(["hot", "HOT", "Hot", f"text {draw.randrange(40)}", f"Text {draw.randrange(40)}"])) for k in range(600)]
    groups = {}
    for k, text in rows:
        groups.setdefault(text.lower(), []).append(k)
    found = exact_dedup.equal_texts(frame(spark, rows), run_copies=50).collect()
    expected = {(k, min(same), len(same), k == min(same)) for same in groups.values() for k in same}
    assert {tuple(r)[:4] for r in found} == expected and len(found) == len(rows)


def brute_hits(text, items, window):
    words, hit, found = decontamination.split_words(text or ""), set(), set()
    for item, passage in items:
        pattern = decontamination.split_words(passage or "")
        size = min(window, len(pattern))
        for i, j in itertools.product(range(len(pattern) - size + 1), range(len(words) - size + 1)):
            if size and pattern[i : i + size] == words[j : j + size]:
                hit.update(range(j, j + size))
                found.add(str(item))
    return len(words), sorted(hit), sorted(found)


def test_contamination_equals_brute_force(spark):
    rng = random.Random(3)
    word = lambda: rng.choice("a b c d the é 7".split())
    items = [(k, " ".join(word() for _ in range(rng.randrange(0, 14)))) for k in range(12)] + [(12, None), (13, "..."), (3, "a b")]
    rows = [(i, ", ".join(word().upper() for _ in range(rng.randrange(0, 60)))) for i in range(60)] + [(60, None), (61, ""), (61, "a b")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for size in (10**6, 60):  # one pass, several passes
        found = decontamination.find_contamination(frame(spark, rows), benchmark, keep=["doc_id"], window=4, pass_characters=size)
        got = sorted((r["doc_id"], r["n_words"], [k for s in r["spans"] for k in range(s["start"], s["stop"])], r["items"]) for r in found.collect())
        assert got == sorted((i, *brute_hits(t, items, 4)) for i, t in rows)


def test_a_pass_is_read_after_the_one_before_has_ended(spark, monkeypatch):
    benchmark, steps = spark.createDataFrame([(k, f"a b {k}") for k in range(20)], "item_id long, text string"), []

    def noted(name, function):
        return lambda *args: (steps.append(name), function(*args))[1]

    monkeypatch.setattr(type(benchmark), "toLocalIterator", noted("read", type(benchmark).toLocalIterator))
    monkeypatch.setattr(decontamination, "written", noted("search", decontamination.written))
    found = decontamination.find_contamination(frame(spark, [(1, "a b 7 a b 12")]), benchmark, pass_characters=50)
    assert steps == ["read", "search", "read", "search", "read"]
    assert [r["items"] for r in found.collect()] == [["12", "7"]]


def test_empty_benchmark_leaves_documents_clean(spark):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    found = decontamination.find_contamination(frame(spark, [(1, "a b c")]), benchmark)
    assert found.where(F.size("spans") > 0).count() == 0
    assert found.columns == ["doc_id", "text", "keep_id", "n_words", "spans", "items"]
