"""Alias compilation and rule tables with patterns that callers write."""

import re

import pytest

from jobmarket.functions.matching import compile_alias
from jobmarket.operators.rule_tagging import skill_rule_hits, tag_with_rule_table


def test_modes():
    assert compile_alias("c#", "substring").regex == "c#"
    assert compile_alias("C++", "word").guard == "c++"
    with pytest.raises(ValueError):
        compile_alias("x", "fuzzy")


def test_patterns_run_as_written_and_apart(spark):
    rules = [
        (1, "escape", r"\x70ython", "regex"), (2, "comments", "(?x) big  data", "regex"), (3, "case", "(?-i)SQL", "regex"), (4, "case", "spark", "regex"),
        (5, "groups", "(a)(b)x", "regex"), (6, "groups", r"(z)\1", "regex"), (7, "accents", "développeur", "word"), (8, "off", None, "word"),
    ]
    texts = [("a", "Python and BIGDATA"), ("b", "sql SPARK"), ("c", "zz"), ("d", "DÉVELOPPEUR"), ("e", None)]
    table = spark.createDataFrame(rules, "rule_id long, skill string, alias string, mode string")
    postings = spark.createDataFrame(texts, "job_id string, job_description string")
    tagged = {r["job_id"]: r["skills"] for r in tag_with_rule_table(postings, table).collect()}
    assert tagged == {"a": ["escape", "comments"], "b": ["case"], "c": ["groups"], "d": ["accents"], "e": []}
    hits = {r["rule_id"]: r["hits"] for r in skill_rule_hits(postings, table).collect()}
    assert hits == {1: 1, 2: 1, 3: 0, 4: 1, 5: 0, 6: 1, 7: 1}


def test_large_rule_tables_equal_a_loop_over_rules(spark):
    """20,000 made-up whole-word rules, some of several words, against one regular expression per rule."""
    odd = ["c++", "node.js", "sql  server", "Big Data", "big-data", " spaced ", "a_b", "9x", "x.y(z)", "é café", "été", "\\E x", "K", "miſs"]
    aliases = odd + [f"tool{k}" if k % 4 else f"tool{k} suite" for k in range(20_000 - len(odd))]
    rules = [(k, f"S{k % 9_000}", alias, "word") for k, alias in enumerate(aliases)]
    texts = [
        "C++, Node.js; SQL  Server and sql server", "BIG DATA big-data", "spaced a_b 9X x.y(z)", "xc++ c++x tool1 Tool8 tool8 SUITE", "É CAFÉ, ÉTÉ", "\\e X 5 \u212a MISS",
        "", "tool14 suite", "tool14suites", "tool17,tool18/tool19", None, "tool1 " * 300, "C++, Node.js; SQL  Server and sql server",
    ]
    table = spark.createDataFrame(rules, "rule_id long, skill string, alias string, mode string")
    postings = spark.createDataFrame([(str(k), t) for k, t in enumerate(texts)], "job_id string, job_description string")
    patterns = [(rule_id, skill, re.compile(rf"(?<!\w){re.escape(alias.strip())}(?!\w)", re.I)) for rule_id, skill, alias, _ in rules]
    found = [[(rule_id, skill) for rule_id, skill, pattern in patterns if text and pattern.search(text)] for text in texts]
    tagged = {r["job_id"]: r["skills"] for r in tag_with_rule_table(postings, table).collect()}
    place = lambda skill: int(skill[1:])
    assert tagged == {str(k): sorted({skill for _, skill in matches}, key=place) for k, matches in enumerate(found)}
    hits = {r["rule_id"]: r["hits"] for r in skill_rule_hits(postings, table).where("hits > 0").collect()}
    assert hits == {k: sum(k == rule_id for m in found for rule_id, _ in m) for k in {rule_id for m in found for rule_id, _ in m}}
