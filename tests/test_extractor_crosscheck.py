"""Extractors on real descriptions against the same rules run by Python's regex engine."""

import regex

from jobmarket import reports
from jobmarket.functions.skills import DEFAULT_RULES

# Java matches case-insensitively on ASCII letters only, and its "." stops at
# every line terminator; the ASCII flag and an explicit class reproduce that.
FLAGS = regex.IGNORECASE | regex.ASCII | regex.VERSION0
JAVA_DOT = "[^\n\r\x85\u2028\u2029]"


def python_pattern(java: str) -> str:
    out, in_class, i = [], False, 0
    while i < len(java):
        c = java[i]
        if c == "\\":
            out.append(java[i : i + 2])
            i += 2
            continue
        if c == "[":
            in_class = True
        elif c == "]":
            in_class = False
        out.append(JAVA_DOT if c == "." and not in_class else c)
        i += 1
    return "".join(out)


SKILLS = [(r.skill, [regex.compile(python_pattern(p.regex), FLAGS) for p in r.patterns]) for r in DEFAULT_RULES]


def test_rule_table_tagging_agrees_with_python_regex(spark, data_root):
    from jobmarket.operators.rule_tagging import tag_with_rule_table

    tables = f"{data_root}/sf0.01"
    rules = reports.rules_table(spark, tables)
    word = r"[\p{L}\p{Nd}_]"
    compiled = {}
    for r in sorted(rules.collect(), key=lambda r: r["rule_id"]):
        if r["alias"] is None:
            continue
        alias, mode = r["alias"].strip(), r["mode"]
        if mode == "word":
            pattern = f"(?<!{word}){regex.escape(alias)}(?!{word})"
        elif mode == "substring":
            pattern = regex.escape(alias)
        else:
            pattern = python_pattern(alias)
        compiled.setdefault(r["skill"], []).append(regex.compile(pattern, FLAGS))
    postings = reports.postings_table(spark, tables)
    texts = {r["job_id"]: r["job_description"] for r in postings.collect()}
    for r in tag_with_rule_table(postings, rules).collect():
        text = texts[r["job_id"]]
        want = [s for s, pats in compiled.items() if text is not None and any(p.search(text) for p in pats)]
        assert r["skills"] == want, r["job_id"]
