"""Compile text-matching rules into JVM-side regular expressions with cheap guards.

Every rule becomes a Java regular expression of its own, evaluated by ``rlike``.
Where a literal is known that every match contains, a guard looks for it in the
lower-cased text first; that is a plain substring search, so most rules cost a
``contains`` instead of a regex scan on most texts.  Lower-casing is done once
per text.  Regular expressions that callers supply run as written, unguarded.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobmarket.functions.rules import SKILL_PATTERN_GUARDS

# A letter, digit or underscore of any script.
WORD_CHAR = r"[\p{L}\p{Nd}_]"
NOT_AFTER_WORD = rf"(?<!{WORD_CHAR})"
NOT_BEFORE_WORD = rf"(?!{WORD_CHAR})"
# ``\b`` spelled out with WORD_CHAR, so it does not depend on the JDK's notion
# of a word character.
WORD_BOUNDARY = rf"(?:(?<={WORD_CHAR})(?!{WORD_CHAR})|(?<!{WORD_CHAR})(?={WORD_CHAR}))"

METACHARACTERS = frozenset("\\()[]{}|.*+?^$")
#: Case is ignored for ASCII letters, or for letters of all scripts.
ASCII_CASE, ANY_CASE = "(?i)", "(?iu)"

WORD = "word"
SUBSTRING = "substring"
REGEX = "regex"
MODES = (WORD, SUBSTRING, REGEX)


@dataclass(frozen=True)
class CompiledPattern:
    """A Java regex (without flags), an optional lower-case guard literal, and
    for whole-word aliases made of one run of ASCII word characters, the token
    that matches exactly when it is one of the text's words."""

    regex: str
    guard: str | None
    token: str | None = None
    flags: str = ASCII_CASE


_ASCII_WORD_RUN = re.compile(r"[A-Za-z0-9_]+")
_BOUNDED_WORD = re.compile(r"\\b([A-Za-z0-9_]+)\\b")
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"
NON_WORD_RUN = r"[^\p{L}\p{Nd}_]+"


def ascii_lower(text: str) -> str:
    return text.translate(str.maketrans(ASCII_UPPER, ASCII_LOWER))


def word_tokens(text: Column) -> Column:
    """The text's maximal runs of letters, digits and underscores, with ASCII
    letters lower-cased (other letters keep their case, as matching is
    case-insensitive for ASCII only)."""
    return F.split(F.translate(text, ASCII_UPPER, ASCII_LOWER), NON_WORD_RUN)


def escape_literal(text: str) -> str:
    """Escape regex metacharacters so ``text`` matches itself."""
    return "".join("\\" + c if c in METACHARACTERS else c for c in text)


def has_metacharacter(alias: str) -> bool:
    """Whether ``alias`` holds a regex metacharacter and is read as a regex."""
    return any(c in METACHARACTERS for c in alias)


def spell_out_boundaries(pattern: str) -> str:
    """Replace each ``\\b`` of a regex with the explicit Unicode-aware boundary."""
    out: list[str] = []
    i = 0
    while i < len(pattern):
        c = pattern[i]
        if c == "\\" and i + 1 < len(pattern):
            out.append(WORD_BOUNDARY if pattern[i + 1] == "b" else pattern[i : i + 2])
            i += 2
            continue
        out.append(c)
        i += 1
    return "".join(out)


def compile_alias(alias: str, mode: str, own_rules: bool = True, guard: str | None = None) -> CompiledPattern:
    """Compile one alias.

    ``word``: the literal with no letter, digit or underscore touching it;
    ``substring``: the literal anywhere; ``regex``: a Java regex.  The library's
    ``own_rules`` ignore ASCII case only, and their ``\\b`` is the Unicode-aware
    boundary; a caller's ignore all case and run as written.  ``guard`` is a
    lower-case literal that every match of a regex contains.
    """
    flags = ASCII_CASE if own_rules else ANY_CASE
    literal = alias.lower() if own_rules or alias.isascii() else None  # other letters may have several lower-case forms
    if mode == WORD:
        token = ascii_lower(alias) if _ASCII_WORD_RUN.fullmatch(alias) else None
        return CompiledPattern(NOT_AFTER_WORD + escape_literal(alias) + NOT_BEFORE_WORD, literal, token, flags)
    if mode == SUBSTRING:
        return CompiledPattern(escape_literal(alias), literal, None, flags)
    if mode == REGEX:
        return CompiledPattern(spell_out_boundaries(alias) if own_rules else alias, guard, None, flags)
    raise ValueError(f"unknown match mode {mode!r}; expected one of {MODES}")


def compile_dictionary_alias(alias: str) -> CompiledPattern:
    """Dictionary aliases: plain text is a whole word, anything with a metacharacter a regex.

    A regex that is only a word between two ``\\b`` is that whole word.
    """
    bounded = _BOUNDED_WORD.fullmatch(alias)
    if bounded:
        return compile_alias(bounded.group(1), WORD)
    return compile_alias(alias, REGEX if has_metacharacter(alias) else WORD, guard=SKILL_PATTERN_GUARDS.get(alias))


def any_pattern_matches(
    text: Column, lowered: Column, patterns: list[CompiledPattern], tokens: Column | None = None
) -> Column:
    """Boolean column: does any of ``patterns`` occur in ``text``, ignoring case.

    ``lowered`` must be ``lower(text)``; it feeds the guards.  When ``tokens``
    (the text's ``word_tokens``, or any subset holding every token of these
    patterns that occurs) is given, single-token whole-word patterns are
    decided by membership and need no regex.  Null text gives null.
    """
    by_token = [p for p in patterns if tokens is not None and p.token is not None]
    parts = [F.array_contains(tokens, p.token) for p in by_token]
    for p in patterns:
        if p not in by_token:
            found = text.rlike(p.flags + p.regex)
            parts.append(lowered.contains(p.guard) & found if p.guard else found)
    return reduce(lambda a, b: a | b, parts)


def contains_any(lowered: Column, literals: list[str]) -> Column:
    """Whether a lower-cased text contains any of the literals."""
    return reduce(lambda a, b: a | b, [lowered.contains(x) for x in literals])


def token_set(text: Column, patterns: list[CompiledPattern]) -> Column | None:
    """The text's words that are tokens of ``patterns``: a small array that
    every membership test of those patterns can use."""
    wanted = sorted({p.token for p in patterns if p.token is not None})
    if not wanted:
        return None
    return F.array_intersect(word_tokens(text), F.array(*[F.lit(t) for t in wanted]))
