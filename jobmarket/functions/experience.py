"""Required years of experience and the experience ranges of the gold table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmarket.functions.matching import contains_any
from jobmarket.functions.rules import EXPERIENCE_RANGES, NO_EXPERIENCE_GUARDS, NO_EXPERIENCE_PHRASES, YEAR_GUARDS, YEAR_RULES


def min_years(text: Column) -> Column:
    """Smallest number among the first matches of the year rules, as a double.

    When no rule gives a number and a no-experience phrase occurs the result
    is 0.0; otherwise null.  Case is ignored; null text gives null.
    """
    lowered = F.lower(text)
    firsts = [F.regexp_extract(text, "(?i)" + p, 1).try_cast("double") for p in YEAR_RULES]
    years = F.when(contains_any(lowered, YEAR_GUARDS), F.least(*firsts))
    phrase = "(?i)(?:" + "|".join(NO_EXPERIENCE_PHRASES) + ")"
    fallback = F.when(contains_any(lowered, NO_EXPERIENCE_GUARDS) & text.rlike(phrase), F.lit(0.0))
    return F.coalesce(years, fallback)


def add_experience_years_column(
    df: DataFrame,
    text_col: str = "job_description",
    output_col: str = "extracted_min_years_experience",
) -> DataFrame:
    """Add the minimum years extracted from ``text_col``."""
    return df.withColumn(output_col, min_years(F.col(text_col)))


def experience_range(years: Column) -> Column:
    """'0-2' up to 2 (negatives included), '3-5' up to 5, '5-8' up to 8, '8+' above
    (NaN included), 'Not Found' for null."""
    low, mid, high, top, missing = EXPERIENCE_RANGES
    return (
        F.when(years.isNull(), F.lit(missing))
        .when(years <= 2.0, F.lit(low))
        .when(years <= 5.0, F.lit(mid))
        .when(years <= 8.0, F.lit(high))
        .otherwise(F.lit(top))
    )


def chart_position(range_col: Column) -> Column:
    """1-based place of an experience range in the dashboard's chart order."""
    return F.array_position(F.array(*[F.lit(r) for r in EXPERIENCE_RANGES]), range_col).cast("int")


def experience_range_sql(years: str = "extracted_min_years_experience") -> str:
    """The experience range as a DuckDB SQL expression."""
    low, mid, high, top, missing = EXPERIENCE_RANGES
    return (
        f"CASE WHEN {years} IS NULL THEN '{missing}' WHEN {years} <= 2 THEN '{low}' "
        f"WHEN {years} <= 5 THEN '{mid}' WHEN {years} <= 8 THEN '{high}' ELSE '{top}' END"
    )


_SPELLED = {"s": r" \t\n\x0B\f\r", "d": "0-9"}


def _portable(pattern: str) -> str:
    """A rule in RE2 syntax: Java's \\s and \\d spelled out, inside classes too."""
    out, in_class, i = [], False, 0
    while i < len(pattern):
        c = pattern[i]
        if c == "\\" and i + 1 < len(pattern):
            nxt = pattern[i + 1]
            if nxt in _SPELLED:
                out.append(_SPELLED[nxt] if in_class else f"[{_SPELLED[nxt]}]")
            else:
                out.append(pattern[i : i + 2])
            i += 2
            continue
        if c == "[":
            in_class = True
        elif c == "]":
            in_class = False
        out.append(c)
        i += 1
    return "".join(out)


def min_years_sql(text: str = "job_description") -> str:
    """The minimum-years rule as a DuckDB SQL expression."""
    firsts = ", ".join(f"TRY_CAST(regexp_extract({text}, '{_portable(p)}', 1, 'i') AS DOUBLE)" for p in YEAR_RULES)
    phrases = "|".join(_portable(p) for p in NO_EXPERIENCE_PHRASES)
    return f"coalesce(least({firsts}), CASE WHEN regexp_matches({text}, '{phrases}', 'i') THEN 0.0 END)"
