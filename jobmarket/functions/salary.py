"""Pay-period multipliers, yearly salaries and exact mean-to-the-cent aggregation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmarket.functions.rules import PERIOD_MULTIPLIERS


def period_multiplier(period: Column) -> Column:
    """Yearly multiplier of a pay period, matched upper-cased but not trimmed; else null."""
    upper = F.upper(period)
    expr = None
    for name, factor in PERIOD_MULTIPLIERS.items():
        expr = (F.when if expr is None else expr.when)(upper == F.lit(name), F.lit(factor))
    return expr.cast("int")


def add_annual_salary_columns(
    df: DataFrame,
    min_col: str = "min_salary",
    max_col: str = "max_salary",
    period_col: str = "salary_period",
) -> DataFrame:
    """Add ``multiplier``, ``min_salary_annual`` and ``max_salary_annual``.

    Each bound times the multiplier, rounded to 2 decimals with halves away
    from zero; a null bound or multiplier gives null for that bound only.
    """
    m = period_multiplier(F.col(period_col))
    return df.withColumns(
        {
            "multiplier": m,
            "min_salary_annual": F.round(F.col(min_col) * m, 2),
            "max_salary_annual": F.round(F.col(max_col) * m, 2),
        }
    )


#: Yearly amounts below this have an exact whole number of cents.
EXACT_BELOW = 1e13


def is_exact(amount: Column) -> Column:
    """Whether an amount is a number small enough to be counted in cents."""
    return F.abs(amount) < F.lit(EXACT_BELOW)


def cents(amount: Column) -> Column:
    """A 2-decimal amount as an exact whole number of cents; null for NaN and absurdly large amounts."""
    return F.when(is_exact(amount), F.round(amount * F.lit(100)).cast("long"))


def cents_sum(amount: Column) -> Column:
    """Aggregate: exact sum of cents, independent of the order rows are added in."""
    return F.sum(cents(amount).cast("decimal(38,0)"))


def cents_mean(total_col: str, count_col: str) -> Column:
    """Mean of ``total_col`` cents over ``count_col`` rows, rounded half away from
    zero to a whole cent in integer arithmetic, as a double amount."""
    t, n = F.col(total_col), F.col(count_col)
    rounded = F.signum(t) * F.expr(f"(2 * abs(`{total_col}`) + `{count_col}`) div (2 * `{count_col}`)")
    return F.when(n > 0, rounded.cast("double") / F.lit(100.0))


# The same conversions in DuckDB SQL, for checking queries against an
# independent engine.  The yearly amount is rounded from the shortest decimal
# text of the double, halves away from zero, as Spark's round does.
def annual_bounds_sql(source: str = "job_postings") -> str:
    """A CTE body adding multiplier, min_salary_annual and max_salary_annual."""
    cases = " ".join(f"WHEN '{k}' THEN {v}" for k, v in PERIOD_MULTIPLIERS.items())
    rounded = "CAST(round(CAST(CAST({x} * multiplier AS VARCHAR) AS DECIMAL(38,10)), 2) AS DOUBLE)"
    return (
        f"SELECT *, {rounded.format(x='min_salary')} AS min_salary_annual, "
        f"{rounded.format(x='max_salary')} AS max_salary_annual "
        f"FROM (SELECT *, CASE upper(salary_period) {cases} END AS multiplier FROM {source})"
    )


def cents_sum_sql(x: str) -> str:
    """DuckDB SQL: exact sum of a 2-decimal amount in cents."""
    return f"sum(CAST(round({x} * 100) AS HUGEINT))"


def cents_mean_sql(total: str, count: str) -> str:
    """DuckDB SQL: cents mean rounded half away from zero, as an amount."""
    return f"CAST(sign({total}) * ((2 * abs({total}) + {count}) // (2 * {count})) AS DOUBLE) / 100.0"
