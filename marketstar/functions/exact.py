"""Exact money arithmetic and half-away-from-zero rounding.

Sums of binary doubles depend on the order rows arrive in, so money is
summed as ``decimal`` and only the final value becomes a double.  Ratios
(averages, shares, growth) are rounded with integer arithmetic on the exact
numerator and denominator, so the result never depends on an intermediate
binary or truncated decimal value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
WIDE_INT = "decimal(38,0)"


def money(col: str | Column) -> Column:
    """A money column as exact ``decimal(18,2)``.

    Doubles produced from two-place decimals convert back to the same cents,
    so published tables that carry money as double sum exactly again.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(MONEY_TYPE)


def cents(amount: Column) -> Column:
    """An exact two-place decimal amount as a whole number of cents."""
    return (amount * 100).cast(WIDE_INT)


def div_round_half_away(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded to a whole number, half away from zero.

    Both arguments must hold whole numbers.  Returns NULL when either is NULL
    or the denominator is 0.  Uses only exact decimal operations.
    """
    n = numerator.cast(WIDE_INT)
    d = denominator.cast(WIDE_INT)
    # A zero denominator gives NULL below; divide by 1 meanwhile so no
    # evaluation order can raise a division-by-zero error.
    safe = F.when(d == 0, F.lit(1).cast(WIDE_INT)).otherwise(d)
    x = F.abs(n) * 2 + F.abs(safe)
    y = F.abs(safe) * 2
    q = ((x - x % y) / y).cast(WIDE_INT)
    negative = (n < 0) != (d < 0)
    return (F.when(d == 0, F.lit(None))
            .when(negative, -q)
            .otherwise(q)).cast(WIDE_INT)


def round_ratio(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """``numerator / denominator`` rounded to ``scale`` places, as a double.

    ``numerator`` and ``denominator`` are exact whole numbers (counts or
    cents).  For money averages pass cents and a count; the result is in the
    numerator's unit divided by the denominator's.
    """
    factor = 10 ** scale
    q = div_round_half_away(numerator.cast(WIDE_INT) * factor, denominator)
    return (q.cast(WIDE_INT) / factor).cast("double")


def round_money_mean(total: Column, count: Column) -> Column:
    """Mean of money values (exact ``total`` over ``count``), rounded to cents."""
    q = div_round_half_away(cents(total), count)
    return (q / 100).cast("double")


def round_amount(amount: Column, scale: int = 2) -> Column:
    """Round an exact decimal amount half away from zero, as a double."""
    return F.round(amount, scale).cast("double")


def mean_as_double(total: Column, count: Column) -> Column:
    """Unrounded mean of exact values: ``double(total) / count``; NULL on 0."""
    return F.when(count > 0, total.cast("double") / count)


def sql_round_ratio(numerator: str, denominator: str, scale: int = 2) -> str:
    """SQL text for ``numerator / denominator`` rounded half away from zero.

    The SQL twin of :func:`round_ratio` for engines with 128-bit integers;
    both arguments are whole-number SQL expressions.
    """
    n = f"(CAST({numerator} AS HUGEINT) * {10 ** scale})"
    d = f"CAST({denominator} AS HUGEINT)"
    q = f"((2 * abs({n}) + abs({d})) // (2 * abs({d})))"
    return (f"(CASE WHEN {d} = 0 THEN NULL "
            f"ELSE sign({n}) * sign({d}) * CAST({q} AS DOUBLE) / {10 ** scale} END)")


def sql_cents(amount: str) -> str:
    """SQL text for an exact two-place amount as whole cents."""
    return f"CAST(({amount}) * 100 AS HUGEINT)"
