"""Arithmetic on odds and probabilities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def implied_probability(decimal_odds: Column) -> Column:
    """Reciprocal of decimal odds: NULL for NULL or zero odds, 0 for infinite
    odds, NaN for NaN.  Never raises under ANSI mode."""
    return F.try_divide(F.lit(1.0), decimal_odds)


def is_valid_price(decimal_odds: Column) -> Column:
    """Odds a bettor can actually be paid on: strictly above 1.0.

    NULL is not valid; NaN compares greater than every number in Spark and so
    passes, as does infinity."""
    return F.coalesce(decimal_odds > F.lit(1.0), F.lit(False))


def share(value: Column, total: Column) -> Column:
    """``value / total``, NULL when the total is 0 (or NULL)."""
    return F.try_divide(value, total)


def round_probability(x: Column, digits: int = 4) -> Column:
    """Round a published probability half away from zero.

    Spark rounds doubles through their shortest decimal text, so a value that
    prints as an exact tie rounds away from zero; NaN and infinities pass
    through unchanged."""
    return F.round(x, digits)


def divergence(book: Column, market: Column) -> Column:
    """Bookmaker minus market; positive when the bookmaker rates a team higher."""
    return book - market


def vig_share(raw: Column, fair: Column) -> Column:
    """Part of the raw implied probability that is bookmaker margin.

    A difference, not a ratio; negative when the book sums below one."""
    return raw - fair
