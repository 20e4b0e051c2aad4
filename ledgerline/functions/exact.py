"""Exact sums, means and half-away-from-zero rounding for KPI columns.

Money arrives as doubles. Summing doubles drifts (0.1 + 0.2 != 0.3), and a
drifted 1.005 rounds the wrong way. KPIs are therefore aggregated as decimals:
a double is first turned into the decimal of its shortest text form, summed or
averaged exactly, rounded half away from zero and only then turned back into a
double. Everything here is a built-in aggregate, so partial aggregation before
the shuffle still applies.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Working precision for money: 18 integer digits, 10 fractional digits.
MONEY = T.DecimalType(28, 10)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_exact(c: Column | str) -> Column:
    """The exact decimal of a number; NaN and infinities become NULL."""
    return _col(c).try_cast(MONEY)


def rounded(c: Column, digits: int) -> Column:
    """Round an exact decimal half away from zero and return a double."""
    return F.round(c, digits).cast(T.DoubleType())


def _finite(c: Column | str) -> Column:
    value = _col(c).cast(T.DoubleType())
    return F.when(F.abs(value) < float("inf"), value)


def exact_total(c: Column | str) -> Column:
    """Unrounded sum of the non-NULL values as a double, the same whatever their order.

    A group with an amount too large for the working precision is summed as doubles.
    """
    too_large = F.count_if(_finite(c).isNotNull() & as_exact(c).isNull())
    return F.when(too_large > 0, F.sum(_finite(c))).otherwise(F.sum(as_exact(c)).cast(T.DoubleType()))


def exact_sum(c: Column | str, digits: int) -> Column:
    """Sum of the non-NULL values, rounded; NULL when all are NULL.

    A group with an amount too large for the working precision is summed as doubles.
    """
    too_large = F.count_if(_finite(c).isNotNull() & as_exact(c).isNull())
    return F.when(too_large > 0, F.sum(_finite(c))).otherwise(rounded(F.sum(as_exact(c)), digits))


#: Sums of magnitudes up to here are divided exactly; larger ones as doubles.
MOST_EXACT = 1e15


def _mean_of(c: Column | str, total: Column, digits: int) -> Column:
    return F.when(F.sum(F.abs(_finite(c))) < MOST_EXACT, _quotient(total, F.count(_finite(c)), digits)).otherwise(
        F.round(F.avg(_finite(c)), digits))


def exact_mean(c: Column | str, digits: int) -> Column:
    """Mean of the non-NULL values, rounded once; NULL when all are NULL."""
    return _mean_of(c, F.sum(as_exact(c)), digits)


def exact_mean_score(c: Column | str, digits: int) -> Column:
    """Like ``exact_mean``, for values that are themselves means of a few whole numbers.

    Thirds and the like have no finite decimals; their sum is taken to 16 places and
    rounded to 6, so that they add up to whole numbers again.
    """
    return _mean_of(c, F.round(F.sum(_col(c).try_cast(T.DecimalType(28, 16))), 6), digits)


def exact_mean_int(c: Column | str) -> Column:
    """Mean rounded to a whole number, as int."""
    return exact_mean(c, 0).cast(T.IntegerType())


def _quotient(numerator: Column, denominator: Column, digits: int, times: int = 1) -> Column:
    """times x numerator / denominator, rounded once, half away from zero, by whole-number division."""
    num, den = numerator.try_cast(MONEY), denominator.try_cast(MONEY)
    doubled = F.abs(num) * F.lit(Decimal(2 * times * 10**digits)) + F.abs(den)
    units = F.call_function("div", doubled, F.abs(den) * F.lit(Decimal(2)))
    sign = F.when((num < 0) != (den < 0), -1).otherwise(1)
    return F.when(den != 0, sign * units / F.lit(float(10**digits)))


def exact_percent(numerator: Column, denominator: Column, digits: int) -> Column:
    """100 x numerator / denominator, exact, rounded; NULL when the denominator is 0."""
    return _quotient(numerator, denominator, digits, 100)


def exact_ratio(numerator: Column, denominator: Column, digits: int) -> Column:
    """numerator / denominator of two exact decimals, rounded; NULL when the denominator is 0."""
    return _quotient(numerator, denominator, digits)
