"""Exact money arithmetic.

Amounts are stored as doubles, but sums are taken exactly: each amount is
read as a ``decimal(38, 12)``, summed as a decimal and rounded half away from
zero to two places before it is returned as a double.  An amount that is NaN,
infinite or beyond ``LARGEST`` makes the result NaN instead of failing the job;
Silver flags the latter two, so they stay out of Gold.  Partial sums can be re-summed, so a total computed from
per-group partials equals the total over the rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(38, 12)
NAN = float("nan")
#: Amounts from here on are no order values; sums of smaller ones fit the decimal.
LARGEST = 1e15


def out_of_range(c: Column) -> Column:
    """Whether an amount is a number too large to be one; null for a null amount."""
    return ~F.isnan(c) & (F.abs(c) >= LARGEST)


def not_finite(c: Column) -> Column:
    """Whether an amount is NaN, infinite or too large; null for a null amount."""
    return F.when(c.isNotNull(), F.isnan(c) | (F.abs(c) >= LARGEST))


def as_money(c: Column) -> Column:
    """Exact decimal of an amount; NaN, infinities and amounts out of range give null."""
    return F.when(~not_finite(c), c).cast(MONEY)


def money_parts(c: Column, name: str) -> list[Column]:
    """Aggregates for a re-summable exact total: the decimal sum and a NaN flag."""
    return [
        F.sum(as_money(c)).alias(f"{name}__sum"),
        F.max(not_finite(c)).alias(f"{name}__nan"),
    ]


def resum_parts(name: str) -> list[Column]:
    """Aggregates that combine ``money_parts`` columns of several groups."""
    return [
        F.sum(F.col(f"{name}__sum")).alias(f"{name}__sum"),
        F.max(F.col(f"{name}__nan")).alias(f"{name}__nan"),
    ]


def finish_money(name: str) -> Column:
    """Rounded double from ``money_parts`` columns."""
    return (
        F.when(F.col(f"{name}__nan"), F.lit(NAN))
        .otherwise(F.round(F.col(f"{name}__sum"), 2).cast("double"))
        .alias(name)
    )


def exact_sum(c: Column) -> Column:
    """Aggregate: exact sum of an amount column, rounded to 2 places, as a double."""
    return F.when(F.max(not_finite(c)), F.lit(NAN)).otherwise(
        F.round(F.sum(as_money(c)), 2).cast("double")
    )


def exact_mean(c: Column) -> Column:
    """Aggregate: exact mean of an amount column, rounded to 2 places, as a double."""
    return F.when(F.max(not_finite(c)), F.lit(NAN)).otherwise(
        F.round(F.avg(as_money(c)), 2).cast("double")
    )
