"""Keeping the warehouse's daily seller rollup up to date by additive loads.

A new batch of Bronze rows changes some orders.  What these added to the rollup
before is taken back and what they add now is put in; only the groups that this
moves are looked up and reported.  The rollup's exact state is a list of such
additions, so nothing stored is rewritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.money import MONEY, NAN, as_money, not_finite

KEYS = ["date", "seller_id", "category"]
MEASURES = ["total_orders", "gmv_exact", "odd_amounts", "cancelled_orders"]


def entries(silver: DataFrame, sign: int) -> DataFrame:
    """What each GOOD order with a date adds to its group of the rollup; a ``sign`` of -1 takes it back."""
    return silver.where("dq_flag = 'GOOD' and order_date is not null").select(
        F.col("order_date").alias("date"), "seller_id", "category",
        F.lit(sign).cast("bigint").alias("total_orders"),
        (F.coalesce(as_money(F.col("total_amount")), F.lit(0)) * sign).cast(MONEY).alias("gmv_exact"),
        (not_finite(F.col("total_amount")).cast("bigint") * sign).alias("odd_amounts"),
        (F.col("is_cancelled").cast("bigint") * sign).alias("cancelled_orders"),
    )


def add_up(rows: DataFrame) -> DataFrame:
    """One row for each group that does not cancel out."""
    sums = rows.groupBy(*KEYS).agg(*[F.sum(m).cast(rows.schema[m].dataType).alias(m) for m in MEASURES])
    moved = F.lit(False)
    for measure in MEASURES:
        moved = moved | (F.col(measure) != 0)
    return sums.where(moved)


def _gmv(exact: Column, odd: Column) -> Column:
    """The amount as the rollup reports it: NaN with a NaN or infinite amount, else rounded to 2 places."""
    return F.when(odd > 0, F.lit(NAN)).otherwise(F.round(exact, 2).cast("double"))


def load_rows(before: DataFrame, change: DataFrame) -> DataFrame:
    """The additive rows that turn the reported rollup of ``before`` into that of ``before`` plus ``change``.

    Both have one row for each group.  The difference is taken between the rounded
    amounts, so adding up all loads gives what the rollup reports.
    """
    old = before.select(*KEYS, F.col("gmv_exact").alias("old_gmv"), F.col("odd_amounts").alias("old_odd"))
    old_gmv, old_odd = F.coalesce("old_gmv", F.lit(0).cast(MONEY)), F.coalesce("old_odd", F.lit(0))
    was, now = _gmv(old_gmv, old_odd), _gmv(old_gmv + F.col("gmv_exact"), old_odd + F.col("odd_amounts"))
    rows = change.join(old, KEYS, "left").select(
        *KEYS, "total_orders", F.when(was == now, F.lit(0.0)).otherwise(F.round((now - was).cast(MONEY), 2).cast("double")).alias("_finite"),
        (F.isnan(was) | F.isnan(now)).alias("_odd"), (was != now).alias("_moved"), "cancelled_orders",
    )
    gmv = F.when(F.col("_odd") & F.col("_moved"), F.lit(NAN)).otherwise(F.col("_finite")).alias("total_gmv")
    return rows.where("total_orders != 0 or _moved or cancelled_orders != 0").select(*KEYS, "total_orders", gmv, "cancelled_orders")
