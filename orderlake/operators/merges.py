"""Merging dimension and rollup loads, as a warehouse merges its parts.

* ``merge_by_version``: per key, the row with the greatest version wins;
  a tie goes to the later load (a replacing merge keyed on a version).
* ``merge_last_load``: per key, the row of the latest load wins.
* ``merge_additive``: rows with equal keys add up their measures; groups
  whose sums are all zero disappear (a summing merge).

All three are one aggregation each.  Partial aggregation combines a hot key
in every task before the shuffle, and the additive merge sums money as
exact decimals, so merging loads in any grouping or order gives the same
result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.money import as_money, finish_money, money_parts


def merge_by_version(loads: DataFrame, keys: list[str], version: str, load: str = "load_no") -> DataFrame:
    """Per ``keys``: the row with the greatest ``version``, then the greatest ``load``."""
    payload = [c for c in loads.columns if c not in keys and c not in (version, load)]
    winner = F.max(F.struct(F.col(version).alias("_v"), F.col(load).alias("_l"), *payload, F.col(version)))
    return loads.groupBy(*keys).agg(winner.alias("_w")).select(
        *keys, *[F.col(f"_w.{c}").alias(c) for c in payload + [version]]
    )


def merge_last_load(loads: DataFrame, keys: list[str], load: str = "load_no") -> DataFrame:
    """Per ``keys``: the row from the latest ``load``."""
    payload = [c for c in loads.columns if c not in keys and c != load]
    winner = F.max(F.struct(F.col(load).alias("_l"), *payload))
    return loads.groupBy(*keys).agg(winner.alias("_w")).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in payload])


def merge_additive(loads: DataFrame, keys: list[str], counts: list[str], amounts: list[str]) -> DataFrame:
    """Sum ``counts`` and exact ``amounts`` per ``keys``; drop groups whose sums are all zero.

    Amounts come out rounded half away from zero to 2 places; a NaN makes its
    group's amount NaN, as in every other sum.
    """
    aggs = [F.sum(c).alias(c) for c in counts] + [part for a in amounts for part in money_parts(F.col(a), a)]
    summed = loads.groupBy(*keys).agg(*aggs)
    nonzero = F.lit(False)
    for c in counts + [f"{a}__sum" for a in amounts]:
        nonzero = nonzero | F.coalesce(F.col(c) != 0, F.lit(False))
    for a in amounts:
        nonzero = nonzero | F.coalesce(f"{a}__nan", F.lit(False))
    return summed.where(nonzero).select(
        *keys,
        *[F.col(c).cast("bigint").alias(c) for c in counts],
        *[finish_money(a) for a in amounts],
    )


# ------------------------------------------------------------------ load audits

def load_change_history(loads: DataFrame, key: str, tracked: list[str], load: str = "load_no") -> DataFrame:
    """Per key: load batches it appears in, and how often each tracked attribute changed.

    A change is a difference from the same key's previous load (by load
    number).  The window is per key over that key's loads only, so its size
    is the number of load batches, not the number of rows.
    """
    w = Window.partitionBy(key).orderBy(load)
    changed = [
        (~F.lag(F.col(c)).over(w).eqNullSafe(F.col(c)) & F.lag(F.lit(1)).over(w).isNotNull()).alias(f"_{c}")
        for c in tracked
    ]
    flags = loads.select(key, load, *changed)
    return flags.groupBy(key).agg(
        F.count(F.lit(1)).alias("loads"),
        F.min(load).alias("first_load"),
        F.max(load).alias("last_load"),
        *[F.count_if(F.col(f"_{c}")).alias(f"{c}_changes") for c in tracked],
    )


def load_corrections(loads: DataFrame, load: str = "load_no") -> DataFrame:
    """Per load batch: its rows, its correction rows (negative deltas) and the net GMV it moves."""
    negative = (F.col("total_orders") < 0) | (F.col("total_gmv") < 0) | (F.col("cancelled_orders") < 0)
    return loads.groupBy(load).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(negative).alias("correction_rows"),
        F.sum("total_orders").alias("net_orders"),
        F.round(F.sum(as_money(F.col("total_gmv"))), 2).cast("double").alias("net_gmv"),
    ).orderBy(load)


def version_history(loads: DataFrame, key: str, attributes: list[str], load: str = "load_no") -> DataFrame:
    """Every version of each ``key``, with the loads between which its ``attributes`` held.

    A version begins with a load that changes an attribute and ends where the
    next one begins; the current one has no ``to_load``.  Loads that send a key
    again unchanged, or not at all, leave its version as it is.
    """
    in_order = Window.partitionBy(key).orderBy(load)
    values = F.struct(*attributes)
    starts = loads.withColumn("_before", F.lag(values).over(in_order)).where(~F.col("_before").eqNullSafe(values))
    return starts.select(key, F.col(load).alias("from_load"), F.lead(load).over(in_order).alias("to_load"), *attributes)
