"""Warehouse jobs: merging load batches, reloading the warehouse tables and
writing the clustered month-partitioned layouts."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.functions.money import MONEY
from orderlake.operators import merges, rollup, silver
from orderlake.operators.warehouse import clustered_fact, clustered_rollup, warehouse_tables
from orderlake.plans.lakehouse import LATEST_ORDERS, bronze, stored_gold
from orderlake.schemas import ROLLUP_SCHEMA
from orderlake.session import ensure_utc, lake_path
from orderlake.sources.lake import Lake, source_mark
from orderlake.sources.tables import read_table, table_path
from orderlake.sources.warehouse import read_warehouse_table, reload_warehouse_tables, write_clustered


def _loads(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, data_dir, name)


def merge_seller_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ``keys``: the row with the greatest ``version``, then the greatest ``load``."""
    loads = _loads(spark, data_dir, "seller_loads")
    return merges.merge_by_version(loads, ["seller_id"], "registered_at").select(
        "seller_id", "seller_name", "city", "category", "registered_at"
    )


def merge_product_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ``keys``: the row from the latest ``load``."""
    loads = _loads(spark, data_dir, "product_loads")
    return merges.merge_last_load(loads, ["product_id"]).select(
        "product_id", "product_name", "category", "seller_id", "base_price"
    )


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each product, to see since when a name, category, seller or price holds."""
    return merges.version_history(_loads(spark, data_dir, "product_loads"), "product_id", ["product_name", "category", "seller_id", "base_price"])


def merge_rollup_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum ``counts`` and exact ``amounts`` per ``keys``; drop groups whose sums are all zero."""
    loads = _loads(spark, data_dir, "rollup_loads")
    return merges.merge_additive(
        loads, ["date", "seller_id", "category"], ["total_orders", "cancelled_orders"], ["total_gmv"]
    ).select(*ROLLUP_SCHEMA.fieldNames())


def merge_rollup_loads_day_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum ``counts`` and exact ``amounts`` per ``keys``; drop groups whose sums are all zero."""
    loads = _loads(spark, data_dir, "rollup_loads")
    return merges.merge_additive(
        loads, ["date", "seller_id"], ["total_orders", "cancelled_orders"], ["total_gmv"]
    ).select("date", "seller_id", "total_orders", "total_gmv", "cancelled_orders")


def reload_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty and reload the four warehouse tables; return the loaded fact table.

    The target is the JDBC database named by ``orderlake.warehouse.url``
    when set, else Parquet tables under the lake root.
    """
    gold_tables = stored_gold(spark, data_dir)
    target = spark.conf.get("orderlake.warehouse.url", None) or (
        lake_path(spark, "reload_warehouse", table_path(data_dir, "bronze_orders")) + "/warehouse"
    )
    reload_warehouse_tables(warehouse_tables(gold_tables), target)
    return read_warehouse_table(spark, target, "fact_orders")


def write_clustered_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse fact stored by month, sorted by seller and time within each month."""
    fact = warehouse_tables(stored_gold(spark, data_dir))["fact_orders"]
    out = lake_path(spark, "write_clustered_fact", table_path(data_dir, "bronze_orders")) + "/fact_by_month"
    layout = clustered_fact(fact)
    write_clustered(layout, out, "month", ["seller_id", "event_ts"])
    return spark.read.schema(layout.schema).parquet(out).select(*layout.columns)


def write_clustered_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily seller rollup stored by month, sorted by date and seller within each month."""
    out = lake_path(spark, "write_clustered_rollup", table_path(data_dir, "bronze_orders"))
    layout = clustered_rollup(stored_gold(spark, data_dir)["agg_seller_daily"])
    write_clustered(layout, out, "month", ["date", "seller_id"])
    return spark.read.schema(layout.schema).parquet(out).select(*layout.columns)


def seller_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller: load batches it appears in and how often its name, city or category changed."""
    loads = _loads(spark, data_dir, "seller_loads")
    return merges.load_change_history(loads, "seller_id", ["seller_name", "city", "category"]).orderBy("seller_id")


def rollup_load_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rollup load batch: rows, correction rows and the net orders and GMV it moves."""
    return merges.load_corrections(_loads(spark, data_dir, "rollup_loads"))


ROLLUP_STATE_SCHEMA = (
    StructType().add("date", "date").add("seller_id", "string").add("category", "string").add("total_orders", "long")
    .add("gmv_exact", MONEY).add("odd_amounts", "long").add("cancelled_orders", "long")
)


def load_rollup(lake: Lake, batch: DataFrame, load: str) -> Lake:
    """Add a batch of Bronze rows to the rollup kept in ``lake``, as a load of its own in the table ``rollup_loads``.

    The orders' latest versions, the rollup's exact state and the load's rows are
    committed in one step, with the load's name: a load that is known already
    changes nothing.
    """
    if load in lake.notes.get("loads", {}):
        return lake
    changed = silver.latest_state(batch).persist()
    try:
        stored = LATEST_ORDERS.read(lake, LATEST_ORDERS.touched(changed)).join(changed.select("order_id"), "order_id", "left_semi")
        stored = stored.select(*changed.columns)
        current = LATEST_ORDERS.winners(stored.unionByName(changed)) if lake.tables.get(LATEST_ORDERS.name) else changed
        moves = rollup.entries(silver.silver_of_state(current), 1).unionByName(rollup.entries(silver.silver_of_state(stored), -1))
        state, rows = lake.new_folder("rollup_state"), lake.new_folder("rollup_loads")
        rollup.add_up(moves).write.parquet(f"{lake.root}/{state}")
        tables, notes = LATEST_ORDERS.stage(lake, changed)
    finally:
        changed.unpersist()
    change = replace(lake, tables={"rollup_state": [state]}).table("rollup_state", ROLLUP_STATE_SCHEMA)
    before = lake.table("rollup_state", ROLLUP_STATE_SCHEMA).join(change.select(*rollup.KEYS), rollup.KEYS, "left_semi")
    rollup.load_rows(rollup.add_up(before), change).write.parquet(f"{lake.root}/{rows}")
    tables |= {name: [*lake.tables.get(name, []), folder] for name, folder in (("rollup_state", state), ("rollup_loads", rows))}
    return lake.commit(tables, **notes, loads=lake.notes.get("loads", {}) | {load: rows})


def read_rollup_load(lake: Lake, load: str) -> DataFrame:
    """The additive rows of one load."""
    return replace(lake, tables={"rollup_loads": [lake.notes["loads"][load]]}).table("rollup_loads", ROLLUP_SCHEMA)


def rollup_delta_load(spark: SparkSession, data_dir: str, split_at: str = "2026-03-15") -> DataFrame:
    """The additive rows that bring the warehouse's daily rollup up to date after new Bronze rows arrived.

    Rows whose raw ``ingested_at`` text is below ``split_at`` are the first load,
    the others the one that is returned.
    """
    raw = bronze(spark, data_dir)
    lake = Lake.open(spark, lake_path(spark, "rollup_by_loads", f"{source_mark(spark, table_path(data_dir, 'bronze_orders'))} {split_at}"))
    early = F.coalesce(F.col("ingested_at") < F.lit(split_at), F.lit(False))
    lake = load_rollup(lake, raw.where(early), f"before {split_at}")
    lake = load_rollup(lake, raw.where(~early), f"from {split_at}")
    return read_rollup_load(lake, f"from {split_at}")
