"""Ad-hoc SQL jobs and the lakehouse status view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import adhoc, reports
from orderlake.plans.lakehouse import bronze, stored_gold, stored_lake, stored_silver
from orderlake.schemas import BRONZE_SCHEMA, GOLD_SCHEMAS, SILVER_SCHEMA
from orderlake.session import lake_path
from orderlake.sources.tables import read_table, scan_table, table_path, write_snapshot


def gold_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the Gold tables for SQL and list their columns, types and sizes."""
    return adhoc.gold_catalog(spark, stored_gold(spark, data_dir))


def answer_saved_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every saved analyst question over the Gold views.

    The full answers (statement, ok, rows, error) are written to the
    ``answers`` table and each result to ``results/query_id=<id>``; the
    returned frame has query_id, ok and n_rows.
    """
    adhoc.register_gold(spark, stored_gold(spark, data_dir))
    root = lake_path(spark, "answer_saved_questions", table_path(data_dir, "saved_queries"))
    answers = adhoc.answer_questions(spark, read_table(spark, data_dir, "saved_queries"), f"{root}/results")
    out = f"{root}/answers"
    write_snapshot(answers, out)
    return spark.read.schema(answers.schema).parquet(out).select("query_id", "ok", "n_rows").orderBy("query_id")


def layer_counts_at(spark: SparkSession, bronze_path: str, silver_path: str, gold_root: str) -> DataFrame:
    """Rows held in each layer; a table that was never written counts 0."""
    tables = {
        "bronze": scan_table(spark, bronze_path, BRONZE_SCHEMA),
        "silver": scan_table(spark, silver_path, SILVER_SCHEMA),
    }
    for name, schema in GOLD_SCHEMAS.items():
        tables[name] = scan_table(spark, f"{gold_root}/{name}", schema)
    return count_layers(tables)


def count_layers(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of Bronze, Silver and all Gold tables together, and how many Silver removed."""
    rows = reports.tagged_union(tables, {})
    in_gold = F.col("_table").isin(list(GOLD_SCHEMAS))
    counts = rows.agg(
        F.count_if(F.col("_table") == "bronze").alias("bronze"),
        F.count_if(F.col("_table") == "silver").alias("silver"),
        F.count_if(in_gold).alias("gold"),
    )
    removed = F.greatest(F.col("bronze") - F.col("silver"), F.lit(0))
    return counts.select(
        F.inline(
            F.array(
                F.struct(F.lit("bronze").alias("layer"), F.col("bronze").alias("rows"), F.lit(0).cast("bigint").alias("removed")),
                F.struct(F.lit("silver").alias("layer"), F.col("silver").alias("rows"), removed.cast("bigint").alias("removed")),
                F.struct(F.lit("gold").alias("layer"), F.col("gold").alias("rows"), F.lit(0).cast("bigint").alias("removed")),
            )
        )
    )


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows held in each layer of the stored lake."""
    return count_layers({"bronze": bronze(spark, data_dir), "silver": stored_silver(spark, data_dir), **stored_gold(spark, data_dir)})


def dashboard_from_stored_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bars of the dashboard's four charts, from the Gold tables that the latest build stored."""
    lake = stored_lake(spark, data_dir)
    return reports.dashboard_charts(lake.table("fact_orders", GOLD_SCHEMAS["fact_orders"]), lake.table("agg_seller_daily", GOLD_SCHEMAS["agg_seller_daily"]))
