from orderlake.operators import adhoc, gold, silver
from orderlake.plans.lakehouse import bronze


def test_star_join_errors_and_views_survive(spark, sf_small):
    s = silver.build_silver(bronze(spark, sf_small))
    tables = {"fact_orders": gold.fact_orders(s), "dim_seller": gold.dim_seller(s),
              "dim_product": gold.dim_product(s), "agg_seller_daily": gold.agg_seller_daily(s)}
    adhoc.register_gold(spark, tables)
    ok = adhoc.query_gold(spark, "SELECT d.seller_name, count(*) AS n FROM fact_orders f "
                                 "JOIN dim_seller d ON f.seller_id = d.seller_id GROUP BY 1;")
    assert ok.error is None and ok.result.count() > 0
    assert adhoc.query_gold(spark, "SELECT profit FROM fact_orders").error is not None
    assert adhoc.query_gold(spark, "DROP VIEW dim_seller").error is not None
    assert adhoc.query_gold(spark, "SELECT 1; SELECT 2").error is not None
    assert adhoc.query_gold(spark, "").error is not None
    assert adhoc.query_gold(spark, "-- comment\nSELECT count(*) FROM dim_seller -- trailing").error is None
    assert spark.table("dim_seller").count() == tables["dim_seller"].count()


def test_answers_report_rows_and_errors(spark, sf_small):
    s = silver.build_silver(bronze(spark, sf_small))
    adhoc.register_gold(spark, {"fact_orders": gold.fact_orders(s)})
    questions = spark.createDataFrame(
        [(1, "q", "select count(*) from fact_orders ;"), (2, "q", "DELETE FROM fact_orders"),
         (3, "q", "SELECT cast('x' AS INT) FROM fact_orders")],
        "query_id long, question string, sql_text string",
    )
    got = {r.query_id: (r.ok, r.n_rows) for r in adhoc.answer_questions(spark, questions).collect()}
    assert got == {1: (True, 1), 2: (False, None), 3: (False, None)}


def test_results_are_kept_whatever_their_columns(spark, sf_small, scratch_dir):
    s = silver.build_silver(bronze(spark, sf_small))
    adhoc.register_gold(spark, {"fact_orders": gold.fact_orders(s)})
    questions = spark.createDataFrame(
        [(1, "q", "SELECT NULL AS nothing, 1 AS a, 2 AS a, INTERVAL 1 DAY AS d FROM fact_orders LIMIT 3")],
        "query_id long, question string, sql_text string",
    )
    got = adhoc.answer_questions(spark, questions, f"{scratch_dir}/results").first()
    assert (got.ok, got.n_rows) == (True, 3)
    kept = spark.read.parquet(f"{scratch_dir}/results/query_id=1")
    assert kept.columns == ["column_1", "column_2", "column_3", "column_4"] and kept.count() == 3


def test_gold_catalog_lists_columns_in_order(spark, sf_small):
    from orderlake.schemas import GOLD_SCHEMAS

    s = silver.build_silver(bronze(spark, sf_small))
    tables = {"fact_orders": gold.fact_orders(s), "dim_seller": gold.dim_seller(s),
              "dim_product": gold.dim_product(s), "agg_seller_daily": gold.agg_seller_daily(s)}
    rows = adhoc.gold_catalog(spark, tables).collect()
    for name, schema in GOLD_SCHEMAS.items():
        mine = sorted((r.position, r.column_name, r.data_type, r.table_rows) for r in rows if r.table_name == name)
        n = tables[name].count()
        assert mine == [(i + 1, f.name, f.dataType.simpleString(), n) for i, f in enumerate(schema.fields)]
    assert spark.table("dim_seller").count() == tables["dim_seller"].count()


def test_only_whole_queries_are_answered(spark, sf_small):
    adhoc.register_gold(spark, {"fact_orders": gold.fact_orders(silver.build_silver(bronze(spark, sf_small)))})
    for text in ("fact_orders", "fact_orders JOIN fact_orders", "SELECT 1) a, (SELECT 2"):
        assert adhoc.query_gold(spark, text).error
    for text in ("SELECT 1 AS a, 2 AS A", "SELECT 1 AS a, 2 AS a, 3 AS a_2", "SELECT 1 AS `a``b`"):
        assert adhoc.run_and_count(adhoc.query_gold(spark, text).result) == 1
