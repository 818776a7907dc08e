"""Reports over Bronze, Silver and Gold: counts, GMV breakdowns, rankings.

Every report is a declarative aggregation.  Breakdowns that need a total
compute it from the (small) per-group result instead of re-reading the
input, and rankings use ``row_number`` over small aggregated inputs, which
Spark plans as a top-k per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.money import exact_sum, finish_money, money_parts, resum_parts
from orderlake.functions.timeparse import micros_between, parse_date_key, parse_instant
from orderlake.operators.silver import EVENT_INSTANT, INGEST_INSTANT, drop_null_keys, version_order, with_instants
from orderlake.schemas import BRONZE_COLUMNS, CATEGORIES, STATUSES


# ---------------------------------------------------------------- fact reports

def orders_by_category(fact: DataFrame) -> DataFrame:
    """Order count per category, largest first."""
    return (
        fact.groupBy("category").agg(F.count(F.lit(1)).alias("orders"))
        .orderBy(F.desc("orders"), F.asc("category"))
    )


def status_distribution(fact: DataFrame) -> DataFrame:
    """Order count per status value, largest first."""
    return (
        fact.groupBy("status").agg(F.count(F.lit(1)).alias("orders"))
        .orderBy(F.desc("orders"), F.asc("status"))
    )


def gmv_by_category(fact: DataFrame) -> DataFrame:
    """GMV (cancelled orders included) per category, largest first."""
    return (
        fact.groupBy("category").agg(exact_sum(F.col("total_amount")).alias("gmv"))
        .orderBy(F.desc("gmv"), F.asc("category"))
    )


def top_category_by_gmv(fact: DataFrame) -> DataFrame:
    """The category (all tied categories) with the greatest GMV."""
    per_category = fact.groupBy("category").agg(exact_sum(F.col("total_amount")).alias("gmv"))
    best = per_category.agg(F.max("gmv").alias("_best"))
    # ``best`` is a single row, so the broadcast is bounded by construction.
    return (
        per_category.join(F.broadcast(best), F.col("gmv") == F.col("_best"))
        .select("category", "gmv")
        .orderBy("category")
    )


def category_report(fact: DataFrame) -> DataFrame:
    """Orders and GMV per category, plus a grand-total row (category null)."""
    per_category = fact.groupBy("category").agg(
        F.count(F.lit(1)).alias("orders"), *money_parts(F.col("total_amount"), "gmv")
    )
    total = per_category.agg(F.sum("orders").alias("orders"), *resum_parts("gmv")).select(
        F.lit(None).cast("string").alias("category"), F.lit(True).alias("is_total"), "orders", finish_money("gmv")
    )
    rows = per_category.select("category", F.lit(False).alias("is_total"), "orders", finish_money("gmv"))
    return rows.unionByName(total).orderBy("is_total", F.desc("gmv"), "category")


def daily_gmv_trend(fact: DataFrame) -> DataFrame:
    """Orders, GMV and cancellations per order date (null date is its own row)."""
    return fact.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        exact_sum(F.col("total_amount")).alias("gmv"),
        F.count_if(F.col("is_cancelled")).alias("cancelled"),
    ).orderBy("order_date")


def hourly_order_profile(fact: DataFrame) -> DataFrame:
    """Orders and GMV per hour of day."""
    return fact.groupBy("order_hour").agg(
        F.count(F.lit(1)).alias("orders"), exact_sum(F.col("total_amount")).alias("gmv")
    ).orderBy("order_hour")


def city_pair_orders(fact: DataFrame) -> DataFrame:
    """Orders and GMV between each seller city and buyer city."""
    return fact.groupBy("seller_city", "buyer_city").agg(
        F.count(F.lit(1)).alias("orders"), exact_sum(F.col("total_amount")).alias("gmv")
    ).orderBy(F.desc("orders"), "seller_city", "buyer_city")


def seller_scorecard(fact: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller in the fact: name, orders, GMV, cancellations and cancel rate.

    Both sides are aggregated by ``seller_id`` before the join, so the join
    reuses their hash partitioning; the fact side only carries sellers.
    """
    per_seller = fact.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        exact_sum(F.col("total_amount")).alias("gmv"),
        F.count_if(F.col("is_cancelled")).alias("cancelled"),
    )
    # fact rows always carry a seller id, so a plain equi-join keeps both
    # sides' hash partitioning on seller_id
    names = sellers.select("seller_id", "seller_name")
    return per_seller.join(names, "seller_id", "left").select(
        "seller_id",
        "seller_name",
        "orders",
        "gmv",
        "cancelled",
        (F.col("cancelled") / F.col("orders")).alias("cancel_rate"),
    )


def top_products_by_category(fact: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` highest-GMV products of each category, with their names."""
    per_product = fact.groupBy("category", "product_id").agg(exact_sum(F.col("total_amount")).alias("gmv"))
    w = Window.partitionBy("category").orderBy(F.desc("gmv"), F.asc_nulls_last("product_id"))
    top = per_product.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    names = products.select(F.col("product_id").alias("_pid"), "product_name")
    return (
        top.join(names, top.product_id.eqNullSafe(names._pid), "left")
        .select("category", F.col("rank").cast("int").alias("rank"), "product_id", "product_name", "gmv")
        .orderBy("category", "rank")
    )


def approx_distinct(col: str, lg_k: int) -> F.Column:
    """Aggregate: HyperLogLog estimate of distinct non-null values.

    Uses a DataSketches HLL sketch with 2^lg_k buckets (relative standard
    error about 1.04 / 2^(lg_k/2)); the sketch is a compact binary buffer
    that merges cheaply across tasks and stays exact for small counts.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k))


def approx_distinct_buyers_by_seller(fact: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per seller: approximate distinct buyers and exact orders."""
    return fact.groupBy("seller_id").agg(
        approx_distinct("buyer_id", lg_k).alias("buyers"), F.count(F.lit(1)).alias("orders")
    )


def approx_order_value_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per category: approximate median, p90 and p99 order value, and exact orders."""
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return fact.groupBy("category").agg(q.alias("_q"), F.count(F.lit(1)).alias("orders")).select(
        "category",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
        "orders",
    )


# ---------------------------------------------------------------- rollup reports

def top_sellers(rollup: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sellers with the greatest GMV, re-summed from the daily rollup."""
    per_seller = rollup.groupBy("seller_id").agg(exact_sum(F.col("total_gmv")).alias("gmv"))
    w = Window.orderBy(F.desc("gmv"), F.asc_nulls_last("seller_id"))
    # ``limit`` before the window keeps the global ranking to k rows in one task.
    top = per_seller.orderBy(F.desc("gmv"), F.asc_nulls_last("seller_id")).limit(k)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "seller_id", "gmv").orderBy("rank")


def dashboard_charts(fact: DataFrame, rollup: DataFrame) -> DataFrame:
    """The bars of four charts: chart, position (from 1), label and value, greatest value first.

    Orders by category, orders by status and GMV by category come from one
    pass over the fact, the ten sellers with the greatest GMV from the rollup.
    """
    cells = fact.groupBy("category", "status").agg(F.count(F.lit(1)).alias("orders"), *money_parts(F.col("total_amount"), "gmv"))

    def bar(chart: str, label: str) -> Column:
        return F.struct(F.lit(chart).alias("chart"), F.col(label).alias("label"))

    bars = cells.select(F.explode(F.array(
        bar("orders_by_category", "category"), bar("status_distribution", "status"), bar("gmv_by_category", "category"),
    )).alias("bar"), "orders", "gmv__sum", "gmv__nan")
    sums = bars.groupBy("bar").agg(F.sum("orders").alias("orders"), *resum_parts("gmv")).select("bar.*", "orders", finish_money("gmv"))
    value = F.when(F.col("chart") == "gmv_by_category", F.col("gmv")).otherwise(F.col("orders").cast("double"))
    position = F.row_number().over(Window.partitionBy("chart").orderBy(F.desc("value"), "label")).cast("int")
    charts = sums.select("chart", "label", value.alias("value")).select("chart", position.alias("position"), "label", "value")
    sellers = top_sellers(rollup).select(F.lit("top_sellers").alias("chart"), F.col("rank").alias("position"), F.col("seller_id").alias("label"), F.col("gmv").alias("value"))
    return charts.unionByName(sellers)


def monthly_seller_gmv(rollup: DataFrame) -> DataFrame:
    """Monthly orders, GMV and cancellations per seller, categories folded."""
    month = (F.year("date") * 100 + F.month("date")).cast("int")
    return (
        rollup.where(F.col("date").isNotNull())
        .groupBy(month.alias("month"), "seller_id")
        .agg(
            F.sum("total_orders").alias("orders"),
            exact_sum(F.col("total_gmv")).alias("gmv"),
            F.sum("cancelled_orders").alias("cancelled"),
        )
        .orderBy("month", "seller_id")
    )


def tagged_union(parts: dict[str, DataFrame], columns: dict[str, str]) -> DataFrame:
    """Rows of several tables in one frame, each tagged with its table's name.

    ``columns`` maps an output column to its type; a table lacking a column
    gets nulls.  One aggregate over the result replaces joining several
    one-row aggregates.
    """
    out = None
    for tag, df in parts.items():
        cols = [
            (F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in columns.items()
        ]
        part = df.select(F.lit(tag).alias("_table"), *cols)
        out = part if out is None else out.unionByName(part)
    return out


def gold_summary(rollup: DataFrame, sellers: DataFrame, products: DataFrame) -> DataFrame:
    """Total GMV re-summed from the rollup, and the sizes of both dimensions."""
    rows = tagged_union(
        {"rollup": rollup, "sellers": sellers, "products": products}, {"total_gmv": "double"}
    )
    is_rollup = F.col("_table") == "rollup"
    return rows.agg(
        exact_sum(F.when(is_rollup, F.col("total_gmv"))).alias("total_gmv"),
        F.count_if(F.col("_table") == "sellers").alias("sellers"),
        F.count_if(F.col("_table") == "products").alias("products"),
    )


def reconcile_gold(fact: DataFrame, rollup: DataFrame) -> DataFrame:
    """Check that the fact and the rollup agree on order counts and GMV."""
    rows = tagged_union(
        {"fact": fact, "rollup": rollup},
        {"total_amount": "double", "total_orders": "bigint", "total_gmv": "double"},
    )
    in_fact = F.col("_table") == "fact"
    in_rollup = F.col("_table") == "rollup"
    sums = rows.agg(
        F.count_if(in_fact).alias("fact_rows"),
        F.coalesce(F.sum(F.when(in_rollup, F.col("total_orders"))), F.lit(0)).cast("bigint").alias("rollup_orders"),
        exact_sum(F.when(in_fact, F.col("total_amount"))).alias("fact_gmv"),
        exact_sum(F.when(in_rollup, F.col("total_gmv"))).alias("rollup_gmv"),
        F.count_if(in_rollup).alias("_rollup_rows"),
    )
    gap = F.abs(F.coalesce(F.col("fact_gmv"), F.lit(0.0)) - F.coalesce(F.col("rollup_gmv"), F.lit(0.0)))
    consistent = (F.col("fact_rows") == F.col("rollup_orders")) & (gap <= F.lit(0.005) * F.col("_rollup_rows"))
    return sums.select("fact_rows", "rollup_orders", "fact_gmv", "rollup_gmv", consistent.alias("consistent"))


# ---------------------------------------------------------------- silver reports

def silver_summary(silver: DataFrame) -> DataFrame:
    """One row summarising all of Silver, BAD rows included."""
    return silver.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_distinct("order_id").alias("unique_orders"),
        F.count_distinct("seller_id").alias("unique_sellers"),
        F.count_distinct("category").alias("categories"),
        exact_sum(F.col("total_amount")).alias("total_gmv"),
        F.count_if(F.col("is_cancelled")).alias("cancelled"),
        F.min("event_ts").alias("earliest"),
        F.max("event_ts").alias("latest"),
    )


def approx_silver_summary(silver: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct orders, sellers and buyers over Silver."""
    return silver.agg(
        approx_distinct("order_id", lg_k).alias("orders"),
        approx_distinct("seller_id", lg_k).alias("sellers"),
        approx_distinct("buyer_id", lg_k).alias("buyers"),
    )


def quality_stats(silver: DataFrame) -> DataFrame:
    """Silver rows by quality flag."""
    return silver.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("dq_flag") == "GOOD").alias("good_rows"),
        F.count_if(F.col("dq_flag") == "BAD").alias("bad_rows"),
    )


def silver_partition_counts(silver: DataFrame) -> DataFrame:
    """Rows per (order_date, category) of the partitioned Silver copy."""
    return silver.groupBy("order_date", "category").agg(F.count(F.lit(1)).alias("rows")).orderBy(
        "order_date", "category"
    )


# ---------------------------------------------------------------- bronze reports

def dedup_stats(bronze: DataFrame) -> DataFrame:
    """Bronze rows, rows surviving order dedup (all null ids count as one), duplicates."""
    return bronze.agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        (F.count_distinct("order_id") + F.max(F.col("order_id").isNull()).cast("bigint")).alias("deduped_rows"),
    ).select(
        "bronze_rows",
        F.coalesce("deduped_rows", F.lit(0)).cast("bigint").alias("deduped_rows"),
        (F.col("bronze_rows") - F.coalesce("deduped_rows", F.lit(0))).cast("bigint").alias("duplicates_removed"),
    )


def landing_date() -> Column:
    """The landing date of a Bronze row: its date key when valid, else the arrival's UTC date."""
    return F.coalesce(parse_date_key(F.col("date")), F.to_date(parse_instant(F.col("ingested_at"))))


def profile_days(bronze: DataFrame, fields: list[str]) -> DataFrame:
    """For each landing date and field: rows, nulls, different values and those that no earlier date has.

    Equal values of a date are counted first, so a value that most rows share
    costs no more than a rare one.  A date without a key comes last.
    """
    def text(field: str) -> Column:
        column = F.col(field)
        return ((column + F.lit(0.0)) if bronze.schema[field].dataType.simpleString() == "double" else column).cast("string")  # -0.0 is 0.0

    pairs = F.array(*[F.struct(F.lit(f).alias("field"), text(f).alias("value")) for f in fields])
    counted = bronze.select(landing_date().alias("date_key"), F.inline(pairs)).groupBy("date_key", "field", "value").agg(F.count(F.lit(1)).alias("rows"))
    seen = F.row_number().over(Window.partitionBy("field", "value").orderBy(F.asc_nulls_last("date_key")))
    known = F.col("value").isNotNull()
    return counted.withColumn("_seen", seen).groupBy("date_key", "field").agg(
        F.sum("rows").alias("rows"), F.coalesce(F.sum(F.when(~known, F.col("rows"))), F.lit(0)).alias("nulls"),
        F.count("value").alias("distinct_values"), F.count_if(known & (F.col("_seen") == 1)).alias("new_values"),
    )


def bronze_date_partitions(bronze: DataFrame) -> DataFrame:
    """Rows per repaired landing date: the date key when valid, else the arrival's UTC date."""
    valid = parse_date_key(F.col("date"))
    return (
        bronze.select(landing_date().alias("date_key"), valid.isNull().alias("_repaired"), "order_id")
        .groupBy("date_key")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("order_id").isNull()).alias("null_order_ids"),
            F.count_if(F.col("_repaired")).alias("repaired_rows"),
        )
        .orderBy("date_key")
    )


def late_event_report(bronze: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Per event date: rows, rows that arrived more than ``threshold_seconds`` late, worst delay.

    Only rows whose event time and arrival time both parse count.  They are
    selected inside the aggregate (conditional counts) rather than by a
    filter over the parsed columns, so each time string is parsed once.
    """
    timed = bronze.select(
        parse_instant(F.col("event_ts")).alias("_ev"), parse_instant(F.col("ingested_at")).alias("_ing")
    )
    delay = micros_between(F.col("_ev"), F.col("_ing"))
    both = F.col("_ev").isNotNull() & F.col("_ing").isNotNull()
    return (
        timed.select(F.to_date("_ev").alias("event_date"), both.alias("_both"), delay.alias("_delay"))
        .groupBy("event_date")
        .agg(
            F.count_if(F.col("_both")).alias("rows"),
            F.count_if(F.col("_delay") > F.lit(threshold_seconds * 1_000_000)).alias("late_rows"),
            F.floor(F.max("_delay") / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"),
        )
        .where(F.col("event_date").isNotNull() & (F.col("rows") > 0))
        .orderBy("event_date")
    )


def order_lifecycle(bronze: DataFrame) -> DataFrame:
    """Per order: raw versions, distinct statuses, first and last event time, final status."""
    keyed = with_instants(drop_null_keys(bronze.select(*BRONZE_COLUMNS)))
    return keyed.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count_distinct("status").alias("distinct_statuses"),
        F.min(EVENT_INSTANT).alias("first_event_ts"),
        F.max(EVENT_INSTANT).alias("last_event_ts"),
        F.max(version_order(BRONZE_COLUMNS)).alias("_w"),
    ).select(
        "order_id",
        "bronze_rows",
        "distinct_statuses",
        "first_event_ts",
        "last_event_ts",
        F.coalesce(F.col("_w.status"), F.lit("UNKNOWN")).alias("final_status"),
    )


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """A handful of rows of any table, for inspection."""
    return df.limit(n)


# ---------------------------------------------------------------- data-quality reports

def seller_name_variants(silver: DataFrame) -> DataFrame:
    """Sellers whose name text varies across Silver rows, with each variant's rows.

    One row per (seller_id, seller_name) for sellers with two or more
    distinct names; ``variants`` is the seller's number of distinct names.
    Both aggregations run on (seller, name) pairs, so a hot seller is
    combined map-side before any shuffle.
    """
    per_name = silver.where(F.col("seller_id").isNotNull()).groupBy("seller_id", "seller_name").agg(
        F.count(F.lit(1)).alias("rows")
    )
    per_seller = per_name.groupBy("seller_id").agg(F.count(F.lit(1)).alias("variants"))
    return (
        per_name.join(per_seller.where(F.col("variants") > 1), "seller_id")
        .select("seller_id", "seller_name", "rows", "variants")
        .orderBy("seller_id", F.desc("rows"), "seller_name")
    )


def _canonical(value: F.Column, allowed: list[str]) -> F.Column:
    """The allowed value that ``value`` equals after trimming and ignoring case, else null."""
    key = F.lower(F.regexp_replace(value, r"^\s+|\s+$", ""))
    out = F.lit(None).cast("string")
    for a in reversed(allowed):
        out = F.when(key == F.lit(a.lower()), F.lit(a)).otherwise(out)
    return out


def text_variants(bronze: DataFrame) -> DataFrame:
    """Category and status texts that differ from an allowed value only in case or spacing.

    One row per (field, raw text): the allowed value it stands for and the
    Bronze rows carrying it.  Exact allowed values and unrelated texts are
    not listed.
    """
    parts = []
    for name, allowed in [("category", CATEGORIES), ("status", STATUSES)]:
        canonical = _canonical(F.col(name), allowed)
        parts.append(
            bronze.select(F.lit(name).alias("field"), F.col(name).alias("text"), canonical.alias("canonical"))
            .where(F.col("canonical").isNotNull() & (F.col("text") != F.col("canonical")))
        )
    return (
        parts[0].unionByName(parts[1])
        .groupBy("field", "text", "canonical")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy("field", "canonical", "text")
    )


def late_arrival_impact(silver: DataFrame, threshold_seconds: int = 86_400) -> DataFrame:
    """Per order date: Silver orders and GMV whose winning version arrived late.

    A version is late when its arrival is more than ``threshold_seconds``
    after its event time; these are the orders a rebuild run before the
    late rows arrived would have missed or shown in an older state.  GMV is
    the exact sum of total_amount over all such orders (BAD ones included,
    as in Silver's own GMV).
    """
    delay = micros_between(F.col("event_ts"), F.col("ingested_at"))
    late = F.coalesce(delay > F.lit(threshold_seconds * 1_000_000), F.lit(False))
    return (
        silver.select("order_date", late.alias("_late"), "total_amount")
        .groupBy("order_date")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(F.col("_late")).alias("late_orders"),
            exact_sum(F.when(F.col("_late"), F.col("total_amount"))).alias("late_gmv"),
        )
        .orderBy("order_date")
    )


def seller_city_gmv_share(rollup: DataFrame, sellers: DataFrame) -> DataFrame:
    """Monthly GMV per seller city and its share of the month's GMV.

    The rollup (one row per day, seller and category) is joined to the
    seller dimension (one row per seller) on its key, so no seller's rows
    multiply; the month totals are summed from the small per-city result.
    """
    month = (F.year("date") * 100 + F.month("date")).cast("int")
    cities = sellers.where(F.col("seller_id").isNotNull()).select("seller_id", "city")
    per_city = (
        rollup.where(F.col("date").isNotNull())
        .join(cities, "seller_id", "left")
        .groupBy(month.alias("month"), "city")
        .agg(F.sum("total_orders").alias("orders"), *money_parts(F.col("total_gmv"), "gmv"))
    )
    month_total = per_city.groupBy("month").agg(F.sum("gmv__sum").alias("_month_sum"))
    return (
        per_city.join(month_total, "month")
        .select(
            "month",
            "city",
            "orders",
            finish_money("gmv"),
            (F.col("gmv__sum").cast("double") / F.col("_month_sum").cast("double")).alias("share"),
        )
        .orderBy("month", F.desc("gmv"), "city")
    )


# ---------------------------------------------------------------- orders over time

def order_status_transitions(bronze: DataFrame) -> DataFrame:
    """How often an order goes from one status to another between consecutive versions.

    Repeats and replays collapse to one version first.  Versions are put in order
    within each hour of an order and then from hour to hour, so an order id that
    holds a large share of all rows is not sorted in one task.
    """
    rows = with_instants(drop_null_keys(bronze)).where(F.col(EVENT_INSTANT).isNotNull())
    status, hour = F.coalesce("status", F.lit("UNKNOWN")).alias("status"), F.date_trunc("hour", EVENT_INSTANT).alias("hour")
    versions = rows.groupBy("order_id", hour, F.col(EVENT_INSTANT).alias("at"), status).agg(F.min(INGEST_INSTANT).alias("arrived"))
    turn = F.struct("at", F.isnull("arrived").alias("unknown"), "arrived", "status")
    before = F.lag("status").over(Window.partitionBy("order_id", "hour").orderBy(turn))
    inside = versions.withColumn("before", before).withColumn("turn", turn)
    hours = inside.groupBy("order_id", "hour").agg(F.min("turn")["status"].alias("first"), F.max("turn")["status"].alias("last"))
    between = hours.select(F.lag("last").over(Window.partitionBy("order_id").orderBy("hour")).alias("from_status"), F.col("first").alias("to_status"))
    steps = inside.select(F.col("before").alias("from_status"), F.col("status").alias("to_status")).unionByName(between)
    return steps.where("from_status != to_status").groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("changes"))


def buyer_cohort_retention(fact: DataFrame) -> DataFrame:
    """Buyers by the month of their first order, and how many order again each month after it.

    One aggregate gives every buyer's orders by month; a buyer has at most one
    entry for each month, so nothing is joined back to the orders.
    """
    month = F.year("order_date") * 12 + F.month("order_date") - 1
    monthly = fact.where("buyer_id is not null and order_date is not null").groupBy("buyer_id", month.alias("month")).agg(F.count(F.lit(1)).alias("orders"))
    buyers = monthly.groupBy("buyer_id").agg(F.min("month").alias("first"), F.collect_list(F.struct("month", "orders")).alias("months"))
    active = buyers.select("first", F.inline("months"))
    cells = active.groupBy("first", (F.col("month") - F.col("first")).alias("months_later")).agg(F.count(F.lit(1)).alias("buyers"), F.sum("orders").alias("orders"))
    size = F.max(F.when(F.col("months_later") == 0, F.col("buyers"))).over(Window.partitionBy("first"))
    cohort = (F.floor(F.col("first") / 12) * 100 + F.col("first") % 12 + 1).cast("int")
    return cells.withColumn("cohort_size", size).select(
        cohort.alias("cohort"), F.col("months_later").cast("int").alias("months_later"), "buyers", "orders", "cohort_size",
        (F.col("buyers") / F.col("cohort_size")).alias("retention"),
    )


def seller_delivery_times(bronze: DataFrame) -> DataFrame:
    """Per seller: orders that were created and delivered, and the mean and longest time between, in hours.

    One aggregate over all versions finds an order's times and its latest version,
    whose seller it counts for.
    """
    rows = with_instants(drop_null_keys(bronze.select(*BRONZE_COLUMNS)))
    orders = rows.groupBy("order_id").agg(
        F.min(F.when(F.col("status") == "CREATED", F.col(EVENT_INSTANT))).alias("created"),
        F.min(F.when(F.col("status") == "DELIVERED", F.col(EVENT_INSTANT))).alias("delivered"),
        F.max(version_order(BRONZE_COLUMNS))["seller_id"].alias("seller_id"),
    ).where("delivered >= created")
    took = orders.select("seller_id", micros_between(F.col("created"), F.col("delivered")).alias("micros"))
    return took.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"), (F.sum("micros") / F.count(F.lit(1)) / 3.6e9).alias("avg_hours"), (F.max("micros") / 3.6e9).alias("max_hours"),
    )
