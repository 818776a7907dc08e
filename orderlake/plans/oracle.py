"""SQL (DuckDB dialect) stating what the lakehouse queries return.

Each constant is a single SELECT over the input tables registered as views
under their own names (``bronze_orders``, ``order_messages``,
``seller_loads``, ...).  The tests run them in DuckDB and compare them with
the Spark jobs.  They restate the semantics independently: time parsing,
the latest-version order, quality flags and exact money.
"""

from __future__ import annotations

# UTC instant of an ISO-8601 text column, or NULL (offset applied, none = UTC).
_ISO = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d+)?)(Z|[+-]\d{2}:\d{2})?$"


def _instant(col: str) -> str:
    zone = f"regexp_extract({col}, '{_ISO}', 4)"
    hh = f"try_cast(substr({zone}, 2, 2) AS INTEGER)"
    mm = f"try_cast(substr({zone}, 5, 2) AS INTEGER)"
    minutes = (
        f"CASE WHEN {zone} IN ('', 'Z') THEN 0 WHEN {hh} <= 23 AND {mm} <= 59 THEN "
        f"(CASE WHEN substr({zone}, 1, 1) = '-' THEN -1 ELSE 1 END) * ({hh} * 60 + {mm}) END"
    )
    local = (
        f"try_cast(regexp_extract({col}, '{_ISO}', 1) || ' ' || regexp_extract({col}, '{_ISO}', 2) AS TIMESTAMP)"
    )
    return (
        f"(CASE WHEN regexp_full_match({col}, '{_ISO}') AND ({minutes}) IS NOT NULL "
        f"THEN {local} - to_minutes(CAST({minutes} AS BIGINT)) END)"
    )


def _money(col: str) -> str:
    """Exact sum rounded half away from zero to 2 places; NaN if any NaN."""
    return (
        f"CASE WHEN bool_or(isnan({col})) THEN CAST('NaN' AS DOUBLE) ELSE "
        f"CAST(round(sum(CAST(CASE WHEN NOT isnan({col}) THEN {col} END AS DECIMAL(38, 6))), 2) AS DOUBLE) END"
    )


_BRONZE_COLS = (
    "order_id, buyer_id, seller_id, seller_name, seller_city, product_id, product_name, category, "
    "quantity, unit_price, total_amount, status, buyer_city, event_ts, ingested_at, date"
)
_TIE_BREAK = ", ".join(f"{c} DESC NULLS LAST" for c in _BRONZE_COLS.split(", "))

LATEST_VERSIONS_SQL = f"""
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id
             ORDER BY ev DESC NULLS LAST, ing DESC NULLS LAST, {_TIE_BREAK}) AS rn
    FROM (SELECT {_BRONZE_COLS}, {_instant('event_ts')} AS ev, {_instant('ingested_at')} AS ing
          FROM bronze_orders WHERE order_id IS NOT NULL)
  ) WHERE rn = 1
)"""

SILVER_SQL = f"""
WITH {LATEST_VERSIONS_SQL.strip()},
silver AS (
  SELECT order_id, buyer_id, seller_id,
         coalesce(seller_name, 'Unknown') AS seller_name,
         coalesce(seller_city, 'Unknown') AS seller_city,
         product_id,
         coalesce(product_name, 'Unknown') AS product_name,
         coalesce(category, 'Uncategorized') AS category,
         CAST(coalesce(quantity, 1) AS INTEGER) AS quantity,
         CAST(coalesce(unit_price, 0.0) AS DOUBLE) AS unit_price,
         CAST(coalesce(total_amount, 0.0) AS DOUBLE) AS total_amount,
         coalesce(status, 'UNKNOWN') AS status,
         coalesce(buyer_city, 'Unknown') AS buyer_city,
         ev AS event_ts, ing AS ingested_at,
         CAST(ev AS DATE) AS order_date,
         CAST(hour(ev) AS INTEGER) AS order_hour,
         coalesce(status = 'CANCELLED', false) AS is_cancelled,
         CASE WHEN seller_id IS NULL OR total_amount <= 0 OR (event_ts IS NOT NULL AND ev IS NULL)
              THEN 'BAD' ELSE 'GOOD' END AS dq_flag
  FROM latest
),
fact AS (
  SELECT order_id, buyer_id, seller_id, product_id, category, quantity, unit_price, total_amount,
         status, event_ts, order_date, order_hour, is_cancelled, buyer_city, seller_city
  FROM silver WHERE dq_flag = 'GOOD'
),
rollup AS (
  SELECT order_date AS date, seller_id, category, count(*) AS total_orders,
         {_money('total_amount')} AS total_gmv,
         count(*) FILTER (WHERE is_cancelled) AS cancelled_orders
  FROM fact GROUP BY ALL
)"""

BUILD_SILVER_SQL = SILVER_SQL + "\nSELECT * FROM silver"

DEDUP_LATEST_ORDERS_SQL = f"WITH {LATEST_VERSIONS_SQL.strip()}\nSELECT {_BRONZE_COLS} FROM latest"

FACT_ORDERS_SQL = SILVER_SQL + "\nSELECT * FROM fact"

AGG_SELLER_DAILY_SQL = SILVER_SQL + """
SELECT date, seller_id, category, CAST(total_orders AS BIGINT) AS total_orders, total_gmv,
       CAST(cancelled_orders AS BIGINT) AS cancelled_orders FROM rollup"""

DIM_SELLER_SQL = SILVER_SQL + """
SELECT seller_id, f.n AS seller_name, f.c AS city, f.k AS category, registered_at FROM (
  SELECT seller_id, arg_min({'n': seller_name, 'c': seller_city, 'k': category},
                            (event_ts IS NULL, event_ts, order_id)) AS f,
         min(event_ts) AS registered_at
  FROM silver GROUP BY seller_id)"""

DIM_PRODUCT_SQL = SILVER_SQL + """
SELECT product_id, f.n AS product_name, f.c AS category, f.s AS seller_id, base_price FROM (
SELECT product_id,
       arg_min({'n': product_name, 'c': category, 's': seller_id}, (event_ts IS NULL, event_ts, order_id)) AS f,
       CASE WHEN bool_or(isnan(unit_price)) THEN CAST('NaN' AS DOUBLE) ELSE
         CAST(sign(sum(micros)) * ((2 * abs(sum(micros)) + count(*) * 10000) // (2 * count(*) * 10000)) AS DOUBLE) / 100
       END AS base_price
FROM (SELECT *, CAST(CAST(CASE WHEN NOT isnan(unit_price) THEN unit_price END AS DECIMAL(38, 6)) * 1000000 AS HUGEINT)
                AS micros FROM silver)
GROUP BY product_id)"""

GMV_BY_CATEGORY_SQL = SILVER_SQL + f"""
SELECT category, {_money('total_amount')} AS gmv FROM fact GROUP BY category ORDER BY gmv DESC, category"""

TOP_CATEGORY_BY_GMV_SQL = SILVER_SQL + f""",
per_category AS (SELECT category, {_money('total_amount')} AS gmv FROM fact GROUP BY category)
SELECT category, gmv FROM per_category WHERE gmv = (SELECT max(gmv) FROM per_category)"""

ORDERS_BY_CATEGORY_SQL = SILVER_SQL + """
SELECT category, CAST(count(*) AS BIGINT) AS orders FROM fact GROUP BY category ORDER BY orders DESC, category"""

STATUS_DISTRIBUTION_SQL = SILVER_SQL + """
SELECT status, CAST(count(*) AS BIGINT) AS orders FROM fact GROUP BY status ORDER BY orders DESC, status"""

CATEGORY_REPORT_SQL = SILVER_SQL + f"""
SELECT category, false AS is_total, CAST(count(*) AS BIGINT) AS orders, {_money('total_amount')} AS gmv
FROM fact GROUP BY category
UNION ALL
SELECT NULL, true, CAST(count(*) AS BIGINT), {_money('total_amount')} FROM fact"""

DAILY_GMV_TREND_SQL = SILVER_SQL + f"""
SELECT order_date, CAST(count(*) AS BIGINT) AS orders, {_money('total_amount')} AS gmv,
       CAST(count(*) FILTER (WHERE is_cancelled) AS BIGINT) AS cancelled
FROM fact GROUP BY order_date"""

HOURLY_ORDER_PROFILE_SQL = SILVER_SQL + f"""
SELECT order_hour, CAST(count(*) AS BIGINT) AS orders, {_money('total_amount')} AS gmv
FROM fact GROUP BY order_hour"""

CITY_PAIR_ORDERS_SQL = SILVER_SQL + f"""
SELECT seller_city, buyer_city, CAST(count(*) AS BIGINT) AS orders, {_money('total_amount')} AS gmv
FROM fact GROUP BY seller_city, buyer_city"""

TOP_SELLERS_SQL = SILVER_SQL + f"""
SELECT CAST(row_number() OVER (ORDER BY gmv DESC, seller_id) AS INTEGER) AS rank, seller_id, gmv
FROM (SELECT seller_id, {_money('total_gmv')} AS gmv FROM rollup GROUP BY seller_id)
ORDER BY gmv DESC, seller_id LIMIT 10"""

MONTHLY_SELLER_GMV_SQL = SILVER_SQL + f"""
SELECT CAST(year(date) * 100 + month(date) AS INTEGER) AS month, seller_id,
       CAST(sum(total_orders) AS BIGINT) AS orders, {_money('total_gmv')} AS gmv,
       CAST(sum(cancelled_orders) AS BIGINT) AS cancelled
FROM rollup WHERE date IS NOT NULL GROUP BY ALL"""

QUALITY_STATS_SQL = SILVER_SQL + """
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE dq_flag = 'GOOD') AS BIGINT) AS good_rows,
       CAST(count(*) FILTER (WHERE dq_flag = 'BAD') AS BIGINT) AS bad_rows
FROM silver"""

SILVER_SUMMARY_SQL = SILVER_SQL + f"""
SELECT CAST(count(*) AS BIGINT) AS total_orders,
       CAST(count(DISTINCT order_id) AS BIGINT) AS unique_orders,
       CAST(count(DISTINCT seller_id) AS BIGINT) AS unique_sellers,
       CAST(count(DISTINCT category) AS BIGINT) AS categories,
       {_money('total_amount')} AS total_gmv,
       CAST(count(*) FILTER (WHERE is_cancelled) AS BIGINT) AS cancelled,
       min(event_ts) AS earliest, max(event_ts) AS latest
FROM silver"""

SILVER_PARTITION_COUNTS_SQL = SILVER_SQL + """
SELECT order_date, category, CAST(count(*) AS BIGINT) AS rows FROM silver GROUP BY ALL"""

DEDUP_STATS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS bronze_rows,
       CAST(count(DISTINCT order_id) + (CASE WHEN count(*) > count(order_id) THEN 1 ELSE 0 END) AS BIGINT) AS deduped_rows,
       CAST(count(*) - count(DISTINCT order_id) - (CASE WHEN count(*) > count(order_id) THEN 1 ELSE 0 END) AS BIGINT)
         AS duplicates_removed
FROM bronze_orders"""

BRONZE_DATE_PARTITIONS_SQL = f"""
SELECT date_key, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_order_ids,
       CAST(count(*) FILTER (WHERE repaired) AS BIGINT) AS repaired_rows
FROM (
  SELECT order_id,
         coalesce(CASE WHEN regexp_full_match(date, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') THEN try_cast(date AS DATE) END,
                  CAST({_instant('ingested_at')} AS DATE)) AS date_key,
         (CASE WHEN regexp_full_match(date, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') THEN try_cast(date AS DATE) END) IS NULL
           AS repaired
  FROM bronze_orders
) GROUP BY date_key"""

LATE_EVENT_REPORT_SQL = f"""
SELECT CAST(ev AS DATE) AS event_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE delay > 3600000000) AS BIGINT) AS late_rows,
       CAST(floor(max(delay) / 1000000) AS BIGINT) AS max_delay_seconds
FROM (
  SELECT ev, date_diff('microsecond', ev, ing) AS delay
  FROM (SELECT {_instant('event_ts')} AS ev, {_instant('ingested_at')} AS ing FROM bronze_orders)
  WHERE ev IS NOT NULL AND ing IS NOT NULL
) GROUP BY ALL"""

MERGE_SELLER_LOADS_SQL = """
SELECT seller_id, seller_name, city, category, registered_at FROM (
  SELECT *, row_number() OVER (PARTITION BY seller_id ORDER BY registered_at DESC, load_no DESC) AS rn
  FROM seller_loads
) WHERE rn = 1"""

MERGE_PRODUCT_LOADS_SQL = """
SELECT product_id, product_name, category, seller_id, base_price FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY load_no DESC) AS rn FROM product_loads
) WHERE rn = 1"""

MERGE_ROLLUP_LOADS_SQL = """
SELECT date, seller_id, category, CAST(o AS BIGINT) AS total_orders, CAST(round(g, 2) AS DOUBLE) AS total_gmv,
       CAST(c AS BIGINT) AS cancelled_orders
FROM (SELECT date, seller_id, category, sum(total_orders) AS o,
             sum(CAST(total_gmv AS DECIMAL(38, 6))) AS g, sum(cancelled_orders) AS c
      FROM rollup_loads GROUP BY ALL)
WHERE o <> 0 OR g <> 0 OR c <> 0"""

MERGE_ROLLUP_LOADS_DAY_SELLER_SQL = """
SELECT date, seller_id, CAST(o AS BIGINT) AS total_orders, CAST(round(g, 2) AS DOUBLE) AS total_gmv,
       CAST(c AS BIGINT) AS cancelled_orders
FROM (SELECT date, seller_id, sum(total_orders) AS o,
             sum(CAST(total_gmv AS DECIMAL(38, 6))) AS g, sum(cancelled_orders) AS c
      FROM rollup_loads GROUP BY ALL)
WHERE o <> 0 OR g <> 0 OR c <> 0"""

MESSAGE_PARTITION_LOAD_SQL = """
SELECT partition, CAST(sum(n) AS BIGINT) AS messages, CAST(count(key) AS BIGINT) AS distinct_keys,
       CAST(coalesce(sum(n) FILTER (WHERE key IS NULL), 0) AS BIGINT) AS null_keys,
       CAST(coalesce(max(n) FILTER (WHERE key IS NOT NULL), 0) AS BIGINT) AS top_key_messages,
       min(lo) AS first_offset, max(hi) AS last_offset
FROM (SELECT partition, key, count(*) AS n, min("offset") AS lo, max("offset") AS hi
      FROM order_messages GROUP BY partition, key)
GROUP BY partition"""

DUPLICATE_DELIVERY_REPORT_SQL = """
SELECT CAST(key AS VARCHAR) AS key_text, sha256(value) AS value_sha256, CAST(count(*) AS BIGINT) AS copies,
       min(timestamp) AS first_published, max(timestamp) AS last_published
FROM order_messages WHERE value IS NOT NULL
GROUP BY key, value HAVING count(*) >= 2"""

ORDER_LIFECYCLE_SQL = f"""
WITH {LATEST_VERSIONS_SQL.strip()},
versions AS (SELECT order_id, status, {_instant('event_ts')} AS ev FROM bronze_orders WHERE order_id IS NOT NULL)
SELECT v.order_id, CAST(count(*) AS BIGINT) AS bronze_rows, CAST(count(DISTINCT v.status) AS BIGINT) AS distinct_statuses,
       min(v.ev) AS first_event_ts, max(v.ev) AS last_event_ts,
       any_value(coalesce(l.status, 'UNKNOWN')) AS final_status
FROM versions v JOIN latest l ON v.order_id = l.order_id
GROUP BY v.order_id"""

BAD_ORDER_ROWS_SQL = f"""
WITH {LATEST_VERSIONS_SQL.strip()}
SELECT order_id, seller_id, CAST(coalesce(total_amount, 0.0) AS DOUBLE) AS total_amount,
       list_filter([CASE WHEN event_ts IS NOT NULL AND ev IS NULL THEN 'bad_event_ts' END,
                    CASE WHEN total_amount <= 0 THEN 'non_positive_total' END,
                    CASE WHEN seller_id IS NULL THEN 'null_seller_id' END], lambda x: x IS NOT NULL) AS reasons
FROM latest
WHERE seller_id IS NULL OR total_amount <= 0 OR (event_ts IS NOT NULL AND ev IS NULL)"""

SELLER_SCORECARD_SQL = SILVER_SQL + f""",
sellers AS (
  SELECT seller_id, arg_min({{'n': seller_name}}, (event_ts IS NULL, event_ts, order_id)).n AS seller_name
  FROM silver GROUP BY seller_id)
SELECT f.seller_id, any_value(s.seller_name) AS seller_name, CAST(count(*) AS BIGINT) AS orders,
       {_money('f.total_amount')} AS gmv,
       CAST(count(*) FILTER (WHERE f.is_cancelled) AS BIGINT) AS cancelled,
       count(*) FILTER (WHERE f.is_cancelled) / count(*) AS cancel_rate
FROM fact f LEFT JOIN sellers s ON f.seller_id = s.seller_id
GROUP BY f.seller_id"""

TOP_PRODUCTS_BY_CATEGORY_SQL = SILVER_SQL + f""",
products AS (
  SELECT product_id, arg_min({{'n': product_name}}, (event_ts IS NULL, event_ts, order_id)).n AS product_name
  FROM silver GROUP BY product_id),
per_product AS (SELECT category, product_id, {_money('total_amount')} AS gmv FROM fact GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY gmv DESC, product_id ASC NULLS LAST) AS rank
  FROM per_product)
SELECT r.category, CAST(r.rank AS INTEGER) AS rank, r.product_id, p.product_name, r.gmv
FROM ranked r LEFT JOIN products p ON r.product_id IS NOT DISTINCT FROM p.product_id
WHERE r.rank <= 3"""

GOLD_SUMMARY_SQL = SILVER_SQL + f"""
SELECT (SELECT {_money('total_gmv')} FROM rollup) AS total_gmv,
       (SELECT CAST(count(DISTINCT seller_id) + max(CASE WHEN seller_id IS NULL THEN 1 ELSE 0 END) AS BIGINT)
          FROM silver) AS sellers,
       (SELECT CAST(count(DISTINCT product_id) + max(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END) AS BIGINT)
          FROM silver) AS products"""

RECONCILE_GOLD_SQL = SILVER_SQL + f""",
f AS (SELECT CAST(count(*) AS BIGINT) AS fact_rows, {_money('total_amount')} AS fact_gmv FROM fact),
r AS (SELECT CAST(coalesce(sum(total_orders), 0) AS BIGINT) AS rollup_orders, {_money('total_gmv')} AS rollup_gmv,
             count(*) AS n FROM rollup)
SELECT fact_rows, rollup_orders, fact_gmv, rollup_gmv,
       fact_rows = rollup_orders AND abs(coalesce(fact_gmv, 0) - coalesce(rollup_gmv, 0)) <= 0.005 * n AS consistent
FROM f, r"""

RELOAD_WAREHOUSE_SQL = SILVER_SQL + """
SELECT order_id, buyer_id, seller_id, product_id, category, quantity, unit_price, total_amount, status,
       date_trunc('second', event_ts) AS event_ts, CAST(event_ts AS DATE) AS date
FROM fact WHERE event_ts IS NOT NULL"""

WRITE_CLUSTERED_FACT_SQL = SILVER_SQL + """
SELECT order_id, buyer_id, seller_id, product_id, category, quantity, unit_price, total_amount, status,
       date_trunc('second', event_ts) AS event_ts, CAST(event_ts AS DATE) AS date,
       CAST(year(event_ts) * 100 + month(event_ts) AS INTEGER) AS month
FROM fact WHERE event_ts IS NOT NULL"""

WRITE_CLUSTERED_ROLLUP_SQL = SILVER_SQL + """
SELECT date, seller_id, category, CAST(total_orders AS BIGINT) AS total_orders, total_gmv,
       CAST(cancelled_orders AS BIGINT) AS cancelled_orders,
       CAST(year(date) * 100 + month(date) AS INTEGER) AS month
FROM rollup WHERE date IS NOT NULL"""

ROLLUP_LOAD_CORRECTIONS_SQL = """
SELECT load_no, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE total_orders < 0 OR total_gmv < 0 OR cancelled_orders < 0) AS BIGINT) AS correction_rows,
       CAST(sum(total_orders) AS BIGINT) AS net_orders,
       CAST(round(sum(CAST(total_gmv AS DECIMAL(38, 6))), 2) AS DOUBLE) AS net_gmv
FROM rollup_loads GROUP BY load_no"""

SELLER_LOAD_HISTORY_SQL = """
SELECT seller_id, CAST(count(*) AS BIGINT) AS loads, min(load_no) AS first_load, max(load_no) AS last_load,
       CAST(count(*) FILTER (WHERE pn IS NOT NULL AND pn IS DISTINCT FROM seller_name) AS BIGINT) AS seller_name_changes,
       CAST(count(*) FILTER (WHERE pc IS NOT NULL AND pc IS DISTINCT FROM city) AS BIGINT) AS city_changes,
       CAST(count(*) FILTER (WHERE pk IS NOT NULL AND pk IS DISTINCT FROM category) AS BIGINT) AS category_changes
FROM (SELECT *, lag(seller_name) OVER w AS pn, lag(city) OVER w AS pc, lag(category) OVER w AS pk
      FROM seller_loads WINDOW w AS (PARTITION BY seller_id ORDER BY load_no))
GROUP BY seller_id"""

LATE_ARRIVAL_IMPACT_SQL = SILVER_SQL + f""",
flagged AS (SELECT order_date, total_amount,
                   coalesce(date_diff('microsecond', event_ts, ingested_at) > 86400000000, false) AS late
            FROM silver)
SELECT order_date, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_orders,
       {_money('CASE WHEN late THEN total_amount END')} AS late_gmv
FROM flagged GROUP BY order_date"""

SELLER_NAME_VARIANTS_SQL = SILVER_SQL + """,
per_name AS (SELECT seller_id, seller_name, count(*) AS n FROM silver WHERE seller_id IS NOT NULL GROUP BY ALL),
per_seller AS (SELECT seller_id, count(*) AS variants FROM per_name GROUP BY seller_id)
SELECT p.seller_id, p.seller_name, CAST(p.n AS BIGINT) AS rows, CAST(s.variants AS BIGINT) AS variants
FROM per_name p JOIN per_seller s USING (seller_id) WHERE s.variants > 1"""

ORDER_STATUS_TRANSITIONS_SQL = f"""
SELECT from_status, to_status, CAST(count(*) AS BIGINT) AS changes FROM (
  SELECT lag(status) OVER (PARTITION BY order_id ORDER BY ev, arrived NULLS LAST, status) AS from_status, status AS to_status
  FROM (SELECT order_id, {_instant('event_ts')} AS ev, coalesce(status, 'UNKNOWN') AS status, min({_instant('ingested_at')}) AS arrived
        FROM bronze_orders WHERE order_id IS NOT NULL GROUP BY ALL)
  WHERE ev IS NOT NULL
) WHERE from_status <> to_status GROUP BY ALL"""

BUYER_COHORT_RETENTION_SQL = f"""
WITH fact AS ({FACT_ORDERS_SQL}),
orders AS (
  SELECT buyer_id, date_trunc('month', order_date) AS m, min(date_trunc('month', order_date)) OVER (PARTITION BY buyer_id) AS first
  FROM fact WHERE buyer_id IS NOT NULL AND order_date IS NOT NULL
),
sizes AS (SELECT first, count(DISTINCT buyer_id) AS cohort_size FROM orders GROUP BY ALL)
SELECT CAST(year(first) * 100 + month(first) AS INTEGER) AS cohort, CAST(date_diff('month', first, m) AS INTEGER) AS months_later,
       CAST(count(DISTINCT buyer_id) AS BIGINT) AS buyers, CAST(count(*) AS BIGINT) AS orders, CAST(cohort_size AS BIGINT) AS cohort_size,
       count(DISTINCT buyer_id) / cohort_size AS retention
FROM orders JOIN sizes USING (first) GROUP BY first, m, cohort_size"""

SELLER_DELIVERY_TIMES_SQL = f"""
WITH {LATEST_VERSIONS_SQL.strip()},
times AS (
  SELECT order_id, min(ev) FILTER (WHERE status = 'CREATED') AS created, min(ev) FILTER (WHERE status = 'DELIVERED') AS delivered
  FROM (SELECT order_id, status, {_instant('event_ts')} AS ev FROM bronze_orders) GROUP BY ALL
)
SELECT seller_id, CAST(count(*) AS BIGINT) AS orders, avg(date_diff('microsecond', created, delivered)) / 3.6e9 AS avg_hours,
       max(date_diff('microsecond', created, delivered)) / 3.6e9 AS max_hours
FROM latest JOIN times USING (order_id) WHERE delivered >= created GROUP BY ALL"""
