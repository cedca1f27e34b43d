"""DuckDB SQL equivalents of the jobs in ``etl`` and ``etl_modes``."""

from ordersieve.orders_sql import (
    ALIGNED_LEGACY,
    CLEAN_ORDERS,
    FAILED_TOTAL,
    SURVIVOR_ORDER,
    VALID_CONDITION,
    amount_from,
    clean,
    id_from,
    revenue,
)
from ordersieve.plans.drift_sql import SCHEMA_DRIFT_REPORT

ORDERS_ETL = revenue(CLEAN_ORDERS)

ORDERS_ETL_DRIFTED_FEED = revenue(clean(ALIGNED_LEGACY))

ORDERS_ETL_FAIL_FAST = " UNION ALL ".join(
    f"""
    SELECT '{feed}' AS feed, total_count, failed_total, failed_total = 0 AS passed,
           if(failed_total = 0, total_count, 0) AS curated_rows,
           if(failed_total = 0, (SELECT count(*) FROM ({revenue(feed)})), 0) AS revenue_rows
    FROM (SELECT count(*) AS total_count, {FAILED_TOTAL} AS failed_total FROM {feed})"""
    for feed in ("orders_raw", "orders_store")
)

ORDERS_ETL_STRICT_SCHEMA = f"""
SELECT feed,
       coalesce(list(column_name ORDER BY column_name) FILTER (drift = 'missing'), []) AS missing_columns,
       coalesce(list(column_name ORDER BY column_name) FILTER (drift = 'extra'), []) AS extra_columns,
       coalesce(list(column_name ORDER BY column_name) FILTER (drift = 'retyped'), []) AS retyped_columns,
       bool_and(drift = 'none') AS accepted,
       CASE WHEN NOT bool_and(drift = 'none') THEN 0
            WHEN feed = 'orders_raw' THEN (SELECT count(*) FROM {CLEAN_ORDERS})
            WHEN feed = 'orders_store' THEN (SELECT count(*) FROM {clean("orders_store")})
            ELSE (SELECT count(*) FROM {clean(ALIGNED_LEGACY)}) END AS curated_rows
FROM ({SCHEMA_DRIFT_REPORT}) GROUP BY feed
"""

QUALITY_POLICY_RUNS = f"""
WITH feed AS (
    SELECT count(*) AS all_rows, count(*) FILTER (NOT {VALID_CONDITION}) AS invalid_rows, {FAILED_TOTAL} > 0 AS faulty,
           (SELECT count(*) FROM {CLEAN_ORDERS}) AS clean_rows
    FROM orders_raw)
SELECT 'drop' AS policy_name, false AS stopped, clean_rows AS published_rows, 0 AS quarantined_rows FROM feed
UNION ALL SELECT 'quarantine', false, clean_rows, invalid_rows FROM feed
UNION ALL SELECT 'fail_fast', faulty, if(faulty, 0, all_rows), 0 FROM feed
UNION ALL SELECT 'continue', false, all_rows, 0 FROM feed
"""

ORDERS_ETL_RESTART = f"""
SELECT 'curated/orders_clean' AS output_name, count(*) AS row_count FROM {CLEAN_ORDERS}
UNION ALL SELECT 'quarantine/orders_invalid', count(*) FROM orders_raw WHERE NOT {VALID_CONDITION}
UNION ALL SELECT 'quality/dq_report', 8
UNION ALL SELECT 'aggregates/revenue_by_country_category', count(*) FROM ({ORDERS_ETL})
"""

ORDERS_ETL_WITH_POLICY = f"""
SELECT 'fail_fast' AS policy_name, *, 0::BIGINT AS quarantined_rows FROM ({revenue("orders_raw")})
WHERE (SELECT {FAILED_TOTAL} FROM orders_raw) = 0
UNION ALL SELECT 'quarantine', *, (SELECT count(*) FROM orders_raw WHERE NOT {VALID_CONDITION}) FROM ({ORDERS_ETL})
UNION ALL SELECT 'drop', *, 0 FROM ({ORDERS_ETL})
UNION ALL SELECT 'continue', *, 0 FROM ({revenue("orders_raw")})
"""

ORDERS_ETL_AUDIT_TRAIL = f"""
WITH sent AS (
    SELECT order_id, cust_id AS customer_id, {id_from("product_id")} AS product_id, {amount_from("amount")} AS amount,
           country, orders_legacy.product_id AS product_id_text, orders_legacy.amount AS amount_text
    FROM orders_legacy)
SELECT *, CASE WHEN product_id IS NULL AND product_id_text IS NOT NULL OR amount IS NULL AND amount_text IS NOT NULL
               THEN 'unreadable' WHEN NOT {VALID_CONDITION} THEN 'invalid'
               WHEN row_number() OVER copies > 1 THEN 'duplicate' END AS reason
FROM sent
WINDOW copies AS (PARTITION BY order_id ORDER BY {SURVIVOR_ORDER}, amount_text NULLS LAST, product_id_text NULLS LAST)
QUALIFY reason IS NOT NULL
"""
