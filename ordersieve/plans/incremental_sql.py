"""DuckDB SQL equivalents of the jobs in ``incremental``."""

from ordersieve.orders_sql import DAILY_ORDERS, FIELDS, VALID_CONDITION, clean

INCREMENTAL_CURATED_LOAD = f"""
SELECT {FIELDS}, received_day AS loaded_day FROM {clean(DAILY_ORDERS, "order_id, received_day")}
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_day) = 1
"""

LATE_ORDER_BACKFILL = f"""
WITH stored AS (
    SELECT ordered_at::DATE AS order_day, min(received_day) < (SELECT max(received_day) FROM {DAILY_ORDERS}) AS early
    FROM {DAILY_ORDERS} WHERE {VALID_CONDITION} GROUP BY {FIELDS}, order_day)
SELECT order_day, count(*) FILTER (early) AS rows_before, count(*) AS rows_after, NOT bool_and(early) AS changed
FROM stored GROUP BY order_day
"""
