"""DuckDB reference queries for the final results of the streaming jobs in ``revenue``."""

from ordersieve.orders_sql import CLEAN_ORDERS, VALID_CONDITION, revenue

STREAM_REVENUE = revenue(CLEAN_ORDERS)

STREAM_DAILY_ORDER_TOTALS = f"""
WITH counted AS (
    SELECT ordered_at::DATE AS order_day, amount, coalesce(received_at::DATE - ordered_at::DATE >= 2, true) AS late
    FROM orders_raw WHERE {VALID_CONDITION}
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at, ordered_at NULLS LAST, amount) = 1)
SELECT order_day, count(*) FILTER (NOT late) AS on_time_orders,
       coalesce(sum(amount) FILTER (NOT late), 0) AS on_time_amount, count(*) FILTER (late) AS late_orders
FROM counted GROUP BY order_day
"""
