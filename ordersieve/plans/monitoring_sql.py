"""DuckDB SQL equivalents of the ``monitoring`` plans that have exact results."""

from ordersieve.orders_sql import (
    DAILY_ORDERS,
    FAILED_TOTAL,
    ROW_FAILURE_COUNTS,
    VALID_CONDITION,
    build_check_report,
)

DAILY_QUALITY_HISTORY = f"""
{build_check_report(DAILY_ORDERS, ROW_FAILURE_COUNTS, by="received_day")}
UNION ALL
SELECT received_day, 'duplicate_order_id', count(*) FILTER (arrival_no > 1), count(*)
FROM (SELECT received_day, row_number() OVER (PARTITION BY order_id ORDER BY received_at) AS arrival_no
      FROM {DAILY_ORDERS})
GROUP BY received_day
"""

DELIVERY_GATE = f"""
SELECT *, failed_total = 0 AS passed, if(failed_total = 0, total_count, 0) AS published_rows
FROM (SELECT received_day, channel, count(*) AS total_count, {FAILED_TOTAL} AS failed_total
      FROM {DAILY_ORDERS} GROUP BY received_day, channel)
"""

QUALITY_SPIKE_ALERTS = f"""
WITH daily AS (
    SELECT channel, received_day, count(*) AS total_count, count(*) FILTER (NOT {VALID_CONDITION}) AS invalid_count
    FROM {DAILY_ORDERS} GROUP BY channel, received_day),
compared AS (
    SELECT today.*, sum(earlier.total_count)::BIGINT AS base_total, sum(earlier.invalid_count)::BIGINT AS base_invalid
    FROM daily AS today JOIN daily AS earlier
      ON earlier.channel IS NOT DISTINCT FROM today.channel
     AND today.received_day - earlier.received_day BETWEEN 1 AND 7
    GROUP BY ALL)
SELECT * FROM compared WHERE invalid_count >= 3 AND invalid_count * base_total > 3 * base_invalid * total_count
"""

ARRIVAL_DELAYS = """
SELECT *, sum(row_count) OVER (PARTITION BY channel ORDER BY delay_days)
          / sum(row_count) OVER (PARTITION BY channel) AS arrived_share
FROM (SELECT channel, received_at::DATE - ordered_at::DATE AS delay_days, count(*) AS row_count
      FROM orders_raw WHERE ordered_at IS NOT NULL GROUP BY ALL)
"""
