"""DuckDB SQL equivalents of the jobs in ``ingest`` that read tabular feeds."""

from ordersieve.orders_sql import (
    ALIGNED_LEGACY,
    FIELDS,
    SURVIVOR_ORDER,
    VALID_CONDITION,
)

ALIGN_LEGACY_ORDERS = (
    f"SELECT * REPLACE (NULL::BIGINT AS customer_id) FROM {ALIGNED_LEGACY}"
)

CONSOLIDATE_ORDER_FEEDS = f"""
WITH feeds AS (
    SELECT {FIELDS}, 'orders_raw' AS feed, 1 AS trust FROM orders_raw
    UNION ALL SELECT {FIELDS}, 'orders_store', 2 FROM orders_store
    UNION ALL SELECT {FIELDS}, 'orders_legacy', 3 FROM {ALIGNED_LEGACY})
SELECT {FIELDS}, feed, count(DISTINCT feed) OVER (PARTITION BY order_id)::INT AS feed_count FROM feeds WHERE {VALID_CONDITION}
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY trust, {SURVIVOR_ORDER}) = 1
"""
