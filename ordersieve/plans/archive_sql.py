"""DuckDB reference queries for the ``archive`` jobs."""

from ordersieve.orders_sql import (
    DAILY_ORDERS,
    RAW_COLUMNS,
    VALID_CONDITION,
    rank_duplicates,
)

RAW_ARCHIVE_REPLAY = f"""
SELECT received_day, count(*) AS archived_rows, count(*) FILTER (copy_no = 1 AND {VALID_CONDITION}) AS clean_rows,
       count(*) FILTER (NOT {VALID_CONDITION}) AS quarantined_rows
FROM {rank_duplicates(DAILY_ORDERS, "order_id, received_day")} GROUP BY received_day
"""

EVOLVING_RAW_TABLE = """
WITH stored AS (
    SELECT *, 'orders_store' AS source FROM orders_store
    UNION ALL BY NAME SELECT *, 'orders_raw' AS source FROM orders_raw)
""" + " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, '{name}' AS column_name, count(*) AS row_count, count({name}) AS non_null_rows "
    f"FROM stored WHERE source = '{feed}'"
    for feed in ("orders_store", "orders_raw")
    for name in RAW_COLUMNS
)
