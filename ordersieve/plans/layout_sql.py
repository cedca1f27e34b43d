"""DuckDB SQL equivalents of the ``layout`` plans whose results don't depend on Spark's hash function."""

from ordersieve.orders_sql import CLEAN_ORDERS, DAILY_ORDERS, FIELDS

RANKED_ORDERS_EXPORT = f"SELECT row_number() OVER (ORDER BY amount DESC, order_id) AS rank_no, {FIELDS} FROM {CLEAN_ORDERS}"

SIZED_OUTPUT_FILES = f"""
SELECT country, count(*) AS row_count, ceil(count(*) / 100000)::BIGINT AS file_count,
       least(count(*), 100000) AS largest_file_rows
FROM {CLEAN_ORDERS} GROUP BY country
"""

COMPACT_SMALL_FILES = f"""
SELECT received_day, count(DISTINCT [channel]) AS files_before, ceil(count(*) / 1000000)::BIGINT AS files_after,
       count(*) AS row_count
FROM {DAILY_ORDERS} GROUP BY received_day
"""
