"""DuckDB SQL equivalents of the ``profiling`` plans that have exact results."""

from ordersieve.orders_sql import CLEAN_ORDERS, FIELDS, RAW_COLUMNS

COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
           coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count, count(cell) AS distinct_count,
           coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count,
           max(length(cell::VARCHAR)) FILTER (typeof(cell) = 'VARCHAR')::INT AS max_length
    FROM (SELECT {name} AS cell, count(*) AS n FROM orders_raw GROUP BY 1)"""
    for name in RAW_COLUMNS
)

HOT_PRODUCT_STATISTICS = """
SELECT product_id, row_count, customer_count, amounts[(len(amounts) + 1) // 2] AS median_amount,
       amounts[-1] AS max_amount
FROM (SELECT product_id, count(*) AS row_count, count(DISTINCT customer_id) AS customer_count,
             list(amount ORDER BY amount) FILTER (isfinite(amount)) AS amounts
      FROM orders_raw GROUP BY product_id)
"""

AMOUNT_OUTLIERS = f"""
WITH usual AS (
    SELECT product_id, list_sort(list(amount))[(count(*) + 1) // 2] AS median_amount
    FROM {CLEAN_ORDERS} WHERE isfinite(amount) AND amount > 0 GROUP BY product_id)
SELECT {FIELDS}, median_amount FROM {CLEAN_ORDERS} LEFT JOIN usual USING (product_id)
WHERE NOT isfinite(amount) OR amount > 100 * median_amount
"""
