"""DuckDB SQL equivalents of the ``revenue`` reports."""

from ordersieve.orders_sql import CLEAN_ORDERS

_CATEGORIZED = f"(SELECT * FROM {CLEAN_ORDERS} LEFT JOIN products USING (product_id))"

PRODUCT_ORDER_TOTALS = f"""
SELECT product_id, category, count(order_id) AS order_count, coalesce(sum(amount), 0) AS total_amount
FROM products LEFT JOIN {CLEAN_ORDERS} USING (product_id) GROUP BY ALL
"""

COUNTRY_PRODUCT_GRID = f"""
SELECT country, product_id, category, count(order_id) AS order_count, coalesce(sum(amount), 0) AS total_amount
FROM (SELECT *, unnest(['US', 'IN', 'UK', 'CA']) AS country FROM products)
LEFT JOIN {CLEAN_ORDERS} USING (country, product_id) GROUP BY ALL
"""

TOP_CUSTOMERS = f"""
SELECT row_number() OVER (ORDER BY round(total_amount, 2) DESC, customer_id)::INT AS rank_no, *
FROM (SELECT customer_id, count(*) AS order_count, sum(amount) AS total_amount FROM {CLEAN_ORDERS} GROUP BY ALL)
QUALIFY rank_no <= 100
"""

REVENUE_BY_SEGMENT_CATEGORY = f"""
SELECT segment, category, count(*) AS order_count, count(DISTINCT customer_id) AS customer_count,
       sum(amount) AS total_amount
FROM {_CATEGORIZED} LEFT JOIN customers USING (customer_id) GROUP BY ALL
"""

REVENUE_SUBTOTALS = f"""
SELECT ['country_category', 'country', 'category', 'all'][grouping(country, category) + 1] AS level_name,
       country, category, count(*) AS order_count, count(DISTINCT customer_id) AS customer_count,
       coalesce(sum(amount), 0) AS total_amount
FROM {_CATEGORIZED} GROUP BY CUBE (country, category)
"""

REVENUE_DISTORTION = f"""
WITH both_sides AS (
    SELECT product_id, amount, false AS cleaned FROM orders_raw UNION ALL SELECT product_id, amount, true FROM {CLEAN_ORDERS})
SELECT category, count(*) FILTER (NOT cleaned) AS raw_rows,
       coalesce(sum(amount) FILTER (NOT cleaned AND isfinite(amount)), 0) AS raw_amount,
       coalesce(sum(amount) FILTER (NOT cleaned AND isfinite(amount) AND amount < 0), 0) AS negative_amount,
       count(*) FILTER (cleaned) AS clean_rows,
       coalesce(sum(amount) FILTER (cleaned AND isfinite(amount)), 0) AS clean_amount
FROM both_sides LEFT JOIN products USING (product_id) GROUP BY ALL
"""

REVENUE_BY_MERGED_CUSTOMER = f"""
WITH RECURSIVE links AS (SELECT customer_id, merged_into FROM customers WHERE merged_into IS NOT NULL),
reached AS (
    SELECT * FROM links
    UNION
    SELECT reached.customer_id, links.merged_into FROM reached JOIN links ON reached.merged_into = links.customer_id),
ends AS (SELECT * FROM reached WHERE merged_into NOT IN (SELECT customer_id FROM links))
SELECT coalesce(merged_into, customer_id) AS final_customer_id, count(DISTINCT customer_id) AS account_count,
       count(*) AS order_count, sum(amount) AS total_amount
FROM {CLEAN_ORDERS} LEFT JOIN ends USING (customer_id) GROUP BY ALL
"""
