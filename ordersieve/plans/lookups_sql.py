"""DuckDB SQL equivalents of the ``lookups`` plans."""

from ordersieve.orders_sql import ALIGNED_LEGACY, CLEAN_ORDERS, FIELDS

ORDERS_WITH_CATEGORY = f"SELECT {FIELDS}, category FROM {CLEAN_ORDERS} LEFT JOIN products USING (product_id)"

ORDERS_WITH_CUSTOMER = """
SELECT order_id, customer_id, amount, segment, home_country, address FROM orders_raw JOIN customers USING (customer_id)
"""

ORPHAN_REFERENCES = " UNION ALL ".join(
    f"""
    SELECT '{key}' AS key_name, {key} AS key_value, count(*) AS row_count,
           min(received_at) AS first_seen, max(received_at) AS last_seen
    FROM orders_raw ANTI JOIN {lookup} USING ({key}) WHERE {key} IS NOT NULL GROUP BY {key}"""
    for key, lookup in (("product_id", "products"), ("customer_id", "customers"))
)

FEED_RECONCILIATION = f"""
WITH main AS (SELECT order_id, count(*) AS n, min(amount) FILTER (isfinite(amount)) AS low FROM orders_raw GROUP BY 1),
legacy AS (SELECT order_id, count(*) AS n, min(amount) FILTER (isfinite(amount)) AS low
           FROM {ALIGNED_LEGACY} GROUP BY 1)
SELECT order_id, coalesce(main.n, 0) AS raw_rows, coalesce(legacy.n, 0) AS legacy_rows,
       main.low AS raw_amount, legacy.low AS legacy_amount,
       CASE WHEN legacy.n IS NULL THEN 'raw_only' WHEN main.n IS NULL THEN 'legacy_only'
            WHEN main.low IS NULL AND legacy.low IS NULL OR abs(main.low - legacy.low) < 0.005 THEN 'match'
            ELSE 'mismatch' END AS status
FROM main FULL JOIN legacy USING (order_id) WHERE order_id IS NOT NULL
"""

COUPON_ELIGIBILITY = """
WITH judged AS (SELECT * FROM orders_raw WHERE ordered_at IS NOT NULL AND isfinite(amount)),
eligible AS (
    SELECT c.coupon_code, count(amount) AS eligible_rows,
           count(*) FILTER (judged.coupon_code = c.coupon_code) AS redeemed_rows
    FROM coupons AS c LEFT JOIN judged
      ON ordered_at >= coalesce(valid_from, '-infinity') AND ordered_at < coalesce(valid_to, 'infinity')
     AND amount >= coalesce(min_amount, '-infinity')
    GROUP BY ALL),
carried AS (SELECT coupon_code, count(*) AS carrying_rows FROM judged GROUP BY ALL)
SELECT eligible.*, coalesce(carrying_rows, 0) - redeemed_rows AS misused_rows
FROM eligible LEFT JOIN carried USING (coupon_code)
"""

JOIN_SIZE_FORECAST = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS right_table, coalesce(sum(l.n * r.n), 0)::BIGINT AS inner_rows,
           coalesce(sum(l.n * coalesce(r.n, 1)), 0)::BIGINT AS left_rows,
           coalesce(sum(coalesce(l.n, 1) * r.n), 0)::BIGINT AS right_rows,
           coalesce(sum(coalesce(l.n, 1) * coalesce(r.n, 1)), 0)::BIGINT AS full_rows,
           coalesce(max(l.n * r.n), 0) AS largest_key_rows
    FROM (SELECT {key}, count(*) AS n FROM orders_raw GROUP BY 1) AS l
    FULL JOIN (SELECT {key}, count(*) AS n FROM {table} GROUP BY 1) AS r USING ({key})"""
    for table, key in (
        ("products", "product_id"),
        ("orders_store", "product_id"),
        ("customers", "customer_id"),
        ("order_corrections", "order_id"),
    )
)
