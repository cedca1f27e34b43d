"""DuckDB reference queries for the ``diagnostics`` jobs that don't depend on Spark's hash function."""

KEY_SKEW_REPORT = " UNION ALL ".join(
    f"""(
    SELECT '{key}' AS key_name, row_number() OVER (ORDER BY count(*) DESC, {key} NULLS LAST)::INT AS rank_no,
           {key} AS key_value, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS row_share,
           count(*) / sum(count(*)) OVER () * count(*) OVER () AS times_mean
    FROM orders_raw GROUP BY {key} QUALIFY rank_no <= 20)"""
    for key in ("order_id", "customer_id", "product_id")
)

PARTITION_COUNT_ADVICE = """
WITH weighed AS (
    SELECT order_id, customer_id, product_id, 80 + strlen(concat(country, coupon_code, channel, remark)) AS bytes
    FROM orders_raw),
per_value AS (
    SELECT key_name, sum(bytes)::BIGINT AS bytes
    FROM weighed UNPIVOT INCLUDE NULLS (key_value FOR key_name IN (order_id, customer_id, product_id))
    GROUP BY key_name, key_value)
SELECT key_name, sum(bytes)::BIGINT AS total_bytes, max(bytes) AS heaviest_value_bytes,
       greatest(ceil(total_bytes / 134217728), 20)::BIGINT AS partition_count,
       ceil(heaviest_value_bytes / total_bytes * partition_count)::BIGINT AS salts
FROM per_value GROUP BY key_name
"""
