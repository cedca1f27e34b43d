"""DuckDB reference queries for the ``drift`` jobs on tabular feeds."""

from ordersieve.orders_sql import amount_from, id_from

_EXPECTED_SCHEMA = """(
    VALUES ('order_id', 'bigint'), ('customer_id', 'bigint'), ('product_id', 'bigint'), ('amount', 'double'),
           ('country', 'string')) AS expected (column_name, expected_type)"""

_SPARK_TYPE = """
    CASE WHEN column_type LIKE '%[]' THEN 'array' WHEN column_type LIKE 'STRUCT%' THEN 'struct'
         WHEN column_type = 'VARCHAR' THEN 'string' WHEN column_type = 'TIMESTAMP' THEN 'timestamp_ntz'
         ELSE lower(column_type) END"""

SCHEMA_DRIFT_REPORT = " UNION ALL ".join(
    f"""
    SELECT '{feed}' AS feed, column_name, expected_type, actual_type,
           CASE WHEN actual_type IS NULL THEN 'missing' WHEN expected_type IS NULL THEN 'extra'
                WHEN actual_type != expected_type THEN 'retyped' ELSE 'none' END AS drift,
           coalesce(filled, 0) AS non_null_rows
    FROM (
        SELECT lower(column_name) AS column_name, {_SPARK_TYPE} AS actual_type, filled
        FROM (DESCRIBE {feed})
        JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM {feed}) ON COLUMNS(*) INTO NAME column_name VALUE filled)
        USING (column_name))
    FULL JOIN {_EXPECTED_SCHEMA} USING (column_name)"""
    for feed in ("orders_raw", "orders_store", "orders_legacy")
)

CONVERSION_FAILURES = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, regexp_replace({name}, '[0-9]+', '9', 'g') AS shape, count(*) AS failed_count,
           min({name}) AS example
    FROM orders_legacy WHERE {name} IS NOT NULL AND {convert(name)} IS NULL GROUP BY shape"""
    for name, convert in (("product_id", id_from), ("amount", amount_from))
)
