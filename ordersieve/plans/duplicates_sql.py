"""DuckDB SQL equivalents of the jobs in ``duplicates``."""

from ordersieve.orders_sql import (
    CLEAN_ORDERS,
    FIELDS,
    SURVIVOR_ORDER,
    VALID_CONDITION,
    rank_duplicates,
)

_VERSION = "(customer_id, product_id, amount, country)"

DUPLICATE_ORDERS = f"""
SELECT {FIELDS},
       {_VERSION} IS NOT DISTINCT FROM first({_VERSION}) OVER (PARTITION BY order_id ORDER BY copy_no)
       AS same_as_survivor
FROM {rank_duplicates()} QUALIFY copy_no > 1
"""

CONFLICTING_DUPLICATES = f"""
SELECT order_id, count(*) AS row_count, count(DISTINCT {_VERSION}) AS version_count,
       list_where(['amount', 'country', 'customer_id', 'product_id'],
                  [count(DISTINCT [amount]) > 1, count(DISTINCT [country]) > 1,
                   count(DISTINCT [customer_id]) > 1, count(DISTINCT [product_id]) > 1]) AS differing_fields
FROM orders_raw WHERE order_id IS NOT NULL GROUP BY order_id HAVING version_count > 1
"""

RECONCILE_COUNTS = f"""
WITH judged AS (
    SELECT copy_no, {VALID_CONDITION} AS ok, bool_or({VALID_CONDITION}) OVER (PARTITION BY order_id) AS any_ok FROM {rank_duplicates()})
SELECT count(*) AS raw_rows, count(*) FILTER (copy_no = 1 AND ok) AS clean_rows,
       count(*) FILTER (NOT ok) AS quarantined_rows, count(*) FILTER (copy_no > 1) AS duplicate_rows,
       count(*) FILTER (copy_no > 1 AND NOT ok) AS quarantined_duplicates,
       count(*) FILTER (copy_no = 1 AND NOT ok AND any_ok) AS shadowed_orders
FROM judged
"""

LATEST_VALID_ORDERS = f"""
SELECT {FIELDS}, received_at, count(*) OVER (PARTITION BY order_id) AS valid_copies FROM orders_raw WHERE {VALID_CONDITION}
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC, {SURVIVOR_ORDER}) = 1
"""

CLEANING_RULE_DIFFERENCES = f"""
SELECT order_id, if(old.order_id IS NULL, 'added', if(new.order_id IS NULL, 'removed', 'changed')) AS change,
       CASE WHEN change = 'changed' THEN flatten([
           if(old.amount = new.amount, [], ['amount']), if(old.country = new.country, [], ['country']),
           if(old.customer_id = new.customer_id, [], ['customer_id']),
           if(old.product_id = new.product_id, [], ['product_id'])]) END AS changed_columns
FROM {CLEAN_ORDERS} AS old FULL JOIN ({LATEST_VALID_ORDERS}) AS new USING (order_id)
WHERE changed_columns IS DISTINCT FROM []
"""
