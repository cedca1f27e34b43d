"""DuckDB SQL equivalent of the final output of the ``curation`` job."""

from ordersieve.orders_sql import FIELDS, SURVIVOR_ORDER, VALID_CONDITION

STREAM_CURATE_ORDERS = f"""
SELECT {FIELDS}, received_at FROM orders_raw WHERE {VALID_CONDITION}
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at, {SURVIVOR_ORDER}) = 1
"""
