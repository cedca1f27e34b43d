"""DuckDB SQL equivalents of the final outputs of the ``corrections`` jobs."""

from ordersieve.orders_sql import FIELDS, VALID_CONDITION

STREAM_LATEST_CORRECTIONS = f"""
SELECT {FIELDS}, correction_id, is_cancel, corrected_at FROM order_corrections
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY corrected_at DESC, correction_id DESC) = 1
"""

STREAM_QUARANTINE_FIX_MATCHES = f"""
SELECT DISTINCT entries.order_id, quarantined_at, correction_id, received_at AS answered_at
FROM (SELECT order_id, received_at AS quarantined_at
      FROM orders_raw WHERE order_id IS NOT NULL AND NOT {VALID_CONDITION}) AS entries
LEFT JOIN order_corrections
  ON order_corrections.order_id = entries.order_id
 AND received_at BETWEEN quarantined_at AND quarantined_at + INTERVAL 72 HOUR
"""
