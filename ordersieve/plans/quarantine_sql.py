"""DuckDB SQL equivalents of the ``quarantine`` plans that have exact results."""

from ordersieve.orders_sql import (
    FIELDS,
    LATEST_APPLICABLE_CORRECTIONS,
    ROW_CHECKS,
    VALID_CONDITION,
)

_FAILED_CHECKS = " || ".join(
    f"if({condition}, ['{name}'], [])" for name, condition in ROW_CHECKS.items()
)

QUARANTINE_REASONS = f"""
SELECT {FIELDS}, channel, received_at, list_sort({_FAILED_CHECKS}) AS failed_checks FROM orders_raw WHERE NOT {VALID_CONDITION}
"""

QUARANTINE_REMEDIATION = f"""
SELECT order_id, invalid_rows, quarantined_since,
       CASE WHEN is_cancel THEN 'cancelled' WHEN NOT is_cancel THEN 'corrected'
            WHEN order_id IN (SELECT order_id FROM orders_raw WHERE {VALID_CONDITION}) THEN 'resent' ELSE 'open' END AS outcome
FROM (SELECT order_id, count(*) AS invalid_rows, min(received_at) AS quarantined_since
      FROM orders_raw WHERE NOT {VALID_CONDITION} GROUP BY order_id)
LEFT JOIN {LATEST_APPLICABLE_CORRECTIONS} USING (order_id)
"""

_TRIMMED_COUNTRY = (
    r"regexp_replace(country, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"
)

REPAIR_COUNTRY_SPELLING = f"""
WITH spelled AS (
    SELECT *, translate(upper({_TRIMMED_COUNTRY}), 'ＡＢＣＤＧＩＫＮＲＳＵ', 'ABCDGIKNRSU') AS code
    FROM orders_raw WHERE NOT {VALID_CONDITION}),
repaired AS (
    SELECT order_id, customer_id, product_id, amount,
           CASE WHEN code IN ('GB', 'GBR') THEN 'UK' WHEN code IN ('USA', 'IND', 'CAN') THEN code[:2] ELSE code END
           AS country, received_at, spelled.country AS sent_country
    FROM spelled)
SELECT * FROM repaired WHERE {VALID_CONDITION}
"""
