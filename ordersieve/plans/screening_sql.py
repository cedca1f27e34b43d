"""DuckDB SQL equivalents of the ``screening`` outputs."""

from ordersieve.orders_sql import (
    CLEAN_ORDERS,
    FIELDS,
    VALID_CONDITION,
    build_check_report,
)

CURATED_ORDERS = f"SELECT {FIELDS} FROM {CLEAN_ORDERS}"

QUARANTINED_ORDERS = f"SELECT {FIELDS} FROM orders_raw WHERE NOT {VALID_CONDITION}"

UNTIMED_QUALITY_REPORT = (
    f"SELECT 'orders' AS dataset, * FROM ({build_check_report('orders_raw')})"
)
