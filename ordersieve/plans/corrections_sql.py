"""DuckDB reference queries for the ``corrections`` jobs."""

from ordersieve.orders_sql import (
    CLEAN_ORDERS,
    FIELDS,
    LATEST_APPLICABLE_CORRECTIONS,
    revenue,
)

UPSERT_ORDER_CORRECTIONS = f"""
SELECT {FIELDS}, correction_id FROM {LATEST_APPLICABLE_CORRECTIONS} WHERE NOT is_cancel
UNION ALL SELECT {FIELDS}, NULL FROM {CLEAN_ORDERS} ANTI JOIN {LATEST_APPLICABLE_CORRECTIONS} USING (order_id)
"""

INCREMENTAL_REVENUE_REFRESH = revenue(
    f"({UPSERT_ORDER_CORRECTIONS})",
    total_amount="coalesce(sum(amount) FILTER (isfinite(amount)), 0)",
)
