"""DuckDB SQL equivalent of the final quality report from ``monitoring``."""

from ordersieve.orders_sql import ROW_FAILURE_COUNTS, build_check_report

STREAM_HOURLY_QUALITY = build_check_report(
    "(SELECT *, date_trunc('hour', received_at) AS hour_start FROM orders_raw)",
    ROW_FAILURE_COUNTS,
    by="hour_start",
)
