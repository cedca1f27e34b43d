"""DuckDB SQL equivalent of the ``rules`` report."""

_DATASETS = ("orders_raw", "customers", "products")

_COLUMNS = " UNION ALL ".join(
    f"SELECT '{name}' AS dataset, column_name, column_type, (SELECT count(*) FROM {name}) AS total_rows "
    f"FROM (DESCRIBE {name})"
    for name in _DATASETS
)

_VALUES = " UNION ALL ".join(
    f"SELECT '{name}' AS dataset, * "
    f"FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM {name}) ON COLUMNS(*) INTO NAME column_name VALUE cell)"
    for name in _DATASETS
)

RULE_TABLE_REPORT = f"""
WITH counted AS (
    SELECT rule_id, dataset, check_name, total_rows,
           CASE WHEN kind = 'not_null' THEN total_rows - count(cell)
                WHEN kind = 'unique' AND column_type = 'DOUBLE'
                THEN total_rows - count(DISTINCT try_cast(cell AS DOUBLE)) - (count(cell) < total_rows)::INT
                WHEN kind = 'unique' THEN total_rows - count(DISTINCT cell) - (count(cell) < total_rows)::INT
                WHEN kind = 'non_negative' AND column_type IN ('BIGINT', 'DOUBLE')
                THEN count(*) FILTER (try_cast(cell AS DOUBLE) < 0)
                WHEN kind = 'accepted_values' AND column_type = 'VARCHAR'
                THEN count(cell) - count(*) FILTER (list_contains(accepted, cell)) END AS failed_count
    FROM quality_rules
    LEFT JOIN ({_COLUMNS}) USING (dataset, column_name)
    LEFT JOIN ({_VALUES}) USING (dataset, column_name)
    GROUP BY rule_id, dataset, check_name, total_rows, kind, column_type)
SELECT rule_id, dataset, check_name,
       CASE WHEN failed_count IS NULL THEN 'skipped' WHEN failed_count = 0 THEN 'passed' ELSE 'failed' END AS status,
       failed_count, if(failed_count IS NULL, NULL, total_rows) AS total_count
FROM counted
"""
