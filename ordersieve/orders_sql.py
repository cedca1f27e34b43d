"""DuckDB SQL equivalents of the ``orders`` definitions, used as fragments in the jobs' reference queries."""

FIELDS = "order_id, customer_id, product_id, amount, country"
RAW_COLUMNS = (
    *FIELDS.split(", "),
    "coupon_code",
    "channel",
    "ordered_at",
    "received_at",
    "remark",
)

SURVIVOR_ORDER = "amount NULLS LAST, product_id NULLS LAST, customer_id NULLS LAST, country NULLS LAST"

VALID_CONDITION = """coalesce(
    order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
    AND (amount >= 0 OR isnan(amount)) AND country IN ('US', 'IN', 'UK', 'CA'), false)"""

ROW_CHECKS = {
    "null_order_id": "order_id IS NULL",
    "null_customer_id": "customer_id IS NULL",
    "null_product_id": "product_id IS NULL",
    "null_amount": "amount IS NULL",
    "null_country": "country IS NULL",
    "negative_amount": "amount < 0",
    "invalid_country": "country NOT IN ('US', 'IN', 'UK', 'CA')",
}
ROW_FAILURE_COUNTS = {
    name: f"count(*) FILTER ({condition})" for name, condition in ROW_CHECKS.items()
}
FAILURE_COUNTS = {
    **ROW_FAILURE_COUNTS,
    "duplicate_order_id": "(count(*) - count(DISTINCT [order_id]))",
}
FAILED_TOTAL = " + ".join(FAILURE_COUNTS.values())

DAILY_ORDERS = "(SELECT *, received_at::DATE AS received_day FROM orders_raw)"


def id_from(text: str) -> str:
    return f"if(regexp_full_match({text}, ' *[+-]?[0-9]+ *'), try_cast(trim({text}, ' ') AS BIGINT), NULL)"


def amount_from(text: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"if(regexp_full_match({text}, '{pattern}'), try_cast(trim({text}, ' ') AS DOUBLE), NULL)"


def rank_duplicates(source: str = "orders_raw", key: str = "order_id") -> str:
    return f"(SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {SURVIVOR_ORDER}) AS copy_no FROM {source})"


def clean(source: str = "orders_raw", key: str = "order_id") -> str:
    return f"(SELECT * FROM {rank_duplicates(source, key)} WHERE copy_no = 1 AND {VALID_CONDITION})"


def revenue(source: str, total_amount: str = "sum(amount)") -> str:
    return f"""
    SELECT country, category, count(*) AS order_count, {total_amount} AS total_amount
    FROM {source} LEFT JOIN products USING (product_id) GROUP BY country, category"""


def build_check_report(
    source: str, failure_counts: dict[str, str] = FAILURE_COUNTS, by: str = ""
) -> str:
    return " UNION ALL ".join(
        f"SELECT {by and by + ','} '{name}' AS check_name, {count_expr} AS failed_count, count(*) AS total_count "
        f"FROM {source} {by and 'GROUP BY ' + by}"
        for name, count_expr in failure_counts.items()
    )


CLEAN_ORDERS = clean()

ALIGNED_LEGACY = f"""(
    SELECT order_id, cust_id AS customer_id, {id_from("product_id")} AS product_id,
           {amount_from("amount")} AS amount, country
    FROM orders_legacy)"""

LATEST_APPLICABLE_CORRECTIONS = f"""(
    SELECT * FROM order_corrections WHERE is_cancel OR {VALID_CONDITION}
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY corrected_at DESC, correction_id DESC) = 1)"""
