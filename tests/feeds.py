"""Small test feeds. All rows, including the deliberately malformed strings, are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN = float("nan")
INF = float("inf")

_ID = pa.int64()
_NUMBER = pa.float64()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_ORDER = {
    "order_id": _ID,
    "customer_id": _ID,
    "product_id": _ID,
    "amount": _NUMBER,
    "country": _TEXT,
}
_CLUSTER_CONFIG_COLUMNS = (
    "worker_count",
    "cores_per_worker",
    "memory_gb",
    "shuffle_partitions",
)
_METRIC_COLUMNS = (
    "duration_ms",
    "gc_ms",
    "input_bytes",
    "shuffle_read_bytes",
    "shuffle_write_bytes",
    "spill_bytes",
)

SCHEMAS = {
    "orders_raw": {
        **_ORDER,
        "coupon_code": _TEXT,
        "channel": _TEXT,
        "ordered_at": _TIME,
        "received_at": _TIME,
        "remark": _TEXT,
    },
    "orders_store": _ORDER,
    "orders_legacy": {
        "order_id": _ID,
        "cust_id": _ID,
        "country": _TEXT,
        "product_id": _TEXT,
        "amount": _TEXT,
        "ship_to": pa.struct({"town": _TEXT, "postcode": _TEXT}),
        "tags": pa.list_(_TEXT),
    },
    "order_messages": {
        "message_id": _ID,
        "channel": _TEXT,
        "received_at": _TIME,
        "payload": _TEXT,
    },
    "order_files": {"file_id": _ID, "received_at": _TIME, "content": _TEXT},
    "order_corrections": {
        "correction_id": _ID,
        **_ORDER,
        "is_cancel": pa.bool_(),
        "corrected_at": _TIME,
        "received_at": _TIME,
    },
    "customers": {
        "customer_id": _ID,
        "segment": _TEXT,
        "home_country": _TEXT,
        "merged_into": _ID,
        "address": _TEXT,
    },
    "products": {"product_id": _ID, "category": _TEXT},
    "coupons": {
        "coupon_code": _TEXT,
        "valid_from": _TIME,
        "valid_to": _TIME,
        "min_amount": _NUMBER,
    },
    "quality_rules": {
        "rule_id": _ID,
        "dataset": _TEXT,
        "check_name": _TEXT,
        "kind": _TEXT,
        "column_name": _TEXT,
        "accepted": pa.list_(_TEXT),
    },
    "job_runs": {
        "run_id": _ID,
        "baseline_run_id": _ID,
        **dict.fromkeys(_CLUSTER_CONFIG_COLUMNS, pa.int32()),
    },
    "task_metrics": {
        **dict.fromkeys(
            (
                "attempt_id",
                "run_id",
                "stage_no",
                "task_no",
                "executor_no",
                "launch_ms",
                *_METRIC_COLUMNS,
            ),
            _ID,
        ),
        "action": _TEXT,
        "status": _TEXT,
    },
}

NUMERIC_STRINGS = [
    *"7|007| 7 |+7|-7|-0|7.0|7.|.5|.|12.50|-12.50|1.25E+01|1e2|1e|e5|1e400".split("|"),
    *"12,50|$12.50|n/a|ID-17|| |1 2|--1".split("|"),
    *"NaN|Infinity|1d|0x1F|1_000|\t7|7\n| 7|７|٧".split("|"),
    "9223372036854775807",
    "9223372036854775808",
    "-9223372036854775808",
    "000000000000000000000000002",
]

PAYLOADS = [
    '{"order_id":1,"customer_id":2,"product_id":3,"amount":4.5,"country":"US"}',
    ' \n{"Order_ID": "007", "cust_id": 2, "product_id": " 3 ", "amount": "1.25E+01", "COUNTRY": " us"}\t\r\n',
    '{"order_id":1,"ORDER_ID":2,"order_id":3,"amount":"9","amount":9,"country":"UK","country":null}',
    '{"customer_id":null,"cust_id":5,"product_id":3.0,"order_id":1e2,"amount":1e2,"country":12}',
    '{"order_id":9223372036854775808,"customer_id":-0,"product_id":-9223372036854775808,"amount":1E400}',
    '{"amount":-1e999,"country":"true","order_id":true,"customer_id":[1],"product_id":{"product_id":1}}',
    '{"amount":123456789012345678901234567890.123456789,"country":"{\\"a\\":1}","flag":false,"":0}',
    '{"\\u006frder_id":8,"country":"\\u00e9\\ud83d\\ude00\\\\","remark":"a \\"quoted\\" text, with ] and }"}',
    '{"device":{"country":"UK","country":"US"},"tags":[{"order_id":1}],"order_İd":4,"a.b":1,"country":""}',
    '{"country":"s","amount":"Infinity","order_id":"","remark":"'
    + 'line\\n\\"' * 20_000
    + '"}',
    '{"order_id":5,"deep":' + "[" * 900 + "]" * 900 + "}",
    "{}",
    '{"deep":'
    + '{"a":' * 1200
    + "1"
    + "}" * 1200
    + ',"Order_ID":6,"amount":"1e1","country":"\\u0055S","note":null}',
    '{"' + "n" * 60_000 + '":true,"order_id":7.0,"amount":-1.5e2,"country":3}',
    '{"order_id":8,"deep":' + "[" * 1200 + "]" * 1199 + "}}",
    None,
    "",
    " ",
    "null",
    "12",
    '"text"',
    '[{"order_id":1}]',
    '{"order_id":1',
    '{"order_id":1,"remark":"' + 'cut \\"off' * 5_000,
    '{"order_id":1} trailing',
    '{"order_id":1}{"order_id":2}',
    '{"order_id":1},{"order_id":2}',
    '{"order_id":1},{"end":"unmarked"}]',
    '{"order_id":1}]',
    '{"order_id":1,}',
    '{"order_id":01}',
    '{"order_id":+1}',
    '{"amount":NaN}',
    '{"amount":.5}',
    '{"tags":[1,]}',
    '{"tags":{"a":"\\x"}}',
    '{"country":"a\tb"}',
    "{'order_id':1}",
    "{order_id:1}",
    '{"order_id":1/* note */}',
    '﻿{"order_id":1}',
    "<p>not json</p>",
]

FILE_CONTENTS = [
    "order_id,customer_id,product_id,amount,country\n1,2,3,4.5,US\n1,2,3,4.5,US\n\n2,,3,, US \n3,2,3\n4,2,3,4,US,x\n",
    "﻿ Country ,AMOUNT,Order_Id,cust_id,clerk\r\nUK, 1e2 ,007,9,kai\r\n\r\n,,,,\r\n \r\nUS,n/a,7.0,x,\r",
    "order_id,cust_id,customer_id,ORDER_ID\n1,2,,4\n5,6,7,8",
    '﻿﻿order_id,country\n1,"US"\n2,"U,S"\n3,U\rS\n4,U S\n',
    "order_İd,\tamount,country\r\r\n1,2,US\r\r\n",
    "\norder_id\n1\n1,2\n",
    "order_id,customer_id,product_id,amount,country",
    "﻿",
    "",
    "amount,product_id\n" + "\n".join(f"{text},{text}" for text in NUMERIC_STRINGS),
]


def timestamp_at(day: float, hours: float = 0) -> datetime:
    """Return a timestamp offset from the start of the feeds. Day 6 contains the US spring-forward DST gap."""
    return datetime(2025, 3, 3) + timedelta(days=day, hours=hours)


def order(order_id: int | None, **overrides) -> dict:
    """Build an order row from valid defaults and any ``overrides``."""
    row = {
        "order_id": order_id,
        "customer_id": 1,
        "product_id": 1,
        "amount": 10.0,
        "country": "US",
    }
    return {
        **row,
        "channel": "web",
        "ordered_at": timestamp_at(0),
        "received_at": timestamp_at(0),
        **overrides,
    }


def make_correction(
    correction_id: int, order_id: int, corrected_at: datetime, **overrides
) -> dict:
    timestamps = {"corrected_at": corrected_at, "received_at": corrected_at}
    row = {"correction_id": correction_id, "is_cancel": False, **timestamps}
    return order(order_id, **{**row, **overrides})


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table])), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate low-cardinality tables so that ties, duplicates, nulls and boundary values often occur together."""
    rng = random.Random(seed)
    choice = rng.choice

    def weighted_choice(common: list, rare: list):
        return choice(common if rng.random() < 0.9 else rare)

    def random_timestamp() -> datetime:
        return timestamp_at(
            choice([0, 1, 2, 3, 5, 6, 9, 10, 13]),
            choice([0, 0, 2.5, 24 - 1 / 3_600_000_000]),
        )

    def make_order_fields() -> dict:
        return {
            "order_id": weighted_choice(
                range(150), [None, 7, -997, 997 * 1237, 2089, 2**63 - 1]
            ),
            "customer_id": weighted_choice([1, 1, 1, *range(40)], [None, 99, -(2**63)]),
            "product_id": weighted_choice([1, 1, 1, *range(8)], [None, 99]),
            "amount": weighted_choice(
                [0.0, 5.0, 10.0, 10.004, 20.0, 33.25],
                [None, NAN, INF, -INF, -0.0, -5.0, -5.0],
            ),
            "country": weighted_choice(
                ["US", "US", "IN", "UK", "CA"],
                [None, "", "us", " US", "ＵＳ", "\U0001f30d"],
            ),
        }

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rng.sample(
            rows + rows[::5] + rows[:1] * 3, len(rows) + len(rows[::5]) + 3
        )

    def make_raw_row() -> dict:
        return {
            **make_order_fields(),
            "coupon_code": choice([None, "C1", "C2", "C3", "c1", "NONE"]),
            "channel": weighted_choice(
                ["web", "web", "app", None],
                ["", "Web", "a/b=c", "__HIVE_DEFAULT_PARTITION__"],
            ),
            "ordered_at": weighted_choice(
                [random_timestamp()],
                [None, datetime(1969, 12, 31, 23, 59, 59), datetime(9999, 12, 31)],
            ),
            "received_at": random_timestamp(),
            "remark": weighted_choice([None], ["", "two\nlines", "\U0001f30d" * 3000]),
        }

    def make_legacy_row() -> dict:
        row = make_order_fields()
        return {
            **row,
            "cust_id": row["customer_id"],
            "product_id": choice([None, *NUMERIC_STRINGS, *"1234" * 15]),
            "amount": choice([None, *NUMERIC_STRINGS, *["5", "10.0", "10.006"] * 15]),
            "ship_to": choice(
                [
                    None,
                    {"town": None, "postcode": None},
                    {"town": "Nowhere", "postcode": "0"},
                ]
            ),
            "tags": choice([None, [], [None], ["fragile"]]),
        }

    def make_correction_row(correction_id: int) -> dict:
        row = {} if rng.random() < 0.25 else make_order_fields()
        timestamps = {
            "corrected_at": random_timestamp(),
            "received_at": random_timestamp(),
        }
        ids = {"correction_id": correction_id, "order_id": choice(range(0, 200, 3))}
        return {**row, **timestamps, **ids, "is_cancel": not row}

    def make_attempt_row(attempt_id: int) -> dict:
        return {
            "attempt_id": attempt_id,
            "run_id": choice([1, 1, 1, *range(9)]),
            "stage_no": choice([0, 0, *range(6)]),
            "task_no": choice(range(6)),
            "executor_no": choice([None, 0, 0, 1, 2]),
            "action": choice([None, "", "write", "Write"]),
            "status": weighted_choice(
                ["success"], ["failed", "out_of_memory", "killed", "Success"]
            ),
            "launch_ms": choice([-5, 0, 100, 200, 30_000]),
            **{
                name: weighted_choice([0, 1], [None, -1, 2**31])
                for name in _METRIC_COLUMNS
            },
            "duration_ms": weighted_choice(
                [0, 100, 100, 200, 3000], [None, -100, 10_000, 10_001]
            ),
            "spill_bytes": weighted_choice([0], [None, 1]),
        }

    def make_run_row(run_id: int) -> dict:
        cluster_config = {
            name: weighted_choice([1, 2], [None, 2**31 - 1])
            for name in _CLUSTER_CONFIG_COLUMNS
        }
        return {
            "run_id": run_id,
            "baseline_run_id": choice([None, 1, 1, 2, 9, 99, run_id]),
            **cluster_config,
        }

    # Covers a long chain, a self-loop, a two-node cycle with an incoming edge, and a reference to an unknown customer.
    merged_into = {
        **{customer_id: customer_id + 1 for customer_id in range(5, 25)},
        30: 30,
        31: 32,
        32: 31,
        33: 31,
        34: 99,
    }
    rule_targets = [
        *(
            ("orders_raw", column)
            for column in (
                "order_id",
                "amount",
                "country",
                "ordered_at",
                "Country",
                "currency",
            )
        ),
        ("customers", "segment"),
        ("products", "product_id"),
        ("Products", "product_id"),
        ("orders_store", "order_id"),
    ]
    rules = [
        {
            "dataset": dataset,
            "check_name": "same name",
            "kind": kind,
            "column_name": column,
            "accepted": accepted,
        }
        for dataset, column in rule_targets
        for kind, accepted in [
            *(
                (kind, ["US"])
                for kind in (
                    "not_null",
                    "non_negative",
                    "unique",
                    "UNIQUE",
                    "postal_lookup",
                )
            ),
            *(
                ("accepted_values", accepted)
                for accepted in (None, [], [None, "US", "US", "guest", ""])
            ),
        ]
    ]
    return {
        "orders_raw": add_duplicates([make_raw_row() for _ in range(400)]),
        "orders_store": [
            order(order_id, product_id=choice([1, 2, 99]), amount=choice([0.0, NAN]))
            for order_id in range(20)
        ],
        "orders_legacy": add_duplicates([make_legacy_row() for _ in range(300)]),
        "order_messages": add_duplicates(
            [
                {
                    "message_id": message_id,
                    "channel": choice(["web", "app"]),
                    "received_at": random_timestamp(),
                    "payload": payload,
                }
                for message_id, payload in enumerate(PAYLOADS + PAYLOADS[:12] * 2)
            ]
        ),
        "order_files": [
            {"file_id": file_id, "received_at": random_timestamp(), "content": content}
            for file_id, content in enumerate(FILE_CONTENTS)
        ],
        "order_corrections": add_duplicates(
            [make_correction_row(correction_id) for correction_id in range(-5, 200)]
        ),
        "customers": [
            {
                "customer_id": customer_id,
                "segment": choice([None, "guest", "Guest", "business"]),
                "home_country": choice([None, "US", "IN", "uk"]),
                "merged_into": merged_into.get(customer_id),
                "address": choice([None, "", "1 Made-up Street"]),
            }
            for customer_id in range(1, 45)
        ],
        "products": [
            {"product_id": product_id, "category": category}
            for product_id, category in enumerate(
                ["audio", "audio", None, "décor", "", "Audio", "garden"], start=1
            )
        ]
        + [{"product_id": 500, "category": "unsold"}],
        "coupons": [
            {
                "coupon_code": f"C{i}",
                "valid_from": choice([None, random_timestamp(), random_timestamp()]),
                "valid_to": choice(
                    [
                        None,
                        random_timestamp(),
                        random_timestamp(),
                        datetime(9999, 12, 31),
                    ]
                ),
                "min_amount": choice(
                    [None, None, -INF, -0.0, 0.0, 5.0, 10.0, 10.001, INF, NAN]
                ),
            }
            for i in range(60)
        ],
        "quality_rules": [
            {"rule_id": rule_id, **rule} for rule_id, rule in enumerate(rules)
        ],
        "job_runs": [make_run_row(run_id) for run_id in range(1, 12)],
        "task_metrics": add_duplicates(
            [make_attempt_row(attempt_id) for attempt_id in range(300)]
        ),
    }
