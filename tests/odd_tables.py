"""Small input tables covering edge cases. All IDs, values and malformed lines are synthetic."""

import datetime as dt
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ebbwatch.functions.months import shift_month

_MONTHLY_TYPES = {
    "customer_id": pa.string(),
    "date": pa.date32(),
    "transaction_amount": pa.float64(),
    "plan_type": pa.string(),
    "churn": pa.int32(),
}
_TIMESTAMP_TYPE = pa.timestamp("us")
SCHEMAS = {
    "customer_months": {"row_id": pa.int64(), **_MONTHLY_TYPES},
    "month_updates": {
        "update_id": pa.int64(),
        **_MONTHLY_TYPES,
        "is_deleted": pa.bool_(),
        "changed_at": _TIMESTAMP_TYPE,
        "arrived_at": _TIMESTAMP_TYPE,
    },
    "score_log": {
        "score_id": pa.int64(),
        "horizon": pa.int32(),
        "customer_id": pa.string(),
        "date": pa.date32(),
        "probability": pa.float64(),
    },
    "export_lines": {
        "line_id": pa.int64(),
        "file_name": pa.string(),
        "line_no": pa.int64(),
        "line_text": pa.string(),
    },
    "customer_profiles": {
        "customer_id": pa.string(),
        "segment": pa.string(),
        "billing_cycle": pa.string(),
        "pay_method": pa.string(),
        "area": pa.string(),
        "seats": pa.int32(),
        "support_note": pa.string(),
    },
    "tree_nodes": {
        "horizon": pa.int32(),
        "tree_no": pa.int32(),
        "node_no": pa.int32(),
        "feature": pa.string(),
        "threshold": pa.float64(),
        "missing_left": pa.bool_(),
        "weight": pa.float64(),
    },
    "retention_contacts": {
        "contact_id": pa.int64(),
        "customer_id": pa.string(),
        "contact_date": pa.date32(),
        "is_held_out": pa.bool_(),
    },
    "orders": {
        "o_custkey": pa.int64(),
        "o_totalprice": pa.float64(),
        "o_orderdate": _TIMESTAMP_TYPE,
    },
}

HEADER = "customer_id,date,transaction_amount,plan_type,churn"
# The last two IDs sort differently by code point than by UTF-16 code unit.
EDGE_CASE_IDS = [
    "",
    " ",
    "c1 ",
    " c1",
    "C1",
    'c, "old"',
    '"',
    "back\\slash\\",
    "#hash",
    "null",
    "two\nlines",
    "x" * 300,
    "é",
    "é",
    "Ｚ",
    "\U00020bb7",
]
EDGE_CASE_LINES = [
    "",
    " ",
    ",,,,",
    HEADER,
    "c1,2023-01-01,1,Core",
    "c1,2023-01-01,1,Core,0,",
    '"c1,2023-01-01,1,Core,0',
    'c"1,2023-01-01,1,Core,0',
    '"c1"x,2023-01-01,1,Core,0',
    '"c1","2023-01-01","1","Core","0","x"',
    '"c, ""old""","2023-01-01","","NA","null"',
    '"""",2023-01-01,N/A,"""NA""",NaN',
    '"NA",2023-01-01,1,Core,0',
    " c1 ,2024-02-29,+.5e-1,na,1",
    "c1,2023-01-01,5.,Core,",
    "c1,2023-01-01,1234567890123456789,Core,1",
    "c1,0001-01-01,-0,Core,1",
    "c1,0000-01-01,1,Core,0",
    "c1,2023-02-29,x,Core,2",
    "c1,2023-1-01,1,Core,0",
    "c1,2023-01-01 ,1,Core,0",
    "c1,２023-01-01,1,Core,0",
    "c1,NA,1,Core,0",
    *(
        f"c1,2023-01-01,{amount},Core,0"
        for amount in ("1e999", "inf", "1d", " 1", ".", "٣")
    ),
    *(
        f"c1,2023-01-01,1,Core,{churn}"
        for churn in ("2", "01", "1.0", "1\r", "1 ", "1 ")
    ),
    '"' + 'long ""quote"", ' * 5_000,
]


def month(offset: int) -> dt.date:
    """Return the first day of the month ``offset`` months after January 2023."""
    return shift_month(dt.date(2023, 1, 1), offset)


def build(
    seed: int = 7, plans: tuple[str, ...] = ("Core", "Plus", "")
) -> dict[str, list[tuple]]:
    """Generate records for every table, skewed so the "house" customer has a third of the rows."""
    rng = random.Random(seed)
    customers = [*EDGE_CASE_IDS, *(f"c{number}" for number in range(20))]

    def random_key(first_month: int, last_month: int) -> tuple:
        customer = "house" if rng.random() < 1 / 3 else rng.choice([*customers, None])
        day = month(rng.randint(first_month, last_month))
        return (
            customer,
            rng.choices([day, day - dt.timedelta(days=1), None], [20, 2, 1])[0],
        )

    def random_amount() -> float | None:
        edge_cases = [None, None, math.nan, math.inf, -math.inf, 0.0, -0.0, -7.5, 1e6]
        return rng.choice(edge_cases) if rng.random() < 0.4 else rng.uniform(1, 100)

    def random_values(customer: str | None, plan_choices: tuple) -> tuple:
        plan = None if customer == "c0" else rng.choice([*plan_choices, None])
        churn = rng.choices([0, 1, None, 2], [12, 5, 1, 1])[0]
        return None if customer == "c2" else random_amount(), plan, churn

    months = []
    for row_id in rng.sample(range(-(2**40), 2**40), 600):
        customer, day = random_key(0, 11)
        months.append((row_id, customer, day, *random_values(customer, plans)))
    # The "Gone" plan appears only on a row that is superseded by a later one.
    months += [
        (-(2**41), "c3", month(-3), 1.0, "Gone", 0),
        (2**41, "c3", month(-3), 1.0, None, 0),
    ]

    updates = []
    for update_id in range(300):
        customer, day = random_key(8, 13)
        is_deleted = rng.random() < 0.25
        row = (
            (None, None, None)
            if is_deleted
            else random_values(customer, (*plans, "Flex", "core"))
        )
        changed_at = dt.datetime(2024, 1, 1) + dt.timedelta(minutes=update_id * 30)
        delay = dt.timedelta(hours=1, microseconds=rng.choice([-1, 0, 1, 10**12]))
        updates.append(
            (update_id, customer, day, *row, is_deleted, changed_at, changed_at + delay)
        )
    months.append((2**42, "erased", month(5), 1.0, plans[0], 0))
    updates.append(
        (999, "erased", month(5), None, None, None, True, changed_at, changed_at)
    )

    probabilities = [None, math.nan, -0.1, 1.5, 0.0, 1.0, 0.5, 0.07, 0.29, 0.57, 0.58]
    scores = [
        (
            (
                score_id,
                rng.choice([1, 1, 2, 2, 3]),
                *random_key(6, 12),
                rng.choice(probabilities),
            )
            if rng.random() < 0.5
            else (score_id, rng.choice([1, 2]), *random_key(6, 12), rng.random())
        )
        for score_id in range(900)
    ]

    orders = [
        (
            rng.choice([-1, 1, 1, 2, 3, None]),
            random_amount(),
            rng.choice([None, *[order_ts] * 9]),
        )
        for order_ts in (
            dt.datetime(2020, 1, 31, 23) + dt.timedelta(days=17 * n) for n in range(60)
        )
    ]
    tables = {
        "customer_months": months,
        "month_updates": updates + rng.choices(updates, k=60) + [updates[0]] * 150,
        "score_log": scores + rng.choices(scores, k=100),
        "export_lines": _make_export_lines(rng),
        "customer_profiles": _make_profiles(rng, [*customers[3:], "never billed"]),
        "tree_nodes": _make_tree_nodes(rng),
        "orders": orders,
    }
    shuffled = {
        name: rng.sample(records, len(records)) for name, records in tables.items()
    }
    contacts = [
        (-n, *random_key(8, 11), rng.choice([True, False, False, None]))
        for n in range(150)
    ]
    return shuffled | {"retention_contacts": contacts}


def _make_export_lines(rng: random.Random) -> list[tuple]:
    valid_lines = [
        f"c{n % 7},{month(n % 12)},{rng.randint(1, 99)},Core,{n % 2}" for n in range(90)
    ]
    exports = {
        "awkward.csv": ["﻿" + HEADER, *EDGE_CASE_LINES, ""],
        "büro 1+2=50%.csv": [HEADER, *valid_lines],
        "_again.csv": [HEADER, *valid_lines[:5], *valid_lines[:5]],
        "header_only.csv": [HEADER],
        "выгрузка" * 25 + ".csv": [HEADER, valid_lines[0]],
        "all_bad.csv": [HEADER, "export halted"],
        "no_amounts.csv": ["c1,2023-01-01,1,Core,0", "17,2023-01-01,,2023-01-01,1"],
    }
    lines = [
        (file_name, line_no, text)
        for file_name, file_lines in exports.items()
        for line_no, text in enumerate(file_lines, start=1)
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def _make_profiles(rng: random.Random, customers: list[str]) -> list[tuple]:
    return [
        (
            customer,
            ["home", "Home", "", None][index % 4],
            ["a", "b", "Ｚ", "\U00020bb7", None][index % 5],
            ["card", "Card", "card ", "cash", "", None][index % 6],
            rng.choice([*EDGE_CASE_IDS, None, None]),
            rng.choice([None, 1, 50]),
            None,
        )
        for index, customer in enumerate(customers)
    ]


def _make_tree_nodes(rng: random.Random) -> list[tuple]:
    """Generate trees with missing roots and children, null thresholds and invalid feature names."""
    features = [
        "transaction_amount",
        "transaction_3m_avg",
        "plan_type",
        "plan_type_mode",
        "month",
    ]
    return [
        (
            horizon,
            tree_no,
            node_no,
            rng.choice([*features, "plan_0_months", "churn", "Month", None]),
            rng.choice([None, math.nan, math.inf, 0.0, 1.0, 6.0, 41.0314]),
            rng.random() < 0.5,
            rng.uniform(-1, 1),
        )
        for horizon in (1, 2, 3)
        for tree_no in range(-2, 20, 2)
        for node_no in range(15)
        if rng.random() < 0.85
    ]


def write(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table to ``data_dir`` as Parquet; tables missing from ``tables`` are empty."""
    data_dir.mkdir(exist_ok=True)
    for name, types in SCHEMAS.items():
        records = [
            dict(zip(types, record, strict=True)) for record in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(types)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
