"""Small input tables for tests. All names are synthetic, and malformed text is intentional."""

import json
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path
from random import Random
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dealflow.operators.skew import ROWS_PER_TASK_CONF
from dealflow.sources.inputs import SCHEMAS, table_path

# Force large-table code paths on small inputs: disable broadcasts, salt joins and split windows.
LARGE_DATA_CONF = {ROWS_PER_TASK_CONF: 8, "spark.sql.autoBroadcastJoinThreshold": -1}

MIDNIGHT = datetime(2025, 1, 1, tzinfo=timezone.utc)
MAX_ID = 2**63 - 1

_STATUSES = ["placed", "shipped", "completed", "return_pending", "returned"] * 3 + [
    None,
    "",
    "Placed",
    "lost ",
]
_METHODS = ["credit_card"] * 5 + [
    "coupon",
    "bank_transfer",
    "gift_card",
    None,
    "",
    "coupon ",
    "other",
]
_AMOUNTS = [
    None,
    *map(
        Decimal,
        ["0", "0.25", "-0.25", "1.25", "-1.25", "10", "10", "12.99", "15.75", "1299"],
    ),
]
_FIRST_NAMES = [
    None,
    "",
    " ",
    "Ann",
    "ANN",
    "Anna",
    "An",
    " Bo",
    'Cy "C"',
    "D\\i",
    "É🌿",
    "É🌱",
    "x\r\ny",
]
_LAST_NAMES = [
    None,
    "",
    "Ash",
    "Ash",
    "ash ",
    "Asch",
    "Cole, Jr.",
    "NULL",
    "#1",
    "Ёж",
    "Long" * 300,
]
_DEAL_LINES = [
    *["Ash Ann,won,31"] * 6,
    *(
        f"Ash Ann,open,{value}"
        for value in (
            0,
            -3,
            17,
            -27,
            28,
            9,
            129,
            199,
            "",
            '"5"',
            "+7",
            "007",
            2**31 - 1,
        )
    ),
    '"Cole, Jr. Cy",open,5',
    '"Cy ""C"" Cole",won,-2147483648',
    '"Ash Ann","won","31"',
    ",,",
    '"","",""',
    " Ёж 🌿 , won ,1",
    "a\\b c,won,2",
    "",
    "   ",
]
_BAD_DEAL_LINES = [
    "title,status,value",
    "only,two",
    "a,b,1,extra",
    '"open quote,won,1',
    'in"side,won,1',
    '"closed"early,won,1',
    *(
        f"a,won,{value}"
        for value in (2**31, "1.0", " 1", "1 ", "1e3", "٣", "-", "1\u0085")
    ),
    "\t",
]
_SHOP_LINES = {
    "customers": [
        "customer_id,first_name,last_name",
        '1,"Cy ""C""","Cole, Jr."',
        "2, É🌿,Ёж",
        '3,"cut',
        "4,,",
        " ",
    ],
    "orders": [
        "1,1,2024-02-29,completed",
        '"2",2,,returned',
        "3,1,2023-02-29,placed",
        "x,1,,placed",
        "",
        "5,",
    ],
    "payments": [
        "1,coupon,15.25",
        "1,coupon,15.25",
        "2,,-1.25",
        "2,coupon,1.005",
        "9,coupon,",
        "1,coupon,12,50",
    ],
    "returns": ["1,Ann,Ash", "customer_id,first_name,last_name", ""],
}
_DEAL_OBJECTS = [
    *(
        {"id": 1, "title": "Ash Ann", "status": status, "value": 5}
        for status in ("open", "won", None)
    ),
    {"value": 6, "id": 1, "owner": {"id": 9, "title": "nested"}},
    {"id": 2, "title": 'É🌿 "q"\n', "status": "won", "value": "31"},
    {"id": 2, "title": 7, "status": True, "value": 2**31},
    {"id": MAX_ID, "title": ["list"], "value": 1.5},
    {"id": 2**63, "value": -4},
    {"id": "3", "ID": 3},
    {},
    None,
    4,
    [{"id": 5}],
]
_BAD_BODIES = [
    None,
    "",
    "<html>",
    "[]",
    "null",
    '{"data":[{"id":1}',
    '{"data":[]} x',
    "{}{}",
    "{},1] ",
    "{'a':1}",
]
_RESPONSES = [
    *[(200, '{"success":true,"data":{"id":7}}')] * 4,
    (200, '{"data":{"id":"8"}}'),
    (200, '{"data":{"id":9}'),
    (201, f' {{"data": {{"id": {MAX_ID}}}}} '),
    (201, '{"data":[{"id":1}],"error":5}'),
    (400, '{"error":"title \\u0069s required"}'),
    (401, '{"detail":{"error":"nested"}}'),
]
_OUTAGE_RESPONSES = [
    (None, None),
    (429, '{"error":"slow down"}'),
    (500, '{"error":""}'),
    (502, "<html>"),
]


def write_tables(base_dir: Path | str, **tables: list[tuple]) -> str:
    """Append one Parquet file to each named input table atomically, so streaming readers never see a partial file."""
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        path = Path(table_path(str(base_dir), name))
        path.mkdir(parents=True, exist_ok=True)
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(pa.Table.from_pylist(records, schema), path / "_incomplete")
        (path / "_incomplete").rename(path / f"{uuid4().hex}.parquet")
    return str(base_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate tables with nulls, duplicates, ties, extreme values and a hot key on about a third of the rows."""
    rng = Random(seed)
    choice = rng.choice

    def skewed_key(upper_bound: int, *extra_keys: int | None) -> int | None:
        return (
            1
            if rng.random() < 1 / 3
            else choice([*range(2, upper_bound), *extra_keys, -5, MAX_ID])
        )

    def random_date() -> date | None:
        return choice(
            [
                None,
                *(
                    date(2024, 5, 20) + timedelta(days=rng.randrange(120))
                    for _ in range(9)
                ),
            ]
        )

    def random_timestamp() -> datetime:
        return MIDNIGHT + timedelta(
            hours=choice([-25, -1, 0, 1, 23, 24, 100]),
            microseconds=choice([-1, 0, 0, 1]),
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 8) + rows[:1] * 20
        return rng.sample(rows, len(rows))

    load_dates = [date(2024, 9, 1), date(2025, 1, 1), date(2025, 2, 1)]
    customers = [
        (
            choice([*range(1, 45), None, MAX_ID]),
            choice(_FIRST_NAMES),
            choice(_LAST_NAMES),
        )
        for _ in range(70)
    ]
    titles = [
        f"{choice(_LAST_NAMES[1:])} {choice(_FIRST_NAMES[1:])}" for _ in range(40)
    ] + [None, "", "ash  ann", "A"]
    return {
        "stg_customers": add_duplicates(customers),
        "stg_orders": add_duplicates(
            [
                (
                    skewed_key(150, None),
                    skewed_key(50, None),
                    random_date(),
                    choice(_STATUSES),
                )
                for _ in range(150)
            ]
        ),
        "stg_payments": add_duplicates(
            [
                (
                    n,
                    skewed_key(160, None),
                    choice(_METHODS),
                    choice(_AMOUNTS),
                    choice([None, *[random_timestamp()] * 9]),
                    choice(load_dates),
                )
                for n in range(400)
            ]
        ),
        "order_updates": add_duplicates(
            [
                (
                    n,
                    skewed_key(30, 155),
                    skewed_key(50, None),
                    random_date(),
                    choice(_STATUSES),
                    n % 7 == 0,
                    random_timestamp(),
                    choice(load_dates),
                )
                for n in range(200)
            ]
        ),
        "crm_deals": [
            (
                n,
                skewed_key(160, *[None] * 200),
                choice(titles),
                choice(["open", "won", None]),
                choice([None, 0, 20]),
                random_timestamp(),
            )
            for n in range(200)
        ],
        "shop_lines": [
            (100 * file_no + n, f"file {file_no}.csv", entity, line)
            for file_no, (entity, lines) in enumerate(_SHOP_LINES.items())
            for n, line in enumerate(lines)
        ],
        "deal_lines": [_generate_deal_line(rng, n) for n in range(300)],
        "deal_pages": _generate_pages(rng),
        "publish_log": add_duplicates(
            [_generate_request(rng, n, skewed_key(200)) for n in range(300)]
        ),
    }


def _generate_deal_line(rng: Random, line_id: int) -> tuple:
    file_name = rng.choice(
        ["sound.csv", "sound.csv", "007", "odd name+%.csv", "_a=b/c"]
    )
    candidates = (
        _BAD_DEAL_LINES
        if file_name != "sound.csv" and line_id > 40 and rng.random() < 0.4
        else _DEAL_LINES
    )
    return (
        line_id,
        file_name,
        date(2025, 1, rng.choice([1, 2, 5])),
        MIDNIGHT,
        rng.choice(candidates),
    )


def _generate_pages(rng: Random) -> list[tuple]:
    def make_body(next_cursor: object) -> str:
        data = rng.choice(
            [
                None,
                {"id": 1},
                *(rng.choices(_DEAL_OBJECTS, k=size) for size in range(6)),
            ]
        )
        return json.dumps(
            {"data": data, "next_cursor": next_cursor}, ensure_ascii=rng.random() < 0.5
        )

    cursors = [None, "", "a b&c", "A"]
    cursor_chain = [None, *map(str, range(40))]
    responses = [
        (1, cursor, 200, make_body(next_cursor))
        for cursor, next_cursor in zip(
            cursor_chain, cursor_chain[1:] + [None], strict=True
        )
    ]
    responses += [
        (2, cursor, 200, make_body(next_cursor))
        for cursor, next_cursor in zip(
            cursor_chain, cursor_chain[1:] + ["7"], strict=True
        )
    ]
    for listing_id in [*range(3, 40), -MAX_ID, MAX_ID]:
        for cursor in rng.choices(cursors, k=7):
            body = (
                rng.choice(_BAD_BODIES)
                if rng.random() < 0.15
                else make_body(rng.choice([*cursors, 1]))
            )
            responses.append(
                (
                    listing_id,
                    cursor,
                    rng.choice([200] * 12 + [401, 401, 500, None]),
                    body,
                )
            )
    return [
        (
            page_id,
            listing_id,
            cursor,
            MIDNIGHT + timedelta(days=rng.randrange(3)),
            status,
            body,
        )
        for page_id, (listing_id, cursor, status, body) in enumerate(responses)
    ]


def _generate_request(rng: Random, request_id: int, line_id: int) -> tuple:
    sent_at = MIDNIGHT + timedelta(seconds=request_id // 3 - 50 + rng.randrange(2))
    is_outage = request_id % 100 > 70 or rng.random() < 0.1
    status, response = rng.choice(_OUTAGE_RESPONSES if is_outage else _RESPONSES)
    run_id = rng.choice([1, 1, 1, 2, 3])
    duration = None if status is None or run_id == 3 else rng.randrange(40)
    return (
        request_id,
        run_id,
        line_id,
        rng.choice([1, 1, 2]),
        sent_at,
        duration,
        status,
        response,
        sent_at,
    )
