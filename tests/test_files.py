"""Tests for CSV files, request payloads and databases. All names and malformed lines are synthetic."""

import csv
import json
from datetime import date
from decimal import Decimal
from io import StringIO
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import settings as search_settings
from hypothesis import strategies as st

from dealflow.functions.deals import build_payload
from dealflow.plans.loading import load_files
from dealflow.plans.marts import build_deal_mart, to_deals
from dealflow.session import create_literal_df, settings
from dealflow.sources.csv_lines import read_lines
from dealflow.sources.deal_files import DealExport, get_well_formed_deals
from dealflow.sources.shop_files import load_shop_lines, read_shop_files
from tests.comparing import assert_same_rows

DEAL_SCHEMA = "order_id bigint, title string, status string, value bigint"

field_text_strategy = st.none() | st.text(' ,"\\\t#a1é🌿 \u0085', min_size=1)
records = st.tuples(
    field_text_strategy,
    field_text_strategy,
    st.none() | st.integers(-(2**31), 2**31 - 1),
)


@search_settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(records, min_size=30, max_size=60),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_writer_records_round_trip(spark, deals, quoting):
    buffer = StringIO()
    csv.writer(buffer, quoting=quoting).writerows(deals)
    lines_df = create_literal_df(
        spark, [(line,) for line in buffer.getvalue().split("\r\n")], "line string"
    )
    assert_same_rows(get_well_formed_deals(lines_df), deals)


def test_long_quoted_field_is_not_truncated(spark):
    line = '"' + 'a"",' * 100_000 + '",won,1'
    lines_df = create_literal_df(spark, [(line,), (line[1:],)], "line string")
    assert_same_rows(get_well_formed_deals(lines_df), [('a",' * 100_000, "won", 1)])


def test_export_writes_sorted_standard_csv(spark, warehouse):
    titles = [
        " outer ",
        'a "b", c',
        "line\nfeed",
        "cr\r\nlf",
        "#hash",
        "back\\",
        "NULL",
        "Ёж 🌿",
        None,
    ]
    deals = [(n, title, "won", n) for n, title in enumerate(titles * 3)] + [
        (None, None, None, None)
    ] * 2
    export = DealExport(warehouse)
    export.write(
        create_literal_df(spark, [(1, "An earlier export", "won", 1)], DEAL_SCHEMA)
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        export.write(create_literal_df(spark, deals[::-1], DEAL_SCHEMA))

    files = sorted(Path(export.folder()).glob("*.csv"))
    text = "".join(file.read_bytes().decode() for file in files)
    assert len(files) > 1
    assert list(csv.reader(StringIO(text, newline=""))) == [
        ["" if field is None else str(field) for field in deal[1:]] for deal in deals
    ]
    assert_same_rows(
        export.read_numbered(),
        [(n, *deal[1:]) for n, deal in enumerate(deals, start=1)],
    )


def test_read_numbered_shuffles_only_one_row_per_file(spark, warehouse):
    export = DealExport(warehouse)
    export.write(create_literal_df(spark, [(1, "a", "won", 1)], DEAL_SCHEMA))
    plan = export.read_numbered()._jdf.queryExecution().executedPlan().toString()
    records_plan, files_plan = plan.split("BroadcastExchange")
    assert "Exchange" not in records_plan and "title" not in files_plan


def test_loading_export_folder_sends_only_latest_export(spark, warehouse, crm):
    export = DealExport(warehouse)
    titles = ["\ufeffAsh Ann", "\ufeff", "line\nfeed"]
    export.write(
        create_literal_df(spark, [(1, "An earlier export", "won", 1)], DEAL_SCHEMA)
    )
    export.write(
        create_literal_df(
            spark, [(n, title, "won", 1) for n, title in enumerate(titles)], DEAL_SCHEMA
        )
    )
    load_files(warehouse.path("deal_export/"), crm.client(), warehouse)
    assert sorted(title for title, *_ in crm.deals()) == sorted(titles)
    parsed_lines_df = get_well_formed_deals(
        read_lines(spark, warehouse.path("deal_export"))
    )
    assert_same_rows(parsed_lines_df.select("title"), [("\ufeffAsh Ann",), ("\ufeff",)])


def test_read_lines_does_not_silently_skip_files(spark, tmp_path):
    folder = tmp_path / "hand-off é 100%"
    names_by_path = {
        "a.csv": "a.csv",
        "branch 1/é+.csv": "branch 1/é+.csv",
        "x/file_name=b%3A 1.csv/part-0": "b: 1.csv",
    }
    for relative_path in [*names_by_path, "_SUCCESS"]:
        (folder / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (folder / relative_path).write_text("a,won,1\n")
    assert_same_rows(
        read_lines(spark, str(folder)).select("file_name"),
        list(zip(names_by_path.values())),
    )
    (folder / "branch 1/_b.csv").write_text("a,won,1\n")
    for path in (folder, folder / "branch 1/_b.csv"):
        with pytest.raises(ValueError, match="_b.csv"):
            read_lines(spark, str(path))


@pytest.mark.parametrize("ansi", [True, False])
def test_int32_overflow_raises_and_preserves_previous_export(spark, warehouse, ansi):
    export = DealExport(warehouse)
    export.write(
        create_literal_df(spark, [(1, "Ash Ann", "won", 2**31 - 1)], DEAL_SCHEMA)
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}), pytest.raises(
        Exception, match="32 bits"
    ):
        export.write(
            create_literal_df(spark, [(1, "Ash Ann", "won", 2**31)], DEAL_SCHEMA)
        )
    assert_same_rows(export.read(), [("Ash Ann", "won", 2**31 - 1)])


def test_payload_uses_minimal_json_escaping(spark):
    title = 'É/🌿 "q" \\ \n\x1f'
    body = (
        create_literal_df(spark, [(1, title, None, -3)], DEAL_SCHEMA)
        .select(build_payload())
        .first()[0]
    )
    assert body == '{"title":"É/🌿 \\"q\\" \\\\ \\n\\u001F","status":null,"value":-3}'
    assert json.loads(body)["title"] == title


def test_shop_load_writes_typed_tables_and_quarantines_invalid_lines(
    spark, warehouse, tmp_path
):
    valid_lines = {
        "raw customers+1.csv": [
            "customer_id,first_name,last_name",
            '1, Ann,"Ash, Jr."',
            "  ",
            ",,",
        ],
        "orders.csv": [
            "order_id,customer_id,order_date,status",
            *[f"{2**63 - 1},1,2024-02-29,placed"] * 2,
        ],
        "payments.csv": [
            "",
            "1,coupon,-0.5",
            '1,,"1.500"',
            "order_id,payment_method,amount",
        ],
        "notes.csv": [],
        "customers_payments.csv": [],
    }
    invalid_lines = {
        "raw customers+1.csv": [
            '2,"Unfinished',
            "3,Cy",
            "x4,Di,Dunn",
            f"{2**63},Ed,Eve",
        ],
        "orders.csv": [
            f"1,1,{day},placed"
            for day in ("2023-02-29", "2024-2-9", "17/03/2024", "0000-01-01")
        ],
        "payments.csv": [
            f"1,coupon,{amount}"
            for amount in ("1.005", "1e2", "12,50", "AUD 9", "9" * 17, ".")
        ],
        "notes.csv": ["1,Ann,Ash"],
        "customers_payments.csv": ["1,coupon,5.00"],
    }
    folder = tmp_path / "shop"
    folder.mkdir()
    for name in valid_lines:
        (folder / name).write_bytes(
            "\r\n".join(valid_lines[name] + invalid_lines[name]).encode()
        )

    for _ in range(2):
        load_shop_lines(read_shop_files(spark, str(folder)), warehouse)

    def read_table(name):
        return warehouse.table(name).read()

    assert_same_rows(
        read_table("stg_customers").drop("file_name"),
        [(1, " Ann", "Ash, Jr."), (None, None, None)],
    )
    assert_same_rows(
        read_table("stg_orders").drop("file_name"),
        [(2**63 - 1, 1, date(2024, 2, 29), "placed")] * 2,
    )
    assert_same_rows(
        read_table("stg_payments").drop("file_name"),
        [(1, "coupon", -0.5), (1, None, Decimal("1.5"))],
    )
    assert_same_rows(
        read_table("shop_quarantine").drop("entity"),
        [(name, line) for name in invalid_lines for line in invalid_lines[name]],
    )
