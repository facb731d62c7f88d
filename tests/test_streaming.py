"""Test that streaming results match batch results despite duplicates, late data and batch replay after a crash."""

import time
from datetime import timedelta
from pathlib import Path
from unittest.mock import patch

import pytest

from dealflow.session import settings
from dealflow.sources.warehouse import KeyedTable
from dealflow.streaming import crm as crm_streams
from dealflow.streaming import orders, payments
from dealflow.streaming.runner import Flow, read_stream, run
from tests.comparing import assert_same_rows, run_sql
from tests.tables import MIDNIGHT, generate_edge_case_tables, write_tables

ARROW_MAX_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_MAX_RECORDS_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"

STREAM_SOURCE_TABLES = {
    payments.stream_payment_totals: ["stg_payments"],
    payments.stream_order_payment_match: ["order_updates", "stg_payments"],
    orders.stream_deal_upserts: ["order_updates"],
    orders.stream_order_checks: ["order_updates"],
    crm_streams.stream_publish_errors: ["publish_log"],
    crm_streams.stream_remote_deal_mirror: ["deal_pages"],
}


def simulate_crash_before_last_commit(warehouse):
    """Delete each checkpoint's last commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in Path(warehouse.root).glob("checkpoints/*/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda file: int(file.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("chosen", "byte_limit"),
    [
        ({}, str(2**31 - 1)),
        ({ARROW_MAX_BYTES_KEY: "1m"}, "1m"),
        ({ARROW_MAX_RECORDS_KEY: "2"}, None),
    ],
)
def test_payment_deduplication_skips_arrow_size_checks_unless_configured(
    spark, tmp_path, chosen, byte_limit
):
    rows = [
        (1, 7, "coupon", 5),
        (2, 7, None, 1),
        (3, 8, "coupon", None),
        (4, None, "coupon", 9),
        (5, 7, "", -2),
    ]
    data_dir = write_tables(
        tmp_path, stg_payments=[(*row, None, MIDNIGHT.date()) for row in rows * 3]
    )
    with settings(spark, chosen):
        with patch.object(
            KeyedTable, "upsert", autospec=True, side_effect=KeyedTable.upsert
        ) as upsert_spy:
            totals = payments.stream_payment_totals(spark, data_dir)
        assert spark.conf.get(ARROW_MAX_BYTES_KEY, None) == chosen.get(
            ARROW_MAX_BYTES_KEY
        )
    assert_same_rows(totals, [(7, 3, 0, 5, 0, 0, 8), (8, 1, 0, None, 0, 0, None)])
    _, batch_df, _ = upsert_spy.call_args.args
    assert batch_df.sparkSession.conf.get(ARROW_MAX_BYTES_KEY, None) == byte_limit


def test_payment_45_days_late_matches_without_state_store(spark, warehouse, tmp_path):
    today = MIDNIGHT.date()
    deadline = MIDNIGHT + timedelta(hours=24)
    placed_order = (1, 7, None, None, "placed", False, MIDNIGHT, today)
    recent_payment = (
        1,
        7,
        "coupon",
        5,
        MIDNIGHT + timedelta(days=45),
        today + timedelta(days=45),
    )
    data_dir = write_tables(
        tmp_path / "data", order_updates=[placed_order], stg_payments=[recent_payment]
    )
    for expected_payment_id in (None, 2, 2):
        matches = payments.stream_order_payment_match(spark, data_dir, warehouse.root)
        assert_same_rows(
            matches.select("update_id", "payment_id"), [(1, expected_payment_id)]
        )
        write_tables(
            data_dir,
            order_updates=[placed_order],
            stg_payments=[(2, 7, "coupon", 5, deadline, recent_payment[-1])],
        )
    assert not list(Path(warehouse.root).glob("checkpoints/*/state"))


def test_batch_dates_are_collected_in_single_pass(spark, odd_dir):
    dataframe_cls = type(spark.range(0))
    with patch.object(
        dataframe_cls, "collect", autospec=True, side_effect=dataframe_cls.collect
    ) as collect_spy:
        payments.stream_order_payment_match(spark, odd_dir)
    assert [call.args[0].inputFiles() for call in collect_spy.call_args_list] == [[]]


def test_payment_matching_handles_edge_cases_and_empty_or_duplicate_batches(
    spark, warehouse, tmp_path
):
    """The epoch falls on a date partition boundary, and payment 2 arrives with two different amounts."""
    epoch = MIDNIGHT.replace(year=1970)
    today = MIDNIGHT.date()
    before_epoch = epoch - timedelta(hours=1)
    order_rows = [
        (n, order_id, None, None, "placed", False, epoch, today)
        for n, order_id in enumerate([7, 8, None])
    ]
    order_rows.append((3, 7, None, None, None, False, epoch, today))
    payment_rows = [
        (1, 7, None, None, before_epoch),
        (2, 7, "", 5, epoch),
        (2, 7, "", -5, epoch),
        (3, 8, "", 1, None),
    ]
    payment_rows = [(*row, today) for row in [*payment_rows, (4, None, "", 1, epoch)]]
    unpaid = [(1, None, None), (2, None, None)]
    final_rows = [(0, 1, None), (0, 2, 5), (0, 2, -5), *unpaid]
    batches = [
        ([], [], []),
        (order_rows * 2, [], [(0, None, None), *unpaid]),
        (order_rows, payment_rows * 2, final_rows),
    ]
    for order_batch, payment_batch, expected in [
        *batches,
        (order_rows, payment_rows, final_rows),
    ]:
        data_dir = write_tables(
            tmp_path / "data", order_updates=order_batch, stg_payments=payment_batch
        )
        matches = payments.stream_order_payment_match(spark, data_dir, warehouse.root)
        assert_same_rows(matches.select("update_id", "payment_id", "amount"), expected)


def test_table_rejects_batches_from_another_checkpoint(spark, odd_dir, warehouse):
    log = read_stream(spark, odd_dir, "publish_log")
    table = warehouse.table("requests")
    run(warehouse, Flow("first", log, [table], table.append))
    with pytest.raises(Exception, match="another checkpoint"):
        run(warehouse, Flow("reset", log, [table], table.append))


def test_missing_input_table_raises(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        payments.stream_payment_totals(spark, str(tmp_path))


def test_every_update_is_either_accepted_or_quarantined(spark, odd_dir, warehouse):
    invalid_ids = (
        orders.stream_order_checks(spark, odd_dir, warehouse.root)
        .select("update_id")
        .distinct()
    )
    valid_ids = warehouse.table("checked_updates").read().select("update_id")
    assert_same_rows(
        valid_ids.union(invalid_ids),
        run_sql(odd_dir, "SELECT DISTINCT update_id FROM order_updates"),
    )


def test_unreadable_pages_are_quarantined_with_raw_body(spark, warehouse, tmp_path):
    valid_page, *_ = generate_edge_case_tables()["deal_pages"]
    pages = [
        valid_page,
        (1, *valid_page[1:4], 200, "<html>"),
        (2, *valid_page[1:4], None, None),
    ]
    crm_streams.stream_remote_deal_mirror(
        spark, write_tables(tmp_path, deal_pages=pages), warehouse.root
    )
    quarantined = (
        warehouse.table("page_quarantine").read().select("page_id", "body", "problem")
    )
    assert_same_rows(
        quarantined, [(1, "<html>", "unreadable"), (2, None, "http_error")]
    )


def test_landed_file_is_published_once(warehouse, crm, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def publish():
        return crm_streams.publish_landed_files(
            str(landing_dir), crm.client(), warehouse
        )

    assert publish().isEmpty()
    (landing_dir / "monday.csv").write_text("a,won,5\na,won,5\n\na,won,-1\nno deal\n")
    publish()
    simulate_crash_before_last_commit(warehouse)
    (landing_dir / "tuesday.csv").write_text("a,won,5\n")
    (landing_dir / "blank.csv").write_text(" \n")
    publish()
    assert_same_rows(
        publish(), [("monday.csv", 2, 1, 1, 10), ("tuesday.csv", 1, 0, 0, 5)]
    )
    assert len(crm.requests()) == 4
