from datetime import date, timedelta

from pyspark.sql import functions as F

from dealflow.plans.incremental import IncrementalMart, OrdersTable
from dealflow.plans.marts_sql import DEAL_MART_SQL
from dealflow.session import create_literal_df
from dealflow.sources.inputs import SCHEMAS, read_staging, read_table
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.tables import MIDNIGHT, generate_edge_case_tables, write_tables


def replay_order_updates(tables):
    """Return the orders after applying each update sequentially."""
    orders = tables["stg_orders"]
    for _, *order, is_deleted, _, _ in sorted(
        tables["order_updates"], key=lambda row: (row[6], row[0])
    ):
        orders = [existing for existing in orders if existing[0] != order[0]] + (
            [] if is_deleted else [tuple(order)]
        )
    return orders


def test_merge_handles_overlapping_and_out_of_order_batches(
    spark, odd_dir, warehouse, as_if_large
):
    updates_df = read_table(spark, odd_dir, "order_updates")
    orders = OrdersTable(warehouse)
    orders.create(read_table(spark, odd_dir, "stg_orders"))
    for batch_filter in (
        "update_id >= 120",
        "update_id < 70",
        "update_id BETWEEN 50 AND 150",
        "update_id >= 120",
    ):
        orders.merge(updates_df.filter(batch_filter))
    assert_same_rows(
        orders.read().drop("updated_at"),
        replay_order_updates(generate_edge_case_tables()),
    )
    assert spark.read.parquet(orders.table.versions()[-1].folder).isEmpty()


def test_late_update_does_not_restore_deleted_order_after_compaction(spark, warehouse):
    def make_update_df(update_id, is_deleted, hour):
        row = (
            update_id,
            1,
            1,
            None,
            "placed",
            is_deleted,
            MIDNIGHT + timedelta(hours=hour),
            MIDNIGHT.date(),
        )
        return create_literal_df(spark, [row], SCHEMAS["order_updates"])

    orders = OrdersTable(warehouse)
    orders.table.max_upserts = 1
    orders.create(
        create_literal_df(spark, [(1, 1, None, "placed")], SCHEMAS["stg_orders"])
    )
    orders.merge(make_update_df(1, True, hour=5))
    orders.merge(make_update_df(2, False, hour=4))
    assert orders.read().isEmpty()
    orders.merge(make_update_df(3, False, hour=5))
    assert_same_rows(
        orders.read(), [(1, 1, None, "placed", MIDNIGHT + timedelta(hours=5))]
    )


def test_incremental_refreshes_match_full_rebuild(spark, odd_dir, warehouse, tmp_path):
    staging = read_staging(spark, odd_dir)
    updates_df = read_table(spark, odd_dir, "order_updates")
    mart = IncrementalMart(warehouse)
    first_day = date(2024, 9, 1)
    mart.create(
        staging._replace(
            payments=staging.payments.filter(F.col("loaded_on") == first_day)
        )
    )
    for day in (first_day, date(2025, 1, 1), date(2025, 2, 1), date(2025, 2, 1)):
        is_loaded = F.col("loaded_on") <= day
        is_new = F.col("loaded_on") == day
        new_payments_df = staging.payments.filter(
            is_new & (F.col("loaded_on") > first_day)
        )
        staging_snapshot = staging._replace(payments=staging.payments.filter(is_loaded))
        mart.refresh(
            staging_snapshot,
            updates_df.filter(is_loaded),
            new_payments_df,
            updates_df.filter(is_new),
        )

    tables = generate_edge_case_tables()
    rebuild_dir = write_tables(
        tmp_path / "fresh", **{**tables, "stg_orders": replay_order_updates(tables)}
    )
    assert_matches_sql(mart.read().drop("refreshed"), rebuild_dir, DEAL_MART_SQL)
    affected_ids = {
        row[1]
        for row in tables["order_updates"]
        + [p for p in tables["stg_payments"] if p[5] > first_day]
    }
    flags = {
        (row.order_id in affected_ids - {None}, row.refreshed)
        for row in mart.read().collect()
    }
    assert flags == {(True, True), (False, False)}
