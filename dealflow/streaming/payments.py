"""Streaming jobs for payments, which may be duplicated or arrive late."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.functions.dates import shift_timestamp, utc_date
from dealflow.functions.deals import (
    DEFAULT_RULES,
    MONEY,
    DealRules,
    deal_value,
    method_sums,
)
from dealflow.operators.skew import salted_join
from dealflow.session import cached, run_concurrently
from dealflow.sources.warehouse import Warehouse
from dealflow.streaming.copies import deduplicate_stream
from dealflow.streaming.runner import Flow, read_stream, run

# A payment matches an order placement if it was made at most this long before or after it.
PAYMENT_WINDOW_BEFORE = timedelta(hours=1)
PAYMENT_WINDOW_AFTER = timedelta(hours=24)

_DAYS_PER_PARTITION = 16


def maintain_totals(
    payments: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    rules: DealRules = DEFAULT_RULES,
) -> DataFrame:
    """Upsert each order's payment count, amounts by payment method and deal value into `payment_totals`."""
    order_payments = payments.select(
        "payment_id", "order_id", "payment_method", "amount"
    ).dropna(subset="order_id")
    totals = (
        deduplicate_stream(order_payments, "payment_id")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("payments"),
            *method_sums(rules.methods),
            deal_value(F.sum("amount"), rules).cast(MONEY).alias("deal_value"),
        )
    )
    table = warehouse.keyed_table("payment_totals", "order_id")
    run(warehouse, Flow.upserting(totals, table), every=every, narrow_rows=True)
    return table.read()


class _DayPartitionedTable:
    """Deduplicated stream rows, partitioned into day ranges and sorted by `day` for efficient reads by day."""

    def __init__(self, warehouse: Warehouse, name: str, id_column: str):
        self.table = warehouse.partitioned_table(name, "period")
        self._id_column = id_column

    def add(
        self, df: DataFrame, days: list[int], label: str
    ) -> tuple[DataFrame, list[int]]:
        """Append unseen rows. `days` must list every day in `df`; duplicates always fall on the same day.

        Returns the new rows and the subset of `days` whose partition received any.
        """
        df = df.withColumn("period", F.floor(F.col("day") / _DAYS_PER_PARTITION))
        new_rows = df.distinct().join(
            self.on_days_of(days, df), [self._id_column, "day"], "left_anti"
        )
        sorted_rows = new_rows.repartitionByRange(
            "day", self._id_column
        ).sortWithinPartitions("period", "day")
        stored = self.table.append(sorted_rows, label)
        written_partitions = self.table.partition_folders(label)
        return stored, [
            day for day in days if day // _DAYS_PER_PARTITION in written_partitions
        ]

    def on_days_of(
        self, days: list[int], schema_df: DataFrame, without: str | None = None
    ) -> DataFrame:
        """Read the rows for `days` using the schema of `schema_df`, skipping the version labelled `without`."""
        stored = self.table.read_partitions(
            {day // _DAYS_PER_PARTITION for day in days}, schema_df.schema, without
        )
        return stored.filter(F.col("day").isin(days))


def match_payments(
    updates: DataFrame,
    payments: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> DataFrame:
    """Join order placements to payments within the payment window; unmatched ones get null payment columns.

    Placements and matches are appended to `placement_events` as they are found. Payments can arrive
    arbitrarily late, so unpaid placements are determined at read time.

    The stream is stateless. Both sides are stored as tables, and each micro-batch joins only the days it affects.
    """
    start = shift_timestamp("placed_at", -PAYMENT_WINDOW_BEFORE)
    end = shift_timestamp("placed_at", PAYMENT_WINDOW_AFTER)
    placed = (
        updates.filter(~F.col("is_deleted") & (F.col("status") == "placed"))
        .selectExpr("update_id", "order_id", "updated_at AS placed_at")
        .withColumn(
            "day",
            F.explode(
                F.sequence(F.unix_date(utc_date(start)), F.unix_date(utc_date(end)))
            ),
        )
    )
    paid = (
        payments.select("order_id", "payment_id", "paid_at", "amount")
        .dropna(subset=["order_id", "paid_at"])
        .withColumn("day", F.unix_date(utc_date("paid_at")))
    )
    placement_store = _DayPartitionedTable(warehouse, "placements_by_day", "update_id")
    payment_store = _DayPartitionedTable(warehouse, "payments_by_day", "payment_id")
    table = warehouse.table("placement_events")

    def join_in_window(payments: DataFrame, placements: DataFrame) -> DataFrame:
        joined = salted_join(
            payments.drop("period"),
            placements,
            ["order_id", "day"],
            "inner",
            right_repeats=True,
        )
        return joined.filter(F.col("paid_at").between(start, end))

    def write_batch(batch: DataFrame, label: str) -> None:
        is_placement = F.isnotnull("update_id")
        is_payment = F.isnotnull("payment_id")
        with cached(batch):
            # This action also populates the cache, so the two writers don't each scan the input.
            day_sets = (
                F.collect_set(F.when(condition, F.col("day")))
                for condition in (is_placement, is_payment)
            )
            placed_days, paid_days = batch.agg(*day_sets).first()
            (new_placed, new_placed_days), (new_paid, new_paid_days) = run_concurrently(
                warehouse.spark,
                lambda: placement_store.add(
                    batch.filter(is_placement).select(placed.columns),
                    placed_days,
                    label,
                ),
                lambda: payment_store.add(
                    batch.filter(is_payment).select(paid.columns), paid_days, label
                ),
            )
        matched_new = join_in_window(
            payment_store.on_days_of(new_placed_days, new_paid), new_placed
        )
        matched_prior = join_in_window(
            new_paid,
            placement_store.on_days_of(new_paid_days, new_placed, without=label),
        )
        placements = new_placed.filter(
            F.col("day") == F.unix_date(utc_date("placed_at"))
        )
        events = placements.unionByName(
            matched_new.unionByName(matched_prior), allowMissingColumns=True
        )
        table.append(
            events.select(
                "update_id", "order_id", "placed_at", "payment_id", "paid_at", "amount"
            ),
            label,
        )

    combined = placed.unionByName(paid, allowMissingColumns=True)
    run(
        warehouse,
        Flow(
            table.name,
            combined,
            [placement_store.table, payment_store.table, table],
            write_batch,
        ),
        every=every,
    )
    return get_placement_matches(table.read())


def get_placement_matches(events: DataFrame) -> DataFrame:
    """Return the payment matches in `placement_events`, plus the placements that are still unmatched."""
    matches = events.filter(F.col("payment_id").isNotNull())
    placements = events.filter(F.col("payment_id").isNull())
    return matches.unionByName(
        placements.join(
            matches.select("update_id").distinct(), "update_id", "left_anti"
        )
    )


def stream_payment_totals(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each order's payment totals from new payment files."""
    return maintain_totals(
        read_stream(spark, data_dir, "stg_payments"), Warehouse(spark, warehouse), every
    )


def stream_order_payment_match(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Match newly placed orders to payments to identify orders with no payment within a day."""
    updates, payments = (
        read_stream(spark, data_dir, name) for name in ("order_updates", "stg_payments")
    )
    return match_payments(updates, payments, Warehouse(spark, warehouse), every)
