"""Reconstruct the history overwritten by daily full reloads from the change feed and past exports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealflow.functions.dates import utc_date
from dealflow.functions.deals import DEAL_FIELDS, deal_status
from dealflow.operators.sequences import OrderedGroups
from dealflow.sources.deal_files import get_well_formed_deals
from dealflow.sources.inputs import UPDATE_ORDER, read_table
from dealflow.sources.warehouse import Warehouse

_DEAL_STATES = ("open", "won", "deleted", "unmapped")


def build_status_periods(updates: DataFrame) -> DataFrame:
    """Build each order's status periods (SCD Type 2). A delete closes the current period without opening a new one."""
    by_order = OrderedGroups(updates, ["order_id"], UPDATE_ORDER)
    state = F.struct(
        "is_deleted", F.when(~F.col("is_deleted"), F.col("status")).alias("status")
    )
    deduplicated = updates.select(
        "order_id", *UPDATE_ORDER, state.alias("state")
    ).distinct()
    state_changes = by_order.annotate(
        deduplicated, previous={"before": F.col("state")}
    ).filter(~F.col("state").eqNullSafe(F.col("before")))
    is_active = ~F.col("state.is_deleted")
    periods = by_order.annotate(
        state_changes,
        following={"valid_to": F.col("updated_at")},
        running_sum={"period_no": is_active.cast("int")},
    )
    return periods.filter(is_active).select(
        "order_id",
        F.col("period_no").cast("int"),
        "state.status",
        deal_status(F.col("state.status")).alias("deal_status"),
        F.col("updated_at").alias("valid_from"),
        "valid_to",
    )


def compute_end_of_day_counts(updates: DataFrame) -> DataFrame:
    """Count the deals in each CRM status at the end of every UTC day.

    Each change moves one deal between statuses, so the counts are a running sum of daily net changes.
    This avoids cross joining orders with dates.
    """
    state = F.when(
        ~F.col("is_deleted"),
        F.coalesce(deal_status(F.col("status")), F.lit("unmapped")),
    )
    daily_deltas = (
        updates.groupBy("order_id", utc_date("updated_at").alias("day"))
        .agg(F.max_by(state, F.struct(*UPDATE_ORDER)).alias("entered"))
        .withColumn(
            "left", F.lag("entered").over(Window.partitionBy("order_id").orderBy("day"))
        )
        .groupBy("day")
        .agg(
            *(
                (
                    F.count_if(F.col("entered") == name)
                    - F.count_if(F.col("left") == name)
                ).alias(name)
                for name in _DEAL_STATES
            )
        )
    )
    date_window = Window.orderBy("day")
    running_totals = daily_deltas.select(
        F.sequence(
            "day", F.coalesce(F.date_sub(F.lead("day").over(date_window), 1), "day")
        ).alias("days"),
        *(
            F.sum(name).over(date_window).alias(f"{name}_deals")
            for name in _DEAL_STATES
        ),
    )
    return running_totals.select(
        F.explode("days").alias("book_date"), *running_totals.columns[1:]
    )


def diff_consecutive_exports(lines: DataFrame) -> DataFrame:
    """Return the deals whose line count differs between consecutive export dates."""
    date_window = Window.orderBy("export_date")
    # One row per day, so small enough to broadcast.
    export_dates = F.broadcast(
        lines.select("export_date")
        .distinct()
        .withColumn("before", F.lag("export_date").over(date_window))
        .withColumn("after", F.lead("export_date").over(date_window))
    )

    def build_date_pair(date_col: str, prev_col: str, is_current: bool):
        return F.struct(
            F.col(date_col).alias("date"),
            F.col(prev_col).alias("previous"),
            F.lit(is_current).alias("now"),
        )

    # Emit each line for its own export date and the next, so one aggregation counts both sides of the diff.
    date_pairs = F.array(
        build_date_pair("export_date", "before", True),
        build_date_pair("after", "export_date", False),
    )
    return (
        get_well_formed_deals(lines)
        .join(export_dates, "export_date")
        .select(*DEAL_FIELDS, F.inline(date_pairs))
        .dropna(subset=["date", "previous"])
        .groupBy(
            F.col("date").alias("export_date"),
            F.col("previous").alias("previous_date"),
            *DEAL_FIELDS,
        )
        .agg(
            F.count_if(~F.col("now")).alias("lines_before"),
            F.count_if("now").alias("lines_now"),
        )
        .filter(F.col("lines_before") != F.col("lines_now"))
    )


def order_status_history(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write the status periods of every order to `order_status_history`."""
    periods = build_status_periods(read_table(spark, data_dir, "order_updates"))
    return Warehouse(spark, warehouse).table("order_status_history").replace(periods)


def daily_deal_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the end-of-day counts of open, won and deleted deals."""
    return compute_end_of_day_counts(read_table(spark, data_dir, "order_updates"))


def export_day_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's full export with the previous one to find added and removed deals."""
    return diff_consecutive_exports(read_table(spark, data_dir, "deal_lines"))
