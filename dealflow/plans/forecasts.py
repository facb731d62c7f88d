"""Forecasts of daily deal volume, win probabilities and the expected value of open deals."""

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealflow.functions.dates import month_start
from dealflow.functions.deals import (
    DEFAULT_RULES,
    ORDER_STATUSES,
    DealRules,
    deal_status,
    deal_value,
    round_to_int64,
)
from dealflow.operators.sequences import OrderedGroups
from dealflow.plans.marts import build_deal_details
from dealflow.session import create_literal_df
from dealflow.sources.inputs import UPDATE_ORDER, Staging, read_staging, read_table

# Maps an order's final status to its outcome (an absorbing state of the Markov chain).
_TERMINAL_STATUSES = {"completed": "won", "returned": "lost"}
_MIN_TRAINING_DAYS = 14


def forecast_daily_orders(orders: DataFrame, horizon: int = 28) -> DataFrame:
    """Forecast daily order counts for the next `horizon` days using a linear trend and per-weekday intercepts.

    The least-squares fit has a closed form: centre days and counts within each weekday, then regress counts on
    days. It runs on one row per calendar day. Returns no rows if there is less than two weeks of history.
    """
    day = F.col("day")
    is_last_day = F.col("next_day").isNull()
    counts = (
        orders.filter(F.isnotnull("order_date"))
        .groupBy(F.unix_date("order_date").alias("busy_day"))
        .count()
    )
    gap_end = F.coalesce(F.col("next_day") - 1, F.col("busy_day") + horizon)
    calendar = (
        counts.withColumn(
            "next_day", F.lead("busy_day").over(Window.orderBy("busy_day"))
        )
        .withColumn("day", F.explode(F.sequence("busy_day", gap_end)))
        .select(
            "day",
            F.when(day == F.col("busy_day"), F.col("count"))
            .when(~is_last_day, 0)
            .alias("deals"),
        )
    )
    weekday_window = Window.partitionBy(F.pmod(day, F.lit(7)))
    global_window = Window.partitionBy()
    centred_day = F.col("shift")
    centred_count = F.col("deals") - F.col("level")
    return (
        calendar.withColumn("level", F.avg("deals").over(weekday_window))
        .withColumn("shift", day - F.regr_avgx("deals", day).over(weekday_window))
        .withColumn(
            "slope", F.regr_slope(centred_count, centred_day).over(global_window)
        )
        .withColumn(
            "fit_error",
            F.sqrt(
                F.avg((centred_count - F.col("slope") * centred_day) ** 2).over(
                    global_window
                )
            ),
        )
        .withColumn("fitted_days", F.count("deals").over(global_window))
        .filter(F.col("deals").isNull() & (F.col("fitted_days") >= _MIN_TRAINING_DAYS))
        .select(
            F.date_from_unix_date(day).alias("forecast_date"),
            (F.col("level") + F.col("slope") * centred_day).alias("expected_deals"),
            "fit_error",
        )
    )


def count_status_transitions(updates: DataFrame) -> DataFrame:
    """Count transitions (`moves`) from each valid `status` to each `target`: another status, won or lost."""
    status = F.col("status")
    next_status = F.col("following")
    valid_updates = updates.filter(~F.col("is_deleted") & status.isin(*ORDER_STATUSES))
    deduplicated = valid_updates.select("order_id", *UPDATE_ORDER, "status").distinct()
    final_outcome = F.coalesce(
        *(
            F.when(status == name, outcome)
            for name, outcome in _TERMINAL_STATUSES.items()
        )
    )
    return (
        OrderedGroups(valid_updates, ["order_id"], UPDATE_ORDER)
        .annotate(deduplicated, following={"following": status})
        .select("status", F.coalesce(next_status, final_outcome).alias("target"))
        .filter(status != F.col("target"))
        .groupBy("status", "target")
        .agg(F.count("*").alias("moves"))
    )


def compute_win_probabilities(transitions: DataFrame) -> DataFrame:
    """Compute the probability of eventually reaching won from each status, given the observed transition counts.

    `transitions` has at most one row per status pair, so the absorbing Markov chain is solved on the driver.
    """
    size = len(ORDER_STATUSES)
    states = (*ORDER_STATUSES, *_TERMINAL_STATUSES.values())
    counts = np.zeros((size, len(states)), dtype=np.int64)
    for row in transitions.collect():
        counts[states.index(row.status), states.index(row.target)] = row.moves
    totals = counts.sum(axis=1)
    transition_matrix = counts / np.maximum(totals, 1)[:, None]
    transient_matrix = transition_matrix[:, :size]
    direct_win = transition_matrix[:, states.index("won")]
    # A closed cycle of statuses would make the system singular, so mask statuses that cannot reach won.
    can_win = (
        np.linalg.matrix_power(np.eye(size) + transient_matrix, size) @ direct_win > 0
    )
    win_probs = (
        np.linalg.solve(
            np.eye(size) - transient_matrix * can_win[:, None], direct_win
        ).clip(0, 1)
        * can_win
    )
    rows = list(zip(ORDER_STATUSES, totals.tolist(), win_probs.tolist(), strict=True))
    return create_literal_df(
        transitions.sparkSession, rows, "status string, moves bigint, win_chance double"
    )


def compute_weighted_open_value(
    staging: Staging, win_probs: DataFrame, rules: DealRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate `open_deals`, `open_value` and the probability-weighted `expected_value` by `order_month`.

    Uses the same deals and integer-rounded values as the export. `unvalued` counts deals with a null value, and
    undated deals are grouped under a null month. `win_probs` is the output of `compute_win_probabilities`.
    """
    open_orders = staging.orders.filter(
        deal_status(F.col("status"), rules.statuses) == "open"
    )
    by_status = (
        build_deal_details(
            staging._replace(orders=open_orders), replace(rules, methods=())
        )
        .withColumn("value", round_to_int64(F.col("deal_value")))
        .groupBy(month_start("order_date").alias("order_month"), "status")
        .agg(
            F.count("*").alias("deals"),
            F.count("value").alias("valued"),
            F.zeroifnull(F.sum("value")).alias("value"),
        )
    )
    return (
        by_status.join(win_probs, "status", "left")
        .groupBy("order_month")
        .agg(
            F.sum("deals").alias("open_deals"),
            F.sum(F.col("deals") - F.col("valued")).alias("unvalued"),
            F.sum("value").alias("open_value"),
            F.sum(F.col("value") * F.zeroifnull("win_chance")).alias("expected_value"),
        )
    )


def forecast_daily_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the number of new deals for each of the next 28 days, to plan the publishing load."""
    return forecast_daily_orders(read_table(spark, data_dir, "stg_orders"))


def status_win_chances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the win probability of each order status, for weighting open deals."""
    return compute_win_probabilities(
        count_status_transitions(read_table(spark, data_dir, "order_updates"))
    )


def expected_open_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the expected value of open deals by month, weighted by the win probability of each status."""
    return compute_weighted_open_value(
        read_staging(spark, data_dir), status_win_chances(spark, data_dir)
    )
