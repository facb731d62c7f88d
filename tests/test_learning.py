"""Validate fitted models against NumPy reference results and held-out data."""

from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from itertools import groupby, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from dealflow.functions.deals import ORDER_STATUSES
from dealflow.plans import forecasts, segments, win_model
from dealflow.plans.marts_sql import DEAL_MART_SQL, ORDERS_MART_SQL
from dealflow.session import create_literal_df
from dealflow.sources.inputs import read_staging
from tests.comparing import assert_matches_sql, assert_same_rows, run_sql
from tests.tables import generate_edge_case_tables, write_tables

OPEN_DEALS_SQL = f"SELECT status, round(deal_value)::BIGINT AS value FROM ({DEAL_MART_SQL}) WHERE deal_status = 'open'"

SCORED_ORDERS_SQL = f"""
SELECT order_id, status, coalesce(amount, 0)::DOUBLE AS paid FROM ({ORDERS_MART_SQL}) WHERE order_id IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY order_id) = 1 AND order_date >= DATE '2024-07-01'
"""

CUSTOMER_MEASURES_SQL = f"""
SELECT customer_id, ((SELECT max(order_date) FROM stg_orders) - max(order_date))::INT AS recency_days,
    count(*) AS order_rows, coalesce(sum(amount), 0) AS total_amount
FROM ({ORDERS_MART_SQL}) SEMI JOIN stg_customers USING (customer_id) WHERE order_date IS NOT NULL GROUP BY 1
"""


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_forecast_matches_least_squares_fit(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    counts = Counter(
        filter(
            None, run_sql(data_dir, "SELECT order_date FROM stg_orders")[0].to_pylist()
        )
    )
    n_train = (max(counts) - min(counts)).days + 1
    days = [min(counts) + timedelta(days=n) for n in range(n_train + 28)]
    design = np.array([[n, *np.eye(7)[day.weekday()]] for n, day in enumerate(days)])
    weights, (rss,), *_ = np.linalg.lstsq(
        design[:n_train], [counts[day] for day in days[:n_train]], rcond=None
    )

    forecast_pdf = (
        forecasts.forecast_daily_deals(spark, data_dir)
        .orderBy("forecast_date")
        .toPandas()
    )
    assert list(forecast_pdf.forecast_date) == days[n_train:]
    assert np.allclose(
        forecast_pdf.expected_deals, design[n_train:] @ weights, rtol=1e-9
    )
    assert np.allclose(forecast_pdf.fit_error, np.sqrt(rss / n_train), rtol=1e-9)


@pytest.mark.parametrize(
    ("days", "forecasts_made"), [([], 0), ([1, 13], 0), ([1, 14], 28)]
)
def test_forecast_requires_two_weeks_of_history(spark, days, forecasts_made):
    orders_df = create_literal_df(
        spark, [(date(1969, 12, day),) for day in days], "order_date date"
    )
    assert forecasts.forecast_daily_orders(orders_df).dropna().count() == forecasts_made


def test_win_probabilities_match_fixed_point_iteration(spark, odd_dir, as_if_large):
    valid_updates = [
        row
        for row in generate_edge_case_tables()["order_updates"]
        if not row[5] and row[4] in ORDER_STATUSES
    ]
    transitions = {status: [] for status in ORDER_STATUSES}
    for _, history in groupby(
        sorted(valid_updates, key=lambda row: (row[1], row[6], row[0])),
        lambda row: row[1],
    ):
        path = [status for status, _ in groupby(row[4] for row in history)]
        for status, target in pairwise(
            path + {"completed": ["won"], "returned": ["lost"]}.get(path[-1], [])
        ):
            transitions[status].append(target)
    win_probs = Counter(won=1.0)
    for _ in range(3000):
        for status, targets in transitions.items():
            win_probs[status] = sum(win_probs[target] for target in targets) / len(
                targets
            )
    expected = [
        (status, len(targets), round(win_probs[status], 9))
        for status, targets in transitions.items()
    ]
    assert_same_rows(forecasts.status_win_chances(spark, odd_dir), expected)


def test_statuses_in_closed_cycle_have_zero_win_probability(spark):
    transitions = [
        ("placed", "shipped", 3),
        ("shipped", "placed", 2),
        ("completed", "won", 3),
        ("completed", "placed", 1),
    ]
    win_probs_df = forecasts.compute_win_probabilities(
        create_literal_df(
            spark, transitions, "status string, target string, moves bigint"
        )
    )
    assert_same_rows(win_probs_df.where("win_chance != 0"), [("completed", 4, 0.75)])
    assert win_probs_df.count() == 5


def test_open_value_is_weighted_by_status_win_probability(spark, tmp_path):
    march, april = date(2024, 3, 1), date(2024, 4, 1)
    orders = [
        (1, 1, date(2024, 3, 31), "placed"),
        *[(2, None, march, "return_pending")] * 2,
        (3, 1, march, "completed"),
        (4, 1, march, "Placed"),
        (None, 1, april, "placed"),
        (5, 1, None, "shipped"),
    ]
    payments = [
        (n, order_id, "coupon", 10, None, march)
        for n, order_id in enumerate([1, 1, 2, 3, 4, 5, None])
    ]
    payments.append((9, 5, "coupon", Decimal("0.25"), None, march))
    data_dir = write_tables(
        tmp_path,
        stg_customers=[(1, "Ann", "Ash")] * 2,
        stg_orders=orders,
        stg_payments=payments,
    )
    win_probs_df = create_literal_df(
        spark,
        [("placed", 0.75), ("return_pending", 0.25)],
        "status string, win_chance double",
    )
    result_df = forecasts.compute_weighted_open_value(
        read_staging(spark, data_dir), win_probs_df
    )
    assert_same_rows(
        result_df,
        [(march, 4, 0, 120, 70.0), (april, 2, 2, 0, 0.0), (None, 2, 0, 42, 0.0)],
    )


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_expected_open_value_reconciles_with_open_deals(
    spark, request, tables, as_if_large
):
    data_dir = request.getfixturevalue(tables)
    win_probs = {
        row.status: row.win_chance
        for row in forecasts.status_win_chances(spark, data_dir).collect()
    }
    deals = run_sql(data_dir, OPEN_DEALS_SQL).to_pylist()
    monthly_totals = forecasts.expected_open_value(spark, data_dir).collect()
    assert sum(month.open_deals for month in monthly_totals) == len(deals)
    assert sum(month.unvalued for month in monthly_totals) == sum(
        deal["value"] is None for deal in deals
    )
    assert sum(month.open_value for month in monthly_totals) == sum(
        deal["value"] or 0 for deal in deals
    )
    expected = sum((deal["value"] or 0) * win_probs[deal["status"]] for deal in deals)
    assert sum(month.expected_value for month in monthly_totals) == pytest.approx(
        expected
    )


def compute_roc_auc(scores, labels) -> float:
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def test_win_model_is_calibrated_beats_amount_baseline_and_reloads(
    spark, larger_sample_dir, warehouse
):
    scores_df = win_model.predict_deal_wins(spark, larger_sample_dir, warehouse.root)
    orders_pdf = (
        run_sql(larger_sample_dir, SCORED_ORDERS_SQL)
        .to_pandas()
        .merge(scores_df.toPandas(), validate="1:1")
    )
    closed_pdf = orders_pdf[orders_pdf.status.isin(["completed", "returned"])]
    is_won = closed_pdf.status == "completed"
    assert len(closed_pdf) > 1000
    assert closed_pdf.win_chance.mean() == pytest.approx(is_won.mean(), abs=0.05)
    assert compute_roc_auc(closed_pdf.win_chance, is_won) > compute_roc_auc(
        -closed_pdf.paid, is_won
    )

    staging = read_staging(spark, larger_sample_dir)
    holdout_df = win_model.build_order_facts(staging.orders, staging.payments).where(
        "order_date >= '2024-07-01'"
    )
    assert_same_rows(win_model.WinModel.load(warehouse).score(holdout_df), scores_df)


def test_scored_order_statuses_do_not_leak_into_predictions(spark, odd_dir, tmp_path):
    tables = generate_edge_case_tables()
    cutoff = win_model.DEFAULT_CUTOFF
    masked_orders = [
        (*row[:3], None) if row[2] and row[2] >= cutoff else row
        for row in tables["stg_orders"]
    ]
    masked_dir = write_tables(
        tmp_path, stg_orders=masked_orders, stg_payments=tables["stg_payments"]
    )
    scores_df = win_model.predict_deal_wins(spark, odd_dir)
    assert_same_rows(win_model.predict_deal_wins(spark, masked_dir), scores_df)
    valid_df = scores_df.where(F.col("win_chance").between(0, 1)).select("order_id")
    assert_matches_sql(valid_df, odd_dir, f"SELECT order_id FROM ({SCORED_ORDERS_SQL})")


@pytest.mark.parametrize(
    ("earlier", "chance"), [([], 0.5), (["completed", "completed"], 0.75)]
)
def test_scores_orders_with_empty_or_single_class_training_data(
    spark, tmp_path, earlier, chance
):
    orders = [(n, 1, date(2024, 1, 1), status) for n, status in enumerate(earlier)]
    data_dir = write_tables(
        tmp_path,
        stg_orders=[*orders, (9, None, date(2024, 7, 1), None)],
        stg_payments=[],
    )
    assert_same_rows(win_model.predict_deal_wins(spark, data_dir), [(9, chance)])


def test_segments_are_compact_and_reproducible_from_stored_centroids(
    spark, larger_sample_dir, warehouse
):
    segmented_df = segments.segment_customers(spark, larger_sample_dir, warehouse.root)
    customers_pdf = segmented_df.orderBy("total_amount", "customer_id").toPandas()
    points = np.log1p(
        customers_pdf[list(segments.FEATURE_COLUMNS)].to_numpy(float).clip(0)
    )
    points /= points.std(axis=0)
    clusters = [points[customers_pdf.segment == segment] for segment in range(5)]

    def compute_inertia(groups):
        return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)

    assert all(len(cluster) for cluster in clusters)
    nearest_cluster = np.argmin(
        [((points - cluster.mean(axis=0)) ** 2).sum(axis=1) for cluster in clusters],
        axis=0,
    )
    assert (nearest_cluster == customers_pdf.segment).mean() >= 0.97
    assert compute_inertia(clusters) < compute_inertia(np.array_split(points, 5))
    centroids_df = warehouse.table("customer_segments").read()
    assert_same_rows(
        segments.assign_segments(segmented_df.drop("segment"), centroids_df),
        segmented_df,
    )


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_every_customer_with_a_dated_order_gets_a_segment(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    segmented_df = segments.segment_customers(spark, data_dir).where(
        F.col("segment").between(0, 4)
    )
    assert_matches_sql(segmented_df.drop("segment"), data_dir, CUSTOMER_MEASURES_SQL)


def test_segments_are_independent_of_partitioning(spark, sample_dir):
    features_df = segments.build_customer_features(read_staging(spark, sample_dir))
    single_partition_fit, multi_partition_fit = (
        segments.fit_segments(features_df.repartition(n)) for n in (1, 5)
    )
    assert_same_rows(
        segments.assign_segments(features_df, single_partition_fit),
        segments.assign_segments(features_df, multi_partition_fit),
    )


def test_six_customers_with_skewed_amounts_fill_all_five_segments(spark):
    rows = [(0, 1, amount) for amount in (0, 1, 2, 30, 10**5, 10**18)]
    features_df = create_literal_df(
        spark, rows, "recency_days int, order_rows bigint, total_amount bigint"
    )
    segmented_df = segments.assign_segments(
        features_df, segments.fit_segments(features_df)
    )
    assert {row.segment for row in segmented_df.collect()} == set(range(5))


@pytest.mark.parametrize("kinds", [1, 2, 5])
def test_customers_with_identical_features_share_a_segment(spark, kinds):
    features_df = spark.range(20).selectExpr(
        "3 AS recency_days", f"id % {kinds} AS order_rows", "-1 AS total_amount"
    )
    segmented_df = segments.assign_segments(
        features_df, segments.fit_segments(features_df)
    )
    assert_same_rows(
        segmented_df.select("order_rows", "segment").distinct(),
        [(n, n) for n in range(kinds)],
    )


def test_closely_spaced_points_fill_five_compact_segments(spark):
    amounts = [base + cents / 100 for base in (500, 5000) for cents in range(100)]
    rows = [(0, 1, amount) for amount in amounts]
    features_df = create_literal_df(
        spark, rows, "recency_days int, order_rows bigint, total_amount double"
    )
    customers_pdf = segments.assign_segments(
        features_df, segments.fit_segments(features_df)
    ).toPandas()
    points = np.log1p(customers_pdf.total_amount)
    assert set(customers_pdf.segment) == set(range(5))
    nearest_cluster = np.argmin(
        [
            abs(points - centroid)
            for centroid in points.groupby(customers_pdf.segment).mean()
        ],
        axis=0,
    )
    assert (nearest_cluster == customers_pdf.segment).mean() >= 0.97
