"""Logistic regression model that predicts whether an order is won or returned.

Features cover the amount paid, the payment method mix and the customer's historical win rate.
"""

from datetime import date
from math import log
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.functions.deals import PAYMENT_METHODS, method_columns
from dealflow.operators.skew import salted_join
from dealflow.plans.marts import aggregate_payments
from dealflow.session import cached, create_literal_df
from dealflow.sources.inputs import read_table
from dealflow.sources.scratch import materialize
from dealflow.sources.warehouse import Warehouse

DEFAULT_CUTOFF = date(2024, 7, 1)

# Smooth each customer's win rate with this many orders at the base rate, so a short history has little effect.
_PRIOR_ORDERS = 10
_L2_PENALTY = 1e-3
# Gradients are summed in nondeterministic order. Rounding to this many digits makes the weights reproducible.
_WEIGHT_DIGITS = 5


class WinModel(NamedTuple):
    """A fitted model: the training win rate, the weights, and per-customer `closed` and `wins` counts."""

    base_rate: float
    intercept: float
    weights: list[float]
    records: DataFrame

    @classmethod
    def train(cls, closed_orders: DataFrame, warehouse: Warehouse) -> "WinModel":
        """Fit on closed orders from `build_order_facts` and save the model to `win_model` and `win_model_customers`."""
        labelled_orders = closed_orders.withColumn(
            "won", (F.col("status") == "completed").cast("int")
        )
        customer_stats = warehouse.table("win_model_customers").replace(
            labelled_orders.groupBy("customer_id").agg(
                F.count("*").alias("closed"), F.sum("won").alias("wins")
            )
        )
        num_orders, num_wins = customer_stats.agg(
            F.zeroifnull(F.sum("closed")), F.zeroifnull(F.sum("wins"))
        ).first()
        base_rate = (num_wins + 1) / (num_orders + 2)
        if 0 < num_wins < num_orders:
            intercept, *weights = _fit(labelled_orders, customer_stats, base_rate)
        else:
            intercept = log(base_rate / (1 - base_rate))
            weights = [0.0] * len(_build_features(base_rate))
        parameters = (base_rate, intercept, weights)
        schema = "base_rate double, intercept double, weights array<double>"
        warehouse.table("win_model").replace(
            create_literal_df(warehouse.spark, [parameters], schema)
        )
        return cls(*parameters, customer_stats)

    @classmethod
    def load(cls, warehouse: Warehouse) -> "WinModel":
        """Load the most recently trained model from the warehouse."""
        return cls(
            *warehouse.table("win_model").read().first(),
            warehouse.table("win_model_customers").read()
        )

    def score(self, facts: DataFrame) -> DataFrame:
        """Predict `win_chance` for each row from `build_order_facts`, ignoring its status."""
        terms = (
            weight * feature
            for weight, feature in zip(
                self.weights, _build_features(self.base_rate), strict=True
            )
        )
        probability = 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))
        return salted_join(facts, self.records, "customer_id").select(
            "order_id", probability.alias("win_chance")
        )


def build_order_facts(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return orders that have a date and a unique order id, joined to their payment totals."""
    first_values = (
        F.first(name).alias(name) for name in ("customer_id", "order_date", "status")
    )
    unique_orders = (
        orders.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count("*").alias("rows"), *first_values)
        .filter((F.col("rows") == 1) & F.col("order_date").isNotNull())
    )
    return unique_orders.drop("rows").join(
        aggregate_payments(payments, PAYMENT_METHODS), "order_id", "left"
    )


def _fit(
    labelled_orders: DataFrame, customer_stats: DataFrame, base_rate: float
) -> list[float]:
    """Fit the logistic regression and return the intercept followed by the weights."""
    # Leave each order's own outcome out of its customer's counts to prevent target leakage.
    leave_one_out = salted_join(
        labelled_orders, customer_stats, "customer_id"
    ).withColumns({"closed": F.col("closed") - 1, "wins": F.col("wins") - F.col("won")})
    with cached(
        leave_one_out.select(
            F.array(*_build_features(base_rate)).alias("features"), "won"
        )
    ) as examples:
        training_df = examples.withColumn("features", array_to_vector("features"))
        model = LogisticRegression(labelCol="won", regParam=_L2_PENALTY, tol=1e-4).fit(
            training_df
        )
    return [
        round(float(weight), _WEIGHT_DIGITS)
        for weight in (model.intercept, *model.coefficients)
    ]


def _build_features(base_rate: float) -> list[Column]:
    amount_paid = F.greatest(F.col("amount").cast("double"), F.lit(0.0))
    method_shares = (
        F.try_divide(F.col(name).cast("double"), amount_paid)
        for name in method_columns()
    )
    smoothed_win_rate = (F.zeroifnull("wins") + _PRIOR_ORDERS * base_rate) / (
        F.zeroifnull("closed") + _PRIOR_ORDERS
    )
    return [
        F.log1p(amount_paid),
        (amount_paid == 0).cast("double"),
        *(
            F.least(F.greatest(share, F.lit(0.0)), F.lit(1.0))
            for share in method_shares
        ),
        F.log(smoothed_win_rate / (1 - smoothed_win_rate)),
    ]


def predict_deal_wins(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train on closed orders dated before `cutoff` and score all orders dated on or after it."""
    orders, payments = (
        read_table(spark, data_dir, name) for name in ("stg_orders", "stg_payments")
    )
    facts = materialize(build_order_facts(orders, payments))
    is_before_cutoff = F.col("order_date") < cutoff
    closed_orders = facts.filter(
        is_before_cutoff & F.col("status").isin("completed", "returned")
    )
    return WinModel.train(closed_orders, Warehouse(spark, warehouse)).score(
        facts.filter(~is_before_cutoff)
    )
