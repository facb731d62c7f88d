"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.functions.deals import MONEY_TOTAL
from dealflow.plans.marts import aggregate_order_history, with_payments
from dealflow.session import cached, create_literal_df
from dealflow.sources.inputs import Staging, read_staging
from dealflow.sources.scratch import materialize
from dealflow.sources.warehouse import Warehouse

FEATURE_COLUMNS = ("recency_days", "order_rows", "total_amount")

_SEGMENT_SCHEMA = "segment int, centre array<double>, scaling array<double>"
_MIN_STDDEV = 1e-12
_POINTS_PER_TASK = 100_000
_MAX_REASSIGNED_FRACTION = 0.01
_MAX_REFINEMENT_ITERATIONS = 200


def build_customer_features(staging: Staging) -> DataFrame:
    """Build RFM features for known customers with a dated order. Recency is relative to the latest order overall."""
    dated_orders = staging.orders.select(
        "order_id", "customer_id", "order_date"
    ).dropna(subset="order_date")
    reference_day = dated_orders.agg(F.max(F.unix_date("order_date"))).first()[0] or 0
    customer_ids = staging.customers.select("customer_id").distinct()
    return (
        aggregate_order_history(with_payments(dated_orders, staging.payments))
        .join(customer_ids, "customer_id")
        .select(
            "customer_id",
            (reference_day - F.unix_date("most_recent_order")).alias("recency_days"),
            F.col("number_of_orders").alias("order_rows"),
            F.zeroifnull("total_order_amount").cast(MONEY_TOTAL).alias("total_amount"),
        )
    )


def fit_segments(features: DataFrame, k: int = 5) -> DataFrame:
    """Cluster customers with k-means and return one row per `segment`, numbered by ascending amount.

    The features are skewed and use different units, so they are log-transformed and scaled to unit variance
    by the `scaling` factors. `centre` holds the centroid in that transformed space.
    """
    stddevs = features.agg(
        *map(F.stddev_pop, _scale_features([1.0] * len(FEATURE_COLUMNS)))
    ).first()
    scale_factors = [
        1 / stddev if (stddev or 0) > _MIN_STDDEV else 0.0 for stddev in stddevs
    ]
    centroids = sorted(
        _fit_centroids(features, scale_factors, k), key=lambda centroid: centroid[::-1]
    )
    rows = [
        (segment, centroid, scale_factors) for segment, centroid in enumerate(centroids)
    ]
    return create_literal_df(features.sparkSession, rows, _SEGMENT_SCHEMA)


def assign_segments(features: DataFrame, segments: DataFrame) -> DataFrame:
    """Add the nearest centroid's `segment`. Collects `segments`, the small output of `fit_segments`."""
    rows = sorted(segments.collect())
    nearest = _find_nearest_centroid(
        _scale_features(rows[0].scaling), [row.centre for row in rows]
    )
    return features.withColumn("segment", nearest["segment"])


def _fit_centroids(
    features: DataFrame, scale_factors: list[float], k: int
) -> list[list[float]]:
    """Fit k-means on the distinct points, weighted by customer count.

    Points are partitioned and sorted by their unscaled values, which carry no rounding error from aggregation.
    This makes the seeded initialization independent of the input partitioning.
    """
    unscaled = F.array(*_scale_features([1.0] * len(FEATURE_COLUMNS)))
    scaled = F.array(*_scale_features(scale_factors))
    points = materialize(
        features.groupBy(unscaled.alias("unscaled"), scaled.alias("point")).count()
    )
    if (num_points := points.count()) <= k:
        return [row.point for row in points.collect()] or [[0.0] * len(FEATURE_COLUMNS)]
    partitioned = points.repartition(
        num_points // _POINTS_PER_TASK + 2, "unscaled"
    ).sortWithinPartitions("unscaled")
    with cached(
        partitioned.withColumn("features", array_to_vector("point"))
    ) as training_df:
        # Fitting fails if initialization finds fewer than `k` candidates. Each init step almost certainly adds one.
        model = KMeans(
            k=k, weightCol="count", initSteps=k, seed=0, maxIter=100, tol=5e-3
        ).fit(training_df)
        return _refine_centroids(
            training_df, [centroid.tolist() for centroid in model.clusterCenters()], k
        )


def _refine_centroids(
    points: DataFrame, centroids: list[list[float]], k: int
) -> list[list[float]]:
    """Run further k-means iterations until no segment is empty and almost no customers would be reassigned.

    `KMeans` stops once centroid movement is within tolerance, which is too early when points are tightly packed.
    """
    point = [F.col("point")[axis] for axis in range(len(FEATURE_COLUMNS))]
    weight = F.col("count")
    for _ in range(_MAX_REFINEMENT_ITERATIONS):
        nearest = _find_nearest_centroid(point, centroids)
        weighted_mean = F.array(
            *(F.sum(coordinate * weight) / F.sum(weight) for coordinate in point)
        )
        means = [
            centroid
            for _, centroid in sorted(
                points.groupBy(nearest["segment"]).agg(weighted_mean).collect()
            )
        ]
        if len(means) < k:
            means.append(
                points.agg(
                    F.max_by("point", F.struct(nearest["distance"], "point"))
                ).first()[0]
            )
        else:
            is_reassigned = (
                nearest["segment"] != _find_nearest_centroid(point, means)["segment"]
            ).cast("int")
            if (
                points.agg(F.sum(is_reassigned * weight) / F.sum(weight)).first()[0]
                <= _MAX_REASSIGNED_FRACTION
            ):
                break
        centroids = means
    return centroids


def _find_nearest_centroid(point: list[Column], centroids: list[list[float]]) -> Column:
    """Return a struct of the squared `distance` to the nearest centroid and its index as `segment`."""
    candidates = []
    for segment, centroid in enumerate(centroids):
        distance = sum((x - c) ** 2 for x, c in zip(point, centroid, strict=True))
        candidates.append(
            F.struct(distance.alias("distance"), F.lit(segment).alias("segment"))
        )
    return F.array_min(F.array(*candidates))


def _scale_features(scale_factors: list[float]) -> list[Column]:
    return [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0))) * factor
        for name, factor in zip(FEATURE_COLUMNS, scale_factors, strict=True)
    ]


def segment_customers(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Cluster customers into five segments and save the centroids and scale factors to `customer_segments`."""
    features = materialize(build_customer_features(read_staging(spark, data_dir)))
    segments = fit_segments(features)
    Warehouse(spark, warehouse).table("customer_segments").replace(segments.coalesce(1))
    return assign_segments(features, segments)
