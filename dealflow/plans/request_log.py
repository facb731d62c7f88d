"""Reports on the request log from previous loads.

The log may contain duplicate rows, so each request id is counted once. Only an HTTP 200 response counts as
a success, and a null status indicates a timeout.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.crm.delivery import with_created_id
from dealflow.functions.dates import shift_timestamp, utc_date
from dealflow.functions.json_fields import with_json_fields
from dealflow.operators.quantiles import exact_percentiles
from dealflow.operators.sequences import OrderedGroups
from dealflow.operators.skew import salted_join, with_match_flag
from dealflow.sources.deal_files import get_well_formed_deals
from dealflow.sources.inputs import read_table
from dealflow.sources.warehouse import Warehouse

_SEND_ORDER = ("sent_at", "request_id")


def summarize_runs(log: DataFrame) -> DataFrame:
    """Summarize requests, token renewals, line outcomes and latency per run. A line's last request sets its outcome."""
    requests = log.select(
        *_SEND_ORDER, "run_id", "line_id", "attempt", _is_successful().alias("ok")
    ).distinct()
    line_stats = requests.groupBy("run_id", "line_id").agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("attempt") > 1).alias("renewals"),
        F.min("sent_at").alias("first_sent_at"),
        F.max(F.struct(*_SEND_ORDER, "ok")).alias("last"),
    )
    run_stats = line_stats.groupBy("run_id").agg(
        F.sum("requests").alias("requests"),
        F.sum("renewals").alias("renewals"),
        F.count("*").alias("lines_sent"),
        F.count_if("last.ok").alias("loaded"),
        F.count_if(~F.col("last.ok")).alias("failed"),
        F.min("first_sent_at").alias("first_sent_at"),
        F.max("last.sent_at").alias("last_sent_at"),
    )
    durations = log.select("request_id", "run_id", "duration_ms").distinct()
    percentiles = {"median_ms": 50, "p95_ms": 95}
    return run_stats.join(
        exact_percentiles(durations, ["run_id"], "duration_ms", percentiles, log),
        "run_id",
        "left",
    )


def summarize_failure_reasons(log: DataFrame) -> DataFrame:
    """Group failed requests by status and error message, counting the affected lines that were never loaded."""
    failed_requests = log.filter(~_is_successful())
    line_failures = (
        with_json_fields(failed_requests, "answer", F.col("response"), "error string")
        .select(
            *_SEND_ORDER,
            "line_id",
            "http_status",
            F.col("answer.error").alias("reason")
        )
        .distinct()
        .groupBy("line_id", "reason", "http_status")
        .agg(
            F.count("*").alias("requests"),
            F.min("sent_at").alias("first"),
            F.max("sent_at").alias("last"),
        )
    )
    return (
        with_match_flag(
            line_failures,
            log.filter(F.col("http_status") == 200),
            "line_id",
            "loaded",
            skew_of=failed_requests,
        )
        .groupBy("http_status", "reason")
        .agg(
            F.sum("requests").alias("requests"),
            F.count("*").alias("lines_hit"),
            F.count_if(~F.col("loaded")).alias("lines_never_loaded"),
            F.min("first").alias("first_at"),
            F.max("last").alias("last_at"),
        )
    )


def link_deals_to_lines(log: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each request that created a deal, with its line, file, deal id and per-line sequence number."""
    create_log = log.filter(_is_deal_created())
    requests = (
        with_created_id(create_log, "deal_id")
        .select(*_SEND_ORDER, "line_id", "deal_id")
        .distinct()
    )
    joined = salted_join(
        requests, lines.select("line_id", "file_name"), "line_id", skew_of=create_log
    )
    numbered = OrderedGroups(create_log, ["line_id"], _SEND_ORDER).annotate(
        joined, running_sum={"copy_no": F.lit(1)}, total={"copies": F.lit(1)}
    )
    count_cols = (F.col(name).cast("int") for name in ("copy_no", "copies"))
    return numbered.select("request_id", "line_id", "file_name", "deal_id", *count_cols)


def compute_file_coverage(lines: DataFrame, log: DataFrame) -> DataFrame:
    """Count the `deals` in each deal file and how many are `loaded`, `failed` or `never_sent`.

    Unlike `summarize_runs`, this aggregates across all runs and includes lines that were never sent.
    `surplus` counts the duplicate deals created from a line, excluding the first.
    """
    outcomes = (
        log.select("request_id", "line_id", "http_status")
        .distinct()
        .groupBy("line_id")
        .agg(
            F.bool_or(_is_successful()).alias("ok"),
            F.count_if(_is_deal_created()).alias("created"),
        )
    )
    return (
        get_well_formed_deals(lines)
        .join(outcomes, "line_id", "left")
        .groupBy("file_name")
        .agg(
            F.count("*").alias("deals"),
            F.count_if("ok").alias("loaded"),
            F.count_if(~F.col("ok")).alias("failed"),
            F.count_if(F.col("ok").isNull()).alias("never_sent"),
            F.sum(F.greatest(F.col("created") - 1, F.lit(0))).alias("surplus"),
        )
    )


def detect_outages(log: DataFrame, min_failures: int = 5) -> DataFrame:
    """Find streaks of at least `min_failures` consecutive 429s, 5xx responses or timeouts within a run."""
    status = F.col("http_status")
    is_served = status.isNotNull() & (status != 429) & (status < 500)
    requests = log.select("run_id", *_SEND_ORDER, "http_status").distinct()
    running_counts = OrderedGroups(log, ["run_id"], _SEND_ORDER).annotate(
        requests, running_sum={"served_so_far": is_served.cast("int")}
    )
    # Gaps and islands: a failure streak and the served request that ends it share a count of prior served requests.
    streak_id = F.col("served_so_far") - is_served.cast("int")
    return (
        running_counts.groupBy("run_id", streak_id.alias("stretch"))
        .agg(
            F.min(F.struct(*_SEND_ORDER)).alias("first"),
            F.count_if(~is_served).alias("requests"),
            F.count_if(status.isNull()).alias("timeouts"),
            F.max(F.when(is_served, F.col("sent_at"))).alias("recovered_at"),
        )
        .filter(F.col("requests") >= min_failures)
        .select(
            "run_id",
            F.col("first.request_id").alias("first_request_id"),
            F.col("first.sent_at").alias("started_at"),
            "requests",
            "timeouts",
            "recovered_at",
        )
    )


def compute_peak_rates(
    log: DataFrame, span: timedelta = timedelta(seconds=10)
) -> DataFrame:
    """Return each UTC day's peak request count in a sliding window of length `span`, and when it first occurred.

    Each request emits +1 when sent and -1 one `span` later, so the window count is a running sum and the cost
    doesn't grow with the request rate. A request whose window crosses midnight emits events for both days.
    """
    if not timedelta(0) < span <= timedelta(days=1):
        raise ValueError("the span must be positive and at most a day")
    sent_at = F.col("sent_at")
    expires_at = shift_timestamp(sent_at, span)
    events = F.array(
        F.struct(sent_at.alias("at"), F.lit(1).alias("step")),
        F.struct(expires_at.alias("at"), F.lit(-1).alias("step")),
    )
    is_request = (F.col("step") == 1) & (F.col("sent_on") == utc_date(sent_at))
    deltas_by_timestamp = (
        log.select(*_SEND_ORDER, "http_status")
        .distinct()
        .withColumn(
            "sent_on",
            F.explode(
                F.array_distinct(F.array(utc_date(sent_at), utc_date(expires_at)))
            ),
        )
        .select("*", F.inline(events))
        .groupBy("sent_on", "at")
        .agg(
            F.sum("step").alias("change"),
            F.count_if(is_request).alias("requests"),
            F.count_if(is_request & (F.col("http_status") == 429)).alias("throttled"),
        )
    )
    daily_groups = OrderedGroups(
        log.select(utc_date(sent_at).alias("sent_on"), sent_at.alias("at")),
        ["sent_on"],
        ["at"],
    )
    return (
        daily_groups.annotate(
            deltas_by_timestamp, running_sum={"load": F.col("change")}
        )
        .filter(F.col("requests") > 0)
        .groupBy("sent_on")
        .agg(
            F.sum("requests").alias("requests"),
            F.sum("throttled").alias("throttled"),
            F.max("load").alias("peak_requests"),
            F.min_by("at", F.struct(-F.col("load"), "at")).alias("peak_at"),
        )
    )


def _is_successful() -> Column:
    return F.col("http_status").eqNullSafe(200)


def _is_deal_created() -> Column:
    """Match requests that created a deal, including HTTP 201 responses, which the loader treats as failures."""
    return F.col("http_status").isin(200, 201)


def publish_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each load: lines loaded and failed, token renewals and response times."""
    return summarize_runs(read_table(spark, data_dir, "publish_log"))


def publish_failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why requests failed and which failures left lines unloaded."""
    return summarize_failure_reasons(read_table(spark, data_dir, "publish_log"))


def created_deal_ids(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write the line-to-deal mapping to the `deal_links` table, exposing lines that were sent more than once."""
    log, lines = (
        read_table(spark, data_dir, name) for name in ("publish_log", "deal_lines")
    )
    return (
        Warehouse(spark, warehouse)
        .table("deal_links")
        .replace(link_deals_to_lines(log, lines))
    )


def file_load_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which deal files were loaded into the CRM fully, partially, more than once or not at all."""
    lines, log = (
        read_table(spark, data_dir, name) for name in ("deal_lines", "publish_log")
    )
    return compute_file_coverage(lines, log)


def publish_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of sustained throttling, server errors or timeouts within each load."""
    return detect_outages(read_table(spark, data_dir, "publish_log"))


def publish_peak_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's peak 10-second request count across all loads, to size publishing to the CRM's rate limit."""
    return compute_peak_rates(read_table(spark, data_dir, "publish_log"))
