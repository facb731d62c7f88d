"""Input tables and their declared schemas. Each is stored as `NAME.parquet`, either a file or a directory."""

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "stg_customers": "customer_id bigint, first_name string, last_name string",
    "stg_orders": "order_id bigint, customer_id bigint, order_date date, status string",
    "stg_payments": (
        "payment_id bigint, order_id bigint, payment_method string, amount decimal(18,2), "
        "paid_at timestamp, loaded_on date"
    ),
    "order_updates": (
        "update_id bigint, order_id bigint, customer_id bigint, order_date date, status string, "
        "is_deleted boolean, updated_at timestamp, loaded_on date"
    ),
    "shop_lines": "line_id bigint, file_name string, entity string, line string",
    "deal_lines": "line_id bigint, file_name string, export_date date, landed_at timestamp, line string",
    "crm_deals": "deal_id bigint, order_id bigint, title string, status string, value int, added_at timestamp",
    "deal_pages": (
        "page_id bigint, listing_id bigint, request_cursor string, fetched_at timestamp, "
        "http_status int, body string"
    ),
    "publish_log": (
        "request_id bigint, run_id bigint, line_id bigint, attempt int, sent_at timestamp, "
        "duration_ms int, http_status int, response string, logged_at timestamp"
    ),
}

# Update ids are assigned on arrival, so they only break ties between updates with the same timestamp.
UPDATE_ORDER = ("updated_at", "update_id")


class Staging(NamedTuple):
    """The three staging tables that the marts are built from."""

    customers: DataFrame
    orders: DataFrame
    payments: DataFrame

    def stacked(self) -> DataFrame:
        """Union the three tables, tagging each row with its `entity` and filling missing columns with null."""
        tagged_dfs = (
            df.select(F.lit(entity).alias("entity"), "*")
            for entity, df in self._asdict().items()
        )
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs
        )


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_staging(spark: SparkSession, data_dir: str) -> Staging:
    """Read the staged customers, orders and payments."""
    return Staging(
        *(read_table(spark, data_dir, f"stg_{entity}") for entity in Staging._fields)
    )
