"""Load the shop's raw customer, order and payment CSV files into staging tables."""

from collections import defaultdict
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dealflow.functions.csv_fields import split_record
from dealflow.functions.deals import MONEY
from dealflow.functions.evaluation import prevent_filter_pushdown
from dealflow.functions.text import is_blank
from dealflow.session import run_concurrently
from dealflow.sources.csv_lines import read_lines, cast_fields
from dealflow.sources.inputs import SCHEMAS, Staging
from dealflow.sources.scratch import materialize
from dealflow.sources.warehouse import Warehouse

FILE_SCHEMAS = {
    "customers": SCHEMAS["stg_customers"],
    "orders": SCHEMAS["stg_orders"],
    "payments": f"order_id bigint, payment_method string, amount {MONEY}",
}

_QUARANTINE_TABLE = "shop_quarantine"


class ShopLoad(NamedTuple):
    """The tables written by one load. Every row includes its source `file_name`."""

    staging: Staging
    quarantine: DataFrame

    def all_lines(self) -> DataFrame:
        """Return the union of loaded and rejected lines, filling missing columns with nulls."""
        lines = self.staging.stacked().unionByName(
            self.quarantine, allowMissingColumns=True
        )
        return lines.select("file_name", *lines.drop("file_name").columns)


def read_shop_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read every line in a directory into the `file_name`, `line` and `entity` columns.

    The entity comes from the `entity=NAME` directory, or else is inferred from the file name, as in
    `raw_orders.csv`. It is `unknown` if the name matches no entity and `ambiguous` if it matches several.
    """
    matches = F.concat_ws(
        " ",
        *(
            F.when(F.col("file_name").contains(entity), entity)
            for entity in FILE_SCHEMAS
        ),
    )
    inferred_entity = (
        F.when(matches == "", "unknown")
        .when(matches.contains(" "), "ambiguous")
        .otherwise(matches)
    )
    lines = read_lines(spark, input_dir, labels=["entity"])
    return lines.withColumn(
        "entity", prevent_filter_pushdown(F.coalesce("entity", inferred_entity))
    )


def load_shop_lines(lines: DataFrame, warehouse: Warehouse) -> ShopLoad:
    """Parse the lines and replace the three staging tables and `shop_quarantine`.

    Blank lines and headers are skipped. Lines that don't match their entity's schema, or have an unrecognized
    entity, are quarantined with their raw text. The input is read and parsed only once.
    """
    schemas = {
        entity: StructType.fromDDL(FILE_SCHEMAS[entity]) for entity in Staging._fields
    }
    routed = materialize(_route_records(lines, schemas), partition_by="target")
    columns = {f"stg_{entity}": schema.names for entity, schema in schemas.items()}
    columns[_QUARANTINE_TABLE] = ["entity", "rejected_line"]
    tables = {
        name: routed.filter(F.col("target") == name).select("file_name", *cols)
        for name, cols in columns.items()
    }
    *staged, quarantine = run_concurrently(
        warehouse.spark,
        *(partial(warehouse.table(name).replace, df) for name, df in tables.items()),
    )
    return ShopLoad(Staging(*staged), quarantine)


def _route_records(lines: DataFrame, schemas: dict[str, StructType]) -> DataFrame:
    """Parse lines into records with the columns of all entities, and assign each a `target` table."""
    values_by_column = defaultdict(list)
    targets = []
    is_header = F.lit(False)
    for entity, schema in schemas.items():
        matches_entity = F.col("entity") == entity
        values, well_formed = cast_fields(F.col("fields"), schema)
        for name, value in values.items():
            values_by_column[name].append(F.when(matches_entity, value))
        targets.append(F.when(matches_entity & well_formed, f"stg_{entity}"))
        is_header |= (F.col("line") == ",".join(schema.names)) & matches_entity
    return (
        lines.filter(~is_blank("line") & ~is_header)
        .withColumn("fields", split_record(F.col("line")))
        .withColumns(
            {name: F.coalesce(*values) for name, values in values_by_column.items()}
        )
        .withColumn("target", F.coalesce(*targets, F.lit(_QUARANTINE_TABLE)))
        .withColumn(
            "rejected_line", F.when(F.col("target") == _QUARANTINE_TABLE, F.col("line"))
        )
        .drop("fields", "line")
    )
