"""Deal export files: headerless CSV of title, status and integer value, one deal per record."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dealflow.functions.deals import DEAL_FIELDS, as_int32
from dealflow.functions.text import is_blank
from dealflow.operators.skew import num_shuffle_partitions
from dealflow.sources.csv_lines import parse_lines
from dealflow.sources.scratch import materialize
from dealflow.sources.warehouse import SUCCESS_MARKER_OPTIONS, Table, Warehouse

DEAL_RECORD_SCHEMA = (
    StructType().add("title", "string").add("status", "string").add("value", "integer")
)

# RFC 4180 escapes quotes by doubling them, whereas Spark defaults to a backslash.
_CSV_OPTIONS = {"escape": '"', "lineSep": "\n"}
# Readers strip a file's leading BOM. Making it the comment character forces quoting of titles that start with one.
_QUOTE_LEADING_BOM_OPTIONS = {"comment": "\ufeff"}

# Spark pads part file numbers to five digits, so more files would not sort correctly by name.
_MAX_FILES = 100_000
_MAX_RECORDS_PER_FILE = 10_000_000


def parse_deal_lines(lines: DataFrame) -> DataFrame:
    """Parse deal export lines, adding `title`, `status`, `value` and `well_formed`."""
    return parse_lines(lines, DEAL_RECORD_SCHEMA)


def get_well_formed_deals(lines: DataFrame) -> DataFrame:
    """Return the well-formed lines with parsed deal fields in place of the raw text."""
    return parse_deal_lines(lines).filter("well_formed").drop("line", "well_formed")


def get_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the non-blank lines that fail to parse as a deal."""
    return (
        parse_deal_lines(lines)
        .filter(~F.col("well_formed") & ~is_blank("line"))
        .select(*lines.columns)
    )


def sort_for_export(deals: DataFrame) -> DataFrame:
    """Sort deals globally by order id, then by the deal fields, with nulls last."""
    sort_keys = [F.asc_nulls_last(name) for name in ("order_id", *DEAL_FIELDS)]
    # Using the source partition id as the last range key lets a long run of identical deals span several files.
    return (
        deals.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(*sort_keys, "_source")
        .drop("_source")
        .sortWithinPartitions(*sort_keys)
    )


class DealExport(Table):
    """A CSV export of deals that is replaced atomically on each write. File names sort in record order."""

    def __init__(self, warehouse: Warehouse, name: str = "deal_export"):
        super().__init__(warehouse.spark, warehouse.path(name))

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "DealExport":
        """Return the export whose versions are stored under `path`."""
        parent, separator, name = path.rstrip("/").rpartition("/")
        return cls(Warehouse(spark, parent + separator or "."), name)

    def write(self, deals: DataFrame) -> DataFrame:
        """Export deals sorted by `order_id`, which is required in the input but isn't written."""
        if num_shuffle_partitions(self.spark) > _MAX_FILES:
            raise ValueError(f"an export needs at most {_MAX_FILES} shuffle partitions")
        export_df = deals.select("order_id", *DEAL_FIELDS).withColumn(
            "value", as_int32(F.col("value"))
        )
        return self.replace(sort_for_export(export_df).select(*DEAL_FIELDS))

    def folder(self) -> str:
        """Return the directory containing the current export's files."""
        return self.folders()[-1]

    def read_numbered(self) -> DataFrame:
        """Read the records with a 1-based `record_no` that runs across the files in name order."""
        # Each file is read in order by a single task, so its records get consecutive ids without being shuffled.
        position_cols = {
            "file": F.col("_metadata.file_name"),
            "read_no": F.monotonically_increasing_id(),
        }
        records = materialize(self.read().withColumns(position_cols))
        file_stats = records.groupBy("file").agg(
            F.count("*").alias("records"), F.max("read_no").alias("last")
        )
        offsets = file_stats.select(
            "file",
            (F.sum("records").over(Window.orderBy("file")) - F.col("last")).alias(
                "shift"
            ),
        )
        record_no = (F.col("read_no") + F.col("shift")).alias("record_no")
        return records.join(F.broadcast(offsets), "file").select(
            record_no, *DEAL_FIELDS
        )

    def _save(self, df: DataFrame, path: str) -> None:
        writer = df.write.options(
            maxRecordsPerFile=_MAX_RECORDS_PER_FILE,
            **SUCCESS_MARKER_OPTIONS,
            **_CSV_OPTIONS,
        )
        writer.options(
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            **_QUOTE_LEADING_BOM_OPTIONS,
        ).csv(path)

    def _load(self, paths: list[str], schema: StructType | None = None) -> DataFrame:
        return self.spark.read.options(**_CSV_OPTIONS).csv(
            paths, DEAL_RECORD_SCHEMA, multiLine=True, mode="FAILFAST"
        )
