"""Line-by-line CSV parsing, so that a malformed line cannot corrupt adjacent records."""

import logging
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructType

from dealflow.functions.csv_fields import split_record, typed
from dealflow.functions.evaluation import prevent_filter_pushdown
from dealflow.sources.scratch import resolve_hadoop_path
from dealflow.sources.warehouse import Table

logger = logging.getLogger(__name__)

# Spark's placeholder for an empty value in a partition directory name.
_DEFAULT_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_SCHEME_AND_HOST = "^[^:/]+:(//[^/]*)?"


def read_lines(
    spark: SparkSession,
    path: str,
    stream_reader: DataStreamReader | None = None,
    labels: Sequence[str] = (),
) -> DataFrame:
    """Read a file or directory tree into `file_name` and `line` columns, in batch or through `stream_reader`.

    `file_name` is the path relative to the directory. A large file may also be delivered as parts in a
    `file_name=NAME` directory. Each entry in `labels` adds a column from `LABEL=VALUE` partition directories,
    null for files outside them. For a warehouse table, such as the export, only the current version is read.

    Spark cannot read hidden files, whose names start with `_` or a dot. A non-empty hidden file is an error in
    batch mode. Streaming reads only log a warning, since in-progress uploads use such names.
    """
    table = Table(spark, path)
    roots = table.folders() if not stream_reader and table.was_begun() else [path]
    if hidden := [file for root in roots for file in _find_hidden_files(spark, root)]:
        message = f"{len(hidden)} files, such as {hidden[0]}, cannot be read while a name begins with _ or a dot"
        if not stream_reader:
            raise ValueError(message)
        logger.warning(message)
    text_df = (stream_reader or spark.read).text(
        path if stream_reader else roots, recursiveFileLookup=True
    )
    fs, root = resolve_hadoop_path(spark, roots[0])
    prefix_length = len(fs.makeQualified(root).toUri().getRawPath().rstrip("/"))
    relative_path = F.substr(
        F.regexp_replace("_metadata.file_path", _SCHEME_AND_HOST, ""),
        F.lit(prefix_length + 2),
    )
    default_name = (
        relative_path if fs.isDirectory(root) else F.col("_metadata.file_name")
    )
    file_name = F.coalesce(_label("file_name"), _percent_decode(default_name))
    partition_cols = (_label(label).alias(label) for label in labels)
    return text_df.select(
        file_name.alias("file_name"), *partition_cols, F.col("value").alias("line")
    )


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse `line` into the schema's columns and add a `well_formed` flag.

    A line is well-formed if it is an RFC 4180 record with exactly these fields, each empty or strictly valid
    for its type. Empty fields become null and nothing is trimmed. Field values are undefined for malformed lines.
    """
    columns, well_formed = cast_fields(F.col("_fields"), schema)
    parsed = lines.withColumn("_fields", split_record(F.col("line"))).withColumns(
        columns
    )
    return parsed.withColumn("well_formed", prevent_filter_pushdown(well_formed)).drop(
        "_fields"
    )


def cast_fields(fields: Column, schema: StructType) -> tuple[dict[str, Column], Column]:
    """Return typed columns for a split record and a well-formedness check. Add the columns before using the check."""
    well_formed = fields.isNotNull() & (F.size(fields) == len(schema))
    columns = {}
    for index, field in enumerate(schema):
        raw_value = F.get(fields, index)
        columns[field.name] = typed(raw_value, field.dataType)
        if not isinstance(field.dataType, StringType):
            well_formed &= F.col(field.name).isNotNull() | (raw_value == "")
    return columns, well_formed


def _label(name: str) -> Column:
    """Extract the innermost `name=VALUE` partition value, undoing both URL encoding and partition escaping."""
    path = F.col("_metadata.file_path")
    prefix = f"/{name}="
    encoded = F.substring_index(F.substring_index(path, prefix, -1), "/", 1)
    decoded = F.when(
        path.contains("%"), _percent_decode(_percent_decode(encoded))
    ).otherwise(encoded)
    return F.when(path.contains(f"{prefix}{_DEFAULT_PARTITION_VALUE}/"), "").when(
        path.contains(prefix), decoded
    )


def _percent_decode(text: Column) -> Column:
    return F.when(
        text.contains("%"), F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    ).otherwise(text)


def _find_hidden_files(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield non-empty files that Spark would skip. Fetches only hidden entries, one directory level at a time."""
    fs, _ = resolve_hadoop_path(spark, path)

    def glob_status(pattern: str) -> Sequence:
        return fs.globStatus(resolve_hadoop_path(spark, pattern)[1]) or []

    level_glob = path.rstrip("/")
    hidden_roots = [
        entry
        for entry in glob_status(level_glob)
        if entry.isFile() and entry.getPath().getName().startswith(("_", "."))
    ]
    yield from (entry.getPath().toString() for entry in hidden_roots)
    while len(glob_status(f"{level_glob}/*")):
        for entry in glob_status(f"{level_glob}/[_.]*"):
            entry_path = entry.getPath()
            if (
                entry_path.getName() != "_SUCCESS"
                and fs.getContentSummary(entry_path).getLength()
            ):
                yield entry_path.toString()
        level_glob += "/*"
