"""Read and write WARC archives of web pages using a DataFrame of payload chunks.

Each payload is represented as a sequence of `(record_id, chunk_no, data)` rows rather than a single value. The
reader and writer stream these chunks and compute the digest incrementally, so a task only holds a few chunks
in memory regardless of record size. Identical payloads are deduplicated by digest alone.

Input pages have an integer `page_id`, a `url` and `html`; other columns are ignored. A null `html` becomes an
empty payload, a null `url` is written as `about:blank`, and a null ID is omitted from the record. Every row
produces a record, including duplicates. Empty input produces a folder with no archives.

Tasks access the folder through `pyarrow.fs`, so it can be on HDFS, S3, GCS or a mount shared by all executors.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import partial
from itertools import chain, count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.functions.evaluation import prevent_filter_pushdown
from dealflow.llm.batches import arrow_schema, batch_rows, iter_rows
from dealflow.llm.columns import null_to_empty
from dealflow.llm.warc_format import create_archive, read_archive, write_record
from dealflow.operators.skew import salted_join
from dealflow.sources.scratch import resolve_hadoop_path, materialize

CHUNK_BYTES = 64 << 10

_INDEX_SCHEMA = "record_id string, archive string, offset bigint, length bigint"
_CHUNK_SCHEMA = (
    "archive string, record_id string, chunk_no int, is_last boolean, data binary, bytes_so_far bigint, "
    "sha1_so_far string, headers map<string, string>, http_head binary"
)
_HEADER_CHUNK = -1


@dataclass(frozen=True)
class ArchiveOptions:
    """Writer options: capture timestamp, archive rollover size and gzip compression level."""

    captured_at: datetime = field(default_factory=lambda: datetime.now(timezone.utc))
    archive_bytes: int = 1 << 30
    compression_level: int = 1


def write_pages(
    pages_df: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    chunk_bytes: int = CHUNK_BYTES,
    options: ArchiveOptions | None = None,
) -> DataFrame:
    """Archive the pages in a new or empty folder and return the index from `write_archives`."""
    records_df = plan_records(pages_df, min_revisit_bytes)
    chunks_df = chunk_payloads(pages_df, chunk_bytes)
    return write_archives(
        records_df, _deduplicate_chunks(chunks_df, records_df), folder, options
    )


def plan_records(pages_df: DataFrame, min_revisit_bytes: int = 1000) -> DataFrame:
    """Return `record_id`, `page_id`, `url`, `payload_bytes`, `payload_digest` and `refers_to` for each row.

    Among identical payloads of at least `min_revisit_bytes`, the page with the highest ID stores the payload
    and the others refer to its record. Null IDs sort lowest, and ties are broken by record ID.
    Exact duplicate rows share a `twin_id`, which is the record ID of the first occurrence.
    """
    captures_df = materialize(
        _build_captures(pages_df)
        .drop("payload")
        .withColumn("row_id", F.monotonically_increasing_id())
    )

    def aggregate_duplicates(df: DataFrame, key: str, agg_expr: Column) -> DataFrame:
        return materialize(
            df.groupBy(key)
            .agg(agg_expr, F.count("*").alias("rows"))
            .filter("rows > 1")
            .drop("rows")
        )

    eligible_df = captures_df.filter(F.col("payload_bytes") >= min_revisit_bytes)
    canonical_df = aggregate_duplicates(
        eligible_df,
        "payload_digest",
        F.max(F.struct("page_id", "record_id"))["record_id"].alias("holder"),
    )
    duplicates_df = aggregate_duplicates(
        captures_df, "record_id", F.min("row_id").alias("first")
    )
    unique_id = F.when(
        F.col("row_id") > F.col("first"), _uuid("record_id", "row_id")
    ).otherwise(F.col("record_id"))
    records_df = salted_join(
        salted_join(captures_df, canonical_df, "payload_digest"),
        duplicates_df,
        "record_id",
        skew_of=captures_df,
    ).select(
        unique_id.alias("record_id"),
        *captures_df.drop("record_id", "row_id").columns,
        F.nullif("holder", unique_id).alias("refers_to"),
        F.when(F.col("first").isNotNull(), F.col("record_id")).alias("twin_id"),
    )
    return materialize(records_df)


def chunk_payloads(pages_df: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split UTF-8 payloads into `(record_id, chunk_no, data)` rows. An empty payload produces one empty chunk."""
    payloads_df = _build_captures(pages_df).select(
        "record_id", prevent_filter_pushdown(F.col("payload")).alias("bytes")
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.length("bytes"), F.lit(1)), F.lit(chunk_bytes)
    )
    chunks = F.transform(starts, lambda start: F.substring("bytes", start, chunk_bytes))
    return payloads_df.select(
        "record_id", F.posexplode(chunks).alias("chunk_no", "data")
    )


def write_archives(
    records_df: DataFrame,
    chunks_df: DataFrame,
    folder: str,
    options: ArchiveOptions | None = None,
) -> DataFrame:
    """Write records and their chunks, returning an index of each record's `archive`, `offset` and `length`.

    Payloads are shuffled once and partitioned evenly by record. Retried tasks overwrite the same files.
    """
    fs, path = resolve_hadoop_path(records_df.sparkSession, folder)
    if fs.exists(path) and fs.listStatusIterator(path).hasNext():
        raise FileExistsError(f"{folder} is not empty")
    fs.mkdirs(path)
    uri = fs.makeQualified(path).toUri().toASCIIString()

    headers_df = records_df.select(
        "record_id",
        F.lit(_HEADER_CHUNK).alias("chunk_no"),
        F.struct("*").alias("record"),
    )
    combined_df = headers_df.unionByName(
        chunks_df.select("record_id", "chunk_no", "data"), allowMissingColumns=True
    )
    sorted_df = combined_df.repartition("record_id").sortWithinPartitions(
        "record_id", "chunk_no"
    )
    write_partition = partial(_write_partition, uri, options or ArchiveOptions())
    schema = arrow_schema(_INDEX_SCHEMA)
    return materialize(
        sorted_df.mapInArrow(
            lambda batches: batch_rows(write_partition(batches), schema, lambda _: 0),
            _INDEX_SCHEMA,
        )
    )


def read_chunks(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Recursively read all `.warc` and `.warc.gz` files in a folder as payload chunks.

    Each row contains `archive`, `record_id`, `chunk_no` and `data`, plus the payload's running `bytes_so_far`
    and `sha1_so_far`. The final chunk (`is_last`) also includes `http_head` and the WARC `headers`, with
    lowercase keys. Payloads are returned as stored, with any HTTP encoding intact. A corrupt archive fails the
    job with an error that identifies the file.
    """
    archives_df = spark.read.format("binaryFile").load(
        folder, recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    schema = arrow_schema(_CHUNK_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = chain.from_iterable(
            read_archive(row["file_path"], chunk_bytes) for row in iter_rows(batches)
        )
        return batch_rows(chunks, schema, lambda chunk: len(chunk["data"]))

    return archives_df.select("_metadata.file_path").mapInArrow(
        read_partition, _CHUNK_SCHEMA
    )


def list_captures(chunks_df: DataFrame) -> DataFrame:
    """Return `page_id`, `url`, `record_type`, `payload_bytes` and `payload_digest` for each response and revisit.

    Size and digest are computed from the stored payload. Revisits inherit both from the referenced response,
    whose page ID is returned in `refers_to`. These values are null if that response is missing from the input.
    """
    headers = F.col("headers")
    records_df = chunks_df.filter(
        F.col("is_last") & headers["warc-type"].isin("response", "revisit")
    ).select(
        headers["page-id"].try_cast("bigint").alias("page_id"),
        headers["warc-target-uri"].alias("url"),
        headers["warc-type"].alias("record_type"),
        F.coalesce(headers["warc-refers-to"], "record_id").alias("holder"),
        F.col("bytes_so_far").alias("payload_bytes"),
        F.col("sha1_so_far").alias("payload_digest"),
    )
    records_df = materialize(records_df)
    responses_df = records_df.filter(F.col("record_type") == "response")
    revisits_df = records_df.filter(F.col("record_type") == "revisit").drop(
        "payload_bytes", "payload_digest"
    )
    lookup_df = responses_df.select(
        "holder", "payload_bytes", "payload_digest", F.col("page_id").alias("refers_to")
    )
    return responses_df.unionByName(
        salted_join(revisits_df, lookup_df, "holder"), allowMissingColumns=True
    ).drop("holder")


def _build_captures(pages_df: DataFrame) -> DataFrame:
    """Build each page's payload and metadata. Record IDs are name-based UUIDs, so recomputation is deterministic."""
    payload = null_to_empty("html").cast("binary")
    payloads_df = pages_df.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        payload.alias("payload"),
        F.length(payload).cast("bigint").alias("payload_bytes"),
        F.sha1(payload).alias("payload_digest"),
    )
    return payloads_df.select(
        _uuid("page_id", "url", "payload_digest").alias("record_id"), "*"
    )


def _uuid(*columns: str) -> Column:
    digest = F.sha1(F.to_json(F.struct(*columns)))
    return F.regexp_replace(
        digest, "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*$", "<urn:uuid:$1-$2-5$3-8$4-$5>"
    )


def _deduplicate_chunks(chunks_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Deduplicate chunks from identical rows, which share an ID, and assign them to those rows' response records."""
    duplicates_df = records_df.filter(F.col("twin_id").isNotNull())
    if duplicates_df.isEmpty():
        return chunks_df
    shared_ids_df = duplicates_df.filter(F.col("twin_id") == F.col("record_id")).select(
        "record_id"
    )
    shared_chunks_df = salted_join(
        chunks_df, shared_ids_df, "record_id", "left_semi"
    ).distinct()
    responses_df = duplicates_df.filter(F.col("refers_to").isNull()).select(
        "record_id", "twin_id"
    )
    reassigned_df = salted_join(
        responses_df,
        shared_chunks_df.withColumnRenamed("record_id", "twin_id"),
        "twin_id",
        "inner",
    )
    return salted_join(chunks_df, shared_ids_df, "record_id", "left_anti").unionByName(
        reassigned_df.drop("twin_id")
    )


def _write_partition(
    folder: str, options: ArchiveOptions, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    warc_date = options.captured_at.astimezone(timezone.utc).strftime(
        "%Y-%m-%dT%H:%M:%SZ"
    )
    records = _with_payloads(iter_rows(batches))
    for archive_index, first_record in zip(count(), records):
        uri = f"{folder}/part-{TaskContext.get().partitionId():05}-{archive_index:04}.warc.gz"
        offset = 0
        with create_archive(uri) as stream:
            for record, payload in chain([first_record], records):
                length = write_record(
                    stream, record, payload, warc_date, options.compression_level
                )
                yield {
                    "record_id": record["record_id"],
                    "archive": uri,
                    "offset": offset,
                    "length": length,
                }
                offset += length
                if offset >= options.archive_bytes:
                    break


def _with_payloads(rows: Iterator[dict]) -> Iterator[tuple[dict, Iterator[bytes]]]:
    """Yield each record header with a lazy iterator over its chunks. Chunks without a header are skipped."""
    for _, record_rows in groupby(rows, itemgetter("record_id")):
        if record := next(record_rows)["record"]:
            yield record, (row["data"] for row in record_rows)
