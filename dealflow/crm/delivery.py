"""Send one CRM request per row and persist the responses.

Spark may evaluate a lazy plan multiple times, and a request cannot be undone. Rows are therefore first
written to an outbox, where each is assigned an idempotency key, and then sent in waves (batches) whose
responses are also persisted. Invalid input fails before any request is sent, and reading the outcomes
triggers no requests. A failed task or interrupted job replays at most one wave, with the same keys:
delivery is at-least-once, and exactly-once if the service honours idempotency keys.
"""

import logging
from collections.abc import Iterator
from functools import partial
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from dealflow.crm.client import DEALS_PATH, Connection, CrmClient
from dealflow.crm.tokens import OAuthTokens, with_fixed_token
from dealflow.functions.deals import build_payload
from dealflow.functions.json_fields import with_json_fields
from dealflow.sources.scratch import materialize
from dealflow.sources.warehouse import PartitionedTable, Table, Warehouse

logger = logging.getLogger(__name__)

_REQUEST_COLUMNS = ["_method", "_path", "_body", "_key"]
_RESPONSE_SCHEMA = pa.schema(
    {"http_status": pa.int32(), "response": pa.string(), "attempts": pa.int32()}
)

# `monotonically_increasing_id` stores the row number within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 2**33


def worker_count(spark: SparkSession, client: CrmClient) -> int:
    """Return the maximum number of tasks that may send requests concurrently."""
    return client.workers or spark.sparkContext.defaultParallelism


def idempotency_key() -> Column:
    """Return the idempotency key expression for an outbox row."""
    return F.concat_ws("-", "delivery_id", "request_no")


def with_created_id(responses_df: DataFrame, column_name: str) -> DataFrame:
    """Add the CRM-assigned deal ID parsed from `response`, or null if the response contains none."""
    parsed_df = with_json_fields(
        responses_df, "_answer", F.col("response"), "data struct<id: bigint>"
    )
    return parsed_df.withColumn(column_name, F.col("_answer.data.id")).drop("_answer")


def delivery_tables(warehouse: Warehouse, name: str) -> tuple[PartitionedTable, Table]:
    """Return the outbox and outcomes tables for the given delivery name."""
    return warehouse.partitioned_table(f"{name}_outbox", "wave"), warehouse.table(
        f"{name}_outcomes"
    )


def outcome_schema(input_schema: StructType) -> StructType:
    """Return the input schema extended with the delivery and response columns."""
    queued_schema = (
        StructType([*input_schema])
        .add("delivery_id", "string")
        .add("request_no", "long")
    )
    return _with_response_fields(queued_schema).add("ok", "boolean")


class Delivery:
    """Deliver rows to the CRM, queuing them in `NAME_outbox` and recording the results in `NAME_outcomes`."""

    def __init__(self, warehouse: Warehouse, name: str, client: CrmClient):
        self.outbox, self.outcomes = delivery_tables(warehouse, name)
        self.client = client
        self.workers = worker_count(warehouse.spark, client)

    def send(
        self,
        df: DataFrame,
        *,
        label: str | None = None,
        body: Column | None = None,
        update_id: Column | None = None,
        delete_id: Column | None = None,
        in_order: tuple[str, str] | None = None,
    ) -> DataFrame:
        """Create one deal per row, append the results to the outcomes table and return them.

        Each outcome is the input row plus `delivery_id`, `request_no`, `http_status`, `response`, `attempts`
        and `ok`. Rejected requests are recorded as outcomes and do not abort the delivery.

        label: identifies this delivery. Calling again with the same label resumes it, or sends nothing if it
            is complete. If omitted, an interrupted delivery of the same rows is resumed, or a new one starts.
        body: the request body. Defaults to a JSON object with title, status and value.
        update_id: where non-null, the deal with this ID is updated instead.
        delete_id: the deal with this ID is deleted instead. Rows where it is null are skipped.
        in_order: a grouping column and a 1-based sequence column. Rows within a group are sent sequentially
            in that order, and only different groups run in parallel.
        """
        df = df if delete_id is None else df.where(delete_id.isNotNull())
        label = label or self.label_for(df)
        queued_df = self.enqueue(df, label, in_order)
        request = dict(
            zip(
                _REQUEST_COLUMNS,
                (
                    *_build_request_columns(body, update_id, delete_id),
                    idempotency_key(),
                ),
                strict=True,
            )
        )
        partition_paths = self.outbox.partition_folders(label)
        label_glob = label + "{,.wave-*}"
        completed_labels = self.outcomes.labels(label_glob)

        def iter_pending_waves() -> Iterator[tuple[DataFrame, str]]:
            # The last wave uses the delivery's own label, which serves as the completion marker.
            wave_labels = [
                *(f"{label}.wave-{wave}" for wave in range(len(partition_paths) - 1)),
                label,
            ]
            for wave, wave_label in enumerate(wave_labels):
                if wave_label not in completed_labels:
                    wave_df = (
                        queued_df.sparkSession.read.schema(queued_df.schema).parquet(
                            partition_paths[wave]
                        )
                        if partition_paths
                        else queued_df
                    )
                    yield self._outcomes(
                        wave_df.drop("wave"), request, in_order
                    ), wave_label
                    logger.info(
                        "%s: wave %d of %d is stored",
                        self.outcomes.name,
                        wave + 1,
                        len(wave_labels),
                    )

        self.outcomes.append_each(iter_pending_waves())
        return self.outcomes.read_labelled(
            label_glob,
            _with_response_fields(queued_df.drop("wave").schema).add("ok", "boolean"),
        )

    def interrupted(self) -> list[str]:
        """Return the labels of deliveries that were queued but not completed."""
        return sorted(self.outbox.labels() - self.outcomes.labels())

    def label_for(self, df: DataFrame) -> str:
        """Return the label of an interrupted delivery with identical rows, or a new label if none matches."""
        for label in self.interrupted():
            if _fingerprint(
                self.outbox.read_labelled(label, df.schema)
            ) == _fingerprint(df):
                return label
        return uuid4().hex

    def enqueue(
        self, df: DataFrame, label: str, in_order: tuple[str, str] | None = None
    ) -> DataFrame:
        """Write rows to the outbox with their idempotency keys and wave numbers, and return the stored rows.

        The write is skipped if the label is already queued.
        """
        partitioned_df = df if in_order else df.repartition(self.workers)
        row_index = (
            F.col(in_order[1]) - 1
            if in_order
            else F.col("request_no") % _IDS_PER_PARTITION
        )
        id_columns = {
            "delivery_id": F.lit(uuid4().hex),
            "request_no": F.monotonically_increasing_id(),
        }
        outbox_df = partitioned_df.withColumns(id_columns).withColumn(
            "wave", F.floor(row_index / self.client.wave_size)
        )
        return self.outbox.append(outbox_df, label)

    def _outcomes(
        self,
        pending_df: DataFrame,
        request: dict[str, Column],
        in_order: tuple[str, str] | None,
    ) -> DataFrame:
        """Return the outcomes for one wave, retrying 401 responses once if OAuth token refresh is enabled.

        Tokens are refreshed on the driver rather than in each task, so there is one refresh per expiry and
        later waves reuse the new token.
        """
        token_provider = self.client.tokens
        send_requests = partial(self._answers, request=request, in_order=in_order)
        if not (isinstance(token_provider, OAuthTokens) and self.client.renew_tokens):
            return send_requests(pending_df, self.client)
        token = token_provider(None)
        is_unauthorized = F.col("http_status").eqNullSafe(401)
        initial_df = materialize(
            send_requests(pending_df, with_fixed_token(self.client, token))
        )
        if initial_df.where(is_unauthorized).isEmpty():
            return initial_df
        unauthorized_df = initial_df.where(is_unauthorized).select(
            *pending_df.columns, F.col("attempts").alias("_earlier")
        )
        retried_df = send_requests(
            unauthorized_df, with_fixed_token(self.client, token_provider(token))
        )
        retried_df = retried_df.withColumn(
            "attempts", F.col("attempts") + F.col("_earlier")
        ).drop("_earlier")
        return initial_df.where(~is_unauthorized).unionByName(retried_df)

    def _answers(
        self,
        pending_df: DataFrame,
        client: CrmClient,
        request: dict[str, Column],
        in_order: tuple[str, str] | None,
    ) -> DataFrame:
        requests_df = pending_df.withColumns(request)
        if in_order:
            requests_df = requests_df.repartition(
                self.workers, in_order[0]
            ).sortWithinPartitions(*in_order)
        else:
            requests_df = requests_df.coalesce(self.workers)
        responses_df = requests_df.mapInArrow(
            partial(_send_batches, client, self.workers),
            _with_response_fields(pending_df.schema),
        )
        return responses_df.withColumn(
            "ok", F.col("http_status").isin(*client.success_codes).eqNullSafe(True)
        )


def _build_request_columns(
    body: Column | None, update_id: Column | None, delete_id: Column | None
) -> tuple[Column, Column, Column]:
    """Build the HTTP method, path and body expressions for each row's request."""

    def build_path(deal_id: Column) -> Column:
        return F.concat_ws("/", F.lit(DEALS_PATH), deal_id.cast("string"))

    if delete_id is not None:
        return F.lit("DELETE"), build_path(delete_id), F.lit(None).cast("string")
    deal_id = F.lit(None) if update_id is None else update_id
    return (
        F.when(deal_id.isNull(), "POST").otherwise("PATCH"),
        build_path(deal_id),
        build_payload() if body is None else body,
    )


def _with_response_fields(schema: StructType) -> StructType:
    return StructType([*schema, *from_arrow_schema(_RESPONSE_SCHEMA)])


def _fingerprint(df: DataFrame) -> Row:
    return df.agg(
        F.count("*"), F.sum(F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38,0)"))
    ).first()


def _send_batches(
    client: CrmClient, workers: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    connection = Connection(client, workers)
    for batch in batches:
        responses = []
        request_arrays = (
            batch[name].to_numpy(zero_copy_only=False) for name in _REQUEST_COLUMNS
        )
        for method, path, body, key in zip(*request_arrays, strict=True):
            response, attempts = connection.request(
                method, path, body=body, idempotency_key=key
            )
            responses.append((response.status, response.body, attempts))
        passthrough_batch = batch.drop_columns(_REQUEST_COLUMNS)
        response_arrays = pa.array(responses, pa.struct(_RESPONSE_SCHEMA)).flatten()
        yield pa.record_batch(
            passthrough_batch.columns + response_arrays,
            passthrough_batch.schema.names + _RESPONSE_SCHEMA.names,
        )
