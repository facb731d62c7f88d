"""Spark data source for CRM deals, for use with `spark.read.format` and `df.write.format`.

    crm = register_crm_source(spark, client)
    spark.read.format(crm).load(listings="1,2", parameters="status=won")

Read options: `listings`, the listing ids to read in parallel, by default the account's single listing;
`page_size`; and `parameters`, a query string added to every request. Pass a schema to the reader to select
other string and integer fields.

The writer expects prepared requests, which `write_deals` builds from any DataFrame. Its `on_rejection` option is
`fail` (after attempting all rows) or `ignore`. To persist every response, use `dealflow.crm.delivery` instead.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import parse_qsl
from uuid import uuid4

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from dealflow.crm.client import DEALS_PATH, Connection, CrmClient, CrmError
from dealflow.crm.delivery import Delivery, idempotency_key, worker_count
from dealflow.crm.paging import DEAL_COLUMNS, paginate_deals
from dealflow.crm.tokens import for_long_tasks
from dealflow.functions.deals import build_payload
from dealflow.session import settings
from dealflow.sources.scratch import materialize
from dealflow.sources.warehouse import Warehouse

_REQUEST_COLUMNS = ["body", "idempotency_key"]


def register_crm_source(spark: SparkSession, client: CrmClient) -> str:
    """Register a data source that uses `client`, and return its format name.

    The registered class captures the client, because options would be exposed in query plans and logs.
    """
    format_name = f"crm_{uuid4().hex}"
    client, workers = for_long_tasks(client), worker_count(spark, client)

    class CrmDeals(DataSource):
        @classmethod
        def name(cls) -> str:
            return format_name

        def schema(self) -> str:
            return DEAL_COLUMNS

        def reader(self, schema) -> DataSourceReader:
            reader_cls = (
                FilteringDealReader
                if self.options.get("push_filters") == "true"
                else DealReader
            )
            return reader_cls(client, workers, schema, self.options)

        def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
            if overwrite:
                raise ValueError("deals can only be appended to the CRM")
            if schema.names != _REQUEST_COLUMNS:
                raise ValueError(
                    f"the writer takes the columns {_REQUEST_COLUMNS}; write_deals makes them"
                )
            return DealWriter(
                client, workers, self.options.get("on_rejection", "fail") == "fail"
            )

    spark.dataSource.register(CrmDeals)
    return format_name


def read_deals(
    spark: SparkSession,
    client: CrmClient,
    where: Column | str = "true",
    listings: Sequence[int] = (),
    page_size: int = 500,
    columns: str = DEAL_COLUMNS,
) -> DataFrame:
    """Return the deals matching `where`. Equality filters are pushed down to the API and Spark applies the rest.

    Deals are fetched once, eagerly, and the call fails if a listing is incomplete. With
    `paging.SNAPSHOT_COLUMNS`, the result can serve as the snapshot for the jobs in `plans.syncing`.
    """
    options = {
        "listings": ",".join(map(str, listings)),
        "page_size": page_size,
        "push_filters": True,
    }
    with settings(spark, {"spark.sql.python.filterPushdown.enabled": True}):
        deals = (
            spark.read.format(register_crm_source(spark, client))
            .schema(columns)
            .load(**options)
        )
        return materialize(deals.filter(where))


def write_deals(
    deals: DataFrame,
    client: CrmClient,
    warehouse: Warehouse,
    run_id: str | None = None,
    on_rejection: str = "fail",
) -> None:
    """Create one deal per row, sending every column as a field. Tasks are capped at the client's worker count.

    Idempotency keys are persisted in `sink_outbox`, so task retries reuse them. Retrying a failed call with the
    same rows or `run_id` also reuses them. Rerunning a `run_id` that already succeeded is a no-op.
    """
    delivery = Delivery(warehouse, "sink", client)
    label = run_id or delivery.label_for(deals)
    if delivery.outcomes.has(label):
        return
    queued_df = delivery.enqueue(deals, label)
    requests_df = queued_df.select(
        build_payload(deals.columns), idempotency_key()
    ).toDF(*_REQUEST_COLUMNS)
    writer = requests_df.coalesce(delivery.workers).write.format(
        register_crm_source(warehouse.spark, client)
    )
    writer.mode("append").save(on_rejection=on_rejection)
    delivery.outcomes.append(queued_df.groupBy("delivery_id").count(), label)


class DealReader(DataSourceReader):
    """Partitions the listings across at most `workers` tasks, each of which paginates independently."""

    def __init__(
        self,
        client: CrmClient,
        workers: int,
        schema: StructType,
        options: Mapping[str, str],
    ):
        self.client = client
        self.schema = schema
        self.listings = (
            options["listings"].split(",") if options.get("listings") else [None]
        )
        self.workers = min(workers, len(self.listings))
        self.parameters = dict(
            parse_qsl(options.get("parameters", "")),
            limit=options.get("page_size", "500"),
        )

    def partitions(self) -> list[InputPartition]:
        return [
            InputPartition(self.listings[start :: self.workers])
            for start in range(self.workers)
        ]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        connection = Connection(self.client, self.workers)
        for listing_id in partition.value:
            id_filter = {} if listing_id is None else {"listing_id": listing_id}
            for deals in paginate_deals(
                connection,
                {**id_filter, **self.parameters},
                self.client.pages,
                self.schema,
            ):
                yield from deals


class FilteringDealReader(DealReader):
    """Pushes equality filters down to the API as query parameters.

    Spark reuses a reader and its pushed filters for later queries on the same `load()`, which
    would then miss rows. Only `read_deals` uses this reader, and only for a single query.
    """

    def pushFilters(self, filters: list[Filter]) -> list[Filter]:
        """Push down equality filters. Return all filters for Spark to reapply, in case the API matches more loosely."""
        for condition in filters:
            if isinstance(condition, EqualTo):
                self.parameters[
                    self.client.pages.remote_name(condition.attribute[0])
                ] = condition.value
        return filters


@dataclass
class RejectionCount(WriterCommitMessage):
    """Commit message with the number of deals the CRM rejected in one task."""

    count: int


class DealWriter(DataSourceArrowWriter):
    """Posts each `body` with its `idempotency_key`."""

    def __init__(self, client: CrmClient, workers: int, fail_on_rejection: bool):
        self.client = client
        self.workers = workers
        self.fail_on_rejection = fail_on_rejection

    def write(self, iterator: Iterator[pa.RecordBatch]) -> RejectionCount:
        if TaskContext.get().partitionId() >= self.workers:
            raise CrmError(
                f"more than {self.workers} partitions would overrun the request budget"
            )
        connection = Connection(self.client, self.workers)
        rejected_count = 0
        for batch in iterator:
            for body, key in zip(
                *(batch[name].to_pylist() for name in _REQUEST_COLUMNS), strict=True
            ):
                response, _ = connection.request(
                    "POST", DEALS_PATH, body=body, idempotency_key=key
                )
                rejected_count += response.status not in self.client.success_codes
        return RejectionCount(rejected_count)

    def commit(self, messages: list[RejectionCount]) -> None:
        rejected_count = sum(message.count for message in messages)
        if rejected_count and self.fail_on_rejection:
            raise CrmError(
                f"the CRM rejected {rejected_count} deals and accepted the others"
            )
