"""Fetch deals from multiple CRM accounts in parallel."""

from collections.abc import Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from dealflow.crm.client import Connection, CrmClient
from dealflow.crm.delivery import worker_count
from dealflow.crm.paging import DEAL_COLUMNS, IncompleteListingError, paginate_deals
from dealflow.crm.tokens import for_long_tasks
from dealflow.operators.skew import salted_join
from dealflow.sources.scratch import materialize
from dealflow.sources.warehouse import Warehouse

_DEALS_PER_BATCH = 4096
_FETCHED_TABLE = "fetched_deals"


def list_deals(
    listings: DataFrame,
    client: CrmClient,
    warehouse: Warehouse,
    columns: str = DEAL_COLUMNS,
) -> DataFrame:
    """Return the deals for each `listing_id`, with `complete`, `page_no` and the fields in the `columns` DDL string.

    An incomplete listing produces one row with `complete` false and no deals, so partial results are never
    mistaken for complete ones. All fetched rows and failure reasons are persisted in `fetched_deals`;
    reading the result makes no requests.
    """
    fetched_df = warehouse.table(_FETCHED_TABLE).replace(
        _fetch_deals(listings, client, columns)
    )
    failed_df = materialize(
        fetched_df.where(F.col("failure").isNotNull()).select("listing_id")
    )
    return (
        salted_join(fetched_df, failed_df, "listing_id", "left_anti")
        .select(
            "listing_id",
            F.lit(True).alias("complete"),
            "page_no",
            *StructType.fromDDL(columns).names,
        )
        .unionByName(
            failed_df.withColumn("complete", F.lit(False)), allowMissingColumns=True
        )
    )


def list_all_deals(
    listings: DataFrame, client: CrmClient, warehouse: Warehouse, columns: str
) -> DataFrame:
    """Return one row of `columns` per `deal_id` across listings that cover one CRM. Raises if any is incomplete.

    A deal that moves during pagination can appear on two pages. Deduplication keeps the row from the later page.
    """
    observation = Observation()
    is_missing_id = F.col("deal_id").isNull()
    observed_df = _fetch_deals(listings, client, columns).observe(
        observation, F.count_if(is_missing_id).alias("without_id")
    )
    fetched_df = warehouse.table(_FETCHED_TABLE).replace(observed_df)
    if observation.get["without_id"]:
        invalid_row = (
            fetched_df.where(is_missing_id).select("listing_id", "failure").first()
        )
        raise IncompleteListingError(
            f"listing {invalid_row.listing_id}: {invalid_row.failure or 'a deal has no id'}"
        )
    dedup_window = Window.partitionBy("deal_id").orderBy(
        F.desc("page_no"), *fetched_df.columns
    )
    ranked_df = fetched_df.withColumn("_sighting", F.row_number().over(dedup_window))
    return ranked_df.where("_sighting = 1").select(*StructType.fromDDL(columns).names)


def _fetch_deals(listings: DataFrame, client: CrmClient, columns: str) -> DataFrame:
    """Return the deals from all pages. An incomplete listing ends with a row that has a `failure` and no deal.

    Every action on the result calls the CRM again, so it must be materialized before use.
    """
    workers = worker_count(listings.sparkSession, client)
    deal_schema = StructType.fromDDL(columns)
    schema = StructType.fromDDL("listing_id bigint, page_no int, failure string").add(
        "deal", deal_schema
    )
    listing_ids_df = (
        listings.select("listing_id")
        .distinct()
        .repartitionByRange(workers, "listing_id")
    )
    fetch = partial(_fetch_listings, for_long_tasks(client), workers, schema)
    fetched_df = listing_ids_df.sortWithinPartitions("listing_id").mapInArrow(
        fetch, schema
    )
    return fetched_df.select("listing_id", "page_no", "failure", "deal.*")


def _fetch_listings(
    client: CrmClient,
    workers: int,
    schema: StructType,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    connection = Connection(client, workers)

    def fetch_rows(listing_id: int) -> Iterator[tuple]:
        pages = paginate_deals(
            connection,
            {"listing_id": listing_id},
            client.pages,
            schema["deal"].dataType,
        )
        try:
            for page_no, deals in enumerate(pages, start=1):
                yield from ((listing_id, page_no, None, deal) for deal in deals)
        except IncompleteListingError as error:
            yield listing_id, None, str(error), None

    rows = (
        row
        for batch in batches
        for listing_id in batch["listing_id"].to_pylist()
        for row in fetch_rows(listing_id)
    )
    while chunk := list(islice(rows, _DEALS_PER_BATCH)):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, to_arrow_type(schema)))
