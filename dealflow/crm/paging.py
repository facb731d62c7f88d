"""Cursor-based pagination. Each page holds the cursor for the next, so a listing is read by a single task."""

from collections.abc import Iterator, Mapping

from pyspark.sql.types import ArrayType, StructField, StructType

from dealflow.crm.client import DEALS_PATH, Connection, CrmError, PageFormat
from dealflow.functions.json_values import parse_object, make_converter

# The default listing schema, and the schema required to use a listing as a sync snapshot.
DEAL_COLUMNS = "deal_id bigint, title string, status string, value int"
SNAPSHOT_COLUMNS = (
    "deal_id bigint, order_id bigint, title string, status string, value int"
)


class IncompleteListingError(CrmError):
    """Raised when a listing cannot be read in full."""


def paginate_deals(
    connection: Connection,
    parameters: Mapping[str, object],
    page_format: PageFormat,
    schema: StructType,
) -> Iterator[list[tuple]]:
    """Yield each page's typed deals, sending `parameters` with every request. Raises if pagination can't complete."""
    remote_fields = [
        StructField(page_format.remote_name(field.name), field.dataType)
        for field in schema
    ]
    convert_deals = make_converter(ArrayType(StructType(remote_fields)))
    seen_cursors = set()
    page = _fetch_page(connection, parameters)
    yield convert_deals(_get_by_path(page, page_format.deals_path)) or []
    while isinstance(cursor := _get_by_path(page, page_format.cursor_path), str):
        if cursor in seen_cursors:
            raise IncompleteListingError("the cursors form a loop")
        seen_cursors.add(cursor)
        page = _fetch_page(connection, {**parameters, "cursor": cursor})
        yield convert_deals(_get_by_path(page, page_format.deals_path)) or []


def _fetch_page(connection: Connection, parameters: Mapping[str, object]) -> dict:
    response, _ = connection.request("GET", DEALS_PATH, parameters)
    if response.status != 200:
        raise IncompleteListingError(
            f"a page was answered with status {response.status}"
        )
    if (page := parse_object(response.body)) is None:
        raise IncompleteListingError("a page is not a JSON object")
    return page


def _get_by_path(value: object, path: str) -> object:
    for key in path.split("."):
        value = value.get(key) if isinstance(value, dict) else None
    return value
