"""Parse paginated deal listing responses: `{"data": [deal, ...], "next_cursor": string or null}`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.functions.json_fields import with_json_fields

_PAGE_FIELDS = "data array<struct<id: bigint, title: string, status: string, value: int>>, next_cursor string"


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page's body and add the `problem`, `next_cursor` and `deals` columns.

    `problem` is `http_error` if the status is not 200, `unreadable` if the body is not a single complete JSON
    object, and null for a valid page. Non-object entries in `data` are not treated as deals.
    """
    is_http_ok = F.col("http_status").eqNullSafe(200)
    parsed = F.col("_parsed")
    return (
        with_json_fields(
            pages, "_parsed", F.when(is_http_ok, F.col("body")), _PAGE_FIELDS
        )
        .withColumns(
            {
                "problem": F.when(~is_http_ok, "http_error").when(
                    parsed.isNull(), "unreadable"
                ),
                "next_cursor": parsed["next_cursor"],
                "deals": parsed["data"],
            }
        )
        .drop("_parsed")
    )


def explode_page_deals(
    parsed_pages: DataFrame, *keep_cols: str | Column, outer: bool = False
) -> DataFrame:
    """Explode parsed pages into one row per deal with `keep_cols`, deal_no, deal_id, title, status and value.

    Fields that are missing or have the wrong type are null. With `outer`, a page without deals produces one
    row with `deal_no` 0.
    """
    explode = F.posexplode_outer if outer else F.posexplode
    deal = F.col("_deal")
    return parsed_pages.select("*", explode("deals").alias("_place", "_deal")).select(
        *keep_cols,
        F.zeroifnull(F.col("_place") + 1).alias("deal_no"),
        deal["id"].alias("deal_id"),
        *(deal[name].alias(name) for name in ("title", "status", "value")),
    )


def extract_deal_observations(pages: DataFrame) -> DataFrame:
    """Return every occurrence of a deal with a non-null ID on a valid page, with its page_id and fetched_at."""
    return explode_page_deals(parse_pages(pages), "fetched_at", "page_id").filter(
        F.col("deal_id").isNotNull()
    )
