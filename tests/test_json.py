"""Tests for JSON response parsing edge cases. All bodies are synthetic, and some are intentionally malformed."""

import json

import pytest
from pyspark.sql import functions as F

from dealflow.crm.client import Response
from dealflow.crm.listing import list_deals
from dealflow.crm.sandbox import sandbox_client
from dealflow.functions.json_fields import with_json_fields
from dealflow.plans import listings, request_log
from dealflow.session import create_literal_df, settings
from dealflow.streaming.crm import stream_remote_deal_mirror
from tests.comparing import assert_same_rows
from tests.tables import MIDNIGHT, write_tables

EXTRA_JSON_VALUES = [
    '{"k":1,"k":1}',
    "[" * 1001 + "]" * 1001,
    '{"]\\"":' * 50_000 + "1" + "}" * 50_000,
    "9" * 5000,
]
MALFORMED_JSON_VALUES = [
    "NaN",
    "[" * 50_000 + "]" * 49_999,
    "[" * 50_000 + "x" + "]" * 50_000,
    '"cut',
    "1} {",
]
EXPECTED_BY_JSON_VALUE = {
    **dict.fromkeys(
        ["null", "true", "1.0", "1e2", "[1]", "{}", str(2**63)], (None, None, None)
    ),
    "-0": (None, 0, 0),
    str(2**31): (None, None, 2**31),
    str(-(2**63)): (None, None, -(2**63)),
    '"7"': ("7", None, None),
    '"\\u00e9\\ud83c\\udf3f\\ud800"': ("é🌿?", None, None),
}


def get_extra_json_value(index):
    return (
        EXTRA_JSON_VALUES[index]
        if index < len(EXTRA_JSON_VALUES)
        else '"' + "x" * 21_000_000 + '"'
    )


def make_page_body(index):
    return f'{{"meta":{get_extra_json_value(index)},"data":[7,{{"id":1,"title":"a","status":"won","value":{index}}}]}}'


@pytest.mark.parametrize("allow_duplicate_keys", [False, True])
def test_type_conversion_matches_with_and_without_duplicate_keys(
    spark, allow_duplicate_keys
):
    expected_by_body = {
        f'{{{prefix}"s":{value},"i":{value},"l":{value}}}': fields
        for value, fields in EXPECTED_BY_JSON_VALUE.items()
        for prefix in ("", '"s":"overruled",')
    }
    with settings(
        spark, {"spark.sql.variant.allowDuplicateKeys": allow_duplicate_keys}
    ):
        raw_df = create_literal_df(
            spark, [(body,) for body in expected_by_body], "text string"
        )
        parsed_df = with_json_fields(
            raw_df, "it", F.col("text"), "s string, i int, l bigint"
        )
        assert_same_rows(
            parsed_df.select("text", "it.*"),
            [(body, *fields) for body, fields in expected_by_body.items()],
        )


def test_malformed_json_yields_null_and_large_field_is_not_truncated(spark):
    bodies = [f'{{"s":"a","meta":{value}}}' for value in MALFORMED_JSON_VALUES] + [
        json.dumps({"s": "x" * 21_000_000})
    ]
    parsed_df = with_json_fields(
        create_literal_df(spark, list(zip(bodies)), "text string"),
        "it",
        F.col("text"),
        "s string",
    )
    assert_same_rows(
        parsed_df.select(F.length("it.s")),
        [(None,)] * len(MALFORMED_JSON_VALUES) + [(21_000_000,)],
    )


def test_all_jobs_parse_duplicate_keys_deep_nesting_and_large_fields(
    spark, warehouse, tmp_path
):
    indices = range(len(EXTRA_JSON_VALUES) + 1)
    response_bodies = [
        f'{{"meta":{get_extra_json_value(n)},"error":"no","data":{{"id":{n}}}}}'
        for n in indices
    ]
    data_dir = write_tables(
        tmp_path / "data",
        deal_pages=[(n, n, None, MIDNIGHT, 200, make_page_body(n)) for n in indices],
        publish_log=[
            (n, 1, n, 1, MIDNIGHT, 5, 201, response_bodies[n], MIDNIGHT)
            for n in indices
        ],
        deal_lines=[],
    )
    index_rows = [(n,) for n in indices]
    assert_same_rows(
        listings.parse_deal_responses(spark, data_dir).select("value"), index_rows
    )
    assert_same_rows(
        listings.audit_listing_chains(spark, data_dir).select("last_page_id"),
        index_rows,
    )
    assert_same_rows(
        listings.remote_deal_changes(spark, data_dir).select("new_value"),
        index_rows[1:],
    )
    assert_same_rows(
        stream_remote_deal_mirror(spark, data_dir).select("sightings"),
        [(len(index_rows),)],
    )
    assert_same_rows(
        request_log.created_deal_ids(spark, data_dir).select("deal_id"), index_rows
    )
    assert_same_rows(
        request_log.publish_failure_reasons(spark, data_dir).select(
            "reason", "requests"
        ),
        [("no", 5)],
    )
    client = sandbox_client(
        lambda request: Response(200, make_page_body(int(request.target[-1]))),
        workers=1,
    )
    assert_same_rows(
        list_deals(
            create_literal_df(spark, index_rows, "listing_id long"), client, warehouse
        ).select("value"),
        index_rows,
    )
