"""Test reports on small inputs against hand-computed results. All names and API responses are synthetic."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pytest

from dealflow.plans import (
    audits,
    history,
    identity,
    listings,
    reconciliation,
    request_log,
    sales,
)
from dealflow.sources.inputs import SCHEMAS
from tests.comparing import assert_same_rows
from tests.tables import MIDNIGHT, write_tables

SECONDS_PER_DAY = 86_400
JAN, FEB, APR = (date(2024, month, 1) for month in (1, 2, 4))
EXAMPLES = {}


def register_example(job, expected, **tables):
    EXAMPLES[job] = tables, expected


def at(seconds):
    return MIDNIGHT + timedelta(seconds=seconds)


def date_from_day_offset(day_offset):
    return at(day_offset * SECONDS_PER_DAY).date()


def payments(*rows):
    """Build payment rows from (order ID, method, amount) tuples. Payment IDs start at 1."""
    return [
        (payment_id, *row, None, JAN) for payment_id, row in enumerate(rows, start=1)
    ]


def request(
    request_id,
    status,
    seconds=0,
    run=1,
    line=1,
    attempt=1,
    duration=None,
    response=None,
):
    return (
        request_id,
        run,
        line,
        attempt,
        at(seconds),
        duration,
        status,
        response,
        MIDNIGHT,
    )


def update(update_id, order_id, status, seconds, deleted=False):
    return update_id, order_id, None, None, status, deleted, at(seconds), JAN


def make_line_rows(*rows):
    """Build deal line rows from (file name, day offset, text) tuples. Line IDs start at 1."""
    return [
        (line_id, file_name, date_from_day_offset(day_offset), MIDNIGHT, text)
        for line_id, (file_name, day_offset, text) in enumerate(rows, start=1)
    ]


def make_page_row(
    page_id, listing_id, cursor, next_cursor=None, deals=(), status=200, seconds=0
):
    return (
        page_id,
        listing_id,
        cursor,
        at(seconds),
        status,
        json.dumps({"data": deals, "next_cursor": next_cursor}),
    )


register_example(
    audits.profile_staging,
    stg_customers=[(1, "Ann", None), (1, "ann", None), (1, "", None), (None, "", None)],
    expected=[
        ("stg_customers", "customer_id", 4, 1, 1, 1, 3),
        ("stg_customers", "first_name", 4, 0, 3, 1, 2),
        ("stg_customers", "last_name", 4, 4, 0, 0, 0),
        *(
            ("stg_orders", name, 0, 0, 0, 0, 0)
            for name in ("order_id", "customer_id", "order_date", "status")
        ),
        *(
            ("stg_payments", name, 0, 0, 0, 0, 0)
            for name in ("payment_id", "order_id", "payment_method")
        ),
        *(
            ("stg_payments", name, 0, 0, 0, 0, 0)
            for name in ("amount", "paid_at", "loaded_on")
        ),
    ],
)
register_example(
    audits.check_method_totals,
    stg_orders=[(1, 1, JAN, None), (1, 1, JAN, None), (2, 1, JAN, None)],
    stg_payments=payments(
        (1, "coupon", 5),
        (1, "Coupon", 2),
        (1, None, None),
        (2, "x", 3),
        (2, "", -3),
        (9, "x", 1),
    ),
    expected=[(1, 7, 5, 2, 2)],
)
register_example(
    audits.check_amount_outliers,
    stg_payments=payments(
        *((1, "coupon", amount) for amount in (3, 4, 10, 11, 11, 11, 12, 18, 19)),
        *((2, None, amount) for amount in (5, 5, 5, 6, None)),
    )
    * 2,
    expected=[
        (1, 1, "coupon", 3, 10, 12),
        (9, 1, "coupon", 19, 10, 12),
        (13, 2, None, 6, 5, 5),
    ],
)
register_example(
    audits.payment_reconciliation,
    stg_customers=[(1, "Ann", "Ash")] * 2,
    stg_orders=[
        (1, 1, JAN, None),
        (1, None, JAN, None),
        (2, 9, JAN, None),
        (None, 1, JAN, None),
    ],
    stg_payments=payments(
        (1, "coupon", 5),
        (2, None, 7),
        (2, None, None),
        (3, "coupon", 1),
        (None, "coupon", None),
    ),
    expected=[
        ("multiplied", "coupon", 1, 0, 5, 30),
        ("once", None, 2, 1, 7, 14),
        ("orphan", "coupon", 1, 0, 1, 0),
        ("no_order_id", "coupon", 1, 1, 0, 0),
    ],
)
register_example(
    request_log.publish_run_report,
    publish_log=[
        request(1, 401, duration=10),
        *[request(2, 200, attempt=2, duration=40)] * 2,
        request(4, 200, 1, line=2, duration=20),
        request(3, 201, 2, line=2, duration=30),
        request(5, None, 9, run=2),
    ],
    expected=[
        (1, 4, 1, 2, 1, 1, at(0), at(2), 20, 40),
        (2, 1, 0, 1, 0, 1, at(9), at(9), None, None),
    ],
)
register_example(
    request_log.publish_failure_reasons,
    publish_log=[
        *[request(1, 400, 1, response='{"error":"n\\u006f"}')] * 2,
        request(2, 400, 2, line=2, response='{"error":"no"}'),
        request(3, 200, run=2, line=2),
        request(4, 400, 3, response='{"error":"no"'),
        request(5, 400, 4, response='{"error":7,"data":{"error":"no"}}'),
        request(6, None, 5, line=2),
    ],
    expected=[
        (400, "no", 2, 2, 1, at(1), at(2)),
        (400, None, 2, 1, 1, at(3), at(4)),
        (None, None, 1, 1, 0, at(5), at(5)),
    ],
)
register_example(
    request_log.created_deal_ids,
    deal_lines=make_line_rows(("a.csv", 0, "")),
    publish_log=[
        *[request(1, 200, 5, response='{"data":{"id":70}}')] * 2,
        request(2, 201, 5, run=2, response='{"data":{"id":"71"}}'),
        request(3, 200, 4, run=3, response='{"data":{"id":72}'),
        request(4, 500, response='{"data":{"id":73}}'),
        request(5, 200, line=9, response='{"data":{"id":74}}'),
    ],
    expected=[
        (3, 1, "a.csv", None, 1, 3),
        (1, 1, "a.csv", 70, 2, 3),
        (2, 1, "a.csv", None, 3, 3),
        (5, 9, None, 74, 1, 1),
    ],
)
register_example(
    request_log.file_load_coverage,
    deal_lines=make_line_rows(
        *[("a.csv", 0, "a,won,1")] * 3, ("a.csv", 0, "broken"), ("b.csv", 0, "")
    ),
    publish_log=[
        request(1, 200),
        request(1, 200),
        request(2, 201),
        request(3, None, line=2),
        request(4, 200, line=4),
    ],
    expected=[("a.csv", 3, 1, 1, 1, 1)],
)
register_example(
    request_log.publish_outages,
    publish_log=[
        *(
            request(n, status, n)
            for n, status in enumerate(
                [429, None, 500, 502, None, 401, 500, 500, 500, 500, 200]
            )
        ),
        request(9, 500, 9),
        *(request(n, 429, run=2) for n in range(20, 26)),
    ],
    expected=[(1, 0, at(0), 5, 2, at(5)), (2, 20, at(0), 6, 0, None)],
)
register_example(
    request_log.publish_peak_rate,
    publish_log=[
        *(
            request(n, 200, seconds)
            for n, seconds in enumerate([-12, -2, 7.999999, 8, 50])
        ),
        *[request(9, 429, 50, run=2)] * 2,
    ],
    expected=[
        (date_from_day_offset(-1), 2, 0, 1, at(-12)),
        (date_from_day_offset(0), 4, 1, 2, at(7.999999)),
    ],
)
register_example(
    history.order_status_history,
    order_updates=[
        update(9, 1, "placed", 0),
        *[update(2, 1, "placed", 1)] * 2,
        update(3, 1, "completed", 2),
        update(4, 1, None, 2),
        update(5, 1, None, 3, deleted=True),
        update(6, 1, None, 4),
    ],
    expected=[
        (1, 1, "placed", "open", at(0), at(2)),
        (1, 2, "completed", "won", at(2), at(2)),
        (1, 3, None, None, at(2), at(3)),
        (1, 4, None, None, at(4), None),
    ],
)
register_example(
    history.daily_deal_book,
    order_updates=[
        update(1, 1, "placed", -0.000001),
        update(2, 1, "returned", 0),
        update(3, 1, "completed", 0),
        update(4, 2, "Placed", 5),
        update(5, 2, "placed", 2 * SECONDS_PER_DAY, deleted=True),
        update(6, 3, "returned", 2 * SECONDS_PER_DAY),
    ],
    expected=[
        (date_from_day_offset(-1), 1, 0, 0, 0),
        (date_from_day_offset(0), 0, 1, 0, 1),
        (date_from_day_offset(1), 0, 1, 0, 1),
        (date_from_day_offset(2), 0, 1, 1, 0),
    ],
)
register_example(
    history.export_day_changes,
    deal_lines=make_line_rows(
        ("a", 0, "a,won,1"),
        ("a", 0, ",,"),
        ("b", 0, ",,"),
        ("c", 2, '"a",won,1'),
        ("c", 2, ",,"),
        ("d", 3, "broken"),
    ),
    expected=[
        (date_from_day_offset(2), date_from_day_offset(0), None, None, None, 2, 1),
        (date_from_day_offset(3), date_from_day_offset(2), None, None, None, 1, 0),
        (date_from_day_offset(3), date_from_day_offset(2), "a", "won", 1, 1, 0),
    ],
)
register_example(
    sales.deal_value_rollup,
    stg_customers=[(1, "Ann", "Ash")] * 2,
    stg_orders=[(1, 1, date(2024, 1, 31), "completed"), (2, None, None, "lost")],
    stg_payments=payments((1, "coupon", 3)),
    expected=[
        ("month_status", JAN, "won", 2, 0, 12),
        ("month_status", None, None, 1, 1, 0),
        ("month", JAN, None, 2, 0, 12),
        ("month", None, None, 1, 1, 0),
        ("status", None, "won", 2, 0, 12),
        ("status", None, None, 1, 1, 0),
        ("total", None, None, 3, 1, 12),
    ],
)
register_example(
    sales.payment_method_mix,
    stg_orders=[
        (1, 1, JAN, None),
        (2, 1, FEB, None),
        (3, 1, APR, None),
        (4, 1, date(2024, 5, 9), None),
    ],
    stg_payments=payments(
        (1, "coupon", 1),
        (1, None, 3),
        (2, "coupon", 2),
        (3, "coupon", 2),
        (4, "coupon", 0),
    ),
    expected=[
        (JAN, "coupon", 1, 0.25, None),
        (JAN, "other", 3, 0.75, None),
        (FEB, "coupon", 2, 1.0, 0.75),
        (APR, "coupon", 2, 1.0, None),
        (date(2024, 5, 1), "coupon", 0, None, None),
    ],
)
register_example(
    sales.top_customers_by_month,
    stg_customers=[(11, "Ann", "ash"), (11, "Ann", "Zed"), (11, None, "Ash")],
    stg_orders=[
        *((n, n, JAN, "completed") for n in (*range(1, 12), 11)),
        (11, 12, JAN, "placed"),
    ],
    stg_payments=payments((11, "coupon", 5)),
    expected=[
        (JAN, 1, 11, "Zed Ann", 2, 20),
        *((JAN, n + 1, n, None, 1, 0) for n in range(1, 10)),
    ],
)
register_example(
    sales.customer_cohorts,
    stg_customers=[(1, None, None), (1, None, None), (2, None, None)],
    stg_orders=[
        (1, 1, date(2024, 1, 31), None),
        *[(2, 1, FEB, None)] * 2,
        (3, 2, JAN, None),
        (4, 9, APR, None),
    ],
    expected=[(JAN, 0, 2, 2, 2, 1.0), (JAN, 1, 2, 1, 2, 0.5)],
)
register_example(
    identity.title_collisions,
    stg_customers=[
        (5, "Ann", "Ash"),
        (5, "Ann", "Ash"),
        (3, "Ann", "Ash"),
        (1, "ann", "Ash"),
        (None, "ann", "Ash"),
    ],
    stg_orders=[(1, 5, JAN, None), (1, 5, JAN, None), (2, 1, JAN, None)],
    expected=[("Ash Ann", 2, 3, 2)],
)
register_example(
    identity.customer_identity_groups,
    stg_customers=[
        *[
            (9, "Éva", "Ash"),
            (4, " éva ", "ASH"),
            (4, "Cy", "Cole"),
            (7, "Cy", "Cole"),
            (5, "Eva", "Ash"),
        ],
        *[(1, " ", "Ash"), (2, " ", "Ash"), (None, "Eva", "Ash")],
    ],
    expected=[(9, 4, 3), (4, 4, 3), (7, 4, 3), (5, 5, 1), (1, 1, 1), (2, 2, 1)],
)
register_example(
    identity.match_deals_to_customers,
    stg_customers=[
        (1, "Anna", "Ash"),
        (2, "Ann", "Ash"),
        (2, "Ann", "Ash"),
        (3, "Ann", "Ash"),
    ],
    crm_deals=[
        *(
            (n, None, title, None, None, MIDNIGHT)
            for n, title in enumerate([" ASH  ann", "Ash Ann🌿", "Sah Ann", None])
        ),
        (9, 1, "Ash Ann", None, None, MIDNIGHT),
    ],
    expected=[(0, 2, 0, 2), (1, 1, 1, 3), (2, None, None, 0), (3, None, None, 0)],
)
register_example(
    listings.parse_deal_responses,
    deal_pages=[
        make_page_row(
            1,
            1,
            None,
            deals=[
                None,
                {"id": 7, "title": "é", "value": "5"},
                {"status": "won", "x": {"id": 8}},
            ],
        ),
        make_page_row(2, 1, None),
        make_page_row(3, 1, None, status=None),
        (4, 1, None, MIDNIGHT, 200, "[]"),
    ],
    expected=[
        (1, 1, 7, "é", None, None, None),
        (1, 2, None, None, "won", None, None),
        (3, 0, None, None, None, None, "http_error"),
        (4, 0, None, None, None, None, "unreadable"),
    ],
)
register_example(
    listings.audit_listing_chains,
    deal_pages=[
        *[
            make_page_row(1, 1, None, "x", status=500),
            make_page_row(2, 1, None, ""),
            make_page_row(3, 1, None, "x"),
            make_page_row(4, 1, "", 7),
        ],
        *[make_page_row(5, 2, None, "a"), make_page_row(6, 2, "a", "a")],
        *[
            make_page_row(7, 3, None, "a"),
            make_page_row(8, 3, "a", status=429),
            make_page_row(9, 3, "b"),
        ],
        make_page_row(10, 4, "a"),
    ],
    expected=[
        (1, "complete", 2, 4, 0),
        (2, "loop", 2, 6, 0),
        (3, "failed", 1, 7, 1),
        (4, "missing", 0, None, 1),
    ],
)
register_example(
    listings.remote_deal_changes,
    deal_pages=[
        make_page_row(
            3,
            1,
            None,
            deals=[
                {"id": 1, "status": "open"},
                {"id": 1, "status": "open", "title": "new"},
            ],
        ),
        make_page_row(
            1,
            1,
            None,
            deals=[{"id": 1, "status": "won"}, {"id": 1, "status": "won", "value": 0}],
            seconds=5,
        ),
        make_page_row(
            2, 1, None, deals=[{"id": 1, "status": "lost"}], status=500, seconds=9
        ),
    ],
    expected=[
        (1, 1, at(5), "open", "won", None, None),
        (1, 2, at(5), "won", "won", None, 0),
    ],
)
register_example(
    reconciliation.reconcile_remote_deals,
    stg_orders=[(n, None, JAN, "completed") for n in (1, 2, 3, 4, None)],
    stg_payments=payments((1, "coupon", 2), (2, "coupon", 2)),
    crm_deals=[
        (n, order_id, None, status, value, MIDNIGHT)
        for n, (order_id, status, value) in enumerate(
            [(1, "won", 4), (2, "Won", 4), *[(3, "won", None)] * 2, (5, "", 1)]
        )
    ],
    expected=[
        (1, 1, 1, 4, 4, "in_step"),
        (2, 1, 1, 4, 4, "content_differs"),
        (3, 1, 2, None, None, "count_differs"),
        (4, 1, 0, None, None, "unpublished"),
        (5, 0, 1, None, 1, "orphan"),
    ],
)
register_example(
    reconciliation.duplicate_remote_deals,
    crm_deals=[
        (1, 7, None, "won", 5, at(1)),
        (2, 7, None, "won", 5, at(0)),
        (3, 7, "", "won", 5, at(0)),
        *((n, None, "a", "won", 5, at(0)) for n in (4, 5)),
    ],
    expected=[(1, 7, 2, 3, True), (3, 7, 2, 3, False)],
)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the jobs concurrently, since each leaves most cores idle on tables this small."""
    root = tmp_path_factory.mktemp("examples")

    def run(job):
        tables = {**dict.fromkeys(SCHEMAS, []), **EXAMPLES[job][0]}
        return job(spark, write_tables(root / job.__name__, **tables)).toArrow()

    with ThreadPoolExecutor(5) as pool:
        return {job: pool.submit(run, job) for job in EXAMPLES}


@pytest.mark.parametrize("job", EXAMPLES)
def test_job_returns_expected_rows(results, job):
    assert_same_rows(results[job].result(), EXAMPLES[job][1])
