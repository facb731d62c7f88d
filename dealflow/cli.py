"""Build sales deals from a shop's orders and sync them to a CRM."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.crm.account import Account
from dealflow.crm.client import CrmClient
from dealflow.crm.datasource import read_deals
from dealflow.crm.listing import list_deals
from dealflow.crm.paging import DEAL_COLUMNS
from dealflow.crm.sandbox import sandbox_client
from dealflow.jobs import JOBS
from dealflow.plans.daily import DailySync
from dealflow.plans.erasure import erase_lapsed_customers
from dealflow.plans.exports import extract_deals
from dealflow.plans.incremental import IncrementalMart, OrdersTable, apply_updates
from dealflow.plans.live_sync import sync_with_listing
from dealflow.plans.loading import load_by_export_date, load_files
from dealflow.plans.marts import build_deals_from_staging
from dealflow.plans.quality import build_and_check
from dealflow.session import build_session
from dealflow.sources.database import Database
from dealflow.sources.deal_files import DealExport
from dealflow.sources.inputs import read_staging, read_table
from dealflow.sources.scratch import materialize, temporary_steps
from dealflow.sources.shop_files import load_shop_lines, read_shop_files
from dealflow.sources.warehouse import Table, Warehouse
from dealflow.streaming.crm import publish_landed_files

EXIT_CHECKS_FAILED = 1
EXIT_NAMES_REMAIN = 3

_JOB_OPTIONS = ("warehouse", "run_id", "every")
_ARGUMENTS = {
    "data": {"help": "the folder of the input tables"},
    "path": {"help": "a CSV file or a folder of them"},
    "listings": {"help": "a Parquet table with a listing_id column"},
    "account": {"help": "the JSON file of the CRM account"},
    "code": {"help": "the authorization code from the CRM's consent page"},
    "database": {
        "help": "a JSON file with the JDBC url, and optionally properties and connections"
    },
    "--warehouse": {"required": True, "help": "the folder of the stored tables"},
    "--run-id": {"help": "names the run, so that starting it again resumes it"},
    "--every": {"help": 'keep running, at an interval such as "1 minute"'},
    "--since": {
        "type": date.fromisoformat,
        "help": "take only the rows loaded on or after this date",
    },
    "--cutoff": {
        "type": date.fromisoformat,
        "required": True,
        "help": "customers with no order since have lapsed",
    },
    "--where": {"default": "true", "help": "a SQL condition on the listed columns"},
    "--columns": {
        "default": DEAL_COLUMNS,
        "help": "the text, integer and timestamp fields to list, as DDL",
    },
    "--table": {"default": "deal_mart", "help": "the mart's table in the database"},
    "--split-by": {
        "default": "order_id",
        "help": "the integer column that divides the read",
    },
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing its first rows"
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("dealflow").setLevel(logging.INFO)
    with temporary_steps():
        return args.command(args) or 0


def daily_sync(args: Namespace) -> int:
    """Load the shop's files, build and validate the marts, then export and publish the deals."""
    result = DailySync(_get_warehouse(args), _client(args), args.run_id).from_files(
        args.path
    )
    _output_result(result.stages, args)
    return 0 if result.passed else EXIT_CHECKS_FAILED


def load_shop(args: Namespace) -> None:
    """Load the shop's files into the staging tables and output the quarantined lines."""
    _output_result(
        load_shop_lines(
            read_shop_files(build_session(), args.path), _get_warehouse(args)
        ).quarantine,
        args,
    )


def build(args: Namespace) -> int:
    """Write the three marts and run their data quality checks."""
    result = build_and_check(
        read_staging(build_session(), args.data), _get_warehouse(args)
    )
    _output_result(result.report, args)
    return 0 if result.passed else EXIT_CHECKS_FAILED


def extract(args: Namespace) -> None:
    """Write deal export files from a mart in a relational database and print the output directory."""
    database = Database(**json.loads(Path(args.database).read_text(encoding="utf-8")))
    export = DealExport(_get_warehouse(args))
    export.write(
        materialize(extract_deals(build_session(), database, args.table, args.split_by))
    )
    print(export.folder())


def load_file(args: Namespace) -> None:
    """Create one deal per line of the given export files."""
    _output_result(
        load_files(args.path, _client(args), _get_warehouse(args), args.run_id), args
    )


def load_days(args: Namespace) -> None:
    """Publish archived deal lines by export date, rereading tokens from the account file for each load."""
    lines = read_table(build_session(), args.data, "deal_lines")
    _output_result(
        load_by_export_date(lines, lambda: _client(args), _get_warehouse(args)), args
    )


def watch(args: Namespace) -> None:
    """Publish export files added to a landing directory since the last run."""
    _output_result(
        publish_landed_files(
            args.path, _client(args), _get_warehouse(args), args.every
        ),
        args,
    )


def deals(args: Namespace) -> None:
    """List the deals in one account."""
    _output_result(
        read_deals(build_session(), _client(args), args.where, columns=args.columns),
        args,
    )


def list_accounts(args: Namespace) -> None:
    """Fetch deals from multiple listings, flagging incomplete listings."""
    listings = build_session().read.parquet(args.listings)
    _output_result(
        list_deals(listings, _client(args), _get_warehouse(args), args.columns), args
    )


def live_sync(args: Namespace) -> None:
    """Fetch the CRM's deals, upsert new and changed deals from the mart, then refetch to verify."""
    spark = build_session()
    desired_deals = build_deals_from_staging(spark, args.data)
    listings = spark.read.parquet(args.listings)
    _output_result(
        sync_with_listing(desired_deals, listings, _client(args), _get_warehouse(args)),
        args,
    )


def erase_customers(args: Namespace) -> int:
    """Erase lapsed customers' names from the stored marts and the CRM, and print the directories left to delete."""
    orders, snapshot = (
        read_table(build_session(), args.data, name)
        for name in ("stg_orders", "crm_deals")
    )
    remaining_folders = erase_lapsed_customers(
        orders, snapshot, args.cutoff, _client(args), _get_warehouse(args)
    )
    for folder in remaining_folders:
        print(folder)
    return EXIT_NAMES_REMAIN if remaining_folders else 0


def merge_orders(args: Namespace) -> None:
    """Merge order updates into the orders table, initializing it from staging if it doesn't exist."""
    spark = build_session()
    orders = OrdersTable(_get_warehouse(args))
    is_new = _is_new(args, orders.table)
    if not orders.table.exists():
        orders.create(read_table(spark, args.data, "stg_orders"))
    orders.merge(read_table(spark, args.data, "order_updates").filter(is_new))
    _output_result(orders.read(), args)


def refresh_mart(args: Namespace) -> None:
    """Recompute the deal mart rows affected by new payments and order updates."""
    spark = build_session()
    mart = IncrementalMart(_get_warehouse(args))
    staging = read_staging(spark, args.data)
    updates = read_table(spark, args.data, "order_updates")
    is_new = _is_new(args, mart.table)
    if mart.table.exists():
        mart.refresh(
            staging, updates, staging.payments.filter(is_new), updates.filter(is_new)
        )
    else:
        mart.create(staging._replace(orders=apply_updates(staging.orders, updates)))
    _output_result(mart.read(), args)


def expired_versions(args: Namespace) -> None:
    """Print the directories of superseded table versions, one per line, for a retention job to delete."""
    for folder in _get_warehouse(args).expired_folders():
        print(folder)


def fetch_token(args: Namespace) -> None:
    """Exchange an authorization code for the account's initial tokens."""
    Account.load(args.account).with_new_tokens(args.code).save(args.account)


def refresh_token(args: Namespace) -> None:
    """Refresh the account's stored access token."""
    Account.load(args.account).with_new_tokens().save(args.account)


def whoami(args: Namespace) -> None:
    """Verify the account's credentials and print the authenticated user."""
    print(Account.load(args.account).current_user(keep_in=args.account))


def _run_job(args: Namespace) -> None:
    options = {name: getattr(args, name) for name in _JOB_OPTIONS if name in args}
    if "sandbox" in args:
        options |= {"client": _client(args), "warehouse": _get_warehouse(args).root}
    _output_result(args.job(build_session(), args.data, **options), args)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="dealflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    _add_command(
        subparsers,
        daily_sync,
        "path",
        "--warehouse",
        "--run-id",
        "--output",
        sends=True,
    )
    _add_command(subparsers, load_shop, "path", "--warehouse", "--output")
    _add_command(subparsers, build, "data", "--warehouse", "--output")
    _add_command(
        subparsers, extract, "database", "--warehouse", "--table", "--split-by"
    )
    _add_command(
        subparsers, load_file, "path", "--warehouse", "--run-id", "--output", sends=True
    )
    _add_command(subparsers, load_days, "data", "--warehouse", "--output", sends=True)
    _add_command(
        subparsers, watch, "path", "--warehouse", "--every", "--output", sends=True
    )
    _add_command(subparsers, deals, "account", "--where", "--columns", "--output")
    _add_command(
        subparsers,
        list_accounts,
        "account",
        "listings",
        "--warehouse",
        "--columns",
        "--output",
    )
    _add_command(
        subparsers, live_sync, "data", "account", "listings", "--warehouse", "--output"
    )
    _add_command(
        subparsers, erase_customers, "data", "--warehouse", "--cutoff", sends=True
    )
    _add_command(subparsers, merge_orders, "data", "--warehouse", "--since", "--output")
    _add_command(subparsers, refresh_mart, "data", "--warehouse", "--since", "--output")
    _add_command(subparsers, expired_versions, "--warehouse")
    _add_command(subparsers, fetch_token, "account", "code")
    _add_command(subparsers, refresh_token, "account")
    _add_command(subparsers, whoami, "account")
    run_parser = subparsers.add_parser(
        "run", help="Run a job or report on the input tables."
    )
    job_subparsers = run_parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        parameters = inspect.signature(job).parameters
        options = (
            "--" + name.replace("_", "-") for name in _JOB_OPTIONS if name in parameters
        )
        job_parser = _add_command(
            job_subparsers,
            job,
            "data",
            *options,
            "--output",
            sends="client" in parameters
        )
        job_parser.set_defaults(command=_run_job, job=job)
    return parser


def _add_command(
    subparsers, command: Callable, *arguments: str, sends: bool = False
) -> ArgumentParser:
    parser = subparsers.add_parser(
        command.__name__.replace("_", "-"), help=command.__doc__
    )
    parser.description = command.__doc__
    parser.set_defaults(command=command)
    for name in arguments:
        parser.add_argument(name, **_ARGUMENTS[name])
    if sends:
        target_group = parser.add_mutually_exclusive_group(required=True)
        target_group.add_argument("--account", **_ARGUMENTS["account"])
        target_group.add_argument(
            "--sandbox",
            action="store_true",
            help="rehearse, in the warehouse's folder rehearsal",
        )
    return parser


def _get_warehouse(args: Namespace) -> Warehouse:
    """Return the warehouse, isolating sandbox runs so a real run won't treat their deals as already sent."""
    return Warehouse(
        build_session(),
        args.warehouse + ("/rehearsal" if getattr(args, "sandbox", False) else ""),
    )


def _client(args: Namespace) -> CrmClient:
    if getattr(args, "sandbox", False):
        return sandbox_client()
    return Account.load(args.account).client(keep_in=args.account)


def _output_result(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(30, truncate=60)


def _is_new(args: Namespace, table: Table) -> Column:
    """Return the incremental load filter, which matches all rows if `--since` is unset or the table doesn't exist."""
    return (
        F.col("loaded_on") >= args.since
        if args.since and table.exists()
        else F.lit(True)
    )
