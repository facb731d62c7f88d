import json
from pathlib import Path

import pytest

from dealflow.cli import main
from dealflow.plans.loading_sql import RESUMED_LOAD_SQL
from dealflow.plans.sales_sql import COHORT_RETENTION_SQL
from tests.comparing import assert_matches_sql, assert_same_rows


@pytest.fixture
def result_of(spark, tmp_path):
    def run_cli(*args):
        output_path = str(tmp_path / f"output-{args[0]}")
        assert main([*args, "--output", output_path]) == 0
        return spark.read.parquet(output_path)

    return run_cli


def test_writes_report_to_output_path(result_of, odd_dir):
    assert_matches_sql(
        result_of("run", "customer-cohorts", odd_dir), odd_dir, COHORT_RETENTION_SQL
    )


def test_publishing_job_requires_destination(result_of, odd_dir, warehouse):
    command = ["run", "resume-deal-load", odd_dir, "--warehouse", warehouse.root]
    with pytest.raises(SystemExit):
        main(command)
    assert_matches_sql(result_of(*command, "--sandbox"), odd_dir, RESUMED_LOAD_SQL)
    assert [entry.name for entry in Path(warehouse.root).iterdir()] == ["rehearsal"]


def test_lists_replaced_versions_as_expired(spark, warehouse, capsys):
    table = warehouse.table("notes")
    table.append(spark.range(1))
    replaced_dirs = table.folders()
    table.replace(spark.range(2))
    table.append(spark.range(3))
    main(["expired-versions", "--warehouse", warehouse.root])
    assert capsys.readouterr().out.splitlines() == replaced_dirs


def test_refreshed_mart_matches_merged_orders(result_of, odd_dir, warehouse):
    orders_df = result_of("merge-orders", odd_dir, "--warehouse", warehouse.root).drop(
        "updated_at"
    )
    mart_df = result_of(
        "refresh-mart", odd_dir, "--warehouse", warehouse.root, "--since", "2025-02-01"
    )
    assert_same_rows(
        mart_df.select(*orders_df.columns).distinct(), orders_df.distinct()
    )
