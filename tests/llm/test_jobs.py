"""Tests for corpus jobs on sample tables. Jobs with a reference SQL query must match its rows and schema."""

import pytest

from dealflow.llm import jobs, jobs_sql
from dealflow.llm.__main__ import main
from tests.comparing import assert_matches_sql

SQL_BY_JOB = {
    jobs.shared_line_report: jobs_sql.SHARED_LINE_REPORT_SQL,
    jobs.archived_pages: jobs_sql.ARCHIVED_PAGES_SQL,
}


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, larger_sample_dir, job):
    assert_matches_sql(
        job(spark, larger_sample_dir), larger_sample_dir, SQL_BY_JOB[job]
    )


def test_exact_duplicates_share_a_cluster_with_one_retained_document(spark, sample_dir):
    clusters_pdf = jobs.near_duplicate_classes(spark, sample_dir).toPandas()
    docs_pdf = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .toPandas()
        .merge(clusters_pdf, validate="1:1")
    )
    assert (docs_pdf.groupby("text").class_id.nunique() == 1).all()
    assert (docs_pdf.groupby("class_id").kept.sum() == 1).all()
    assert (
        0.8 * len(docs_pdf)
        < docs_pdf.kept.sum()
        <= docs_pdf.text.nunique()
        < len(docs_pdf)
    )


def test_job_runs_from_cli(spark, sample_dir, tmp_path):
    main(["formatted-conversations", sample_dir, str(tmp_path / "output")])
    total_turns = sum(
        row.n_turns for row in spark.read.parquet(str(tmp_path / "output")).collect()
    )
    assert (
        total_turns == spark.read.parquet(f"{sample_dir}/conversations.parquet").count()
    )
