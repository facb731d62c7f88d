from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from dealflow.session import create_literal_df
from dealflow.sources.scratch import materialize, get_scratch_dir, temporary_steps
from dealflow.sources.warehouse import KeyedTable
from tests.comparing import assert_same_rows


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_literal_df(spark, pairs, "key bigint, text string")


def test_replace_supersedes_earlier_versions_without_deleting_them(warehouse, rows):
    table = warehouse.table("notes")
    table.append(rows((1, "a")))
    table.append(rows((2, "b")))
    snapshot = table.read()
    table.replace(snapshot.filter("key = 2"))
    table.append(rows((3, "c")))
    assert_same_rows(table.read(), [(2, "b"), (3, "c")])
    assert_same_rows(snapshot, [(1, "a"), (2, "b")])


@pytest.mark.parametrize("write", ["replace", "upsert"])
def test_failed_write_leaves_table_unchanged(warehouse, rows, write):
    table = warehouse.keyed_table("notes", "key")
    table.replace(rows((1, "old")))
    failing_df = (
        rows((1, "new"), (2, None))
        .repartition(2)
        .withColumn("text", F.coalesce("text", F.raise_error("stop")))
    )
    with pytest.raises(Exception, match="stop"):
        getattr(table, write)(failing_df, "second")
    assert_same_rows(table.read(), [(1, "old")])
    getattr(table, write)(rows((1, "new")), "second")
    assert_same_rows(table.read(), [(1, "new")])


def test_files_without_success_marker_are_ignored(warehouse, rows):
    table = warehouse.table("notes")
    table.append(rows((1, "a")))
    table.append(rows((2, "b")), "cut-short")
    Path(table.versions()[-1].folder, "_SUCCESS").unlink()
    assert not table.has("cut-short")
    assert_same_rows(table.read(), [(1, "a")])


def test_labelled_write_is_idempotent(warehouse, rows):
    table = warehouse.table("notes")
    table.append(rows((1, "a")), "batch-1")
    assert_same_rows(table.append(rows((9, "z")), "batch-1"), [(1, "a")])
    assert_same_rows(table.read(), [(1, "a")])


def test_label_with_path_traversal_is_rejected(warehouse, rows):
    with pytest.raises(ValueError, match="label"):
        warehouse.table("notes").append(rows(), "../elsewhere")


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(FileNotFoundError, match="notes"):
        warehouse.table("notes").read()


@pytest.mark.parametrize(("max_upserts", "versions"), [(10, 4), (3, 1)])
def test_upserts_replace_all_rows_of_a_key(
    spark, tmp_path, rows, max_upserts, versions
):
    table = KeyedTable(spark, str(tmp_path / "notes"), "key", max_upserts)
    table.replace(
        rows((1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e"), (None, "e")), "origin"
    )
    table.upsert(rows((1, "f"), (4, "g")))
    table.upsert(
        rows((2, None), (4, None)).withColumn("gone", F.lit(True)), delete_flag="gone"
    )
    table.upsert(rows((4, "h"), (4, "i")))
    assert_same_rows(
        table.read(), [(1, "f"), (3, "d"), (4, "h"), (4, "i"), (None, "e"), (None, "e")]
    )
    assert len(table.versions()) == versions
    assert table.versions()[0].label == "origin"


def test_small_upsert_does_not_compact_large_table(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path / "notes"), "key", max_upserts=1)
    table.replace(spark.range(5000).selectExpr("id AS key", "md5(string(id)) AS text"))
    table.upsert(rows((1, "new")))
    assert [version.kind for version in table.versions()] == ["full", "part"]


def test_materialize_writes_to_scratch_dir(spark):
    assert all(
        get_scratch_dir(spark).removeprefix("file:") in file
        for file in materialize(spark.range(9)).inputFiles()
    )


def test_job_removes_only_its_own_intermediate_results(spark):
    def get_input_paths(df):
        return [Path(urlsplit(file).path) for file in df.inputFiles()]

    existing_files = get_input_paths(materialize(spark.range(9)))
    with temporary_steps():
        job_files = get_input_paths(materialize(spark.range(9)))
    assert all(file.exists() for file in existing_files) and not any(
        file.exists() for file in job_files
    )


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert get_scratch_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(conf={}, sparkContext=context))
