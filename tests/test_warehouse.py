from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from tests.support.tables import collect_sorted_rows
from tillhouse.plans.keyed_tables import KeyedTable
from tillhouse.queries.dimensions import dim_store_upsert
from tillhouse.session import (
    materialize,
    run_concurrently,
    new_scratch_path,
    apply_planner_defaults,
)
from tillhouse.sources.compaction import compact
from tillhouse.sources.warehouse import (
    ConcurrentWriteError,
    Layout,
    Warehouse,
    collect_file_paths,
)

PARTITIONED_LAYOUT = Layout(partition_by="part")


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    return Warehouse(warehouse.spark, warehouse.location)


def test_changes_become_visible_atomically_on_commit(spark, warehouse):
    changes = [
        warehouse.overwrite("one", spark.range(1)),
        warehouse.append("two", spark.range(2)),
    ]
    assert reopen_warehouse(warehouse).tables() == []
    warehouse.commit(*changes)
    assert [
        reopen_warehouse(warehouse).read(table).count() for table in ("one", "two")
    ] == [1, 2]


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.commit(warehouse.overwrite("numbers", spark.range(3)))
    failing_df = spark.range(100).selectExpr(
        "if(id < 99, id, raise_error('lost')) AS id"
    )
    with pytest.raises(PySparkException):
        warehouse.commit(warehouse.overwrite("numbers", failing_df))
    assert reopen_warehouse(warehouse).read("numbers").count() == 3


@pytest.mark.parametrize("layout", [Layout(), Layout(sort_by=("id",))])
def test_task_retries_do_not_duplicate_rows_or_keys(
    spark, warehouse, monkeypatch, layout
):
    def fail_first_attempt(batches):
        yield from batches
        task = TaskContext.get()
        if task.attemptNumber() == 0 and task.partitionId() % 2 == 0:
            raise OSError("lost")

    def overwrite_with_task_failures(table, df, layout):
        return Warehouse.overwrite(
            warehouse, table, df.mapInArrow(fail_first_attempt, df.schema), layout
        )

    monkeypatch.setattr(warehouse, "overwrite", overwrite_with_task_failures)
    df = spark.range(0, 100_000, 1, 4).mapInArrow(fail_first_attempt, "id bigint")
    [change] = (
        KeyedTable("numbers", ("id",), layout, "key").merge(warehouse, df).changes
    )
    warehouse.commit(change)
    counts = collect_sorted_rows(
        warehouse.read("numbers"),
        "count(*)",
        "count(DISTINCT id)",
        "count(DISTINCT key)",
    )
    assert counts == [(100_000,) * 3] and change.row_count == 100_000


def test_self_overwrite_preserves_reader_snapshot(spark, warehouse):
    warehouse.commit(warehouse.overwrite("numbers", spark.range(2)))
    snapshot_df = warehouse.read("numbers")
    warehouse.commit(
        warehouse.overwrite("numbers", snapshot_df.selectExpr("id + 10 AS id"))
    )
    assert (
        collect_sorted_rows(snapshot_df),
        collect_sorted_rows(warehouse.read("numbers")),
    ) == ([(0,), (1,)], [(10,), (11,)])


def test_partition_overwrite_replaces_or_clears_only_target_partitions(
    spark, warehouse
):
    df = spark.createDataFrame(
        [(1, "a/b"), (2, "b"), (3, "007")], "id int, part string"
    )
    warehouse.commit(warehouse.overwrite("parts", df, PARTITIONED_LAYOUT))
    warehouse.commit(
        warehouse.overwrite(
            "parts", df.filter("id = 2").replace(2, 4), PARTITIONED_LAYOUT, ["a/b", "b"]
        )
    )
    assert collect_sorted_rows(warehouse.read("parts")) == [(3, "007"), (4, "b")]


def test_concurrent_appends_succeed_but_overwrites_conflict(spark, warehouse):
    other_writer = reopen_warehouse(warehouse)
    for writer in (warehouse, other_writer):
        writer.commit(writer.append("log", spark.range(1)))
    assert reopen_warehouse(warehouse).read("log").count() == 2

    stale_change = warehouse.overwrite("numbers", spark.range(1))
    other_writer.commit(other_writer.overwrite("numbers", spark.range(5)))
    with pytest.raises(ConcurrentWriteError):
        warehouse.commit(stale_change)
    assert reopen_warehouse(warehouse).read("numbers").count() == 5


@pytest.mark.parametrize("table_between", ["other", "numbers"])
def test_overwrite_from_stale_snapshot_conflicts_with_concurrent_append(
    spark, warehouse, table_between
):
    warehouse.commit(warehouse.overwrite("numbers", spark.range(1)))
    snapshot_df = warehouse.read("numbers")
    other_writer = reopen_warehouse(warehouse)
    other_writer.commit(other_writer.append("numbers", spark.range(100, 101)))
    warehouse.commit(warehouse.append(table_between, spark.range(1)))
    with pytest.raises(ConcurrentWriteError):
        warehouse.commit(
            warehouse.overwrite("numbers", snapshot_df.union(spark.range(5, 6)))
        )
    assert (100,) in collect_sorted_rows(reopen_warehouse(warehouse).read("numbers"))


def test_concurrent_writers_conflict_on_same_key_or_stream_progress(spark, warehouse):
    table = KeyedTable("numbers", ("id",))
    table.merge(warehouse, spark.range(1)).commit_to(warehouse)
    other_writer = reopen_warehouse(warehouse)
    table.merge(other_writer, spark.range(2)).commit_to(other_writer)
    other_writer.commit(progress={"stream": 0})
    with pytest.raises(ConcurrentWriteError):
        table.merge(warehouse, spark.range(2)).commit_to(warehouse)
    with pytest.raises(ConcurrentWriteError):
        warehouse.commit(progress={"stream": 0})


def test_partial_rewrite_preserves_other_files_and_compaction_merges_them(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "ware house 100%"))
    warehouse.commit(
        warehouse.overwrite(
            "parts",
            spark.range(0, 4, 1, 4).selectExpr("id", "'a/b' AS part"),
            PARTITIONED_LAYOUT,
        )
    )
    files = collect_file_paths(warehouse.read("parts", with_file=True).filter("id = 2"))
    warehouse.commit(
        warehouse.rewrite(
            "parts",
            files,
            lambda df: df.selectExpr("id + 10 AS id", "part"),
            PARTITIONED_LAYOUT,
        )
    )
    assert len(warehouse.unlisted_paths()) == 1 and len(warehouse.folders("parts")) == 4
    compact(warehouse, "parts", PARTITIONED_LAYOUT)
    assert collect_sorted_rows(warehouse.read("parts"), "id") == [
        (0,),
        (1,),
        (3,),
        (12,),
    ]
    assert (len(warehouse.read("parts").inputFiles()), warehouse.revision("parts")) == (
        1,
        2,
    )


def test_note_upserts_by_key(warehouse):
    for key, value in [("a", 1), ("b", 2), ("a", 3)]:
        warehouse.commit(
            warehouse.note("marks", pa.table({"key": [key], "value": [value]}), key)
        )
    assert collect_sorted_rows(warehouse.read("marks")) == [("a", 3), ("b", 2)]


def test_replaced_and_uncommitted_writes_are_listed_but_not_deleted(spark, warehouse):
    changes = []
    for _ in range(2):
        changes.append(warehouse.overwrite("numbers", spark.range(1)))
        warehouse.commit(changes[-1])
    orphaned = [changes[0], warehouse.append("never_committed", spark.range(1))]
    expected = sorted(
        f"{warehouse.location}/{folder}"
        for change in orphaned
        for folder in change.folders.values()
    )
    assert warehouse.unlisted_paths() == expected
    assert all(Path(folder).is_dir() for folder in expected)


def test_unknown_table_error_includes_table_name(warehouse):
    with pytest.raises(LookupError, match="nowhere"):
        warehouse.read("nowhere")


def test_materialize_uses_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert new_scratch_path(spark, "rows").startswith(checkpoint_dir)
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_planner_defaults_preserve_user_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    conf = apply_planner_defaults(session).conf
    assert conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1"
    assert conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold", None) is None
    assert conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_query_does_not_modify_session_config(spark, small_dir):
    session = spark.newSession()
    original_conf = session.conf.getAll
    dim_store_upsert(session, small_dir).collect()
    assert session.conf.getAll == original_conf


def test_job_failure_does_not_cancel_concurrent_jobs(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
