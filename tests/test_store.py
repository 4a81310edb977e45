"""Test that stored tables are updated atomically and their files are never deleted."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error

from tallyward import Store
from tallyward.operators.relational import get_latest_records
from tallyward.scratch import (
    IterationCheckpointer,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from tallyward.session import run_concurrently
from tallyward.sources.exports import ExportDirectory
from tallyward.sources.folders import TemporaryFolder
from tallyward.sources.merges import DatePartitionedTable, MergeOnReadTable, upsert
from tallyward.sources.store import TableLayout
from tests.builders import values
from tests.stops import stopped_at_commit

MONDAY, TUESDAY, WEDNESDAY = (date(2025, 10, day) for day in (13, 14, 15))


def test_multi_table_commit_is_atomic(spark, out):
    def write_tables(size: int) -> None:
        with Store(spark, out).transaction() as txn:
            txn.replace("a", spark.range(size))
            txn.replace("b", txn.read("a"))
            txn.set_note("size", size)

    def read_state(store: Store) -> tuple:
        return store.read("a").count(), store.read("b").count(), store.note("size")

    write_tables(1)
    snapshot_reader = Store(spark, out)
    with stopped_at_commit(1):
        write_tables(2)
    assert read_state(Store(spark, out)) == (1, 1, 1)
    write_tables(3)
    assert read_state(Store(spark, out)) == (3, 3, 3)
    assert read_state(snapshot_reader) == (1, 1, 1)
    assert len(Store(spark, out).superseded("a")) == 2


def test_second_concurrent_commit_fails(spark, out):
    with pytest.raises(FileExistsError), Store(spark, out).transaction() as slow_txn:
        with Store(spark, out).transaction() as fast_txn:
            fast_txn.set_note("winner", "fast")
        slow_txn.set_note("winner", "slow")
    assert Store(spark, out).note("winner") == "fast"


def test_append_rejects_schema_mismatch(spark, out):
    with pytest.raises(ValueError, match="differ"), Store(
        spark, out
    ).transaction() as txn:
        txn.append("a", spark.range(1))
        txn.append("a", spark.range(1).toDF("other"))


def test_upsert_moves_rows_and_rewrites_only_affected_partitions(spark, out):
    store = Store(spark, out)

    def upsert_rows(*rows: tuple) -> None:
        with store.transaction() as txn:
            upsert(
                txn,
                "t",
                spark.createDataFrame(rows, "id string, version int, day date"),
                key=["id"],
                combine=lambda df: get_latest_records(df, ["id"], ["version"]),
                layout=TableLayout("day"),
            )

    upsert_rows(
        ("moves", 1, MONDAY),
        ("stays", 1, WEDNESDAY),
        ("undated", 1, None),
        ("late", 2, None),
    )
    [unaffected_path] = [path for path in store.paths("t") if str(WEDNESDAY) in path]
    upsert_rows(("moves", 2, TUESDAY), ("late", 1, TUESDAY))
    stored = values(store.read("t"), "id", "version", "day")
    assert stored == [
        ("late", 2, None),
        ("moves", 2, TUESDAY),
        ("stays", 1, WEDNESDAY),
        ("undated", 1, None),
    ]
    assert store.dates("t") == [TUESDAY, WEDNESDAY]
    assert unaffected_path in store.paths("t")
    assert len(store.superseded("t")) == 2 and unaffected_path not in store.superseded(
        "t"
    )
    assert values(spark.sql(store.sql("t")), "id", "version", "day") == stored


def test_date_partitioned_table_compacts_only_partitions_over_append_limit(spark, out):
    table = DatePartitionedTable("t", TableLayout("day"), appends_per_date=2)
    store = Store(spark, out)
    paths = []
    for day in (MONDAY, TUESDAY, TUESDAY, TUESDAY):
        with store.transaction() as txn:
            table.add(txn, spark.range(1).withColumn("day", lit(day)))
        paths.append(store.paths("t"))
    assert list(map(len, paths)) == [1, 2, 3, 2] and paths[0] == store.paths(
        "t", [MONDAY]
    )
    assert values(store.read("t", [TUESDAY]), "day") == [TUESDAY] * 3


def test_merge_on_read_table_compacts_appends(spark, out):
    table = MergeOnReadTable(
        "sums", lambda df: df.groupBy("id").agg(F.sum("n").alias("n")), fan_in=2
    )
    store, path_counts = Store(spark, out), []
    for size in range(1, 5):
        with store.transaction() as txn:
            table.add(txn, spark.range(size).withColumn("n", lit(1)))
        path_counts.append(len(store.paths("sums")))
    assert path_counts == [1, 1, 2, 1]
    assert values(table.read(store), "id", "n") == [(0, 4), (1, 3), (2, 2), (3, 1)]
    assert values(table.read(store, only=spark.range(1)), "id", "n") == [(0, 4)]


def test_export_is_replaced_only_after_successful_write(spark, out):
    exports = ExportDirectory(spark, out)
    exports.write_csv("report", spark.range(1))
    with pytest.raises(Exception, match="broken row"):
        exports.write_csv(
            "report",
            spark.range(1).select(raise_error("broken row").cast("bigint").alias("id")),
        )
    assert values(exports.read_csv("report", "id bigint"), "id") == [0]
    exports.write_csv("report", spark.range(5, 7))
    assert values(exports.read_csv("report", "id bigint"), "id") == [5, 6]
    assert len(list(Path(out, "_superseded").iterdir())) == 1


def test_intermediate_results_use_session_checkpoint_dir(spark, setting, out):
    setting("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    setting("spark.checkpoint.dir", out)
    assert new_scratch_path(spark, "job").startswith(f"{out}/job-")
    assert all(out in file for file in materialize(spark.range(3)).inputFiles())


def test_scratch_scope_removes_only_its_own_files(spark):
    def get_first_file(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file://"))

    outer_df = materialize(spark.range(3))
    with scratch_scope():
        scratch_files = [
            get_first_file(df)
            for df in run_concurrently(spark, materialize, [outer_df, outer_df])
        ]
        assert all(file.exists() for file in scratch_files)
    assert not any(file.exists() for file in scratch_files)
    assert outer_df.count() == materialize(outer_df).count() == 3


def test_iteration_checkpointer_keeps_only_latest_checkpoint(spark, setting, out):
    setting("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    setting("spark.checkpoint.dir", out)
    with scratch_scope():
        checkpointer, df = IterationCheckpointer(), spark.range(1)
        for _ in range(3):
            df = checkpointer.advance(
                lambda previous_df: materialize(previous_df).union(previous_df), df
            )
            assert len(list(Path(out).iterdir())) == 1
        assert df.count() == 8
    assert list(Path(out).iterdir()) == []


def test_temporary_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        TemporaryFolder(spark, str(tmp_path))
