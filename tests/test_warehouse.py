"""Test that warehouse updates are atomic and that cleanup removes only files the warehouse wrote."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from flightlens.schemas import FLIGHTS
from flightlens.session import run_concurrently, session_settings
from flightlens.storage.files import list_names, write_text_atomic
from flightlens.storage.pointer import ConcurrentUpdateError
from flightlens.storage.scratch import (
    create_scratch_folder,
    scratch_scope,
    get_scratch_root,
)
from flightlens.storage.warehouse import MissingTableError, Warehouse
from tests.builders import MONDAY, SUNDAY, flight, flights, write_parquet
from tests.compare import rows


def replace(warehouse, row_count):
    with warehouse.update() as update:
        update.replace("numbers", warehouse.spark.range(0, row_count, 1, 1))


def folders(warehouse, table_name):
    return list(Path(warehouse.path, table_name).iterdir())


def test_missing_table_error_includes_table_name(warehouse):
    with pytest.raises(MissingTableError, match="numbers"):
        warehouse.table("numbers")


def test_update_commits_atomically_with_snapshot_isolation(spark, warehouse):
    replace(warehouse, 1)
    old_snapshot = warehouse.snapshot()
    with warehouse.update() as update:
        update.append("numbers", spark.range(2))
        update.replace("others", spark.range(1))
        assert update.table("numbers").count() == 3
        assert warehouse.table("numbers").count() == 1
        assert not warehouse.snapshot().has("others")
    assert warehouse.table("numbers").count() == 3
    assert old_snapshot.table("numbers").count() == 1


def test_failed_update_is_rolled_back(spark, warehouse):
    replace(warehouse, 1)
    with pytest.raises(Exception, match="broken"), warehouse.update() as update:
        update.replace("numbers", spark.range(5))
        update.replace(
            "others",
            spark.range(1).selectExpr("if(id = 0, raise_error('broken'), id) AS id"),
        )
    assert warehouse.table("numbers").count() == 1
    assert len(folders(warehouse, "numbers")) == 1


def test_second_concurrent_commit_is_rejected(spark, warehouse):
    with pytest.raises(ConcurrentUpdateError), warehouse.update() as update:
        update.replace("numbers", spark.range(5))
        replace(Warehouse(spark, warehouse.path), 2)
    assert warehouse.table("numbers").count() == 2


def test_append_rejects_schema_mismatch(spark, warehouse):
    replace(warehouse, 1)
    with pytest.raises(ValueError, match="columns"), warehouse.update() as update:
        update.append("numbers", spark.range(1).selectExpr("string(id) AS id"))


@pytest.mark.parametrize("partition_column", [None, "flight_date"])
def test_replace_days_preserves_other_partitions_and_adopted_files(
    spark, warehouse, tmp_path, partition_column
):
    source_rows = [
        flight(flight_date=day, flight_num="old") for day in (None, SUNDAY, MONDAY)
    ]
    source_path = str(tmp_path / "history")
    flights(spark, *source_rows).write.parquet(
        source_path, partitionBy=partition_column
    )
    with warehouse.update() as update:
        update.adopt("flights", source_path, FLIGHTS, "flight_date")
        for flight_num in ("first", "second"):
            update.replace_days(
                "flights",
                flights(spark, flight(flight_num=flight_num)),
                "flight_date",
                [SUNDAY],
            )
        update.append(
            "flights", flights(spark, flight(flight_num="late")), "flight_date"
        )

    snapshot = warehouse.snapshot()
    stored_rows = rows(snapshot.table("flights"), "flight_date", "flight_num")
    assert stored_rows == [
        (None, "old"),
        (SUNDAY, "late"),
        (SUNDAY, "second"),
        (MONDAY, "old"),
    ]
    for day in (None, SUNDAY, MONDAY):
        input_files = snapshot.table_days("flights", [day]).inputFiles()
        assert input_files and all(f"stored_day={day}" in file for file in input_files)
    assert snapshot.table("flights").columns == list(FLIGHTS)
    assert spark.read.parquet(source_path).count() == 3


def test_replaced_tables_and_partitions_are_listed_as_unused_but_not_deleted(
    spark, warehouse
):
    replace(warehouse, 1)
    with warehouse.update() as update:
        update.replace(
            "flights", flights(spark, flight(), flight(flight_date=None)), "flight_date"
        )
    (numbers_dir,), (flights_dir,) = folders(warehouse, "numbers"), folders(
        warehouse, "flights"
    )

    replace(warehouse, 2)
    with warehouse.update() as update:
        update.replace_days("flights", flights(spark), "flight_date", [None])

    unused = warehouse.unused_folders()
    assert {f"{flights_dir}/stored_day=None", str(numbers_dir)} <= set(unused) and all(
        Path(path).exists() for path in unused
    )
    active_files = (
        warehouse.table("flights").inputFiles()
        + warehouse.table("numbers").inputFiles()
    )
    assert len(active_files) == 2 and not any(
        path in file for path in unused for file in active_files
    )


def test_adopted_files_inside_warehouse_are_not_listed_as_unused(warehouse):
    source_path = write_parquet(
        f"{warehouse.path}/flights/history/1.parquet", "flight_history", [flight()]
    )
    with warehouse.update() as update:
        update.adopt("flights", source_path, FLIGHTS)
    assert warehouse.unused_folders() == []


def test_scratch_folder_is_created_under_shared_root(spark):
    assert create_scratch_folder(spark, "probe").startswith(get_scratch_root(spark))


def test_scratch_scope_cleans_up_only_folders_created_by_its_jobs(spark):
    unscoped_path = create_scratch_folder(spark, "outside")
    with scratch_scope():
        scoped_paths = run_concurrently(
            spark, lambda label: create_scratch_folder(spark, label), ["one", "two"]
        )
    remaining_names = list_names(spark, get_scratch_root(spark))
    assert [
        Path(path).name in remaining_names for path in (unscoped_path, *scoped_paths)
    ] == [True, False, False]


def test_session_settings_are_restored_on_exit(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3", "made.up": "1"}):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert (
        spark.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get("made.up", None),
    ) == ("8", None)


def test_only_local_sessions_fall_back_to_default_scratch_root():
    def make_mock_session(master, **settings):
        context = Mock(master=master)
        context.getCheckpointDir.side_effect = [None, "made up"]
        return Mock(conf=settings, sparkContext=context)

    assert (
        get_scratch_root(
            make_mock_session("yarn", **{"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    assert get_scratch_root(make_mock_session("local[2]")) == "made up"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(make_mock_session("yarn"))


def test_atomic_write_does_not_overwrite_existing_file(spark, tmp_path):
    write_text_atomic(spark, f"{tmp_path}/note", "first")
    with pytest.raises(FileExistsError):
        write_text_atomic(spark, f"{tmp_path}/note", "second")
    assert (tmp_path / "note").read_text() == "first"
