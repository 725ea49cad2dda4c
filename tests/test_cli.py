"""End-to-end tests for the CLI jobs, from input files to exit code."""

import json

import pytest

from flightlens.cli import main
from flightlens.operators.marts import ROUTES
from flightlens.plans.build import FACT_TABLE
from flightlens.schemas import AIRPORTS
from tests.builders import (
    at,
    make_event,
    flight,
    make_log_line,
    page,
    record,
    make_feed_row,
    write_archive,
    write_log_file,
    write_parquet,
)
from tests.compare import rows


@pytest.fixture
def run(spark, warehouse):
    """Run a CLI command against the test warehouse, passing keyword arguments as options."""

    def run_command(*args, **options):
        flags = [
            arg
            for name, value in options.items()
            for arg in (f"--{name.replace('_', '-')}", str(value))
        ]
        return main([*args, *flags, "--warehouse", warehouse.path])

    return run_command


@pytest.fixture
def lookups(tmp_path):
    (tmp_path / "airlines.csv").write_text("carrier_code,airline_name\nAA,Alpha\n")
    (tmp_path / "airports.csv").write_text(
        f"{','.join(AIRPORTS)}\nJFK,Field,Town,NY,US,40.5,-73.8\n"
    )
    return {
        "airlines": tmp_path / "airlines.csv",
        "airports": tmp_path / "airports.csv",
    }


def test_daily_job_fails_on_quality_check_but_keeps_marts(
    run, lookups, warehouse, tmp_path
):
    assert run("load-dimensions", **lookups) == 0
    assert (
        run("daily", logs=write_log_file(tmp_path / "good.csv", make_log_line())) == 0
    )

    assert (
        run(
            "daily", logs=write_log_file(tmp_path / "bad.csv", make_log_line(origin=""))
        )
        == 1
    )

    assert rows(warehouse.table(ROUTES.name), "origin_airport", "total_flights") == [
        (None, 1)
    ]


def test_failed_sync_resumes_and_live_stream_updates_marts(
    run, lookups, warehouse, tmp_path, capsys
):
    paths = {
        "pages": write_parquet(
            tmp_path / "pages.parquet", "feed_pages", [page(1, 0, [record(), record()])]
        ),
        "history": write_parquet(
            tmp_path / "history.parquet", "flight_history", [flight(origin=None)]
        ),
        "landing": tmp_path / "landing",
        "output": tmp_path / "export",
    }
    assert (
        run(
            "sync",
            run_id="first",
            **paths,
            **lookups | {"airports": tmp_path / "absent.csv"},
        )
        == 1
    )
    assert not warehouse.snapshot().has(ROUTES.name)
    fact_files = warehouse.table(FACT_TABLE).inputFiles()

    assert run("sync", run_id="first", **paths, **lookups) == 0
    assert warehouse.table(FACT_TABLE).inputFiles() == fact_files
    assert len(list(paths["output"].glob("*/_SUCCESS"))) == 6

    write_parquet(
        tmp_path / "events" / "1.parquet", "live_flights", [make_event(1, at("09:00"))]
    )
    assert run("live", "--catch-up", events=tmp_path / "events") == 0
    assert (
        run("sql", "SELECT airline_name || '=' || total_flights FROM fct_delays") == 0
    )
    assert "Alpha=4" in capsys.readouterr().out


def test_failed_export_fails_sync_and_is_retried_on_restart(
    run, lookups, warehouse, tmp_path, caplog
):
    non_objects = ["null", "7", json.dumps(record())]
    pages = write_parquet(
        tmp_path / "pages.parquet",
        "feed_pages",
        [page(1, 0, [record(), "{}", *non_objects])],
    )
    inputs = {
        "pages": pages,
        "landing": tmp_path / "landing",
        "run_id": "first",
        **lookups,
    }
    (tmp_path / "a file").touch()

    assert run("sync", output=tmp_path / "a file" / "export", **inputs) == 1
    assert "2 flights, 3 records kept aside" in caplog.text

    assert run("sync", output=tmp_path / "export", **inputs) == 0
    assert len(list((tmp_path / "export").glob("*/_SUCCESS"))) == 6


def test_history_is_loaded_restated_and_registered_in_catalog(
    spark, run, lookups, tmp_path
):
    history = write_parquet(
        tmp_path / "history.parquet",
        "flight_history",
        [flight("JFK-JFK", flight_num="2")],
    )
    assert run("load-dimensions", **lookups) == 0
    assert run("load-history", history=history) == 0
    assert run("build") == 0
    assert (
        run(
            "merge-corrections",
            "--repair",
            logs=write_log_file(tmp_path / "log.csv", make_log_line()),
        )
        == 0
    )
    assert run("publish-catalog", namespace="operated") == 0
    assert rows(
        spark.table("operated.mart_route_performance"), "dest_airport", "total_flights"
    ) == [("LHR", 2)]


def test_saves_named_query_result(spark, tmp_path):
    archive = write_archive(tmp_path / "archive", flight_history=[flight()])
    assert (
        main(
            [
                "--save",
                str(tmp_path / "result"),
                "query",
                "top_routes",
                "--archive",
                archive,
            ]
        )
        == 0
    )
    assert rows(spark.read.parquet(str(tmp_path / "result")), "route") == [
        ("JFK ➔ LHR",)
    ]


def test_history_is_adopted_corrected_repaired_and_published(
    run, lookups, warehouse, tmp_path, capsys
):
    history = write_parquet(
        tmp_path / "history.parquet", "flight_history", [flight(), flight("JFK-JFK")]
    )
    corrections = write_log_file(
        tmp_path / "corrections.csv", make_log_line(arr_delay=25)
    )

    assert run("load-dimensions", **lookups) == 0
    assert run("adopt-history", history=history) == 0
    assert run("export", output=tmp_path / "export") == 1
    assert run("merge-corrections", logs=corrections) == 0
    assert run("repair") == 0
    assert run("build") == 0
    assert (
        run(
            "add-logs",
            logs=write_log_file(tmp_path / "log.csv", make_log_line(dest="CDG")),
            delivery="first",
        )
        == 0
    )
    assert run("check", "--strict") == 0
    assert run("publish-dashboard", output=tmp_path / "dashboard") == 0

    assert rows(warehouse.table(FACT_TABLE), "dest", "carrier_delay") == [
        ("CDG", 0),
        ("LHR", 0),
        ("LHR", 8),
    ]
    assert run("report", "routes", region="EU", search="cd") == 0
    assert "JFK ➔ CDG" in capsys.readouterr().out
    assert run("list-unused") == 0
    assert capsys.readouterr().out.split() == warehouse.unused_folders() != []


def test_file_to_file_jobs_write_output(spark, tmp_path):
    logs = write_log_file(tmp_path / "log.csv", make_log_line())
    archive = write_archive(
        tmp_path / "archive",
        flight_log=[{"file_id": 1, "line_no": 2, "line": "too short"}],
        feed_pages=[page(1, 0, [record()])],
    )
    commands = {
        "clean": f"clean-logs --roll-overnight --logs {logs} --output",
        "quarantine": f"quarantine-logs --lines {archive}/flight_log.parquet --output",
        "external": f"load-external --logs {logs} --staging {tmp_path}/staging --format parquet --table",
        "scan": f"scan-feed --feed {tmp_path}/landing/records --layout landed --output",
    }
    assert (
        main(
            [
                "ingest-pages",
                "--pages",
                f"{archive}/feed_pages.parquet",
                "--landing",
                f"{tmp_path}/landing",
            ]
        )
        == 0
    )
    for output, command in commands.items():
        assert main([*command.split(), f"{tmp_path}/{output}"]) == 0
        assert spark.read.parquet(f"{tmp_path}/{output}").count() == 1


def test_monitors_run_sequentially_on_shared_warehouse(spark, run, tmp_path):
    history = write_parquet(tmp_path / "history.parquet", "flight_history", [flight()])
    write_parquet(
        tmp_path / "events" / "1.parquet",
        "live_flights",
        [make_event(1, at("09:00"), dep_delay=20)],
    )
    write_parquet(
        tmp_path / "records" / "1.parquet",
        "feed_records",
        [make_feed_row(1, at("12:00"), record())],
    )
    events = tmp_path / "events"
    records = tmp_path / "records"
    model = f"{tmp_path}/model"

    assert (
        main(
            [
                "train",
                "late_arrivals",
                "--history",
                history,
                "--cutoff",
                "2025-01-01",
                "--output",
                model,
            ]
        )
        == 0
    )
    assert run("monitor", "--catch-up", events=events, model=model) == 0
    assert run("track-status", "--catch-up", records=records) == 0
    assert run("match-landings", "--catch-up", events=events, records=records) == 0

    for table in (
        "live_events",
        "delay_bursts",
        "late_arrival_scores",
        "flight_status",
        "departure_matches",
    ):
        assert run("sql", f"SELECT * FROM {table}") == 0
        assert spark.table(table).count() == 1
