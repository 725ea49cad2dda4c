"""Tests for loading lookup tables and publishing marts, quality reports, CSV exports, dashboards and external tables."""

import csv
import json
from pathlib import Path

import pytest

from flightlens.operators.marts import MARTS
from flightlens.operators.quality import control_totals
from flightlens.plans import dashboard
from flightlens.plans.build import (
    FACT_DATE_COLUMN,
    FACT_TABLE,
    StaleMartError,
    build_warehouse,
    read_relations,
)
from flightlens.plans.catalog import catalog_totals, publish_catalog
from flightlens.plans.checks import QUALITY_REPORT, FailedChecksError, check_warehouse
from flightlens.plans.dashboard import (
    current_documents_path,
    publish_dashboard,
    read_dashboard,
)
from flightlens.plans.dimensions import InvalidKeyError, load_dimensions
from flightlens.plans.export import ExportResult, export_csv
from flightlens.plans.facts import append_deliveries, apply_delivery_incrementally
from flightlens.plans.logs import ReconciliationError, load_external_table
from flightlens.schemas import AIRPORTS
from flightlens.sources.csv_tables import read_dimension_file, write_csv_table
from flightlens.storage.external import ExternalTable
from flightlens.storage.warehouse import MissingTableError
from tests.builders import MONDAY, SUNDAY, airport, airports, at, flight, flights
from tests.compare import rows

CSV_EDGE_CASE_TEXTS = [
    "a,b",
    '"',
    'a "b", c',
    "back\\",
    '\\"',
    "two\nlines",
    "cr\r\nlf",
    "cr\ronly",
]
CSV_EDGE_CASE_TEXTS += [" pad\t", "Törß 東", "NA", "#"]


def load(warehouse, input_dir, airline_lines):
    (input_dir / "airlines.csv").write_text(
        f"carrier_code,airline_name\n{airline_lines}\n"
    )
    (input_dir / "airports.csv").write_text(
        f'{",".join(AIRPORTS)}\nJFK,"Field, North",,"",US,40.5,""\n'
    )
    load_dimensions(
        warehouse.spark,
        f"{input_dir}/airlines.csv",
        f"{input_dir}/airports.csv",
        warehouse.path,
    )


def test_lookup_load_applies_schema_and_overwrites_tables(warehouse, tmp_path):
    load(warehouse, tmp_path, "OLD,Gone")
    load(warehouse, tmp_path, 'NA,NA\n"",Nameless')
    assert rows(warehouse.table("airlines")) == [("", "Nameless"), ("NA", "NA")]
    assert rows(warehouse.table("airports")) == [
        ("JFK", "Field, North", None, None, "US", 40.5, None)
    ]


def test_null_or_duplicate_key_raises_and_preserves_existing_table(warehouse, tmp_path):
    load(warehouse, tmp_path, "AA,Alpha")
    for lines in ("BB,One\nBB,Two", ",No code"):
        with pytest.raises(InvalidKeyError, match="carrier_code"):
            load(warehouse, tmp_path, lines)
    assert rows(warehouse.table("airlines")) == [("AA", "Alpha")]


def test_lookup_values_round_trip_through_csv(spark, tmp_path):
    airports_df = airports(
        spark,
        *(airport(text, 0.1 + 0.2, -1e-9, city=text) for text in CSV_EDGE_CASE_TEXTS),
    )
    write_csv_table(airports_df, str(tmp_path))
    assert rows(read_dimension_file(spark, str(tmp_path), AIRPORTS)) == rows(
        airports_df
    )


def test_built_relations_can_be_queried_by_name(spark, stocked):
    warehouse = stocked(flight(), flight(cancelled=1), {})

    build_warehouse(spark, warehouse.path)

    assert rows(control_totals(read_relations(warehouse.snapshot()))) == [
        ("fct_delays", 2, 3, 1),
        ("mart_congestion", 2, 2, 0),
        ("mart_route_performance", 2, 3, 1),
        ("stg_flights", 3, 3, 1),
    ]
    assert spark.sql("SELECT * FROM stg_flights WHERE is_cancelled").count() == 1
    assert all(tuple(spark.table(mart.name).columns) == mart.columns for mart in MARTS)


def test_failed_build_publishes_no_marts(spark, warehouse):
    append_deliveries(warehouse, {"only facts": flights(spark, flight())})
    with pytest.raises(MissingTableError, match="airlines"):
        build_warehouse(spark, warehouse.path)
    assert not any(warehouse.snapshot().has(mart.name) for mart in MARTS)


def test_failed_checks_are_always_persisted_and_raise_only_in_strict_mode(
    spark, stocked, caplog
):
    warehouse = stocked(flight(), flight(carrier=None), flight(carrier=None))
    build_warehouse(spark, warehouse.path)

    with pytest.raises(FailedChecksError) as exc_info:
        check_warehouse(spark, warehouse.path, strict=True)

    assert exc_info.value.failures == {
        "stg_flights.carrier_code": 2,
        "fct_delays.carrier_code": 1,
    }
    assert warehouse.table(QUALITY_REPORT).count() == 10
    assert check_warehouse(spark, warehouse.path).filter("should_warn").count() == 2
    assert "2 not-null check(s) failed" in caplog.text


def test_export_writes_standard_csv_and_isolates_failures(spark, stocked, tmp_path):
    warehouse_without_marts = stocked(
        *(flight(origin_city=text) for text in CSV_EDGE_CASE_TEXTS)
    )

    results = export_csv(spark, warehouse_without_marts.path, str(tmp_path / "export"))

    assert (
        ExportResult(
            "stg_flights",
            "ok",
            len(CSV_EDGE_CASE_TEXTS),
            20,
            19 * len(CSV_EDGE_CASE_TEXTS),
        )
        in results
    )
    assert [r for r in results if r.status != "ok"] == [
        ExportResult(mart.name, "failed") for mart in MARTS
    ]
    exported_rows = []
    for path in (tmp_path / "export" / "stg_flights").glob("*.csv"):
        with path.open(newline="") as file:
            exported_rows += csv.DictReader(file)
    assert sorted(row["origin_city"] for row in exported_rows) == sorted(
        CSV_EDGE_CASE_TEXTS
    )
    assert exported_rows[0]["actual_dep_timestamp"] == "2024-01-07 08:30:00"


def test_publishing_requires_warehouse_with_marts(spark, warehouse, stocked, tmp_path):
    with pytest.raises(FileNotFoundError, match="No warehouse"):
        export_csv(spark, warehouse.path, str(tmp_path / "export"))
    with pytest.raises(MissingTableError, match="fct_delays"):
        publish_dashboard(spark, stocked(flight()).path, str(tmp_path / "dashboard"))


def test_export_cannot_overwrite_warehouse_directories(spark, stocked):
    warehouse = stocked(flight())
    with pytest.raises(ValueError, match="would replace"):
        export_csv(spark, warehouse.path, f"{warehouse.path}/")


def test_dashboard_publishes_four_json_files_from_same_snapshot(
    spark, stocked, tmp_path
):
    warehouse = stocked(
        flight(), flight(), flight("XXX-LHR", carrier=None, flight_date=MONDAY)
    )
    build_warehouse(spark, warehouse.path)
    for _ in range(2):
        publish_dashboard(spark, warehouse.path, str(tmp_path / "dashboard"))

    json_paths = sorted(
        Path(current_documents_path(spark, str(tmp_path / "dashboard"))).glob(
            "*/*.json"
        )
    )
    congestion, carriers, routes, summary = documents = [
        json.loads(path.read_text()) for path in json_paths
    ]
    assert {document["warehouse_version"] for document in documents} == {
        warehouse.snapshot().version
    }
    assert summary["entries"][0]["total_flights"] == 3
    assert [entry["carrier"] for entry in carriers["entries"]] == [
        "Alpha",
        "Unknown Airline",
    ]
    assert [(entry["route"], entry["origin_city"]) for entry in routes["entries"]] == [
        ("JFK ➔ LHR", "JFK Town"),
        ("XXX ➔ LHR", None),
    ]
    assert [entry["day_of_week"] for entry in congestion["entries"]] == [
        "Sunday",
        "Monday",
    ]


def test_failed_publish_preserves_previous_dashboard(
    spark, stocked, tmp_path, monkeypatch
):
    def simulate_crash(*_):
        raise OSError("stopped")

    warehouse = stocked(flight())
    path = str(tmp_path / "dashboard")
    build_warehouse(spark, warehouse.path)
    publish_dashboard(spark, warehouse.path, path)
    previous_rows = rows(read_dashboard(spark, path))
    apply_delivery_incrementally(warehouse, "more", flights(spark, flight()))

    monkeypatch.setattr(dashboard, "move_pointer", simulate_crash)
    with pytest.raises(OSError, match="stopped"):
        publish_dashboard(spark, warehouse.path, path)
    assert rows(read_dashboard(spark, path)) == previous_rows


def test_lookup_load_refreshes_marts(spark, stocked, tmp_path):
    warehouse = stocked(flight())
    build_warehouse(spark, warehouse.path)

    load(warehouse, tmp_path, "AA,Renamed")

    relations = read_relations(warehouse.snapshot())
    assert rows(relations["fct_delays"], "airline_name", "total_flights") == [
        ("Renamed", 1)
    ]
    assert rows(
        relations["mart_route_performance"], "origin_airport_name", "dest_city"
    ) == [("Field, North", None)]


@pytest.mark.parametrize("changed", [FACT_TABLE, "airlines"])
def test_stale_marts_block_publishing(spark, stocked, tmp_path, changed):
    warehouse = stocked(flight())
    output_dir = tmp_path / "output"
    build_warehouse(spark, warehouse.path)
    with warehouse.update() as update:
        update.replace(changed, update.table(changed).limit(0))

    for job in (export_csv, publish_dashboard):
        with pytest.raises(StaleMartError, match="fct_delays"):
            job(spark, warehouse.path, str(output_dir))
    with pytest.raises(StaleMartError, match="fct_delays"):
        check_warehouse(spark, warehouse.path)
    assert not output_dir.exists()


def test_catalog_reflects_reloads_and_never_overwrites_managed_tables(
    spark, stocked, tmp_path
):
    warehouse = stocked()
    with pytest.raises(ValueError, match="Adopted"):
        publish_catalog(warehouse.snapshot(), "reloaded")
    for flight_rows in (
        [flight(), flight(flight_date=None), {}],
        [flight(cancelled=1), flight(flight_date=MONDAY)],
    ):
        with warehouse.update() as update:
            update.replace(FACT_TABLE, flights(spark, *flight_rows), FACT_DATE_COLUMN)
        build_warehouse(spark, warehouse.path)
        publish_catalog(warehouse.snapshot(), "reloaded")
        assert rows(spark.table("reloaded.stg_flights")) == rows(
            read_relations(warehouse.snapshot())["stg_flights"]
        )

    assert rows(catalog_totals(spark.newSession(), "reloaded")) == [
        ("airlines", "table", 1, None),
        ("airports", "table", 2, None),
        ("fct_delays", "table", 2, 2),
        ("mart_congestion", "table", 1, 1),
        ("mart_route_performance", "table", 1, 2),
        ("raw_flights", "table", 2, 2),
        ("stg_flights", "view", 2, 2),
    ]
    spark.sql(f"CREATE NAMESPACE taken LOCATION '{tmp_path}/taken'")
    spark.range(3).write.saveAsTable("taken.airlines")
    with pytest.raises(ValueError, match="no external table"):
        publish_catalog(warehouse.snapshot(), "taken")
    assert spark.table("taken.airlines").count() == 3


@pytest.mark.parametrize("in_catalog", [False, True])
def test_external_table_is_overwritten_and_reconciled(spark, tmp_path, in_catalog):
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS remote LOCATION '{tmp_path}/remote'")
    name = "remote.flights" if in_catalog else str(tmp_path / "target")
    target = ExternalTable("orc", name, {"compression": "zlib"}, in_catalog)
    target.replace(flights(spark, flight(flight_date=MONDAY)))
    flights_df = flights(
        spark, flight(arr_delay=5), flight(arr_delay=7, cancelled=1), {}
    )

    daily_totals_df = load_external_table(flights_df, str(tmp_path / "staging"), target)

    assert rows(daily_totals_df) == [
        (None, 1, 1, 0, 0, None, None),
        (SUNDAY, 2, 2, 1, 12, at("08:30"), at("08:30")),
    ]


def test_reconciliation_fails_when_target_drops_rows(spark, tmp_path):
    class LossyTable(ExternalTable):
        def replace(self, staged_df):
            super().replace(staged_df.limit(1))

    target = LossyTable("parquet", str(tmp_path / "target"))
    with pytest.raises(ReconciliationError):
        load_external_table(
            flights(spark, flight(), flight()), str(tmp_path / "staging"), target
        )


def test_jdbc_target_sets_dbtable_and_omits_options_from_str():
    # Dummy password, used only in this test.
    target = ExternalTable("jdbc", "analytics.flights", {"password": "made-up"})
    assert target.source_options() == {
        "password": "made-up",
        "dbtable": "analytics.flights",
    }
    assert "made-up" not in str(target)
