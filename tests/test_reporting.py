"""Test named warehouse reports with user-supplied filters."""

from functools import partial

import pytest

from flightlens.plans.build import build_warehouse
from flightlens.plans.reporting import REPORTS, ReportContext
from flightlens.sources.regions import read_regions
from tests.builders import flight
from tests.compare import rows


@pytest.fixture
def select(spark, stocked):
    warehouse = stocked(
        *[flight("ATL-ORD")] * 3,
        *[flight(arr_delay=10)] * 2,
        flight("CDG-SIN", arr_delay=40),
    )
    build_warehouse(spark, warehouse.path)
    return partial(
        ReportContext, warehouse.snapshot(), region_airports=read_regions(spark)
    )


def test_every_report_has_rows(select):
    assert [
        name for name, report in REPORTS.items() if not report(select()).collect()
    ] == []


def test_filters_apply_after_global_top_routes_limit(spark, select, tmp_path):
    def get_origins(**filters):
        return [
            row.origin_airport for row in REPORTS["routes"](select(**filters)).collect()
        ]

    assert get_origins(region="EU") == ["JFK", "CDG"]
    assert get_origins(region="EU", top=2) == ["JFK"]
    assert get_origins(search="r town") == ["JFK"]
    assert get_origins(region="MOON") == []
    (tmp_path / "regions.csv").write_text("region_code,iata_code\nMOON,ORD\n")
    assert get_origins(
        region="MOON", region_airports=read_regions(spark, f"{tmp_path}/regions.csv")
    ) == ["ATL"]

    assert rows(REPORTS["route-kpis"](select(region="EU"))) == [
        ("EU", 3, 20.0, 18.4, 4.0)
    ]
    assert rows(REPORTS["airline-ranking"](select(hub="CDG"))) == [
        (1, "Alpha", 1, 40.0)
    ]
