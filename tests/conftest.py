import os

import pytest

from flightlens.plans.build import FACT_DATE_COLUMN, FACT_TABLE
from flightlens.schemas import DIMENSIONS, FLIGHTS
from flightlens.session import build_session
from flightlens.sources.archive import table_path
from flightlens.storage.warehouse import Warehouse
from tests.builders import airport, write_archive


@pytest.fixture(scope="session")
def spark():
    # This time zone has a DST gap on 2024-03-31, which the test data covers. Results must not be affected by it.
    spark_conf = {
        "spark.sql.session.timeZone": "Europe/Berlin",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def archives():
    """The folder that holds the sample archives sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(archives):
    return f"{archives}/sf0.01"


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def stocked(spark, warehouse, tmp_path):
    """Provide a factory that returns the warehouse populated with dimension tables and the given flights."""

    def populate_warehouse(*flight_records):
        archive = write_archive(
            tmp_path / "archive",
            flight_history=flight_records,
            airlines=[{"carrier_code": "AA", "airline_name": "Alpha"}],
            airports=[airport("JFK"), airport("LHR")],
        )
        with warehouse.update() as update:
            update.adopt(
                FACT_TABLE,
                table_path(archive, "flight_history"),
                FLIGHTS,
                FACT_DATE_COLUMN,
            )
            for name, columns in DIMENSIONS.items():
                update.adopt(name, table_path(archive, name), columns)
        return warehouse

    return populate_warehouse
