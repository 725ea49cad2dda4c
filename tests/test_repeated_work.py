"""Test that warehouse jobs avoid redundant scans and writes without changing their results."""

from dataclasses import dataclass, field

import pytest
from pyspark.sql import DataFrameWriter

from flightlens.operators.feed_records import flatten_feed
from flightlens.operators.log_cleaning import clean_flight_log
from flightlens.operators.marts import MARTS
from flightlens.operators.repairs import repair_flights
from flightlens.operators.totals import precompute_totals
from flightlens.plans import facts
from flightlens.plans.build import (
    FACT_DATE_COLUMN,
    FACT_TABLE,
    build_warehouse,
    read_mart,
    rebuild_marts,
)
from flightlens.plans.feed import LANDED, UNREADABLE_RECORDS, load_feed
from flightlens.plans.refresh import sync_from_feed
from flightlens.sources.archive import table_path
from flightlens.sources.flight_log import split_log_lines
from flightlens.sources.replay import replay_dimension_files
from tests.builders import (
    MONDAY,
    SUNDAY,
    at,
    feed,
    flight,
    flights,
    make_log_line,
    make_log_lines_df,
    page,
    record,
    write_archive,
)
from tests.compare import rows

EDGE_CASE_FLIGHTS = [
    {},
    *[flight(dep_time="0500")] * 2,
    *[flight("JFK-JFK", flight_date=None, arr_delay=25)] * 2,
    flight(carrier=None, origin=None, dest=None, dep_time="soon", cancelled=None),
    flight(flight_num="7", arr_delay=40, causes=(None,) * 5, dep_delay=None),
    flight("LHR-JFK", flight_date=MONDAY, cancelled=1),
]


@dataclass
class ActionRecorder:
    """Record the input files of each DataFrame count or Parquet write, and the output path of each write."""

    sources: list = field(default_factory=list)
    targets: list = field(default_factory=list)

    def over(self, table_name):
        return sum(
            any(f"/{table_name}" in file for file in files) for files in self.sources
        )

    def into(self, table_name):
        return sum(f"/{table_name}/" in target for target in self.targets)


@pytest.fixture
def watch(spark, monkeypatch):
    """Return a function that starts recording DataFrame counts and Parquet writes."""

    def start_recording():
        df_class = type(spark.range(0))
        recorder = ActionRecorder()
        original_write = DataFrameWriter.parquet
        original_count = df_class.count

        def count_spy(df):
            recorder.sources.append(df.inputFiles())
            return original_count(df)

        def write_spy(writer, path, *args, **options):
            recorder.sources.append(writer._df.inputFiles())
            recorder.targets.append(path)
            original_write(writer, path, *args, **options)

        monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
        monkeypatch.setattr(df_class, "count", count_spy)
        return recorder

    return start_recording


def day_partitioned_warehouse(warehouse):
    with warehouse.update() as update:
        update.replace(FACT_TABLE, update.table(FACT_TABLE), FACT_DATE_COLUMN)
        rebuild_marts(update, MARTS)
    return warehouse


def make_clean_log(spark, *lines):
    return clean_flight_log(split_log_lines(make_log_lines_df(spark, *lines)))


@pytest.mark.parametrize("records", [EDGE_CASE_FLIGHTS, []])
def test_precomputed_totals_match_per_mart_aggregation(spark, records):
    flights_df = flights(spark, *records)
    precomputed = precompute_totals(flights_df, [mart.grouping() for mart in MARTS])
    for mart in MARTS:
        assert mart.totals(precomputed).dtypes == mart.totals(flights_df).dtypes
        assert rows(mart.totals(precomputed)) == rows(mart.totals(flights_df))


def test_mart_build_scans_fact_table_once(spark, stocked, watch):
    warehouse = day_partitioned_warehouse(stocked(flight()))
    recorder = watch()
    build_warehouse(spark, warehouse.path)
    assert recorder.over(FACT_TABLE) == 1


def test_correct_and_repair_writes_fact_table_and_each_mart_once(spark, stocked, watch):
    warehouse = day_partitioned_warehouse(
        stocked(flight(), flight("JFK-JFK", flight_date=MONDAY))
    )
    [monday_partition], recorder = (
        warehouse.snapshot().stored_days(FACT_TABLE)[MONDAY],
        watch(),
    )

    facts.correct_and_repair(
        warehouse, make_clean_log(spark, make_log_line(arr_delay=30))
    )

    assert [
        recorder.into(name) for name in (FACT_TABLE, *(mart.name for mart in MARTS))
    ] == [1] * 4
    # One scan finds the rows to repair, and another rewrites their date partition.
    assert recorder.over(monday_partition) == 2


@pytest.mark.parametrize("sound_days, has_log", [(0, True), (5, True), (0, False)])
def test_correct_and_repair_matches_sequential_merge_and_repair(
    spark, stocked, sound_days, has_log
):
    valid_flights = [
        flight(flight_date=at("00:00", SUNDAY, days=-1 - n).date())
        for n in range(sound_days)
    ]
    lines = [
        make_log_line(arr_delay=1),
        make_log_line(arr_delay=30),
        make_log_line(carrier=""),
        "",
    ]
    lines += [make_log_line(flight_date="2024-02-01", dest="JFK")] * 2
    log_df = make_clean_log(spark, *(lines if has_log else []))
    tables = (
        FACT_TABLE,
        facts.LAST_REPAIRS,
        facts.LAST_CORRECTIONS,
        facts.UNKEYED_CORRECTIONS,
    )

    warehouse = stocked(*EDGE_CASE_FLIGHTS, *valid_flights)
    facts.merge_corrections(warehouse, log_df)
    facts.repair_facts(warehouse)
    expected = [rows(warehouse.table(name)) for name in tables]

    facts.correct_and_repair(
        day_partitioned_warehouse(stocked(*EDGE_CASE_FLIGHTS, *valid_flights)), log_df
    )

    assert [rows(warehouse.table(name)) for name in tables] == expected
    assert_marts_match_full_rebuild(warehouse.snapshot())


def test_marts_retain_adopted_days_when_all_appended_partitions_are_replaced(
    spark, stocked
):
    warehouse = stocked(flight(flight_date=MONDAY), flight(flight_num="7"))
    facts.apply_delivery_incrementally(warehouse, "sunday", flights(spark, flight()))

    facts.correct_and_repair(
        warehouse, make_clean_log(spark, make_log_line(arr_delay=30))
    )

    fact_rows = rows(
        warehouse.table(FACT_TABLE), "flight_date", "flight_num", "carrier_delay"
    )
    assert fact_rows == [(SUNDAY, "100", 9), (SUNDAY, "7", 0), (MONDAY, "100", 0)]
    assert_marts_match_full_rebuild(warehouse.snapshot())


def test_sync_scans_landed_feed_once_and_counts_rows_during_write(
    spark, warehouse, tmp_path, watch
):
    pages = [page(1, 0, [record(), record(), "{}", "null", "7"])] * 2
    archive = write_archive(
        tmp_path / "archive", feed_pages=pages, flight_history=EDGE_CASE_FLIGHTS
    )
    dimension_paths = replay_dimension_files(spark, archive)
    recorder = watch()

    outcomes = sync_from_feed(
        spark,
        pages_path=table_path(archive, "feed_pages"),
        airlines_path=dimension_paths["airlines"],
        airports_path=dimension_paths["airports"],
        landing_path=str(tmp_path / "landing"),
        warehouse_path=warehouse.path,
        export_path=str(tmp_path / "export"),
        history_path=table_path(archive, "flight_history"),
    )

    assert (
        outcomes[1].note
        == f"{len(EDGE_CASE_FLIGHTS) + 3} flights, 2 records kept aside"
    )
    assert rows(warehouse.table(UNREADABLE_RECORDS)) == [
        (1, 0, at("12:00"), 3, None),
        (1, 0, at("12:00"), 4, "7"),
    ]
    assert recorder.over(f"landing/{LANDED}") == 1
    # Before the export, one scan builds the marts and another runs the data quality checks.
    assert recorder.over(FACT_TABLE) == 2


# The malformed records are synthetic test data.
@pytest.mark.parametrize("broken", [[], ["{", "{", "[]", ""]])
@pytest.mark.parametrize(
    "sound", [[], ["{}", record(flight_date=None), record(delay=40), record(delay=40)]]
)
def test_every_feed_record_is_loaded_or_quarantined(
    spark, warehouse, tmp_path, sound, broken
):
    (tmp_path / "feed.json").write_text("".join(f"{text}\n" for text in sound + broken))

    assert load_feed(
        spark, str(tmp_path / "feed.json"), warehouse.path, "lines"
    ) == len(sound)

    assert rows(warehouse.table(FACT_TABLE)) == rows(
        repair_flights(flatten_feed(feed(spark, *sound)))
    )
    assert rows(warehouse.table(UNREADABLE_RECORDS)) == [
        (text,) for text in sorted(broken)
    ]


def assert_marts_match_full_rebuild(snapshot):
    for mart in MARTS:
        rebuilt_df = mart.build(
            snapshot.table(FACT_TABLE), *map(snapshot.table, mart.lookups)
        )
        assert rows(read_mart(snapshot, mart)) == rows(rebuilt_df)
