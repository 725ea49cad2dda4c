"""Tests for loading, appending to, repairing and correcting the fact table."""

import pytest
from pyspark.sql.functions import lit

from flightlens.operators.log_cleaning import clean_flight_log
from flightlens.operators.marts import CARRIER_DAYS, MARTS, ROUTES
from flightlens.plans import facts
from flightlens.plans.build import (
    FACT_DATE_COLUMN,
    FACT_TABLE,
    StaleMartError,
    read_mart,
    rebuild_marts,
)
from flightlens.plans.feed import UNREADABLE_RECORDS, load_feed
from flightlens.queries.quality import unified_flights
from flightlens.schemas import DELAY_CAUSES
from flightlens.sources.flight_log import split_log_lines
from tests.builders import (
    MONDAY,
    SUNDAY,
    at,
    make_event,
    flight,
    flights,
    make_log_line,
    make_log_lines_df,
    record,
    make_feed_row,
    write_archive,
    write_parquet,
)
from tests.compare import rows


def read_carrier_days(warehouse):
    return rows(
        read_mart(warehouse.snapshot(), CARRIER_DAYS),
        "flight_date",
        "total_flights",
        "avg_arr_delay_mins",
    )


def test_load_feed_overwrites_facts_with_repaired_feed_and_history(
    spark, warehouse, tmp_path
):
    (tmp_path / "feed.json").write_text(
        record(arrival={"iata": "JFK"}) + "\nnot a record\n"
    )
    history = write_parquet(
        tmp_path / "history.parquet", "flight_history", [flight("LHR-LHR")] * 2
    )

    for _ in range(2):
        assert (
            load_feed(
                spark, str(tmp_path / "feed.json"), warehouse.path, "lines", history
            )
            == 3
        )
    assert rows(warehouse.table(FACT_TABLE), "origin", "dest") == [
        ("JFK", "LHR"),
        ("LHR", "DXB"),
        ("LHR", "DXB"),
    ]
    assert rows(warehouse.table(UNREADABLE_RECORDS)) == [("not a record",)]


def test_repair_updates_only_matching_rows_and_is_idempotent(stocked):
    affected = [
        flight("ORD-ORD"),
        flight("LHR-LHR", arr_delay=16),
        flight(arr_delay=25, causes=(0, 9, None, 3, 9)),
    ]
    unaffected = [flight("ord-ORD", arr_delay=15), flight(origin=None, dest=None)]
    unaffected += [flight(arr_delay=25, carrier_delay=minutes) for minutes in (7, None)]
    warehouse = stocked(*affected, *unaffected)

    changed_df = facts.repair_facts(warehouse)

    assert rows(
        changed_df,
        "origin",
        "dest",
        *DELAY_CAUSES,
        "route_repaired",
        "causes_backfilled"
    ) == [
        ("JFK", "LHR", 8, 3, 6, 3, 9, False, True),
        ("LHR", "DXB", 5, 2, 4, 0, 6, True, True),
        ("ORD", "LHR", 0, 0, 0, 0, 0, True, False),
    ]
    repaired_df = warehouse.table(FACT_TABLE)
    assert repaired_df.count() == 7
    assert facts.repair_facts(warehouse).isEmpty()
    assert warehouse.table(FACT_TABLE).inputFiles() == repaired_df.inputFiles()


def test_append_is_idempotent_on_retry(spark, stocked):
    warehouse = stocked(flight())
    deliveries = {
        "first": flights(spark, flight(), flight(flight_date=None)),
        "second": flights(spark, flight()),
    }

    assert facts.append_deliveries(warehouse, {"first": deliveries["first"]}) == [
        "first"
    ]
    assert facts.append_deliveries(warehouse, deliveries) == ["second"]

    totals = rows(
        facts.delivery_totals(warehouse.snapshot()),
        "source",
        "flight_date",
        "flights",
        "day_flights",
    )
    assert totals == [
        ("first", None, 1, 1),
        ("first", SUNDAY, 1, 3),
        ("second", SUNDAY, 1, 3),
    ]


def test_rejects_delivery_with_mismatched_schema(spark, warehouse):
    valid_df = flights(spark, flight())
    for invalid_df in (
        valid_df.drop("dest"),
        valid_df.withColumn("dep_delay", lit("0")),
        valid_df.withColumn("extra", lit(1)),
    ):
        with pytest.raises(ValueError, match="columns"):
            facts.append_deliveries(warehouse, {"good": valid_df, "bad": invalid_df})
    assert not warehouse.snapshot().has(FACT_TABLE)


def test_incremental_update_is_idempotent_and_does_not_read_history(
    spark, stocked, tmp_path
):
    warehouse = stocked(flight(arr_delay=10), flight(arr_delay=20))
    with warehouse.update() as update:
        rebuild_marts(update, [CARRIER_DAYS])
    # Corrupt the history file so that any attempt to read it again fails.
    (tmp_path / "archive" / "flight_history.parquet").write_bytes(b"unreadable")
    delivery_df = flights(spark, flight(arr_delay=60), flight(flight_date=MONDAY))

    assert facts.apply_delivery_incrementally(
        warehouse, "monday", delivery_df, [CARRIER_DAYS]
    )
    assert not facts.apply_delivery_incrementally(
        warehouse, "monday", delivery_df, [CARRIER_DAYS]
    )

    assert read_carrier_days(warehouse) == [(SUNDAY, 3, 30.0), (MONDAY, 1, 0.0)]


def test_stale_mart_raises_on_read_and_is_fully_rebuilt_on_next_delivery(
    spark, stocked
):
    warehouse = stocked(flight())
    facts.apply_delivery_incrementally(
        warehouse, "first", flights(spark, flight()), [CARRIER_DAYS]
    )
    facts.append_deliveries(warehouse, {"second": flights(spark, flight())})
    with pytest.raises(StaleMartError, match="fct_delays"):
        read_carrier_days(warehouse)

    facts.apply_delivery_incrementally(
        warehouse, "third", flights(spark, flight()), [CARRIER_DAYS]
    )
    assert read_carrier_days(warehouse) == [(SUNDAY, 4, 0.0)]


@pytest.mark.parametrize("crowded_above", [1, 1000])
def test_upsert_replaces_all_matching_rows_with_latest_correction(
    spark, stocked, crowded_above
):
    duplicates = [flight(), flight(flight_num="200"), flight(flight_num=None)] * 2
    warehouse = stocked(*duplicates, flight(flight_date=None, flight_num="5"))
    later_df = make_log_lines_df(
        spark, make_log_line(arr_delay=2), make_log_line(arr_delay=""), file_id=2
    )
    earlier_df = make_log_lines_df(
        spark,
        make_log_line(flight_num="300"),
        make_log_line(carrier=""),
        make_log_line(arr_delay=1),
    )
    corrections_df = clean_flight_log(split_log_lines(later_df.union(earlier_df)))

    merged_df = facts.merge_corrections(warehouse, corrections_df, crowded_above)

    assert rows(merged_df, "flight_num", "arr_delay", "change") == [
        *[(None, 0, "unchanged")] * 2,
        ("100", None, "updated"),
        *[("200", 0, "unchanged")] * 2,
        ("300", 0, "inserted"),
        ("5", 0, "unchanged"),
    ]
    assert rows(warehouse.table(facts.UNKEYED_CORRECTIONS), "file_id", "line_no") == [
        (1, 3)
    ]
    facts.merge_corrections(warehouse, corrections_df)
    assert rows(warehouse.table(FACT_TABLE)) == rows(merged_df.drop("change"))


@pytest.fixture
def three_days(stocked):
    """Return a date-partitioned warehouse with its marts built.

    It contains a Sunday flight to correct, a valid Monday flight and an undated flight to repair.
    """
    warehouse = stocked(
        flight(dep_time="0500"),
        flight(flight_date=MONDAY),
        flight("JFK-JFK", flight_date=None),
    )
    with warehouse.update() as update:
        update.replace(FACT_TABLE, update.table(FACT_TABLE), FACT_DATE_COLUMN)
        rebuild_marts(update, MARTS)
    return warehouse


def correction(spark):
    return clean_flight_log(
        split_log_lines(make_log_lines_df(spark, make_log_line(arr_delay=9)))
    )


def test_corrections_and_repairs_rewrite_only_affected_partitions_and_refresh_marts(
    spark, three_days
):
    operations = {
        SUNDAY: lambda: facts.merge_corrections(three_days, correction(spark)),
        None: lambda: facts.repair_facts(three_days),
    }
    for affected_day, operation in operations.items():
        before = three_days.snapshot().stored_days(FACT_TABLE)
        operation()
        snapshot = three_days.snapshot()
        assert [
            day
            for day, paths in snapshot.stored_days(FACT_TABLE).items()
            if paths != before[day]
        ] == [affected_day]
        for mart in MARTS:
            rebuilt_df = mart.build(
                snapshot.table(FACT_TABLE), *map(snapshot.table, mart.lookups)
            )
            assert rows(read_mart(snapshot, mart)) == rows(rebuilt_df)
    assert rows(
        read_mart(snapshot, ROUTES), "dest_airport", "total_flights", "avg_arr_delay"
    ) == [("LHR", 3, 3.0)]


def test_correct_and_repair_commits_nothing_when_repair_fails(
    spark, three_days, monkeypatch
):
    def fail_repair(_):
        raise OSError("stopped")

    version = three_days.snapshot().version
    original_rows = rows(three_days.table(FACT_TABLE))
    monkeypatch.setattr(facts, "repair_flights", fail_repair)
    with pytest.raises(OSError, match="stopped"):
        facts.correct_and_repair(three_days, correction(spark))
    assert (three_days.snapshot().version, rows(three_days.table(FACT_TABLE))) == (
        version,
        original_rows,
    )


def test_unified_flights_keeps_latest_record_from_highest_priority_source(
    spark, tmp_path
):
    history_rows = [flight(flight_num="200", arr_delay=delay) for delay in (None, 7, 3)]
    records = [
        record(number=number, delay=delay)
        for number, delay in (("100", 0), ("300", 0), ("400", 5), ("400", 4))
    ]
    records += [record(number=None), record(airline={"name": "Aardvark Air"})]
    archive = write_archive(
        tmp_path,
        flight_log=[
            {"file_id": 1, "line_no": n, "line": make_log_line(arr_delay=delay)}
            for n, delay in ((2, 9), (3, 1))
        ],
        flight_history=[flight(arr_delay=50), flight(dest=None), *history_rows],
        live_flights=[
            make_event(n, at("08:30"), flight_num=number, arr_delay=2)
            for n, number in enumerate(("200", "300"))
        ],
        feed_records=[
            make_feed_row(n, at("12:00"), text) for n, text in enumerate(records)
        ],
    )

    unified_df = unified_flights(spark, archive)

    assert rows(
        unified_df, "has_key", "carrier", "flight_num", "arr_delay", "source", "reports"
    ) == [
        (False, None, "100", 0, "feed", 1),
        (False, "AA", None, 0, "feed", 1),
        (False, "AA", "100", 0, "history", 1),
        (True, "AA", "100", 1, "log", 4),
        (True, "AA", "200", 7, "history", 4),
        (True, "AA", "300", 2, "live", 2),
        (True, "AA", "400", 4, "feed", 2),
    ]
