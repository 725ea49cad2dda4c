"""Tests for reading, flattening and landing the status feed. The malformed records and pages are synthetic."""

import json

import pytest

from flightlens.operators.feed_pages import audit_fetches, validate_pages
from flightlens.operators.feed_records import (
    FeedDefaults,
    flatten_feed,
    with_raw_fields,
)
from flightlens.plans.feed import (
    DELIVERED_FLIGHTS,
    REJECTED,
    deliver_feed_arrays,
    ingest_feed_pages,
    load_feed_arrays,
    scan_feed_records,
)
from flightlens.schemas import DELAY_CAUSES, FEED_PAGES
from flightlens.sources.feed import read_feed_files
from tests.builders import at, feed, make_df, page, record, write_parquet
from tests.compare import rows


def flatten_to_rows(spark, records, *columns):
    return [
        row[1:]
        for row in rows(
            flatten_feed(feed(spark, *records), "record_id"), "record_id", *columns
        )
    ]


def test_valid_record_must_be_single_complete_json_object(spark):
    valid = [
        "{}",
        ' {\n"a": 1\n} ',
        '{"a": 1, "a": 2}',
        '{"departure": "", "airline": [], "flight": 3}',
    ]
    invalid = [
        None,
        "",
        "null",
        "3",
        '"{}"',
        "[{}]",
        '{"a": 1',
        "{} x",
        "{}{}",
        "{},{}",
        "{}]}",
        "{'a': 1}",
    ]
    invalid += [
        '{"a": NaN}',
        '{"a": 1,}',
        '{"flight": {"number": tru}}',
        '{"flight_date": "a\nb"}',
    ]
    result = rows(
        with_raw_fields(feed(spark, *valid, *invalid)), "record_id", "is_valid"
    )
    assert [is_valid for _, is_valid in result] == [True] * len(valid) + [False] * len(
        invalid
    )


def test_malformed_field_does_not_affect_other_fields(spark):
    text = record(
        departure="closed", airline=[1], Flight_status="x", number=4711, delay="n/a"
    )
    columns = (
        "dep_iata",
        "airline_iata",
        "arr_delay",
        "flight_status",
        "arr_iata",
        "flight_number",
    )
    assert rows(with_raw_fields(feed(spark, text)), *columns) == [
        (None, None, None, "landed", "LHR", "4711")
    ]


def test_empty_record_uses_defaults(spark):
    identifiers = (
        "UA",
        "000",
        "ATL",
        "ATL Hub Airport",
        "ORD",
        "ORD Destination Airport",
    )
    (row,) = rows(flatten_feed(feed(spark, "{}", "null")))
    assert row == (None, *identifiers, "0000", 0, "0000", *[0] * 8, None, None)
    overridden_df = flatten_feed(
        feed(spark, "{}"), defaults=FeedDefaults(carrier="??", delay=None)
    )
    assert rows(overridden_df, "carrier", "arr_delay") == [("??", None)]


def test_carrier_uses_first_two_characters_of_code_with_name_fallback(spark):
    airlines = [
        {"iata": "baw", "name": "Other"},
        {"iata": "", "name": "Dew Air"},
        {"iata": " x"},
        None,
    ]
    records = [record(airline=airline) for airline in airlines]
    assert flatten_to_rows(spark, records, "carrier") == [
        ("BA",),
        ("DE",),
        (" X",),
        ("UA",),
    ]


def test_airport_name_defaults_only_when_key_is_missing(spark):
    departures = [
        {"iata": "JFK"},
        {"iata": "JFK", "airport": None},
        {"airport": ""},
        {"airport": "null"},
        None,
    ]
    cities = flatten_to_rows(
        spark, [record(departure=departure) for departure in departures], "origin_city"
    )
    assert cities == [
        ("JFK Hub Airport",),
        (None,),
        ("",),
        ("null",),
        ("ATL Hub Airport",),
    ]


def test_scheduled_times_preserve_local_time(spark):
    expected = {
        "2024-01-07T08:30:00+05:30": ("0830", at("08:30")),
        "2024-01-07T08:30:15.5Z": ("0830", at("08:30:15.500")),
        "2024-01-07T08:30-0500": ("0830", at("08:30")),
        "2024-01-07T25:30:00": ("2530", None),
        "2024-02-30T08:30:00": ("0830", None),
        "2024-01-07 08:30": ("0000", None),
        "TBD": ("BD", None),
    }
    records = [record(departure={"scheduled": scheduled}) for scheduled in expected]
    assert flatten_to_rows(spark, records, "dep_time", "dep_timestamp") == list(
        expected.values()
    )


def test_delays_are_truncated_and_split_into_causes(spark):
    zero_causes = (0, 0, 0, 0, 0)
    expected = {
        None: (0, *zero_causes),
        "12": (12, *zero_causes),
        -3.9: (-3, *zero_causes),
        15.9: (15, *zero_causes),
        "NaN": (0, *zero_causes),
        1e30: (0, *zero_causes),
        16: (16, 4, 1, 4, 0, 7),
        25: (25, 7, 2, 6, 0, 10),
        2_000_000_000: (
            2_000_000_000,
            600_000_000,
            200_000_000,
            500_000_000,
            0,
            700_000_000,
        ),
    }
    records = [record(delay=delay) for delay in expected]
    assert flatten_to_rows(spark, records, "arr_delay", *DELAY_CAUSES) == list(
        expected.values()
    )


def test_status_flags_require_exact_match(spark):
    records = [
        record(status) for status in ("cancelled", "diverted", "Cancelled", None)
    ]
    assert flatten_to_rows(spark, records, "cancelled", "diverted") == [
        (1, 0),
        (0, 1),
        (0, 0),
        (0, 0),
    ]


def test_json_array_and_json_lines_files_yield_same_flights(spark, tmp_path):
    records = [record(delay=30), record(departure={"airport": None}), "{}", "null"]
    (tmp_path / "array.json").write_text(
        json.dumps([json.loads(text) for text in records], indent=2)
    )
    (tmp_path / "lines.json").write_text("\n".join(records))

    array_rows = rows(
        flatten_feed(read_feed_files(spark, str(tmp_path / "array.json"), "array"))
    )

    assert len(array_rows) == 3
    assert array_rows == rows(
        flatten_feed(read_feed_files(spark, str(tmp_path / "lines.json"), "lines"))
    )


def test_missing_or_malformed_feed_files_raise(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="feed files"):
        read_feed_files(spark, str(tmp_path / "absent.json"), "lines")
    (tmp_path / "cut.json").write_text(f"[{record()}, {{")
    with pytest.raises(Exception, match="no complete JSON array"):
        read_feed_files(spark, str(tmp_path / "cut.json"), "array").collect()


@pytest.mark.parametrize("broken", ["", " ", "{}", "null", "[{}] [{}]", "[{}],"])
def test_malformed_array_file_fails_load_and_preserves_existing_flights(
    spark, warehouse, tmp_path, broken
):
    input_dir = tmp_path / "arrays"
    input_dir.mkdir()
    (input_dir / "good.json").write_text(f"[{record()}]")
    (input_dir / "empty.json").write_text("[]")
    load_feed_arrays(spark, str(input_dir), warehouse.path)
    (input_dir / "broken.json").write_text(broken)

    with pytest.raises(Exception, match="no complete JSON array"):
        load_feed_arrays(spark, str(input_dir), warehouse.path)
    assert rows(
        warehouse.table(DELIVERED_FLIGHTS), "fetched_at", "position", "flight_num"
    ) == [(None, 0, "100")]


def test_fetch_is_written_as_single_array_in_record_order(spark, tmp_path):
    records = [
        record(number="2"),
        '{"cut": ',
        '{\n"a": null}',
        None,
        record(number="1"),
    ]
    deliver_feed_arrays(feed(spark, *records).repartition(3), str(tmp_path))

    (file,) = tmp_path.glob("arrays/*/part-*")
    assert json.loads(file.read_text()) == [json.loads(text) for text in records[::2]]
    assert rows(spark.read.parquet(f"{tmp_path}/undeliverable"), "record_json") == [
        (None,),
        ('{"cut": ',),
    ]


@pytest.mark.parametrize("layout, frame", [("lines", "{}"), ("array", "[{}]")])
def test_string_columns_preserve_decimal_formatting(spark, tmp_path, layout, frame):
    text = r'{"flight": {"number": 12345678.0, "iata":12.50}, "airline": {"name": "\"iata\": 1.0"}}'
    (tmp_path / "feed.json").write_text(frame.format(text))
    scanned_df = scan_feed_records(
        read_feed_files(spark, f"{tmp_path}/feed.json", layout), f"{tmp_path}/scan"
    )
    assert rows(scanned_df, "flight_number", "flight_iata", "airline_name") == [
        ("12345678.0", "12.50", '"iata": 1.0')
    ]


def test_record_extracted_from_page_preserves_number_formatting(spark, tmp_path):
    body = '{"data": [{"flight": {"number" :\n12345678.0, "iata":-12.50}, "arrival": {"iata": 1e3, "delay": 12.70}}]}'
    pages = write_parquet(tmp_path / "pages.parquet", "feed_pages", [page(1, 0, body)])
    raw_df = with_raw_fields(ingest_feed_pages(spark, pages, str(tmp_path / "landing")))
    columns = ("flight_number", "flight_iata", "arr_iata", "arr_delay")
    assert rows(raw_df, *columns) == [("12345678.0", "-12.50", "1e3", 12.7)]


def test_malformed_records_are_quarantined_with_raw_text(spark, tmp_path):
    scanned_df = scan_feed_records(
        feed(spark, record(), '{"cut": '), f"{tmp_path}/scan"
    )

    assert rows(scanned_df, "record_id", "is_valid", "dep_iata") == [
        (0, True, "JFK"),
        (1, False, None),
    ]
    quarantined_df = spark.read.parquet(f"{tmp_path}/scan/is_valid=false")
    assert rows(quarantined_df, "record_id", "unreadable_text") == [(1, '{"cut": ')]


def test_first_page_without_records_determines_fetch_status(spark):
    records = [record(), "{}"]
    error = '{"error": {"message": "slow down"}}'
    fetches = [
        [records, [], records],
        [records, error],
        [records, [], error],
        [records, records],
        [None],
        ["[]"],
        ['{"error": null}'],
    ]
    pages = [
        page(fetch_id, 2 * n, body)
        for fetch_id, bodies in enumerate(fetches)
        for n, body in enumerate(bodies)
    ]

    assert rows(
        audit_fetches(validate_pages(make_df(spark, FEED_PAGES, pages[::-1] + pages)))
    ) == [
        (0, True, 2, "empty", None, 3, 2),
        (1, False, 2, "error", "slow down", 2, 0),
        (2, True, 2, "empty", None, 3, 2),
        (3, True, None, None, None, 2, 4),
        (4, False, 0, "no_answer", None, 1, 0),
        (5, False, 0, "unreadable", None, 1, 0),
        (6, False, 0, "error", None, 1, 0),
    ]


def test_landed_records_are_complete_and_overwrite_previous_run(spark, tmp_path):
    records = [record(departure={"airport": None, "gate": ["東", 1.5]}), "{}", "{}"]
    pages = [
        page(1, 0, records),
        page(1, 0, records),
        page(2, 0, [record()]),
        page(2, 1, '{"error": {"message": "no"}}'),
    ]
    landing = str(tmp_path / "landing")
    ingest_feed_pages(
        spark,
        write_parquet(tmp_path / "old.parquet", "feed_pages", [page(9, 0, ["{}"])]),
        landing,
    )

    landed_df = ingest_feed_pages(
        spark, write_parquet(tmp_path / "new.parquet", "feed_pages", pages), landing
    )

    assert [
        json.loads(text) for _, text in rows(landed_df, "position", "record_json")
    ] == list(map(json.loads, records))
    assert rows(
        spark.read.json(f"{landing}/{REJECTED}"), "fetch_id", "error_message"
    ) == [(2, "no")]
