"""Tests for cleaning CSV log lines. The malformed lines are synthetic."""

import pytest

from flightlens.operators.log_cleaning import clean_flight_log
from flightlens.plans.logs import process_flight_logs, quarantine_log_lines
from flightlens.schemas import DELAY_CAUSES, FLIGHTS
from flightlens.sources.flight_log import read_log_lines, split_log_lines
from tests.builders import (
    MONDAY,
    SUNDAY,
    at,
    make_log_line,
    make_log_lines_df,
    write_log_file,
)
from tests.compare import rows


def cleaned(spark, *lines, **options):
    return (
        clean_flight_log(split_log_lines(make_log_lines_df(spark, *lines)), **options)
        .orderBy("line_no")
        .collect()
    )


def test_times_are_zero_padded_and_only_valid_times_get_timestamps(spark):
    expected = {
        "5": ("0005", at("00:05")),
        "830": ("0830", at("08:30")),
        "23595": ("2359", at("23:59")),
        "2400": ("2400", None),
        "0860": ("0860", None),
        "TBD": ("0TBD", None),
        "": (None, None),
    }
    result = cleaned(
        spark, *(make_log_line(dep_time=raw_time) for raw_time in expected)
    )
    assert [(row.dep_time, row.dep_timestamp) for row in result] == list(
        expected.values()
    )


def test_overnight_arrivals_roll_over_only_when_enabled(spark):
    overnight_line = make_log_line(dep_time="2330", arr_time="130")
    assert cleaned(spark, overnight_line)[0].arr_timestamp == at("01:30", SUNDAY)
    assert cleaned(spark, overnight_line, roll_overnight=True)[0].arr_timestamp == at(
        "01:30", MONDAY
    )


def test_delays_parse_as_strict_integers_and_only_causes_default_to_zero(spark):
    expected = {
        "+7": 7,
        "-007": -7,
        "2147483647": 2147483647,
        "2147483648": None,
        "1.0": None,
        " 7": None,
        "": None,
    }
    result = cleaned(
        spark, *(make_log_line(arr_delay=text, nas_delay=text) for text in expected)
    )
    assert [(row.arr_delay, row.nas_delay) for row in result] == [
        (value, value or 0) for value in expected.values()
    ]


def test_malformed_date_yields_null_date_and_timestamp(spark):
    dates = [
        "2024-02-30",
        "2024-1-7",
        "07/01/2024",
        "2024-01-07 ",
        "2024-01-07T08",
        "0000-01-01",
    ]
    result = cleaned(spark, *(make_log_line(flight_date=text) for text in dates))
    assert [(row.flight_date, row.dep_timestamp) for row in result] == [
        (None, None)
    ] * len(dates)


def test_strings_preserve_quotes_backslashes_and_whitespace(spark):
    (row,) = cleaned(
        spark,
        make_log_line(origin_city='"A ""B"", C\\"', dest_city=" Törß ", carrier='""'),
    )
    assert (row.origin_city, row.dest_city, row.carrier) == (
        'A "B", C\\',
        " Törß ",
        None,
    )


def test_files_and_archived_lines_produce_same_flights(spark, tmp_path):
    lines = [
        make_log_line(),
        make_log_line(),
        "",
        "  ",
        "2024-01-07,AA",
        "# no comment",
        make_log_line() + ",surplus",
    ]
    source_path = write_log_file(tmp_path / "log.csv", *lines)
    from_lines_df = clean_flight_log(split_log_lines(make_log_lines_df(spark, *lines)))

    for by_day in (True, False):
        from_files_df = process_flight_logs(
            spark, source_path, str(tmp_path / "processed"), by_day=by_day
        )
        assert dict(from_files_df.dtypes) == FLIGHTS
        assert rows(from_files_df) == rows(from_lines_df, *FLIGHTS)
    assert rows(from_files_df, *DELAY_CAUSES) == [(0, 0, 0, 0, 0)] * 5


def test_line_numbers_follow_file_order_across_input_splits(spark, tmp_path):
    file_lines = {
        1: [make_log_line(flight_num=n) for n in range(200)],
        2: ["", make_log_line(), make_log_line()],
    }
    for file_id, lines in file_lines.items():
        write_log_file(tmp_path / f"day-{file_id}.csv", *lines)

    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        lines_df = read_log_lines(spark, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")

    expected = [
        rows(make_log_lines_df(spark, *lines, file_id=file_id))
        for file_id, lines in file_lines.items()
    ]
    assert rows(lines_df) == expected[0] + expected[1]


def test_missing_logs_raise_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="flight logs"):
        process_flight_logs(spark, str(tmp_path / "*.csv"), str(tmp_path / "processed"))


def test_output_cannot_overwrite_source_logs(spark, tmp_path):
    with pytest.raises(ValueError, match="would replace"):
        process_flight_logs(
            spark, write_log_file(tmp_path / "log.csv", make_log_line()), str(tmp_path)
        )
    assert (tmp_path / "log.csv").exists()


def test_lines_are_accepted_or_quarantined_with_first_validation_error(spark, tmp_path):
    reason_by_line = {
        make_log_line(flight_date="soon") + ",": "shape",
        make_log_line() + "," * 30_000: "shape",
        make_log_line(flight_date="soon", carrier=""): "date",
        make_log_line(dest='""', dep_delay="NA"): "missing_key",
        make_log_line(security_delay="1.5", cancelled="2"): "number",
        make_log_line(diverted="", dep_time="TBD"): "flag",
        make_log_line(arr_time="00830"): "clock",
        make_log_line(dep_time="60"): "clock",
    }
    valid = [
        make_log_line(),
        make_log_line(),
        make_log_line(dep_time="5", arr_time="", arr_delay=""),
    ]

    quarantined_df = quarantine_log_lines(
        make_log_lines_df(spark, *reason_by_line, "", *valid), f"{tmp_path}/lines"
    )

    assert dict(rows(quarantined_df, "line", "reason")) == reason_by_line
    assert rows(
        spark.read.parquet(f"{tmp_path}/lines/verdict=accepted"), "line"
    ) == sorted((line,) for line in valid)
