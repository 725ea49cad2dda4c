"""Fuzz Spark's CSV and JSON parsing against Python reference results. The malformed input is synthetic."""

import json
import random

from flightlens.operators.feed_records import with_raw_fields
from flightlens.schemas import AIRLINES, LOG_FIELDS
from flightlens.sources.archive import read_table
from flightlens.sources.csv_tables import read_dimension_file, write_csv_table
from flightlens.sources.feed import read_feed_files
from flightlens.sources.flight_log import read_log_files, split_log_lines
from flightlens.sources.replay import replay_feed_files, replay_log_files
from tests.builders import airlines, at, record, make_feed_row, write_archive
from tests.compare import assert_same_rows, rows

FRAGMENTS = [
    "a",
    "1",
    " ",
    "\t",
    ",",
    '"',
    '""',
    "\\",
    "'",
    "#",
    "ß",
    "東",
    "🛫",
    " ",
    "\x85",
    "\x00",
    "null",
    "\\N",
]


def is_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return isinstance(json.loads(text, parse_constant=reject_constant), dict)
    except ValueError:
        return False


def test_valid_csv_fields_round_trip_through_lines_and_files(spark, tmp_path):
    rng = random.Random(1)
    records = [
        ["".join(rng.choices(FRAGMENTS, k=rng.randrange(4))) for _ in LOG_FIELDS]
        for _ in range(3000)
    ]

    def encode_field(field):
        return (
            '"' + field.replace('"', '""') + '"'
            if set(field) & set('",') or rng.random() < 0.3
            else field
        )

    lines = [
        {"file_id": 1, "line_no": n, "line": ",".join(map(encode_field, row))}
        for n, row in enumerate(records, 2)
    ]
    archive = write_archive(tmp_path, flight_log=lines)

    expected = [tuple(field or None for field in row) for row in records]
    parsed_df = split_log_lines(read_table(spark, archive, "flight_log"))
    assert_same_rows(rows(parsed_df.filter("well_shaped"), *LOG_FIELDS), expected)
    assert_same_rows(
        rows(read_log_files(spark, replay_log_files(spark, archive))), expected
    )


def test_random_text_round_trips_through_csv_table(spark, tmp_path):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices([*FRAGMENTS, "\n", "\r"], k=rng.randrange(1, 5)))
        for _ in range(4000)
    ]
    airlines_df = airlines(spark, **dict(zip(texts, reversed(texts))))

    write_csv_table(airlines_df, str(tmp_path))

    assert_same_rows(
        rows(read_dimension_file(spark, str(tmp_path), AIRLINES)), rows(airlines_df)
    )


def test_mutated_json_validity_matches_python_parser(spark, tmp_path):
    rng = random.Random(2)
    originals = [
        record(delay=-1.5, notices=[{"a": [1, True, None, "x"]}]),
        record(airline="", flight=[{"b": 2}]),
    ]
    texts = []
    for _ in range(6000):
        text = rng.choice(originals)
        start = rng.randrange(len(text) + 1)
        inserted = rng.choice(
            ["", "", *'{}[]",:\\ \n\r0.-ex', "NaN", "/**/", "\x00", "\\u12", "﻿"]
        )
        texts.append(
            text[:start] + inserted + text[start + rng.choice([0, 1, 1, 5, 1000]) :]
        )
    archive = write_archive(
        tmp_path,
        feed_records=[
            make_feed_row(n, at("12:00"), text) for n, text in enumerate(texts)
        ],
    )

    results = rows(
        with_raw_fields(read_table(spark, archive, "feed_records")),
        "record_json",
        "is_valid",
    )
    assert [
        text for text, is_valid in results if is_valid != is_json_object(text)
    ] == []
    lines_df = read_feed_files(spark, replay_feed_files(spark, archive), "lines")
    replayed_df = with_raw_fields(lines_df, leg_keys=("iata",), variants=("airport",))
    assert replayed_df.filter("is_valid").count() == sum(map(is_json_object, texts))
