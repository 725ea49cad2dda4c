"""Generate a small random archive of edge cases: ties, boundary values, nulls, duplicates and malformed text.

All of the data, including the corrupt lines and records, is synthetic.
"""

import json
import random
from datetime import date, timedelta

from flightlens.schemas import DELAY_CAUSES, LOG_FIELDS
from tests.builders import airport, at, page, make_feed_row, write_archive

DAYS = [date(2024, 1, 31), date(2024, 3, 30), date(2024, 3, 31), date(2024, 4, 1)]
CARRIERS = ["AA", "AA", "AA", "BB", "CC", "DD", "aa", " BB", ""]
CODES = ["HUB", "HUB", "HUB", "LHR", "ZXA", "MAR", "NUL", "ZER", "XXX", "hub", ""]
CITIES = ["Plain", 'Say "hi", then', "back\\slash", " padded ", "Törß 東", ""]
DELAYS = [-20, -1, 0, 0, 14, 15, 16, 16, 17, 25, 45, 150, 151, 2000]
CLOCKS = [
    "0000",
    "0830",
    "2359",
    "2400",
    "830",
    "5",
    "TBD",
    "",
    "0860",
    " 830",
    "8:30",
    "-130",
    "12345",
]


def write_edge_case_archive(folder, seed):
    rng = random.Random(seed)
    header = ",".join(LOG_FIELDS)
    return write_archive(
        folder,
        flight_history=_with_duplicates(
            rng, [_random_flight(rng) for _ in range(2500)]
        ),
        flight_log=[
            {
                "file_id": file_id,
                "line_no": line_no,
                "line": header if line_no == 1 else _random_log_line(rng),
            }
            for file_id in range(3)
            for line_no in range(1, 300)
        ],
        feed_records=[
            make_feed_row(
                record_id,
                _random_timestamp(rng, rng.choice(DAYS)),
                _random_record_json(rng),
            )
            for record_id in range(2000)
        ],
        feed_pages=_with_duplicates(
            rng,
            [
                page(fetch_id, page_no, _random_page_body(rng))
                for fetch_id in range(80)
                for page_no in rng.sample(range(5), 3)
            ],
        ),
        live_flights=_with_duplicates(
            rng, [_random_event(rng, event_id) for event_id in range(900)]
        ),
        airlines=[
            {"carrier_code": code, "airline_name": name}
            for code, name in {
                "AA": "Twin, Air",
                "BB": "Twin, Air",
                "CC": None,
                "NA": "NA",
                "": "",
            }.items()
        ],
        airports=[
            airport(
                "HUB",
                40.5,
                -73.8,
                state="NY",
                country="One",
                city='Line\nbreak, "quoted"',
            ),
            airport("LHR", 51.5, 179.9, state="NY", country="Two", city="Ostör"),
            airport("ZXA", -33.9, -179.9, country="Two", airport_name="", city=None),
            airport("MAR", 1.4, 104.0, airport_name=None, city=" a% "),
            airport("NUL", None, 5.0),
            airport("ZER", 0.0, 5.0, city="Amarillo"),
            airport("FAR"),
        ],
        region_airports=[
            {"region_code": region, "iata_code": code}
            for region, codes in {
                "NA": "HUB ZXA",
                "EU": "LHR HUB XXX",
                "APAC": "MAR",
                "EMPTY": "FAR",
            }.items()
            for code in codes.split()
        ],
    )


def _with_duplicates(rng, records):
    records = records + rng.choices(records, k=len(records) // 10)
    rng.shuffle(records)
    return records


def _random_timestamp(rng, day):
    """Return a timestamp on or near a quarter hour, so intervals often end exactly on a boundary."""
    return at(
        "00:00",
        day,
        minutes=15 * rng.randrange(96),
        microseconds=rng.choice([0, 0, 0, 1, -1, 30_500_000]),
    )


def _random_flight(rng, nulls=0.04):
    day = rng.choice(DAYS)
    dep_timestamp = _random_timestamp(rng, day)
    arr_timestamp = dep_timestamp + timedelta(minutes=rng.choice([0, 45, 60, 135, 600]))
    values = {
        "flight_date": day,
        "carrier": rng.choice(CARRIERS),
        "flight_num": rng.choice(["100", "100", "200"]),
        "dep_timestamp": dep_timestamp,
        "arr_timestamp": rng.choice([arr_timestamp, at(arr_timestamp.time(), day)]),
        **{name: rng.choice(CODES) for name in ("origin", "dest")},
        **{name: rng.choice(CITIES) for name in ("origin_city", "dest_city")},
        **{
            name: rng.choice(CLOCKS + ["0230"] * 20)
            for name in ("dep_time", "arr_time")
        },
        **{name: rng.choice(DELAYS) for name in ("dep_delay", "arr_delay")},
        **{name: rng.choice([0] * 15 + [1, 2]) for name in ("cancelled", "diverted")},
        **{name: rng.choice([0, 0, 0, 0, 8, 16, -8]) for name in DELAY_CAUSES},
    }
    return {
        name: None if rng.random() < nulls else value for name, value in values.items()
    }


def _random_event(rng, event_id):
    event_time = _random_timestamp(rng, rng.choice(DAYS))
    received_at = event_time + timedelta(
        seconds=rng.choice([-5, 0, 600, 600.5, 250_000])
    )
    values = _random_flight(rng)
    return values | {
        "event_id": event_id,
        "event_time": event_time,
        "received_at": received_at,
        "arrival_time": values["arr_timestamp"],
    }


def _random_log_line(rng):
    values = _random_flight(rng, nulls=0.02)
    if rng.random() < 0.2:
        corrupt_field = rng.choice(
            ["flight_date", "dep_delay", "arr_delay", "cancelled", "nas_delay"]
        )
        values[corrupt_field] = rng.choice(
            ["NA", "1.5", " 7", "+7", "007", "2147483648", "2024-02-30", "2024-4-1"]
        )
    fields = ["" if values[name] is None else str(values[name]) for name in LOG_FIELDS]
    quoted = [
        (
            '"' + text.replace('"', '""') + '"'
            if '"' in text or rng.random() < 0.1
            else text
        )
        for text in fields
    ]
    return rng.choice(
        ["", "  ", ",", ",".join(quoted[:7]), ",".join([*quoted, ""])]
        + [",".join(quoted)] * 40
    )


def _with_missing_values(rng, **fields):
    """Return the fields with some randomly dropped or set to null or an empty string."""
    present_fields = {
        key: value for key, value in fields.items() if rng.random() > 0.03
    }
    return {
        key: rng.choice([None, ""]) if rng.random() < 0.04 else value
        for key, value in present_fields.items()
    }


def _random_record(rng):
    day = rng.choice(DAYS)

    def make_flight_endpoint():
        time_suffix = rng.choice(
            [
                "T02:30:00+05:30",
                "T23:59:59Z",
                "T08:05:00-05:00",
                "T08:05:00",
                " 08:05",
                "T25:00:00Z",
            ]
        )
        delay = rng.choice([*DELAYS, "12", "-3.9", 15.9, 16.2, "n/a", True, [1]])
        return _with_missing_values(
            rng,
            airport=rng.choice(CITIES),
            iata=rng.choice(CODES),
            delay=delay,
            scheduled=f"{day}{time_suffix}",
        )

    return _with_missing_values(
        rng,
        flight_date=rng.choice([str(day)] * 20 + ["2024-02-30", "31/03/2024"]),
        flight_status=rng.choice(
            [
                "landed",
                "landed",
                "landed",
                "active",
                "cancelled",
                "diverted",
                "Cancelled",
            ]
        ),
        departure=make_flight_endpoint(),
        arrival=make_flight_endpoint(),
        airline=_with_missing_values(rng, name="zephyr air", iata=rng.choice(CARRIERS)),
        flight=_with_missing_values(rng, number=rng.choice(["100", 100, "200"])),
        notices=[{"flight_date": "not this one"}],
    )


def _random_record_json(rng):
    text = json.dumps(_random_record(rng), indent=rng.choice([None, None, 1]))
    return rng.choice(
        [None, "", "null", "{}", f"[{text}]", text[:-1], f"{text} x", text * 2]
        + [text] * 70
    )


def _random_page_body(rng):
    valid_body = json.dumps(
        {"data": [_random_record(rng) for _ in range(rng.randrange(1, 4))] + [{}]}
    )
    empty_bodies = [
        '{"data": []}',
        '{"data": null}',
        '{"data": {"a": 1}}',
        '{"Data": [{}]}',
    ]
    error_bodies = [
        None,
        valid_body[:-5],
        "[]",
        '{"error": {"message": "slow down"}}',
        '{"error": null, "data": [{}]}',
    ]
    return rng.choice(empty_bodies + error_bodies + [valid_body] * 20)
