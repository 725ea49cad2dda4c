"""Test that duplicate candidates are split out regardless of their number and that results stay exact."""

import pytest

from flightlens.operators import sifting
from flightlens.operators.audits import duplicate_flights
from flightlens.operators.corrections import (
    deduplicate_across_sources,
    split_duplicate_candidates,
)
from flightlens.storage import sizes
from tests.builders import flight, flights
from tests.compare import rows


@pytest.fixture
def reports(spark, monkeypatch):
    """Build 1,000 flights, duplicates of the first 100, and two rows with incomplete keys. Disable key broadcasts."""
    monkeypatch.setattr(sizes, "MAX_BROADCAST_BYTES", 0)
    originals = [
        flight(flight_num=f"{number:03}", arr_delay=1) for number in range(1000)
    ]
    duplicates = [report | {"arr_delay": 2} for report in originals[:100]]
    return flights(
        spark, *originals, *duplicates, *[flight(flight_num=None, arr_delay=3)] * 2
    )


def test_splits_out_unique_rows_when_duplicate_keys_cannot_be_broadcast(reports):
    candidates, unique = (
        [row.flight_num for row in df.collect()]
        for df in split_duplicate_candidates(reports)
    )
    assert sorted(candidates)[:200] == [f"{number // 2:03}" for number in range(200)]
    assert len(candidates) < 220
    assert (len(candidates) + len(unique), unique.count(None)) == (1102, 2)


def test_saturated_filter_does_not_change_results(reports, monkeypatch):
    monkeypatch.setattr(sifting, "MAX_FILTER_BYTES", 1)
    assert split_duplicate_candidates(reports)[0].count() > 220

    deduped_df = deduplicate_across_sources([("history", reports, ())])
    keyed_rows = [
        (True, f"{number:03}", *((2, 2) if number < 100 else (1, 1)))
        for number in range(1000)
    ]
    assert (
        rows(deduped_df, "has_key", "flight_num", "arr_delay", "reports")
        == [(False, None, 3, 1)] * 2 + keyed_rows
    )
    assert rows(duplicate_flights(reports), "flight_num", "reports") == [
        (f"{number:03}", 2) for number in range(100)
    ]
