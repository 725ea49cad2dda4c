"""Test streaming jobs across micro-batch boundaries, late-arriving data, restarts and crashes."""

import json
import shutil
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from flightlens.operators.live_events import events_to_flights
from flightlens.operators.marts import CARRIER_DAYS, MARTS
from flightlens.plans.build import FACT_DATE_COLUMN, FACT_TABLE, read_mart
from flightlens.plans.dashboard import (
    current_documents_path,
    live_summary,
    streamed_count,
)
from flightlens.sources.replay import replay_stream
from flightlens.sources.streams import read_stream
from flightlens.storage.files import list_names
from flightlens.storage.scratch import get_scratch_root
from flightlens.storage.warehouse import Warehouse
from flightlens.streaming import batches, monitors
from flightlens.streaming.events import EVENTS_TABLE, start_event_stream
from flightlens.streaming.feed_status import (
    SKIPPED_RECORDS_TABLE,
    STATUS_UPDATES_TABLE,
    read_status,
    start_status_stream,
)
from flightlens.streaming.landings import (
    MATCHES_TABLE,
    read_matches,
    start_landing_match,
)
from flightlens.streaming.live_marts import start_live_refresh
from tests.builders import (
    MONDAY,
    airlines,
    at,
    make_event,
    flight,
    record,
    make_feed_row,
    write_archive,
    write_parquet,
)
from tests.compare import rows


class StreamSourceFolder:
    """Input directory for a file-based streaming source."""

    def __init__(self, spark, folder, schema_name):
        self.spark = spark
        self.folder = folder / schema_name
        self.shape = schema_name
        self.numbers = count()
        self.folder.mkdir()

    def deliver(self, *records):
        """Write the records to a new Parquet file and return a new streaming DataFrame to simulate a job restart."""
        write_parquet(
            self.folder / f"{next(self.numbers)}.parquet", self.shape, records
        )
        return read_stream(self.spark, str(self.folder), self.shape, files_per_batch=1)


@pytest.fixture
def events(spark, tmp_path):
    return StreamSourceFolder(spark, tmp_path, "live_flights")


@pytest.fixture
def records(spark, tmp_path):
    return StreamSourceFolder(spark, tmp_path, "feed_records")


def catch_up(start_query, *args):
    start_query(*args, interval_seconds=None).awaitTermination()


def count_written_rows(warehouse):
    return sum(
        pq.read_metadata(file).num_rows
        for file in Path(warehouse.path).rglob("*.parquet")
    )


def test_marts_match_full_rebuild_after_each_batch(stocked, events):
    warehouse = stocked(flight(arr_delay=20), {})
    monday = make_event(1, at("09:15:42", MONDAY), arr_delay=25)
    late = make_event(2, at("08:00"), dep_delay=30)

    for event_count, batch in ((1, [monday]), (3, [late, monday])):
        catch_up(start_live_refresh, events.deliver(*batch), warehouse)
        snapshot = warehouse.snapshot()
        assert rows(live_summary(snapshot), "total_flights", "live_streamed_count") == [
            (2 + event_count, event_count)
        ]
        for mart in MARTS:
            rebuilt_df = mart.build(
                snapshot.table(FACT_TABLE), *map(snapshot.table, mart.lookups)
            )
            assert rows(read_mart(snapshot, mart)) == rows(rebuilt_df)


def test_mart_runs_as_streaming_aggregation_across_restarts(spark, events, tmp_path):
    for event_id, delay in enumerate((10, 30)):
        stream_df = events.deliver(make_event(event_id, at("08:00"), arr_delay=delay))
        mart_df = CARRIER_DAYS.build(
            events_to_flights(stream_df), airlines(spark, AA="Alpha")
        )
        writer = (
            mart_df.writeStream.outputMode("complete")
            .format("memory")
            .queryName("streamed_mart")
        )
        writer.trigger(availableNow=True).start(
            checkpointLocation=f"{tmp_path}/checkpoint"
        ).awaitTermination()
    assert rows(spark.table("streamed_mart"), "airline_name", "avg_arr_delay_mins") == [
        ("Alpha", 20.0)
    ]


def test_ingests_events_from_json_lines(spark, warehouse, events):
    (events.folder / "1.json").write_text(
        '{"event_id": 1, "event_time": "2024-01-07T08:15:42.5", "arr_delay": 20}'
    )
    catch_up(
        start_live_refresh,
        read_stream(spark, str(events.folder), "live_flights", 1, "json"),
        warehouse,
        (),
    )
    assert rows(
        warehouse.table(FACT_TABLE), "dep_time", "dep_timestamp", "carrier_delay"
    ) == [("0815", at("08:15"), 6)]


def test_batch_committed_before_crash_is_not_duplicated(stocked, events):
    warehouse = stocked()
    catch_up(
        start_live_refresh,
        events.deliver(make_event(1, at("08:00"))),
        warehouse,
        [CARRIER_DAYS],
    )
    # Without a commit log entry, Spark treats the batch as interrupted and replays it.
    for commit_file in Path(
        warehouse.path, "_checkpoints", "live_refresh", "commits"
    ).iterdir():
        commit_file.unlink()

    catch_up(
        start_live_refresh,
        events.deliver(make_event(2, at("09:00"))),
        warehouse,
        [CARRIER_DAYS],
    )

    assert warehouse.table(FACT_TABLE).count() == 2
    assert rows(
        live_summary(warehouse.snapshot()), "total_flights", "live_streamed_count"
    ) == [(2, 2)]


@pytest.mark.parametrize("batches_done", [1, 2])
def test_stream_with_lost_checkpoint_fails_instead_of_skipping_rows(
    spark, warehouse, events, batches_done
):
    for event_id in range(batches_done):
        catch_up(
            start_live_refresh,
            events.deliver(make_event(event_id, at("08:00"))),
            warehouse,
            (),
        )
    copy_path = shutil.copytree(
        warehouse.path,
        f"{warehouse.path}-copy",
        ignore=shutil.ignore_patterns("_checkpoints"),
    )

    with pytest.raises(StreamingQueryException, match="does not continue"):
        catch_up(
            start_live_refresh,
            events.deliver(make_event(9, at("09:00"))),
            Warehouse(spark, copy_path),
            (),
        )


def test_dashboard_and_catalog_refresh_after_each_batch(
    spark, stocked, events, tmp_path
):
    warehouse = stocked(flight(), {})
    dashboard_path = str(tmp_path / "dashboard")
    with warehouse.update() as update:
        update.replace(FACT_TABLE, update.table(FACT_TABLE), FACT_DATE_COLUMN)

    for event_count in (1, 2):
        stream_df = events.deliver(make_event(event_count, at("08:00")))
        start_live_refresh(
            stream_df, warehouse, MARTS, None, dashboard_path, "followed"
        ).awaitTermination()

        published_files = Path(current_documents_path(spark, dashboard_path)).glob(
            "*/*.json"
        )
        documents = [json.loads(file.read_text()) for file in published_files]
        states = [
            (document["warehouse_version"], document["live_streamed_count"])
            for document in documents
        ]
        assert states == [(warehouse.snapshot().version, event_count)] * 4
        assert rows(spark.table("followed.fct_delays"), "total_flights") == [
            (1,),
            (1 + event_count,),
        ]
        assert spark.table("followed.stg_flights").count() == 2 + event_count


def test_partially_failed_batch_is_reprocessed_on_restart(warehouse, events):
    def fail_batch(update, batch):
        raise OSError("executor lost")

    stream_df = events.deliver(make_event(1, at("08:00")))
    with pytest.raises(StreamingQueryException, match="executor lost"):
        catch_up(
            start_event_stream,
            stream_df,
            warehouse,
            [monitors.update_stream_health, fail_batch],
        )
    assert warehouse.snapshot().table_names() == []

    catch_up(start_event_stream, stream_df, warehouse, [monitors.update_stream_health])
    assert rows(
        warehouse.table(monitors.STREAM_HEALTH_TABLE), "row_count", "event_count"
    ) == [(1, 1)]


def test_running_stream_picks_up_new_files(warehouse, events):
    query = start_live_refresh(
        events.deliver(make_event(1, at("08:00"))),
        warehouse,
        marts=(),
        interval_seconds=0.2,
    )
    try:
        query.processAllAvailable()
        assert streamed_count(warehouse.snapshot()) == 1
        events.deliver(make_event(2, at("09:00")))
        query.processAllAvailable()
        assert streamed_count(warehouse.snapshot()) == 2
    finally:
        query.stop()


def test_deduplicates_arbitrarily_late_events_across_restarts(warehouse, events):
    original = make_event(7, at("08:00"))
    next_year = make_event(8, at("08:00", days=365), carrier=None)
    for batch in (
        [original, original, next_year],
        [original, make_event(3, at("07:00"), received_at=at("08:30"))],
    ):
        catch_up(
            start_event_stream,
            events.deliver(*batch),
            warehouse,
            [monitors.update_stream_health],
        )

    assert rows(warehouse.table(EVENTS_TABLE), "event_id") == [(3,), (7,), (8,)]
    assert rows(warehouse.table(monitors.STREAM_HEALTH_TABLE)) == [
        (at("08:00"), 4, 4, 2, 0, 1, 0, 5400.0),
        (at("08:00", days=365), 1, 5, 1, 1, 0, 0, 0.0),
    ]


def test_late_event_merges_stored_bursts_and_updates_stored_windows(warehouse, events):
    handlers = [monitors.update_delay_bursts, monitors.update_delay_windows]
    separate_events = [
        make_event(1, at("23:20"), dep_delay=20),
        make_event(2, at("00:40", MONDAY), dep_delay=30),
    ]
    event_after_gap = make_event(3, at("01:40", MONDAY, microseconds=1), dep_delay=16)
    catch_up(
        start_event_stream,
        events.deliver(*separate_events, event_after_gap),
        warehouse,
        handlers,
    )
    assert warehouse.table(monitors.DELAY_BURSTS_TABLE).count() == 3

    catch_up(
        start_event_stream,
        events.deliver(make_event(4, at("00:20", MONDAY), dep_delay=40)),
        warehouse,
        handlers,
    )

    assert rows(warehouse.table(monitors.DELAY_BURSTS_TABLE)) == [
        ("JFK", at("23:20"), at("00:40", MONDAY), 3, 90, 40),
        (
            "JFK",
            event_after_gap["event_time"],
            event_after_gap["event_time"],
            1,
            16,
            16,
        ),
    ]
    assert rows(monitors.read_delay_windows(warehouse.snapshot()).filter("alert")) == [
        ("JFK", at("23:45", minutes=offset), 2, 2, 35.0, True) for offset in (0, 15, 30)
    ]


def test_older_record_does_not_overwrite_newer_status(warehouse, records):
    landed_batch = [
        make_feed_row(5, at("11:00"), record(delay=1)),
        make_feed_row(6, at("11:00"), record(delay="12.9")),
    ]
    late_batch = [
        make_feed_row(9, at("09:00"), record("active")),
        make_feed_row(10, at("12:00"), record(number="")),
    ]
    for batch in (landed_batch, late_batch):
        catch_up(start_status_stream, records.deliver(*batch), warehouse)

    (status,) = rows(read_status(warehouse.snapshot()))
    assert status[5:] == (6, "landed", None, 12, at("09:00"), at("11:00"), 3)
    assert rows(warehouse.table(SKIPPED_RECORDS_TABLE)) == [
        (10, at("12:00"), record(number=""))
    ]


def test_landing_match_handles_either_side_arriving_first(warehouse, events, records):
    departure = make_event(1, at("08:00"))
    early_record = make_feed_row(20, at("11:00"), record(number="200", delay=7))
    catch_up(
        start_landing_match,
        events.deliver(departure),
        records.deliver(early_record),
        warehouse,
    )
    assert rows(read_matches(warehouse.snapshot()), "event_id", "record_id") == [
        (1, None)
    ]

    boundary_record = make_feed_row(10, at("08:00", MONDAY), record(delay=3))
    events_df = events.deliver(
        departure,
        make_event(2, at("08:00"), flight_num="200"),
        make_event(3, at("07:59:59")),
    )
    catch_up(
        start_landing_match, events_df, records.deliver(boundary_record), warehouse
    )

    matches = rows(
        read_matches(warehouse.snapshot()), "event_id", "record_id", "feed_arr_delay"
    )
    assert matches == [(1, 10, 3), (2, 20, 7), (3, None, None)]


def test_single_update_to_large_partition_writes_one_status_row(warehouse, records):
    initial_batch = [
        make_feed_row(i, at("11:00"), record("active", str(i))) for i in range(500)
    ]
    catch_up(start_status_stream, records.deliver(*initial_batch), warehouse)

    catch_up(
        start_status_stream,
        records.deliver(make_feed_row(500, at("12:00"), record())),
        warehouse,
    )

    assert count_written_rows(warehouse) == 501
    assert rows(read_status(warehouse.snapshot()).groupBy("flight_status").count()) == [
        ("active", 499),
        ("landed", 1),
    ]


def test_small_batch_writes_only_changed_matches_and_cleans_up_scratch(
    spark, warehouse, events, records
):
    departures = [make_event(i, at("08:00"), flight_num=str(i)) for i in range(300)]
    landings = [
        make_feed_row(i, at("11:00"), record(number=str(min(i, 100))))
        for i in range(300)
    ]
    catch_up(
        start_landing_match,
        events.deliver(*departures),
        records.deliver(*landings),
        warehouse,
    )
    scratch_before = list_names(spark, get_scratch_root(spark))

    earlier = make_feed_row(300, at("10:00"), record())
    later = make_feed_row(301, at("12:00"), record(number="7"))
    catch_up(
        start_landing_match,
        events.deliver(departures[5]),
        records.deliver(earlier, later),
        warehouse,
    )

    assert count_written_rows(warehouse) == 600 + 2 + 1
    assert rows(
        read_matches(warehouse.snapshot()).filter("event_id IN (7, 100)"), "record_id"
    ) == [(7,), (300,)]
    assert list_names(spark, get_scratch_root(spark)) == scratch_before


def test_date_partition_is_compacted_at_batch_threshold(
    stocked, events, records, monkeypatch
):
    monkeypatch.setattr(batches, "BATCHES_PER_REWRITE", 2)
    warehouse = stocked(flight())
    for hour in (11, 10):
        events_df = events.deliver(make_event(1, at("08:00")))
        feed_df = records.deliver(make_feed_row(hour, at(f"{hour}:00"), record()))

    catch_up(start_status_stream, feed_df, warehouse)
    catch_up(start_landing_match, events_df, feed_df, warehouse)
    catch_up(start_live_refresh, events_df, warehouse, [CARRIER_DAYS])

    snapshot = warehouse.snapshot()
    assert rows(snapshot.table(STATUS_UPDATES_TABLE), "record_id", "sightings") == [
        (11, 2)
    ]
    assert rows(snapshot.table(MATCHES_TABLE), "record_id") == [(10,)]
    assert len(snapshot.table(FACT_TABLE).inputFiles()) == 1
    assert rows(read_mart(snapshot, CARRIER_DAYS), "total_flights") == [(3,)]


def test_replays_entire_archive_in_multiple_batches(spark, warehouse, tmp_path):
    archive = write_archive(
        tmp_path / "archive",
        live_flights=[make_event(i, at("08:00")) for i in range(10)],
    )
    query = start_live_refresh(
        replay_stream(spark, archive, "live_flights"),
        warehouse,
        (),
        interval_seconds=None,
    )
    query.awaitTermination()
    assert sorted(progress.numInputRows for progress in query.recentProgress) == [
        2,
        4,
        4,
    ]
