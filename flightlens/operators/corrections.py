"""Several reports of one flight: picking the latest, merging it in, and comparing two sources."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, struct, when, xxhash64

from flightlens.functions.nulls import all_not_null
from flightlens.functions.numbers import zero_if_null
from flightlens.operators.hot_keys import HotKeys
from flightlens.operators.sifting import split_by_hash_membership
from flightlens.schemas import FLIGHT_KEY, FLIGHTS
from flightlens.storage.scratch import materialize

# The columns that tell the later of two reports.
LOG_ORDER = ("file_id", "line_no")
FEED_ORDER = ("fetched_at", "record_id")
LIVE_ORDER = ("received_at", "event_id")

_KEY = list(FLIGHT_KEY)


def get_latest_reports(reports: DataFrame, order: tuple[str, ...]) -> DataFrame:
    """Per full flight key, the report that comes last by ``order``, without the ordering columns.

    As an aggregate, this shrinks a much-reported flight before the shuffle.
    """
    values = [column for column in reports.columns if column not in FLIGHT_KEY + order]
    latest = max_by(struct(*values), struct(*order)).alias("latest")
    return (
        reports.filter(all_not_null(*_KEY))
        .groupBy(*_KEY)
        .agg(latest)
        .select(*_KEY, "latest.*")
    )


def split_duplicate_candidates(reports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The reports that may share their full flight key with another, and the rest, which surely do not.

    Only hashes of the keys are shuffled to find out, so a few of the former may be their flight's only report.
    """
    key_hash = when(all_not_null(*_KEY), xxhash64(*_KEY))
    counts = reports.filter(all_not_null(*_KEY)).groupBy(key_hash.alias("hash")).count()
    return split_by_hash_membership(
        reports, key_hash, materialize(counts.filter("count > 1").drop("count"))
    )


def deduplicate_across_sources(
    sources: Sequence[tuple[str, DataFrame, tuple[str, ...]]],
) -> DataFrame:
    """One row per full flight key across overlapping sources, with its ``source`` and number of ``reports``.

    Each source is a name, its flights, and the columns that tell its later report; the most trusted comes
    first. A flight takes the latest report of its most trusted source. Among reports without an order the
    longest arrival delay wins, and then the other values, so the choice never depends on row order.
    A report without a full key names no flight. It comes back as it is, with ``has_key`` false.
    """
    labelled = [
        flights.select(
            *FLIGHTS, *order, lit(name).alias("source"), lit(-place).alias("trust")
        )
        for place, (name, flights, order) in enumerate(sources)
    ]
    reports = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), labelled)
    deciding = [
        "trust",
        *dict.fromkeys(column for _, _, order in sources for column in order),
        "arr_delay",
    ]
    others = [column for column in reports.columns if column not in deciding + _KEY]
    repeated, single = split_duplicate_candidates(reports)
    flights = repeated.groupBy(*_KEY).agg(
        F.max(struct(*deciding, *others)).alias("best"), count("*").alias("reports")
    )
    chosen = flights.select(*_KEY, "best.*", "reports").unionByName(
        single.withColumn("reports", lit(1))
    )
    return chosen.select(
        *FLIGHTS, "source", "reports", all_not_null(*_KEY).alias("has_key")
    )


def label_corrections(corrections: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Add ``change``: ``updated`` if the flight is among the distinct stored keys, else ``inserted``."""
    known = stored_keys.select(*_KEY, lit("updated").alias("change"))
    labelled = corrections.join(known, _KEY, "left").fillna(
        "inserted", subset=["change"]
    )
    return labelled.select(*FLIGHTS, "change")


def apply_corrections(
    stored: DataFrame, corrections: DataFrame, repeated: HotKeys
) -> DataFrame:
    """Each correction replaces all stored rows of its flight, or is added. Other rows stay."""
    return (
        repeated.join(stored, corrections, "anti")
        .select(*FLIGHTS)
        .unionByName(corrections.select(*FLIGHTS))
    )


def reconcile_feed_with_log(feed: DataFrame, log: DataFrame) -> DataFrame:
    """Compare the latest report of each flight in the flattened feed and in the cleaned log."""

    def side(name: str, reports: DataFrame, order: tuple[str, ...]) -> DataFrame:
        latest = get_latest_reports(
            reports.select(*_KEY, *order, "arr_delay", "cancelled"), order
        )
        renamed = latest.withColumnsRenamed(
            {value: f"{name}_{value}" for value in ("arr_delay", "cancelled")}
        )
        return renamed.withColumn(f"in_{name}", lit(True))

    outcome = (
        when(col("in_log").isNull(), "feed_only")
        .when(col("in_feed").isNull(), "log_only")
        .when(
            col("feed_cancelled").eqNullSafe(1) != col("log_cancelled").eqNullSafe(1),
            "status_differs",
        )
        .when(
            zero_if_null("feed_arr_delay") != zero_if_null("log_arr_delay"),
            "delay_differs",
        )
        .otherwise("match")
    )
    both = side("feed", feed, FEED_ORDER).join(
        side("log", log, LOG_ORDER), _KEY, "full"
    )
    return both.withColumn("outcome", outcome).drop("in_feed", "in_log")
