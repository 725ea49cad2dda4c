"""Summary, carrier and congestion reports for the dashboard. These read marts, never the fact table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    desc,
    explode,
    format_string,
    lit,
    map_from_arrays,
    row_number,
)

from flightlens.functions.causes import CAUSE_LABELS, cause_column_name
from flightlens.functions.numbers import zero_if_null, percent, round_mean
from flightlens.schemas import DELAY_CAUSES

UNKNOWN_AIRLINE = "Unknown Airline"


def with_row_number(
    report: DataFrame, column_name: str, *sort_order: Column | str
) -> DataFrame:
    """Prepend a 1-based row number column. Sorts in a single partition, so use it only for small reports."""
    return report.select(
        row_number().over(Window.orderBy(*sort_order)).alias(column_name), "*"
    )


def network_summary(carrier_days: DataFrame) -> DataFrame:
    """Return a single row of network-wide KPIs, with 0 for undefined values.

    ``delay_rate`` is based on late departures. Mean delays weight each carrier-day equally, regardless of volume.
    """
    total_flights = F.sum("total_flights")
    return carrier_days.agg(
        zero_if_null(total_flights).alias("total_flights"),
        zero_if_null(percent(F.sum("cancelled_flights"), total_flights, 2)).alias(
            "cancellation_rate"
        ),
        zero_if_null(
            percent(F.sum("delayed_dep_flights_count"), total_flights, 2)
        ).alias("delay_rate"),
        _mean_of_daily_means("avg_dep_delay_mins").alias("avg_dep_delay"),
        _mean_of_daily_means("avg_arr_delay_mins").alias("avg_arr_delay"),
    )


def carrier_delays(carrier_days: DataFrame) -> DataFrame:
    """Aggregate by airline name: flight count, mean of daily arrival delays, and minutes and share per cause."""
    minutes_columns = {
        cause: cause_column_name(cause, "mins") for cause in DELAY_CAUSES
    }
    airlines = carrier_days.groupBy(
        coalesce("airline_name", lit(UNKNOWN_AIRLINE)).alias("carrier")
    ).agg(
        F.sum("total_flights").alias("flights"),
        _mean_of_daily_means("avg_arr_delay_mins").alias("avg_delay"),
        *(
            zero_if_null(F.sum(f"total_{cause}_mins")).alias(name)
            for cause, name in minutes_columns.items()
        ),
    )
    total_minutes = sum(map(col, minutes_columns.values()))
    return airlines.withColumns(
        {
            cause_column_name(cause, "pct"): zero_if_null(
                percent(col(name), total_minutes, 1)
            )
            for cause, name in minutes_columns.items()
        }
    )


def with_delay_breakdown(carriers: DataFrame) -> DataFrame:
    """Add the cause shares from :func:`carrier_delays` as ``delay_breakdown``, a map of chart label to percentage."""
    shares = array(*(cause_column_name(cause, "pct") for cause in CAUSE_LABELS))
    return carriers.withColumn(
        "delay_breakdown", map_from_arrays(lit(list(CAUSE_LABELS.values())), shares)
    )


def top_carriers(carriers: DataFrame, limit: int = 7) -> DataFrame:
    """Return the busiest airlines from :func:`carrier_delays`, with one row per cause for a stacked chart."""
    sort_order = [desc("flights"), asc("carrier")]
    ranked_carriers = with_delay_breakdown(
        with_row_number(carriers.orderBy(*sort_order).limit(limit), "rank", *sort_order)
    )
    causes = explode("delay_breakdown").alias("cause", "share_pct")
    return ranked_carriers.select("rank", "carrier", "flights", "avg_delay", causes)


def congestion_grid(congestion: DataFrame) -> DataFrame:
    """Number the congestion cells in display order, Sunday first. The grid is at most 101 hours by 8 weekdays."""
    cells = with_row_number(
        congestion,
        "position",
        asc_nulls_last("day_of_week_num"),
        asc_nulls_last("dep_hour"),
    )
    avg_dep_delay = zero_if_null("avg_dep_delay_mins").alias("avg_dep_delay_mins")
    return cells.select(
        "position", "dep_hour", "day_of_week", "dep_delay_rate_pct", avg_dep_delay
    )


def hourly_profile(congestion: DataFrame) -> DataFrame:
    """Return the flight count and mean delay rate across weekdays for all 24 hours, with 0 for empty hours."""
    hours = congestion.sparkSession.range(0, 24, 1, 1).select(
        col("id").cast("int").alias("dep_hour")
    )
    cells = congestion.filter(col("dep_hour").between(0, 23)).unionByName(
        hours, allowMissingColumns=True
    )
    return cells.groupBy("dep_hour").agg(
        format_string("%02d:00", "dep_hour").alias("hour_label"),
        zero_if_null(F.sum("total_scheduled_flights")).alias("total_flights"),
        zero_if_null(round_mean(avg("dep_delay_rate_pct"), 1)).alias(
            "avg_delay_rate_pct"
        ),
    )


def _mean_of_daily_means(column_name: str) -> Column:
    return zero_if_null(round_mean(avg(column_name), 2))
