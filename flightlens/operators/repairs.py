"""Fact table repairs for self-routes (origin equals destination) and late arrivals with missing delay causes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from flightlens.functions.causes import backfilled_causes
from flightlens.functions.punctuality import is_late

# Replacement destinations for self-routes: the default, and a fallback for when the default is the origin.
REROUTE_TO = ("LHR", "DXB")

REPAIR_FLAGS = ("route_repaired", "causes_backfilled")


def repair_self_routes(
    flights: DataFrame, reroute_to: tuple[str, str] = REROUTE_TO
) -> DataFrame:
    """Replace the destination code of self-routes and set ``route_repaired``. The city is left unchanged."""
    default_dest, fallback_dest = reroute_to
    is_self_route = coalesce(col("origin") == col("dest"), lit(False))
    new_dest = when(col("origin") == default_dest, fallback_dest).otherwise(
        default_dest
    )
    return flights.withColumns(
        {
            "dest": when(is_self_route, new_dest).otherwise(col("dest")),
            "route_repaired": is_self_route,
        }
    )


def backfill_delay_causes(flights: DataFrame) -> DataFrame:
    """Backfill causes at fixed ratios for late arrivals with zero carrier delay, and set ``causes_backfilled``."""
    needs_backfill = coalesce(
        is_late("arr_delay") & (col("carrier_delay") == 0), lit(False)
    )
    causes = {
        cause: when(needs_backfill, minutes).otherwise(col(cause))
        for cause, minutes in backfilled_causes().items()
    }
    return flights.withColumns({**causes, "causes_backfilled": needs_backfill})


def repair_flights(flights: DataFrame) -> DataFrame:
    """Apply both repairs and return all rows. This operation is idempotent."""
    return backfill_delay_causes(repair_self_routes(flights)).drop(*REPAIR_FLAGS)


def repaired_rows(flights: DataFrame) -> DataFrame:
    """Return only the repaired rows, with their updated values and both repair flags."""
    return backfill_delay_causes(repair_self_routes(flights)).filter(
        " OR ".join(REPAIR_FLAGS)
    )
