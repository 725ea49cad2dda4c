"""Validate the feed's paginated responses.

A fetch is read in page order up to its first page without records. If that page is just empty, the
preceding pages are kept. If it is an error, cannot be parsed or has no response, the whole fetch is
rejected, since it may be incomplete.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    posexplode,
    struct,
    try_variant_get,
    when,
)

from flightlens.sources.feed import extract_json_elements, parse_pages
from flightlens.storage.scratch import materialize

_PAGE_KEY = ["fetch_id", "page_no"]


def validate_pages(pages: DataFrame) -> DataFrame:
    """Return metadata per distinct page: its fetch's stop page and ``accepted`` flag, and its own ``kept`` flag."""
    classified = materialize(_classify_pages(pages))
    stop_details = struct(
        col("page_no").alias("stop_page"),
        col("kind").alias("stop_reason"),
        "error_message",
    )
    stop_pages = (
        classified.filter(col("kind") != "good")
        .groupBy("fetch_id")
        .agg(F.min(stop_details).alias("stop"))
    )
    is_accepted = col("stop_reason").isNull() | (col("stop_reason") == "empty")
    is_before_stop = col("stop_page").isNull() | (col("page_no") < col("stop_page"))
    return (
        classified.select(*_PAGE_KEY, "records")
        .join(stop_pages.select("fetch_id", "stop.*"), "fetch_id", "left")
        .withColumns({"accepted": is_accepted, "kept": is_accepted & is_before_stop})
    )


def audit_fetches(validated_pages: DataFrame) -> DataFrame:
    """Summarize each fetch: whether it was accepted, where and why it stopped, and its page and kept record counts."""
    return validated_pages.groupBy(
        "fetch_id", "accepted", "stop_page", "stop_reason", "error_message"
    ).agg(
        count("*").alias("pages"),
        F.sum(when(col("kept"), col("records")).otherwise(0)).alias("records_kept"),
    )


def extract_accepted_records(pages: DataFrame, validated_pages: DataFrame) -> DataFrame:
    """Explode kept pages into one row per record, with its ``position`` on the page and its text in ``record_json``."""
    # Deduplicate on the join key so that page bodies are shuffled only once.
    accepted_pages = pages.dropDuplicates(_PAGE_KEY).join(
        validated_pages.filter("kept"), _PAGE_KEY, "semi"
    )
    records = posexplode(
        extract_json_elements(col("page.data"), col("body"), "$.data")
    ).alias("position", "record_json")
    return parse_pages(accepted_pages).select(*_PAGE_KEY, "fetched_at", records)


def _classify_pages(pages: DataFrame) -> DataFrame:
    """Return the ``kind``, ``error_message`` and number of ``records`` of each distinct page, without its body."""
    kind = (
        when(col("body").isNull(), "no_answer")
        .when(col("page").isNull(), "unreadable")
        .when(col("page.error").isNotNull(), "error")
        .when(array_size("page.data") > 0, "good")
        .otherwise("empty")
    )
    classified = parse_pages(pages).select(
        *_PAGE_KEY,
        kind.alias("kind"),
        try_variant_get("page.error", "$.message", "string").alias("error_message"),
        array_size("page.data").alias("records"),
    )
    return classified.distinct()
