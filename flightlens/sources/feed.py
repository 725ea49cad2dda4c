"""Read and write flight status feed files, and parse the feed's JSON records and pages."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    isnull,
    lag,
    lead,
    lit,
    posexplode,
    raise_error,
    regexp_extract,
    regexp_replace,
    row_number,
    schema_of_variant,
    size,
    to_json,
    transform,
    translate,
    try_parse_json,
    try_variant_get,
    when,
    zip_with,
)

from flightlens.schemas import FEED_RECORDS, LANDED_RECORDS, to_ddl
from flightlens.storage import files

# JSON keys in a record's departure and arrival objects.
LEG_KEYS = ("airport", "iata", "delay", "scheduled", "estimated", "actual")

# ``error`` is parsed as a variant, so it is null only when the key is missing.
PAGE_FIELDS = {"data": "array<string>", "error": "variant"}

LAYOUTS = ("lines", "array", "landed", "archived")

# Schemas for the layouts that wrap ``record_json`` in a metadata envelope.
_ENVELOPE_SCHEMAS = {"landed": LANDED_RECORDS, "archived": FEED_RECORDS}

_DECIMAL_VALUE_PATTERN = r":\s*+-?\d++[.eE]"
_TEXT_KEYS_PATTERN = (
    "flight_date|flight_status|name|number|airport|iata|scheduled|estimated|actual"
)
_TEXT_FIELD_DECIMAL_PATTERN = rf'("(?:{_TEXT_KEYS_PATTERN})"\s*:\s*)(-?(?:0|[1-9]\d*)(?=[.eE])(?:\.\d+)?(?:[eE][+-]?\d+)?)'

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_feed_files(spark: SparkSession, path: str, layout: str) -> DataFrame:
    """Read feed files into one row per record, with the raw JSON in ``record_json``.

    ``lines`` files contain one record per line. ``landed`` and ``archived`` files wrap each record with its page
    metadata or its ID and fetch time. All three are splittable. An ``array`` file is a single JSON array read by
    one task, so large deliveries should use many files. Its records include ``position``, and ``fetched_at`` if
    the file was written by :func:`write_array_files`. A malformed array file raises an error.
    """
    files.require_exists(spark, path, "feed files")
    if layout == "lines":
        return spark.read.schema("record_json string").text(path)
    if layout in _ENVELOPE_SCHEMAS:
        return spark.read.schema(to_ddl(_ENVELOPE_SCHEMAS[layout])).json(
            path, mode="FAILFAST"
        )
    if layout == "array":
        return _read_array_files(spark, path)
    raise ValueError(f"Unknown feed layout '{layout}'; expected one of {LAYOUTS}")


def write_array_files(records_df: DataFrame, path: str) -> None:
    """Write parseable records verbatim to a new directory, one JSON array per ``fetched_at``, ordered by ``record_id``.

    Brackets and commas are added per row to avoid aggregating an entire fetch into a single value.
    """
    sort_columns = ["record_id", "record_json"]
    fetch_window = Window.partitionBy("fetch").orderBy(*sort_columns)
    prefix = when(lag("record_json").over(fetch_window).isNull(), "[\n  ").otherwise(
        "  "
    )
    suffix = when(lead("record_json").over(fetch_window).isNull(), "\n]").otherwise(",")
    keyed_df = records_df.withColumn(
        "fetch", translate(col("fetched_at").cast("string"), " :", "T_")
    )
    # Writing many files is slow even when they are small, so set the partition count to prevent AQE coalescing.
    partitioned_df = keyed_df.repartition(
        int(records_df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "fetch"
    )
    lines_df = partitioned_df.withColumns(
        {
            "line": concat(prefix, "record_json", suffix),
            "place": row_number().over(fetch_window),
        }
    )
    writer = (
        lines_df.sortWithinPartitions("fetch", "place").select("fetch", "line").write
    )
    writer.partitionBy("fetch").option("maxRecordsPerFile", 0).text(path)


def extract_json_elements(
    elements: Column, json_text: Column, json_path: str
) -> Column:
    """Return the JSON text of each element of the array at ``json_path`` in ``json_text``.

    ``elements`` is that array parsed as strings. Parsing strips the quotes from string elements, so they
    are restored when a string containing JSON could be mistaken for an object.
    """
    variant_elements = try_variant_get(
        try_parse_json(json_text), json_path, "array<variant>"
    )

    def restore_quotes(element: Column, variant: Column) -> Column:
        return when(schema_of_variant(variant) == "STRING", to_json(variant)).otherwise(
            element
        )

    return coalesce(
        when(
            json_text.rlike(r'"( |\\[nrt])*+\{'),
            zip_with(elements, variant_elements, restore_quotes),
        ),
        elements,
    )


def parse_records(
    df: DataFrame, leg_keys: Iterable[str] = LEG_KEYS, variant_keys: Iterable[str] = ()
) -> DataFrame:
    """Parse ``record_json`` into a ``record`` column, which is null unless the input is one complete JSON object.

    Values are read as strings because the feed mixes numbers and strings. For departure and arrival, only
    ``leg_keys`` and ``variant_keys`` are parsed, the latter as variants to distinguish JSON null from a missing key.
    """
    leg_schema = f"struct<{to_ddl(dict.fromkeys(leg_keys, 'string') | dict.fromkeys(variant_keys, 'variant'))}>"
    fields = {
        "flight_date": "string",
        "flight_status": "string",
        "departure": leg_schema,
        "arrival": leg_schema,
        "airline": "struct<name string, iata string>",
        "flight": "struct<number string, iata string>",
    }
    return _with_json_object(
        df, _quote_decimal_text_fields("record_json"), "record", fields
    )


def parse_pages(pages_df: DataFrame) -> DataFrame:
    """Parse ``body`` into a ``page`` column, which is null unless the input is one complete JSON object."""
    return _with_json_object(
        pages_df, _quote_decimal_text_fields("body"), "page", PAGE_FIELDS
    )


def _quote_decimal_text_fields(column: str) -> Column:
    """Quote decimal values in JSON text fields so that the parser does not reformat them."""
    json_text = col(column)
    # Decimals are rare, and checking for one first is much cheaper than matching every key.
    return when(
        json_text.rlike(_DECIMAL_VALUE_PATTERN),
        regexp_replace(json_text, _TEXT_FIELD_DECIMAL_PATTERN, '$1"$2"'),
    ).otherwise(json_text)


def _read_array_files(spark: SparkSession, path: str) -> DataFrame:
    binary_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    # Spark's readers silently skip empty files.
    if binary_df.count() < len(binary_df.inputFiles()):
        raise ValueError(f"An empty file below {path} is no complete JSON array")
    text_df = binary_df.select("path", col("content").cast("string").alias("text"))
    wrapped_json = concat(lit('{"data":'), _quote_decimal_text_fields("text"), lit("}"))
    parsed_df = _with_json_object(
        text_df, wrapped_json, "file", {"data": "array<string>"}
    )
    parse_error = raise_error(concat("path", lit(" is no complete JSON array")))
    records = when(isnull("file.data"), parse_error).otherwise(
        extract_json_elements(col("file.data"), col("text"), "$")
    )
    fetched_at = translate(
        regexp_extract("path", "/fetch=([^/]+)/[^/]+$", 1), "_", ":"
    ).try_cast("timestamp_ntz")
    return parsed_df.select(
        fetched_at.alias("fetched_at"),
        posexplode(records).alias("position", "record_json"),
    )


def _with_json_object(
    df: DataFrame, json_text: Column, output_column: str, fields: dict[str, str]
) -> DataFrame:
    # from_json ignores trailing content after the first value. To detect it, wrap the input in an array
    # ending with a sentinel, which is the second element only if the input was exactly one value.
    wrapped_json = concat(lit('{"items":['), json_text, lit(',{"end_mark":"end"}]}'))
    schema = f"items array<struct<{to_ddl(fields)}, end_mark string>>, misfit string"
    parsed = from_json(
        wrapped_json,
        schema,
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "misfit"},
    )

    def extract_single_object(wrapper: Column) -> Column:
        items = wrapper["items"]
        corrupt_record = wrapper["misfit"]
        is_single_value = (size(items) == 2) & (get(items, 1)["end_mark"] == "end")
        # A corrupt record has either a syntax error or a type mismatch, which nulls only the affected field.
        # A second, untyped parse of just these few rows distinguishes the two cases.
        is_well_formed = (
            corrupt_record.isNull()
            | from_json(corrupt_record, "items string", _STRICT_JSON_OPTIONS)[
                "items"
            ].isNotNull()
        )
        return when(is_single_value & is_well_formed, get(items, 0))

    # The generator blocks predicate pushdown, so the JSON is parsed once regardless of downstream filters.
    return df.withColumn(
        output_column, explode(transform(array(parsed), extract_single_object))
    )
