"""Read and write tables as UTF-8 CSV with a header, in the dialect that spreadsheets and reporting tools expect."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, when

from flightlens.schemas import to_ddl
from flightlens.storage import files

# Quotes inside a quoted field are escaped by doubling. There is no other escape character.
DOUBLED_QUOTES = {"quote": '"', "escape": '"', "charToEscapeQuoteEscaping": '"'}

_DIALECT = {
    **DOUBLED_QUOTES,
    "header": True,
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Limit file size: values may contain line breaks, so the files are not splittable.
ROWS_PER_FILE = 2_000_000

# Placeholder for quoted empty strings, which Spark would otherwise read as null.
_QUOTED_EMPTY_SENTINEL = "\x00empty\x00"


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write a DataFrame as CSV, overwriting ``path``. Nulls are written as empty, unquoted fields."""
    # Casting to string uses a space instead of "T" and omits fractional seconds when they are zero.
    timestamp_casts = {
        name: col(name).cast("string")
        for name, data_type in df.dtypes
        if data_type == "timestamp_ntz"
    }
    df.withColumns(timestamp_casts).write.options(
        **_DIALECT, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path, "overwrite")


def read_csv_text(
    spark: SparkSession, path: str, columns: Iterable[str], empty_value: str = ""
) -> DataFrame:
    """Read CSV files with all columns as strings. Fail on a header mismatch or a row with the wrong field count."""
    reader = spark.read.schema(to_ddl(dict.fromkeys(columns, "string"))).options(
        **_DIALECT
    )
    return reader.csv(
        path,
        multiLine=True,
        mode="FAILFAST",
        enforceSchema=False,
        emptyValue=empty_value,
    )


def read_dimension_file(
    spark: SparkSession, path: str, schema: Mapping[str, str]
) -> DataFrame:
    """Read a dimension table with its declared types. Empty values become null, except for quoted empty keys."""
    files.require_exists(spark, path, "lookup table")
    key, *attributes = schema
    return read_csv_text(spark, path, schema, _QUOTED_EMPTY_SENTINEL).select(
        when(col(key) == _QUOTED_EMPTY_SENTINEL, "").otherwise(col(key)).alias(key),
        *(
            nullif(name, lit(_QUOTED_EMPTY_SENTINEL)).cast(schema[name]).alias(name)
            for name in attributes
        ),
    )
