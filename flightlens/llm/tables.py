"""Schemas and reader for the Parquet tables in a corpus directory, each named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from flightlens.sources.archive import table_path
from flightlens.storage import files
from flightlens.storage.parquet import read_parquet

CORPUS_TABLES = {
    "documents": {
        "doc_id": "long",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "long",
    },
    "labels": {"doc_id": "long", "quality": "long", "toxic": "long"},
    "pages": {"page_id": "long", "url": "string", "html": "string"},
    "embeddings": {"vec_id": "long", "embedding": "array<double>"},
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema. Narrower numeric types are widened."""
    path = table_path(data_dir, name)
    files.require_exists(spark, path, f"{name} table")
    return read_parquet(spark, CORPUS_TABLES[name], path)
