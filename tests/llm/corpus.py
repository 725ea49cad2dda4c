"""Builders for small test corpora. All texts, pages, labels and insults are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flightlens.llm.tables import CORPUS_TABLES
from flightlens.schemas import to_ddl
from flightlens.sources.archive import table_path
from tests.compare import assert_same_rows, to_tuples

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Tab\tand\nbreak ",
    "ÄÖ İ 東京 🙂 a\xa0b",
    "nul\x00byte",
    "x" * 5000,
]
INSULTS = ["blorg", "snurf", "grolp"]


def arrow(schema, rows):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def table(spark, schema, rows):
    return spark.createDataFrame(arrow(schema, rows), schema)


def documents(spark, texts):
    """Build a DataFrame of documents with sequential IDs starting at 0."""
    return table(spark, "doc_id long, text string", enumerate(texts))


def with_colliding_columns(df, *names):
    """Add columns whose names might collide with an operator's internal columns."""
    return df.withColumns(dict.fromkeys(names, lit("extra")))


def generate_text(rng, num_words, vocab_size=500, stem="w"):
    return " ".join(
        f"{stem}{int(vocab_size ** rng.random())}" for _ in range(num_words)
    )


def generate_labelled_texts(count, seed=0):
    """Yield (text, toxicity label) pairs. Every fourth text contains insults."""
    rng = random.Random(seed)
    for index in range(count):
        insults = rng.choices(INSULTS, k=2) if index % 4 == 0 else []
        words = generate_text(rng, rng.randint(10, 120)).split() + insults
        yield " ".join(rng.sample(words, len(words))), int(bool(insults))


def write_corpus(output_dir, **tables):
    """Write a corpus with the given rows and return its path. Unspecified tables are empty."""
    Path(output_dir).mkdir(parents=True, exist_ok=True)
    for name, columns in CORPUS_TABLES.items():
        pq.write_table(
            arrow(to_ddl(columns), tables.get(name, [])),
            table_path(str(output_dir), name),
        )
    return str(output_dir)


def read_rows(data_dir, table_name, *columns):
    return to_tuples(
        pq.read_table(table_path(data_dir, table_name), columns=list(columns))
    )


def assert_matches_sql(df, sql, data_dir):
    with duckdb.connect() as connection:
        for name in CORPUS_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        expected = pa.table(connection.sql(sql).arrow())
    actual = df.toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(to_tuples(actual), to_tuples(expected))
