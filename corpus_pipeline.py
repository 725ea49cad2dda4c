"""Corpus preprocessing pipeline: toxicity filtering, exact and near deduplication, source mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes the full output
of the previous stage. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from flightlens.llm.exact_dedup import drop_exact_duplicates
from flightlens.llm.jaccard import drop_near_duplicates
from flightlens.llm.mixing import replicate_rows
from flightlens.llm.queries import (
    TOXICITY_THRESHOLD,
    toxicity_model,
    with_bpe_round_trip,
    with_size,
    with_standard_mix,
)
from flightlens.llm.tables import read_corpus_table
from flightlens.storage.parquet import write_parquet
from flightlens.storage.scratch import create_scratch_folder, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents scoring below 0.7 on a model trained on the corpus labels. Null and empty texts are scored too."""
    scored = toxicity_model(spark, sf_dir).with_scores(_wrap_documents(docs, "text"))
    return scored.filter(col("score") < TOXICITY_THRESHOLD).select("document.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents on whitespace-normalized text. Null, empty and blank texts are treated as equal."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Texts without words are always kept."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the standard source mix, emitting each document 0, 1 or 2 times. Texts without words are dropped."""
    mixed = with_standard_mix(
        with_size(_wrap_documents(docs, "doc_id", "text", "source"))
    )
    return replicate_rows(mixed.select("document", "copies")).select("document.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add BPE token ids, plus digests of the ids and the decoded text. Null texts get no ids or digests."""
    return with_bpe_round_trip(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("jaccard_join", drop_near_copies),
    ("mixing", mix_sources),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, writing each stage's output to shared scratch storage for the next to read."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_dir = create_scratch_folder(spark, name)
        with scratch_scope():
            docs = write_parquet(stage(spark, docs, sf_dir), output_dir, "append")
    return docs


def _wrap_documents(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the full row as a ``document`` struct, to avoid name collisions with added columns."""
    return docs.select(*columns, struct("*").alias("document"))
