"""Queries that run each operator with production settings on a full table in a corpus directory."""

import os
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, size, xxhash64

from flightlens.llm.bpe import BpeVocabulary, with_token_ids
from flightlens.llm.cross_entropy import cross_entropy_difference
from flightlens.llm.exact_dedup import DedupIndex, sha256
from flightlens.llm.jaccard import similar_components
from flightlens.llm.main_text import train_block_labeller
from flightlens.llm.mixing import with_copies
from flightlens.llm.tables import read_corpus_table
from flightlens.llm.token_counts import with_token_counts, load_word_pieces
from flightlens.llm.top_k import quantise, top_k_inner_products
from flightlens.llm.toxicity import ToxicityModel, train_toxicity
from flightlens.llm.warc import read_warc, write_warc
from flightlens.llm.words import word_count
from flightlens.sources.archive import table_path
from flightlens.storage.scratch import materialize, create_scratch_folder
from flightlens.storage.sizes import broadcast_if_small

SOURCE_WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5
MAX_COPIES = 2
TOXICITY_THRESHOLD = 0.7


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise FileNotFoundError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


def with_size(docs: DataFrame) -> DataFrame:
    """Add the columns needed for mixing: ``size`` in words, and ``text_hash`` for deterministic rounding."""
    return docs.withColumns({"size": word_count("text"), "text_hash": xxhash64("text")})


def with_standard_mix(sized_df: DataFrame) -> DataFrame:
    """Add copy counts for the standard mix: sorted sources weighted 3, 1, 2, 3, ... and a 150% word budget."""
    return with_copies(
        sized_df,
        lambda sources: dict(zip(sources, cycle(SOURCE_WEIGHTS))),
        budget_share=BUDGET_SHARE,
        max_copies=MAX_COPIES,
        identity=("doc_id", "text_hash"),
    )


def with_bpe_round_trip(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each ``doc_id`` with its ``token_ids``, token count, and digests of the ids and the decoded text."""
    vocabulary = BpeVocabulary.load(tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    return with_token_ids(docs, vocabulary, round_trip=True).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha256(array_join(col("token_ids").cast("array<string>"), ",")).alias(
            "ids_sha256"
        ),
        sha256(col("decoded")).alias("decoded_sha256"),
        "token_ids",
    )


def is_held_out() -> Column:
    """Return whether a document is in the one-third holdout set excluded from training. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents in ``data_dir``, excluding the holdout set."""
    labels_df = materialize(
        read_corpus_table(spark, data_dir, "labels")
        .filter(~is_held_out())
        .drop("quality")
        .distinct()
    )
    return train_toxicity(
        read_corpus_table(spark, data_dir, "documents").join(
            broadcast_if_small(labels_df), "doc_id"
        )
    )


def quality_cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by cross-entropy difference between the high-quality subset and the whole corpus."""
    high_quality_df = (
        read_corpus_table(spark, data_dir, "labels")
        .filter("quality = 1")
        .select("doc_id", "quality")
        .distinct()
    )
    docs = read_corpus_table(spark, data_dir, "documents").join(
        broadcast_if_small(materialize(high_quality_df)), "doc_id", "left"
    )
    return cross_entropy_difference(docs, col("quality") == 1)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix, with its source's size and target."""
    sized_df = with_size(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "source", "size", "text_hash"
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    mixed_df = with_standard_mix(materialize(sized_df))
    return mixed_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's words, WordPiece tokens and unknown words using a public 32,000-piece vocabulary."""
    vocabulary = load_word_pieces(tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
    counts_df = with_token_counts(
        read_corpus_table(spark, data_dir, "documents"), vocabulary
    )
    return counts_df.select("doc_id", "n_words", "n_tokens", "n_unknown")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    index = DedupIndex(
        spark, table_path(data_dir, "documents"), create_scratch_folder(spark, "dedup")
    ).catch_up()
    return index.decisions().select(
        "doc_id", "keep_id", "group_size", "kept", col("digest").alias("text_sha256")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking pairs with 5-word shingle Jaccard similarity >= 0.75."""
    return similar_components(read_corpus_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    scored_df = toxicity_model(spark, data_dir).with_scores(
        read_corpus_table(spark, data_dir, "documents")
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing menus, ads and other boilerplate."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted_df = train_block_labeller(pages).with_main_text(pages)
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded text."""
    return with_bpe_round_trip(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("token_ids")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives with payload deduplication, then read back each page's record."""
    warc_dir = create_scratch_folder(spark, "warc")
    write_warc(read_corpus_table(spark, data_dir, "pages"), warc_dir)
    return read_warc(spark, warc_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for every 100th embedding, after quantising to steps of 1/1024."""
    vectors_df = read_corpus_table(spark, data_dir, "embeddings").withColumn(
        "vector", quantise("embedding", 1024)
    )
    return top_k_inner_products(vectors_df.filter("vec_id % 100 = 0"), vectors_df, k=10)
