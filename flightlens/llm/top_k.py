"""Exact top-k search by integer inner product, with cover trees over both the queries and the data.

Queries and data are hash-partitioned into blocks of bounded size, and each block is indexed once. A dual-tree search
runs on every (query tree, data tree) pair and returns at most ``k`` rows per query. The results are then merged.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from flightlens.llm.cover_tree import NO_SCORE, CoverTree, DualTreeSearch
from flightlens.storage.scratch import materialize


def quantise(column: str, scale: int) -> Column:
    """Quantise each vector component to ``floor(scale * x)``. Non-finite components become null."""

    def quantise_component(value: Column) -> Column:
        value = value.cast("double")
        return when(F.abs(value) < float("inf"), floor(value * scale))

    return transform(column, quantise_component)


def top_k_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    *,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    components_per_block: int = 2**20,
) -> DataFrame:
    """Return up to ``k`` top-scoring matches per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Vectors must contain integers. Ties are broken by ascending id, and rows with the query's own id are excluded.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded. Identical queries are
    deduplicated, distinct queries that share an id are ranked separately, and duplicate data rows are separate
    candidates. If either input is empty, the result is empty. Other columns are ignored. Vectors whose scores could
    exceed 64 bits raise ``OverflowError``.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    valid_queries_df = _with_row_id(
        _filter_valid_vectors(queries, id_col, vector_col).distinct()
    )
    valid_data_df = _with_row_id(_filter_valid_vectors(data, id_col, vector_col))
    shapes = [
        df.agg(F.count("*"), F.max(F.size("vector"))).first()
        for df in (valid_queries_df, valid_data_df)
    ]
    dimensions = max(size or 1 for _, size in shapes)
    num_query_blocks, num_data_blocks = (
        count * dimensions // components_per_block + 1 for count, _ in shapes
    )

    def search_tile(query_table: pa.Table, data_table: pa.Table) -> pa.Table:
        columns = [np.empty(0, np.int64)] * 4
        if len(query_table) and len(data_table):
            query_tree, data_tree = (
                CoverTree.from_bytes(table["tree"][0].as_py())
                for table in (query_table, data_table)
            )
            result = DualTreeSearch(query_tree, data_tree, k)
            hits = np.nonzero(result.scores != NO_SCORE)
            columns = [
                query_tree.rows[hits[0]],
                query_tree.ids[hits[0]],
                result.ids[hits],
                result.scores[hits],
            ]
        return pa.table(columns, ["row", "query_id", "vec_id", "score"])

    query_trees = _build_trees(valid_queries_df, num_query_blocks, dimensions).select(
        "tree", "block", _explode_block_ids(num_data_blocks)
    )
    data_trees = _build_trees(valid_data_df, num_data_blocks, dimensions).select(
        "tree", _explode_block_ids(num_query_blocks), "block"
    )
    tile_keys = ["query_block", "data_block"]
    query_tiles, data_tiles = (
        df.toDF("tree", *tile_keys).groupBy(*tile_keys)
        for df in (query_trees, data_trees)
    )
    candidates_df = query_tiles.cogroup(data_tiles).applyInArrow(
        search_tile, "row long, query_id long, vec_id long, score long"
    )
    rank = row_number().over(Window.partitionBy("row").orderBy(desc("score"), "vec_id"))
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors_df = df.select(
        col(id_col).cast("long").alias("id"),
        col(vector_col).cast("array<long>").alias("vector"),
    )
    return vectors_df.filter(isnotnull("id") & forall("vector", isnotnull))


def _with_row_id(df: DataFrame) -> DataFrame:
    return materialize(df.withColumn("row", monotonically_increasing_id()))


def _explode_block_ids(num_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(num_blocks - 1)))


def _build_trees(df: DataFrame, num_blocks: int, dimensions: int) -> DataFrame:
    """Build one cover ``tree`` per ``block``. Rows are hash-partitioned by row id so identical vectors cause no skew."""

    def build_tree(block: pa.Table) -> pa.Table:
        list_array = block["vector"].combine_chunks()
        vectors = np.zeros((len(block), dimensions), np.int64)
        vectors[
            np.arange(dimensions) < list_array.value_lengths().to_numpy()[:, None]
        ] = list_array.flatten().to_numpy()
        tree = CoverTree.build(block["row"].to_numpy(), block["id"].to_numpy(), vectors)
        return pa.table({"block": block["block"][:1], "tree": [tree.to_bytes()]})

    partitioned_df = df.withColumn(
        "block", pmod(xxhash64("row"), lit(num_blocks)).cast("int")
    )
    return partitioned_df.groupBy("block").applyInArrow(
        build_tree, "block int, tree binary"
    )
