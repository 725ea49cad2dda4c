"""Cluster near-duplicates into connected components with an exact, size-banded Jaccard self-join on word shingles.

1. Count every shingle across the corpus and prune documents with too many unique shingles to have a match.
   Index the rest by their rarest shared shingles (prefix filtering), in each size band that could hold a match.
2. Assign each key a hub, the most typical document indexed under it, and merge keys with the same hub into a group.
   Similar documents always share a group, but each document is shuffled once per hub rather than once per key.
3. Partition each group into bounded-size tiles that all include the hub. Within a tile, bitmap signatures bound
   the overlap before sorted arrays are intersected, and only edges that merge two components are emitted.
4. For groups split across tiles, compare members outside the main component against all other members.

This preserves every edge needed for connectivity, and the cost of a near-duplicate cluster is linear in its size.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from flightlens.llm.batches import (
    to_list_array,
    from_blobs,
    lengths_to_offsets,
    text_or_empty,
)
from flightlens.llm.blocks import Occurrences, TextBlocks, intermediate_steps
from flightlens.llm.components import connected_components
from flightlens.llm.joins import skew_join_groups
from flightlens.llm.shingles import Similarity
from flightlens.llm.words import mix64
from flightlens.schemas import to_ddl
from flightlens.storage.parquet import write_parquet
from flightlens.storage.scratch import materialize, create_scratch_folder
from flightlens.storage.sizes import broadcast_if_small

SHINGLES_PER_TILE = 2**19
ROWS_PER_TILE = 512

_SETS = {
    "row_id": "long",
    "doc_id": "long",
    "size": "long",
    "oddness": "long",
    "shingles": "binary",
    "probes": "array<struct<key:long,reach:long,at_home:boolean>>",
}


def similar_components(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    threshold: float = 0.75,
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size``.

    Each document is represented by the 64-bit fingerprints of its distinct ``width``-word shingles, with ASCII
    letters lowercased. A shorter text forms a single shingle. Documents are connected if their Jaccard similarity
    is at least ``threshold``, and ``component_id`` is the smallest document ID in the connected component.

    Null, empty or blank text has no shingles and matches nothing. Every row is a separate document, even if its ID
    is null or duplicated; ``component_id`` is null only if all IDs in the component are null. Empty input produces
    empty output. Other columns are ignored.
    """
    components = _assign_components(
        TextBlocks.store(docs.select(*_id_and_text(id_col, text_col))), width, threshold
    )
    return components.select("doc_id", "n_shingles", "component_id", "component_size")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    threshold: float = 0.75,
) -> DataFrame:
    """Keep the first row with the smallest ID in each of the ``similar_components``, preserving all columns."""
    aliases = [f"column_{position}" for position in range(len(docs.columns))]
    alias_map = dict(zip(docs.columns, aliases))
    text_alias = alias_map[text_col]
    # Store a copy of the original text only when it differs from the text used for comparison, e.g. for nulls.
    original_text = when(
        ~col(text_alias).eqNullSafe(text_or_empty(text_alias)), struct(text_alias)
    ).alias("original")
    rows = (
        docs.toDF(*aliases)
        .select(*aliases, *_id_and_text(alias_map[id_col], text_alias), original_text)
        .drop(text_alias)
    )
    blocks = TextBlocks.store(rows)
    duplicates = materialize(
        _assign_components(blocks, width, threshold).filter("NOT kept").select("row_id")
    )
    deduplicated = blocks.rows().join(
        broadcast_if_small(duplicates), "row_id", "left_anti"
    )
    restored_text = when(isnull("original"), col("text")).otherwise(
        col("original")[text_alias]
    )
    return (
        deduplicated.withColumn(text_alias, restored_text)
        .select(*aliases)
        .toDF(*docs.columns)
    )


def _id_and_text(id_col: str, text_col: str) -> list[Column]:
    return [
        col(id_col).cast("long").alias("doc_id"),
        text_or_empty(text_col).alias("text"),
    ]


def _assign_components(blocks: TextBlocks, width: int, threshold: float) -> DataFrame:
    """Compute each row's connected component and ``kept`` flag, and write the result to Parquet."""
    if width < 1 or not 0.001 <= threshold <= 1:
        raise ValueError(
            "Need a width of at least 1 and a threshold between 0.001 and 1"
        )
    similarity = Similarity(width, Fraction(threshold).limit_denominator(10**6))
    spark = blocks.stored.sparkSession
    output_path = create_scratch_folder(spark, "components")
    with intermediate_steps(spark):
        shingle_sets = materialize(
            blocks.with_corpus_counts(
                similarity.shingles,
                partial(_compute_shingle_probes, similarity),
                to_ddl(_SETS),
            )
        )
        members = _hub_groups(shingle_sets)
        components = connected_components(
            _find_similarity_edges(_hub_tiles(members), shingle_sets, similarity)
        )
        cross_tiles = materialize(
            _cross_tiles(
                _with_component_label(members.filter("slices > 1"), components)
            )
        )
        if not cross_tiles.isEmpty():
            components = connected_components(
                components.union(
                    _find_similarity_edges(cross_tiles, shingle_sets, similarity)
                )
            )
        return write_parquet(
            _summarize_components(shingle_sets, components), output_path, "append"
        )


def _compute_shingle_probes(
    similarity: Similarity,
    rows: pa.RecordBatch,
    occurrences: Occurrences,
    totals: np.ndarray,
) -> pa.Table:
    """Compute each row's shingle count and probes. Shingles are retained only for rows that have probes."""
    sizes = np.bincount(occurrences.owners, minlength=len(rows))
    split_indices = np.cumsum(sizes)[:-1]
    shingle_sets = np.split(occurrences.keys, split_indices)
    probes = [
        list(bands)
        for bands in map(
            similarity.probes, shingle_sets, np.split(totals[:, 0], split_indices)
        )
    ]
    empty_band = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool))
    probe_fields = [
        np.concatenate(parts)
        for parts in zip(empty_band, *(band for bands in probes for band in bands))
    ]
    mean_inverse_freq = np.bincount(
        occurrences.owners, 1 / totals[:, 0], len(rows)
    ) / np.maximum(sizes, 1)
    tie_breaker = mix64(rows["row_id"].to_numpy().view(np.uint64)) >> 32
    columns = [
        rows["row_id"],
        rows["doc_id"],
        sizes,
        (mean_inverse_freq * 2**30).astype(np.int64) << 32 | tie_breaker.view(np.int64),
        pa.array(
            [
                shingles.tobytes() if bands else None
                for shingles, bands in zip(shingle_sets, probes)
            ],
            pa.binary(),
        ),
        to_list_array(
            pa.StructArray.from_arrays(probe_fields, ["key", "reach", "at_home"]),
            lengths_to_offsets(
                [sum(len(keys) for keys, _, _ in bands) for bands in probes]
            ),
        ),
    ]
    return pa.table(columns, list(_SETS))


def _tile_load() -> Column:
    """Return the fraction of a tile's capacity that a shingle set uses."""
    return least(
        greatest(col("size") / SHINGLES_PER_TILE, lit(1 / ROWS_PER_TILE)), lit(1.0)
    )


def _hash_slice(slice_count_col: str) -> Column:
    return pmod(xxhash64("row_id"), col(slice_count_col))


def _explode_slices(slice_count_col: str) -> Column:
    return explode(sequence(lit(0).cast("long"), col(slice_count_col) - 1))


def _hub_groups(shingle_sets: DataFrame) -> DataFrame:
    """Return the members (``row_id``, ``size``) of each ``hub`` group and the number of ``slices`` to split it into."""
    probes = shingle_sets.select("row_id", "size", "oddness", inline("probes"))
    in_own_band = col("at_home")
    key_stats = probes.groupBy("key").agg(
        min_by("row_id", when(in_own_band, col("oddness"))).alias("hub"),
        F.min(when(in_own_band, col("size"))).alias("smallest"),
        count("*").alias("group_size"),
    )
    key_stats = materialize(key_stats.filter("group_size > 1 AND hub IS NOT NULL"))
    matched = skew_join_groups(
        probes.select("key", "row_id", "size", "reach"), key_stats, "key"
    ).filter("reach >= smallest")
    members = materialize(matched.select("hub", "row_id", "size").distinct())
    groups = members.groupBy("hub").agg(
        count("*").alias("group_size"), ceil(F.sum(_tile_load())).alias("slices")
    )
    return materialize(
        skew_join_groups(
            members, materialize(groups.filter("group_size > 1")), "hub"
        ).drop("group_size")
    )


def _hub_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per group slice, replicating the hub into each tile."""
    non_hub_rows = members.filter("row_id != hub").withColumn(
        "slice", _hash_slice("slices")
    )
    hub_rows = members.filter("row_id = hub").withColumn(
        "slice", _explode_slices("slices")
    )
    return non_hub_rows.union(hub_rows).select(
        array("hub", "slice").alias("tile"), "row_id", col("row_id").alias("label")
    )


def _cross_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair each slice of a group with each slice of its members outside the main component."""
    component_stats = members.groupBy("hub", "label").agg(
        count("*").alias("members"), F.sum(_tile_load()).alias("load")
    )
    groups = component_stats.groupBy("hub").agg(
        F.sum("members").alias("group_size"),
        max_by("label", "load").alias("main"),
        ceil(F.sum("load") - F.max("load")).alias("stray_slices"),
    )
    members = skew_join_groups(
        members, materialize(groups.filter("stray_slices > 0")), "hub"
    )
    non_main_rows = members.filter("label != main")
    tiles = non_main_rows.select(
        "hub",
        "row_id",
        "label",
        _hash_slice("stray_slices").alias("i"),
        _explode_slices("slices").alias("j"),
    )
    tiles = tiles.union(
        members.select(
            "hub",
            "row_id",
            "label",
            _explode_slices("stray_slices"),
            _hash_slice("slices"),
        )
    )
    return tiles.select(array("hub", "i", "j").alias("tile"), "row_id", "label")


def _find_similarity_edges(
    tiles: DataFrame, shingle_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the edges between labels needed to connect similar documents within each tile."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("size")
        shingles, offsets = from_blobs(tile["shingles"], np.uint64)
        labels = tile["label"].to_numpy()
        old_labels, first_indices = np.unique(labels, return_index=True)
        new_labels = similarity.merge_labels(np.split(shingles, offsets[1:-1]), labels)[
            first_indices
        ]
        return pa.table(
            {
                "high": old_labels[old_labels != new_labels],
                "low": new_labels[old_labels != new_labels],
            }
        )

    tile_rows = (
        shingle_sets.select("row_id", "size", "shingles")
        .dropna()
        .join(broadcast_if_small(tiles), "row_id")
    )
    return (
        tile_rows.drop("row_id")
        .groupBy("tile")
        .applyInArrow(find_tile_edges, "high long, low long")
    )


def _with_component_label(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add a ``label`` column with the smallest ``row_id`` in each row's component."""
    labelled = rows.join(
        broadcast_if_small(components.toDF("row_id", "label")), "row_id", "left"
    )
    return labelled.withColumn("label", coalesce("label", "row_id"))


def _summarize_components(shingle_sets: DataFrame, components: DataFrame) -> DataFrame:
    labelled = materialize(
        _with_component_label(
            shingle_sets.select("row_id", "doc_id", "size"), components
        )
    )
    dedup_priority = struct(isnull("doc_id").alias("unnamed"), "doc_id", "row_id")
    groups = labelled.groupBy("label").agg(
        count("*").alias("group_size"), F.min(dedup_priority).alias("first")
    )
    canonical_row = coalesce("first", dedup_priority)
    return skew_join_groups(
        labelled, materialize(groups.filter("group_size > 1")), "label", "left"
    ).select(
        "row_id",
        "doc_id",
        col("size").alias("n_shingles"),
        canonical_row["doc_id"].alias("component_id"),
        coalesce("group_size", lit(1)).alias("component_size"),
        (canonical_row["row_id"] == col("row_id")).alias("kept"),
    )
