"""Exact Jaccard similarity join on word shingles using parity sketches, and near-duplicate removal built on it.

1. Sketch each shingle set for every size band that could contain a match. A sketch has more blocks than matching
   sets can have differences, so by the pigeonhole principle matching sets share several identical blocks.
2. Deduplicate identical sets by linking them to one representative. Only the representative is processed further.
3. Group identical blocks into buckets. Each set can safely skip its largest buckets, which stops boilerplate from
   generating candidates. Merge buckets with mostly the same members into cells.
4. Partition cells into tiles of bounded size. Within a tile, prune most pairs by the Hamming distance of their
   sketches, verify the rest against their shingle sets, and return only a spanning forest.
5. For cells that span several tiles, compare the members outside the largest component with all other members.

No match is missed, and clustering never enumerates all pairs in a cluster. The cost of a near-duplicate cluster is
proportional to its size times the number of documents that nearly match it but do not belong to it. Shingles are
compared by their 64-bit hashes.

Text that is null or has no words has no shingles and matches nothing. A row with a null ``doc_id`` also matches
nothing, and its component is null. Rows with the same id are treated as versions of one document and share its
component. Other columns are ignored, and empty input produces an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sha2,
    struct,
    when,
    xxhash64,
)

from tallyward.llm.arrays import iter_text_chunks
from tallyward.llm.components import find_connected_components
from tallyward.llm.frames import (
    candidates,
    flag_candidates,
    pack_rows,
    unpack_rows,
    sanitize_text,
    bloom_anti_join,
)
from tallyward.llm.parity_sketch import (
    ShingleSets,
    SimilarityConfig,
    sketch_texts,
    iter_verified_pairs,
)
from tallyward.operators.relational import (
    count_duplicates,
    get_top_n_per_key,
    join_lookup,
)
from tallyward.scratch import materialize

# Shingle budget for one side of a tile. Each set uses a minimum share of it, which also bounds the sets per side.
TILE_SHINGLES = 1 << 20
_SETS_PER_SIDE = 1024

_EDGE_ARROW_TYPE = pa.struct(
    [("source", pa.int64()), ("target", pa.int64()), ("jaccard", pa.float64())]
)
_SKETCH_SCHEMA = "doc_id long, n_shingles long, fingerprint binary, band long, is_home boolean, spare long, keys array<long>"


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return each row's doc_id, n_shingles and ``component_id``, the smallest id in its connected component."""
    shingle_counts, components = _similarity_join(docs, similarity, tile_shingles)
    return shingle_counts.join(components, "doc_id", "left").withColumn(
        "component_id", coalesce("component_id", "doc_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, with all its columns, deduplicated by id and text."""
    shingle_counts, components = _similarity_join(docs, similarity, tile_shingles)
    ids_to_drop = components.filter(col("doc_id") != col("component_id")).select(
        "doc_id"
    )
    repeated_ids = (
        count_duplicates(shingle_counts.select("doc_id"))
        .filter(col("copies") > 1)
        .select("doc_id")
    )
    packed = pack_rows(docs).withColumn("doc_id", col("row.doc_id").cast("long"))
    packed = flag_candidates(
        packed, col("doc_id"), ids_to_drop.union(repeated_ids), "suspect"
    )
    is_candidate = col("suspect") & col("doc_id").isNotNull()
    deduped = packed.filter(is_candidate).join(ids_to_drop, "doc_id", "left_anti")
    deduped = deduped.withColumn("digest", sha2(sanitize_text("row.text"), 256))
    deduped = get_top_n_per_key(
        deduped, ["doc_id", "digest"], [col("row.text").isNull()], 1, "position"
    )
    return unpack_rows(
        packed.filter(~is_candidate).select("row").union(deduped.select("row"))
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return each matching pair once, as ``source`` < ``target`` with its ``jaccard`` similarity.

    Among identical sets, the smallest id gets all the edges and the others are paired only with it. Near-duplicates
    produce an edge for every pair, so prefer ``cluster_near_duplicates`` when clusters may be very large.
    """
    texts, _, duplicates, cells = _candidates(docs, similarity, tile_shingles)
    tiles = _replicate_to_tiles(
        cells.withColumn("component_id", col("doc_id")),
        _hash_partition_id("parts"),
        col("parts"),
    )
    duplicate_edges = duplicates.select("doc_id", "representative", lit(1.0))
    edges = (
        _verify_candidates(tiles, texts, similarity, forest_only=False)
        .union(duplicate_edges)
        .filter("source <> target")
    )
    endpoints = least("source", "target").alias("source"), greatest(
        "source", "target"
    ).alias("target")
    return edges.groupBy(*endpoints).agg(F.max("jaccard").alias("jaccard"))


def _similarity_join(
    docs: DataFrame, similarity: SimilarityConfig, tile_shingles: int
) -> tuple[DataFrame, DataFrame]:
    """Return the shingle count of every row and the connected component of every document that has a match."""
    texts, shingle_counts, duplicates, cells = _candidates(
        docs, similarity, tile_shingles
    )

    def build_spanning_forests(tiles: DataFrame) -> DataFrame:
        return materialize(
            _verify_candidates(tiles, texts, similarity, forest_only=True).drop(
                "jaccard"
            )
        )

    components = find_connected_components(
        build_spanning_forests(_assign_initial_tiles(cells)).union(
            duplicates.select("doc_id", "representative")
        )
    )
    if not (split_cells := cells.filter(col("parts") > 1)).isEmpty():
        edges = build_spanning_forests(_assign_remaining_tiles(split_cells, components))
        components = (
            components
            if edges.isEmpty()
            else find_connected_components(edges.union(components))
        )
    return shingle_counts, materialize(components)


def _candidates(
    docs: DataFrame, similarity: SimilarityConfig, tile_shingles: int
) -> tuple[DataFrame, ...]:
    """Return the texts, their shingle counts, the duplicate sets, and the cells that contain all other matches."""
    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    sketches = materialize(
        _build_sketches(texts, similarity).withColumn(
            "entry", monotonically_increasing_id()
        )
    )
    valid_sketches = sketches.filter(
        col("doc_id").isNotNull() & (col("n_shingles") > 0)
    )
    duplicates = materialize(_find_duplicate_sets(valid_sketches))
    cells = _build_cells(
        _assign_buckets(
            bloom_anti_join(valid_sketches, col("entry"), duplicates.select("entry"))
        ),
        tile_shingles,
    )
    return (
        texts,
        sketches.filter("is_home").select("doc_id", "n_shingles"),
        duplicates,
        cells,
    )


def _build_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for chunk in iter_text_chunks(batch["text"]):
                entries = sketch_texts(chunk, similarity)
                doc_ids = batch["doc_id"].take(entries.pop("text") + row_offset)
                keys = pa.ListArray.from_arrays(
                    entries.pop("key_offsets").astype(np.int32), entries.pop("keys")
                )
                yield pa.record_batch({"doc_id": doc_ids, **entries, "keys": keys})
                row_offset += len(chunk)

    return texts.mapInArrow(sketch_batches, _SKETCH_SCHEMA)


def _find_duplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return all but the first entry in each group of identical sets, with the first's id as ``representative``."""
    first_entry = F.min(struct("doc_id", "entry")).alias("first")
    groups = sketches.groupBy("fingerprint", "band").agg(
        first_entry, count("*").alias("copies")
    )
    group_members = join_lookup(
        sketches, groups.filter(col("copies") > 1), ["fingerprint", "band"]
    )
    duplicates = group_members.filter(col("entry") != col("first.entry"))
    return duplicates.select(
        "entry", "doc_id", col("first.doc_id").alias("representative")
    )


def _assign_buckets(sketches: DataFrame) -> DataFrame:
    """Return each set's bucket keys: the block keys it shares with other sets, minus the ``spare`` most frequent.

    All sets rank keys in the same order, so two matching sets both retain the rarest key they have in common.
    """
    blocks = sketches.select(
        "entry", "doc_id", "n_shingles", "spare", explode("keys").alias("key")
    )
    shared_keys = materialize(
        count_duplicates(blocks.select("key"), "holders").filter(col("holders") > 1)
    )
    frequency_rank = row_number().over(
        Window.partitionBy("entry").orderBy(desc("holders"), "key")
    )
    ranked = (
        candidates(blocks, col("key"), shared_keys.select("key"))
        .join(shared_keys, "key")
        .withColumn("rank", frequency_rank)
    )
    return materialize(
        ranked.filter(col("rank") > col("spare")).select("key", "doc_id", "n_shingles")
    )


def _build_cells(buckets: DataFrame, tile_shingles: int) -> DataFrame:
    """Return each ``cell``'s members, their ``load`` (fraction of a tile side) and its partition count ``parts``.

    Near-duplicates share hundreds of buckets. Groups whose members have the same MinHash are merged, which happens
    with probability equal to their Jaccard similarity. After two rounds, each document is in about one cell.
    """
    load = greatest(col("n_shingles") / tile_shingles, lit(1 / _SETS_PER_SIDE))
    members = buckets.select(
        col("key").alias("cell"), "doc_id", least(load, lit(1.0)).alias("load")
    )
    for seed in range(2):
        min_hash = F.min(xxhash64(lit(seed), "doc_id")).alias("merged")
        cell_mapping = (
            members.groupBy("cell")
            .agg(min_hash, count("*").alias("members"))
            .filter(col("members") > 1)
        )
        members = (
            join_lookup(members, cell_mapping, "cell")
            .select(col("merged").alias("cell"), "doc_id", "load")
            .distinct()
        )
    members = materialize(members)
    return materialize(
        join_lookup(
            members,
            members.groupBy("cell").agg(ceil(F.sum("load")).alias("parts")),
            "cell",
        )
    )


def _hash_partition_id(num_partitions: Column | str, deal: int = 0) -> Column:
    return pmod(xxhash64(lit(deal), "cell", "doc_id"), num_partitions)


def _assign_initial_tiles(cells: DataFrame) -> DataFrame:
    """Hash-partition each cell into tiles, replicating one in eight members to a second tile to connect the tiles."""
    replica_tile = when(
        _hash_partition_id(lit(8), deal=1) == 0, _hash_partition_id("parts", deal=2)
    ).otherwise(_hash_partition_id("parts"))
    tiles = cells.withColumn(
        "left",
        explode(array_distinct(array(_hash_partition_id("parts"), replica_tile))),
    )
    initial_component = col("doc_id").alias("component_id")
    return tiles.select(
        "cell",
        "left",
        col("left").alias("right"),
        "doc_id",
        initial_component,
        lit(True).alias("is_left"),
    )


def _assign_remaining_tiles(cells: DataFrame, components: DataFrame) -> DataFrame:
    """Pair each partition outside a cell's largest component with itself, later ones, and those of that component."""
    members = cells.join(components, "doc_id", "left").withColumn(
        "component_id", coalesce("component_id", "doc_id")
    )
    members = materialize(members)
    component_loads = members.groupBy("cell", "component_id").agg(
        F.sum("load").alias("load")
    )
    layouts = component_loads.groupBy("cell").agg(
        F.max(struct("load", "component_id"))["component_id"].alias("largest"),
        ceil(F.max("load")).alias("inner_parts"),
        ceil(F.sum("load") - F.max("load")).alias("outer_parts"),
    )
    outer_parts = col("outer_parts")
    in_largest_component = col("component_id") == col("largest")
    return _replicate_to_tiles(
        members.join(materialize(layouts.filter(outer_parts > 0)), "cell"),
        own=when(
            in_largest_component, outer_parts + _hash_partition_id("inner_parts")
        ).otherwise(_hash_partition_id(outer_parts)),
        partners=when(in_largest_component, outer_parts).otherwise(
            outer_parts + col("inner_parts")
        ),
    )


def _replicate_to_tiles(members: DataFrame, own: Column, partners: Column) -> DataFrame:
    """Replicate each member to the tiles that pair its ``own`` partition with its cell's first ``partners`` partitions."""
    tiles = members.select(
        "*", own.alias("own"), explode(sequence(lit(0), partners - 1)).alias("other")
    )
    tile_keys = least("own", "other").alias("left"), greatest("own", "other").alias(
        "right"
    )
    return tiles.select(
        "cell",
        *tile_keys,
        "doc_id",
        "component_id",
        (col("own") <= col("other")).alias("is_left"),
    )


def _verify_candidates(
    tiles: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    *,
    forest_only: bool,
) -> DataFrame:
    """Return the verified edges in each tile, or a spanning forest of them. Only candidate texts are shuffled."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        shingle_sets = ShingleSets.joined(
            [
                ShingleSets.of(chunk, similarity.shingle_words)
                for chunk in iter_text_chunks(tile["text"])
            ]
        )
        doc_ids, component_ids, is_left = (
            tile[name].to_numpy() for name in ("doc_id", "component_id", "is_left")
        )
        edges = iter_verified_pairs(
            shingle_sets, component_ids, is_left, similarity, forest_only=forest_only
        )
        return pa.Table.from_struct_array(
            pa.array(
                [(doc_ids[a], doc_ids[b], jaccard) for a, b, jaccard in edges],
                _EDGE_ARROW_TYPE,
            )
        )

    candidate_texts = candidates(
        texts, col("doc_id"), tiles.select("doc_id")
    ).distinct()
    by_tile = tiles.join(candidate_texts, "doc_id").groupBy("cell", "left", "right")
    return by_tile.applyInArrow(verify_tile, "source long, target long, jaccard double")
