"""Group near-duplicate documents using MinHash LSH, odd-sketch filtering and exact verification.

Identical texts share one node in a graph whose connected components are the groups. Candidate pairs
are never enumerated, since an LSH bucket may hold a large share of the corpus. Instead there are
two passes:

1. Each text is assigned a leader: the most central text that it shares a bucket with. Followers are
   split into blocks, and each block is compared internally and with its leader. This takes linear
   time and connects nearly every group of duplicates, however large.
2. Buckets that still span several components are split into tiles, which compare sketches across
   components only. Blocks with a pair that passes this filter are then compared on their texts.

Every pair that shares a bucket is therefore either connected or tested.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bit_xor,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from termloom.functions.batches import matrix_to_lists
from termloom.llm import words
from termloom.llm.components import compose_labels, connected_components, relabel
from termloom.llm.odd_sketches import (
    Sketcher,
    popcount,
    build_shingle_bitmaps,
    sketch_matrix,
)
from termloom.llm.rows import text_digest, text_or_empty, pack_row
from termloom.scaling.lookup import Lookup
from termloom.scaling.workspace import materialize_as_table

# Approximate block size limits in texts and shingles; the first one reached applies.
BLOCK_TEXTS, BLOCK_SHINGLES = 128, 1 << 18
# A tile compares two partitions of a bucket, each with about this many sketches.
TILE_SKETCHES = 512
# A block's texts are hashed to this many slots, so that a bitmask selecting them fits in one long.
SLOTS_PER_BLOCK = 63


def group_near_duplicates(
    docs: DataFrame, sketcher: Sketcher = Sketcher()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the smallest id in the connected component of similar texts, and ``kept``
    marks the rows with that id. Texts that are null or have no words never match, and long texts
    are not truncated. Duplicate rows get the same result. A null id sorts last, so it is kept only
    if its group has no other id.
    """
    is_kept = col("component_id").eqNullSafe(col("doc_id")).alias("kept")
    return _with_representatives(docs, sketcher).select(
        "doc_id", "n_shingles", "component_id", is_kept
    )


def drop_near_duplicates(docs: DataFrame, sketcher: Sketcher = Sketcher()) -> DataFrame:
    """Keep the row with the smallest id in each group, preserving all columns.

    Ties between rows with the same id, such as duplicate rows, are broken by row content.
    """

    def build_join_key(digest: Column) -> Column:
        return concat(
            digest, concat_ws("", col("doc_id").cast("string")).cast("binary")
        )

    is_kept = expr("doc_id <=> component_id AND node = first_node").alias("kept")
    key_counts = (
        _with_representatives(docs, sketcher)
        .groupBy(build_join_key(col("node")).alias("key"), is_kept)
        .count()
    )
    duplicate_lookup = Lookup(
        key_counts.filter(~col("kept") | (col("count") > 1)).drop("count"), "key"
    )
    rows = pack_row(docs, key=build_join_key(text_digest()))
    unique_rows = duplicate_lookup.join(rows, "left_anti").select("row.*")
    if (tied_keys := duplicate_lookup.table.filter("kept")).isEmpty():
        return unique_rows
    tied_groups = Lookup(tied_keys, "key").join(rows, "left_semi").groupBy("key")
    return unique_rows.union(
        tied_groups.agg(min_by("row", to_json("row")).alias("row")).select("row.*")
    )


def _with_representatives(docs: DataFrame, sketcher: Sketcher) -> DataFrame:
    """Annotate each row with the id and node of its group's representative, the first row by id."""
    texts = docs.select(
        "doc_id", text_digest().alias("node"), text_or_empty().alias("text")
    )
    signatures = materialize_as_table(_compute_signatures(texts, sketcher))
    has_words = col("n_shingles") > 0
    labels = _find_components(
        signatures.filter(has_words), texts.drop("doc_id"), sketcher
    )
    rows = signatures.select(
        "doc_id", "node", "n_shingles", col("node").alias("component")
    )
    rows = materialize_as_table(relabel(rows, "component", labels))
    representative = F.min(
        struct(isnull("doc_id").alias("no_id"), "doc_id", "node")
    ).alias("first")
    groups = (
        rows.filter(has_words)
        .groupBy("component")
        .agg(representative, count("*").alias("n"))
    )
    joined = rows.join(
        materialize_as_table(groups.filter(col("n") > 1)), "component", "left"
    )
    return joined.withColumns(
        {
            "component_id": coalesce("first.doc_id", "doc_id"),
            "first_node": coalesce("first.node", "node"),
        }
    )


def _compute_signatures(texts: DataFrame, sketcher: Sketcher) -> DataFrame:
    def compute_chunk_signatures(chunk: pa.Array) -> pa.Array:
        shingles, offsets = sketcher.shingle_sets(chunk)
        bands, sketches = sketcher.sign(shingles, offsets)
        fields = [
            np.diff(offsets),
            matrix_to_lists(bands),
            pa.array(map(bytes, sketches)),
        ]
        return pa.StructArray.from_arrays(fields, ["n_shingles", "bands", "sketch"])

    schema = "n_shingles bigint, bands array<bigint>, sketch binary"
    signatures = texts.withColumn(
        "signature", words.map_texts(col("text"), compute_chunk_signatures, schema)
    )
    return signatures.select("doc_id", "node", "signature.*")


def _find_components(
    nodes: DataFrame, texts: DataFrame, sketcher: Sketcher
) -> DataFrame:
    """Return ``(node, component)`` for each text connected to one with a smaller digest."""
    members = _find_bucket_members(nodes, sketcher.least_bands)
    followers = _assign_leaders(members)
    candidate_lookup = Lookup(followers.select("node"), "node")
    sketches = (
        candidate_lookup.join(nodes, "left_semi").select("node", "sketch").distinct()
    )
    sketches = materialize_as_table(sketches)
    candidate_texts = (
        candidate_lookup.join(texts, "left_semi")
        .dropDuplicates(["node"])
        .join(sketches, "node")
    )
    candidate_texts = materialize_as_table(candidate_texts)

    def link_components(tile_members: DataFrame) -> DataFrame:
        tiles = tile_members.join(candidate_texts, "node")
        return connected_components(
            _apply_per_tile(
                tiles, _make_component_linker(sketcher), "a binary, b binary"
            )
        )

    blocks = _assign_blocks(followers.withColumn("home", col("leader")))
    tile_members = blocks.select("block", explode(array("node", "leader"))).toDF(
        "tile", "node"
    )
    first_pass_labels = link_components(
        tile_members.distinct().withColumn("component", col("node"))
    )
    node_slots = _assign_slots(
        relabel(
            followers.withColumn("component", col("node")),
            "component",
            first_pass_labels,
        )
    )
    tiles = _build_candidate_tiles(
        members.select("bucket", "node").join(node_slots, "node")
    ).join(sketches, "node")
    block_pairs = _apply_per_tile(
        tiles, _make_sketch_filter(sketcher), "block bigint, other bigint, seats bigint"
    )
    block_pairs = block_pairs.groupBy("block", "other").agg(
        bit_or("seats").alias("seats")
    )
    nodes_to_verify = node_slots.join(block_pairs, "block").filter(
        col("seats").bitwiseAND(col("seat")) != 0
    )
    second_pass_labels = link_components(
        nodes_to_verify.select(
            _hash_unordered_pair("block", "other").alias("tile"), "node", "component"
        )
    )
    return materialize_as_table(compose_labels(first_pass_labels, second_pass_labels))


def _find_bucket_members(nodes: DataFrame, min_bands: int) -> DataFrame:
    """Return the shared LSH buckets of each text that shares at least ``min_bands`` bands.

    ``pull`` is a centrality score: the total size of those buckets, which is highest for the
    original of a set of near-duplicates.
    """
    entries = nodes.select("node", "n_shingles", explode("bands").alias("bucket"))
    node_hash = xxhash64("node")
    bucket_flags = entries.groupBy("bucket").agg(
        (F.min(node_hash) != F.max(node_hash)).alias("is_mixed")
    )
    shared_entries = Lookup(
        bucket_flags.filter("is_mixed").select("bucket"), "bucket"
    ).join(entries, "left_semi")
    shared_entries = materialize_as_table(shared_entries.distinct())
    bucket_sizes = materialize_as_table(shared_entries.groupBy("bucket").count())
    centrality = (
        shared_entries.join(bucket_sizes, "bucket")
        .groupBy("node")
        .agg(F.sum("count").alias("pull"), count("*").alias("n_bands"))
        .filter(col("n_bands") >= min_bands)
    )
    return materialize_as_table(shared_entries.join(centrality.drop("n_bands"), "node"))


def _assign_leaders(members: DataFrame) -> DataFrame:
    """Return each text's ``leader`` and its ``load``, the fraction of a block that it occupies."""
    leaders = members.groupBy("bucket").agg(F.max(struct("pull", "node")).alias("best"))
    load = greatest(F.max("n_shingles") / BLOCK_SHINGLES, lit(1 / BLOCK_TEXTS))
    by_node = members.join(materialize_as_table(leaders), "bucket").groupBy("node")
    return materialize_as_table(
        by_node.agg(F.max("best").node.alias("leader"), load.alias("load"))
    )


def _assign_blocks(texts: DataFrame) -> DataFrame:
    """Add ``block`` by hash-partitioning each ``home`` group into blocks of bounded load."""
    partition_counts = materialize_as_table(
        texts.groupBy("home").agg(ceil(F.sum("load")).alias("n_parts"))
    )
    block = xxhash64("home", pmod(xxhash64("node"), "n_parts"))
    return texts.join(partition_counts, "home").withColumn("block", block)


def _assign_slots(followers: DataFrame) -> DataFrame:
    """Assign each text a block and a slot bit (``seat``).

    Large components get dedicated blocks; the remaining texts are grouped by leader.
    """
    component_loads = followers.groupBy("component").agg(F.sum("load").alias("total"))
    large_components = materialize_as_table(component_loads.filter(col("total") >= 1))
    group_key = when(col("total").isNull(), xxhash64("leader", lit(0)))
    joined = followers.join(large_components, "component", "left")
    blocks = _assign_blocks(
        joined.withColumn("home", group_key.otherwise(xxhash64("component")))
    )
    slot_bit = expr(f"shiftleft(1L, pmod(hash(node), {SLOTS_PER_BLOCK}))").alias("seat")
    return materialize_as_table(blocks.select("node", "component", "block", slot_bit))


def _build_candidate_tiles(members: DataFrame) -> DataFrame:
    """Replicate bucket members into tiles so that every cross-component pair shares a tile.

    Partitions of a bucket's largest component are paired only with the remaining partitions, not
    with each other. Buckets with identical members are deduplicated.
    """
    members = materialize_as_table(members)
    buckets = (
        members.groupBy("bucket", "component")
        .agg(count("*").alias("n"), bit_xor(xxhash64("node")).alias("roll"))
        .groupBy("bucket")
        .agg(
            F.max(struct("n", "component")).component.alias("main"),
            ceil(F.max("n") / TILE_SKETCHES).alias("n_main"),
            ceil((F.sum("n") - F.max("n")) / TILE_SKETCHES).alias("n_rest"),
            bit_xor("roll").alias("roll"),
        )
        .filter(col("n_rest") > 0)
        .dropDuplicates(["roll"])
    )
    in_main = col("component") == col("main")
    node_hash = xxhash64("node")
    n_rest = col("n_rest")
    partition_id = when(in_main, n_rest + pmod(node_hash, "n_main")).otherwise(
        pmod(node_hash, n_rest)
    )
    n_partners = when(in_main, n_rest).otherwise(n_rest + col("n_main"))
    return (
        members.join(materialize_as_table(buckets), "bucket")
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .withColumn(
            "tile", xxhash64("bucket", _hash_unordered_pair(partition_id, "partner"))
        )
        .select("tile", "node", "component", "block", "seat")
    )


def _hash_unordered_pair(column: Column | str, other: Column | str) -> Column:
    return xxhash64(least(column, other), greatest(column, other))


TileFunction = Callable[[pa.RecordBatch], pa.RecordBatch]


def _apply_per_tile(tiles: DataFrame, func: TileFunction, schema: str) -> DataFrame:
    """Apply ``func`` to each tile. Most tiles are tiny, so many are sent to Python per batch."""

    def process_batches(batches: words.Batches) -> Iterator[pa.RecordBatch]:
        yield from filter(len, map(func, words.group_batches(batches, "tile")))

    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(process_batches, schema)
    )


def _make_sketch_filter(sketcher: Sketcher) -> TileFunction:
    """Return a tile function that uses sketches to select the slots to verify per block pair."""
    max_distance = sketcher.most_odd_bits

    def filter_candidates(tile: pa.RecordBatch) -> pa.RecordBatch:
        sketches = sketch_matrix(tile["sketch"])
        slot_bits = tile["seat"].to_numpy()
        labels = tile["component"].dictionary_encode().indices.to_numpy()
        blocks, block_idx = np.unique(tile["block"].to_numpy(), return_inverse=True)
        slot_masks = np.zeros((len(blocks), len(blocks)), np.int64)
        for row in np.flatnonzero(labels != np.bincount(labels).argmax()):
            is_close = popcount(sketches ^ sketches[row]) <= max_distance
            candidates = np.flatnonzero(is_close & (labels != labels[row]))
            slot_masks[block_idx[row], block_idx[candidates]] |= slot_bits[row]
            np.bitwise_or.at(
                slot_masks[:, block_idx[row]],
                block_idx[candidates],
                slot_bits[candidates],
            )
        left, right = slot_masks.nonzero()
        return pa.record_batch(
            {
                "block": blocks[left],
                "other": blocks[right],
                "seats": slot_masks[left, right],
            }
        )

    return filter_candidates


def _make_component_linker(sketcher: Sketcher) -> TileFunction:
    """Return a tile function that links each component to the smallest one connected to it."""
    max_distance = sketcher.most_odd_bits

    def link_components(tile: pa.RecordBatch) -> pa.RecordBatch:
        component_ids = tile["component"].unique().sort()
        labels = (
            pa.concat_arrays([component_ids, tile["component"]])
            .dictionary_encode()
            .indices
        )
        labels = labels.to_numpy()[len(component_ids) :]
        roots = np.arange(len(component_ids))
        sketches = sketch_matrix(tile["sketch"])
        shingles, offsets = sketcher.shingle_sets(tile["text"])
        bitmaps = build_shingle_bitmaps(shingles, offsets)
        sizes = np.diff(offsets)
        for row in range(1, len(tile)):
            candidates = np.flatnonzero(roots[labels[:row]] != roots[labels[row]])
            candidates = candidates[
                popcount(sketches[candidates] ^ sketches[row]) <= max_distance
            ]
            if len(candidates):
                n_common = popcount(bitmaps[candidates] & bitmaps[row])
                candidates = candidates[
                    sketcher.alike(n_common, sizes[candidates] + sizes[row])
                ]
                merge_mask = np.zeros(len(component_ids), bool)
                merge_mask[roots[labels[np.append(candidates, row)]]] = True
                roots[merge_mask[roots]] = merge_mask.argmax()
        merged = np.flatnonzero(roots != np.arange(len(component_ids)))
        return pa.record_batch(
            {"a": component_ids.take(merged), "b": component_ids.take(roots[merged])}
        )

    return link_components
