"""Reshard to new capacities with minimal data movement, rewriting only the affected files.

Each source shard is split into blocks of consecutive rows. Blocks shrink toward the end of the
shard, so they can be combined to approximate any size. A minimum-cost flow determines how many
bytes each shard retains, sends and receives, and whole blocks are then assigned to match it. Only
block metadata, a few dozen entries per shard, is collected to the driver, and only the rows that
change shards are shuffled.
"""

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    log,
    octet_length,
    struct,
    when,
    xxhash64,
)

from termloom.llm.flow import Arc, min_cost_max_flow
from termloom.llm.rows import long_array, text_digest, text_or_empty
from termloom.llm.shards import ShardFile, Shards, count_rows
from termloom.llm.words import lengths_to_offsets
from termloom.scaling.lookup import Lookup
from termloom.scaling.ranking import add_running_total
from termloom.scaling.workspace import materialize_as_table
from termloom.sources.files import Files

ID_BYTES = 8
# Approximate size ratio of the smallest target shard to the first block of a source shard.
BLOCKS_PER_SHARD = 16
# A row or duplicate group above this fraction of the smallest target shard gets its own block.
HEAVY_GROUP_FRACTION = 1 / 64
# A block's move cost is the fraction of its bytes in its source shard, quantized to this many steps.
COST_STEPS = 20
N_RUNNING_TOTALS = 2048
# Imbalance allowed, as a fraction of shard capacity, before a duplicate group is split.
SIZE_TOLERANCE = 0.002
# An overfull shard considers swaps with this many of the shards that have the most free space.
N_SWAP_CANDIDATES = 32


@dataclass(frozen=True)
class ReshardResult:
    """The new layout, the size of each shard, and the number of bytes moved between shards."""

    shards: Shards
    sizes: list[int]
    moved_bytes: int


class Blocks(NamedTuple):
    """Per-block metadata: source shard, first row, total bytes and bytes in the source shard.

    ``copy_size`` is the size of the block's smallest duplicated row, or 0 if it contains no
    duplicate group.
    """

    home: np.ndarray
    first: np.ndarray
    is_heavy: np.ndarray
    load: np.ndarray
    resident: np.ndarray
    copy_size: np.ndarray


def document_size() -> Column:
    """Return the UTF-8 byte length of column ``text`` (0 if null) plus ``ID_BYTES``."""
    return octet_length(text_or_empty()).cast("long") + ID_BYTES


def reshard(
    source: Shards,
    capacities: Sequence[float],
    output_dir: str,
    colocate_duplicates: bool = True,
) -> ReshardResult:
    """Fill shards 0, 1, ... in proportion to ``capacities`` and save the layout to a new directory.

    Target sizes are met to within about one document. All rows and columns are preserved, including
    nulls and duplicates; with too few rows, some shards stay empty. Source files are never
    modified, and those with no moved rows are reused in the new layout.

    By default, identical texts are colocated, preferably in the shard that already holds most of
    them, and shard sizes may deviate by ``SIZE_TOLERANCE`` to allow this. Duplicate groups are
    packed first. A group is split into individual rows only if it overfills its shard and no block
    swap resolves the overflow. A single text is never split, regardless of its length.
    """
    if not capacities or min(capacities) <= 0:
        raise ValueError("Every shard needs a positive capacity")
    if Files(source.spark).exists(output_dir):
        raise FileExistsError(output_dir)
    fractions = np.array(capacities) / sum(capacities)
    row_sizes = materialize_as_table(
        _read_with_positions(source, source.files).drop("row")
    )
    n_rows, n_bytes = row_sizes.agg(count("*"), F.sum("size")).first()
    limits = np.diff(
        np.rint(np.cumsum(fractions) * (n_bytes or 0)).astype(np.int64), prepend=0
    )
    # An overflow smaller than the average row does not justify rewriting a file.
    tolerance_bytes = (n_bytes - 1) // n_rows if n_rows else 0
    colocated_groups = _find_duplicate_groups(row_sizes).filter(
        (col("load") <= int(limits.max())) & lit(colocate_duplicates)
    )
    while True:
        group_lookup = Lookup(colocated_groups, "digest")
        rows_with_leaders = _assign_leaders(row_sizes, group_lookup)
        blocks = _blocks(rows_with_leaders, n_rows, fractions.min())
        targets, needs_split = rebalance_blocks(
            blocks, assign_blocks(blocks, limits, tolerance_bytes), limits
        )
        if not needs_split.any():
            break
        colocated_groups = group_lookup.table.filter(
            _lookup_block_value(col("leader"), blocks, needs_split) == 0
        )
    target = _lookup_block_value(col("leader"), blocks, targets).alias("target")

    file_offsets = lengths_to_offsets([file.n_rows for file in source.files])
    moved_rows = rows_with_leaders.select("*", target).filter(
        col("target") != col("shard")
    )
    moved_bytes_by_file = dict(
        moved_rows.groupBy(_find_range_index("position", file_offsets))
        .agg(F.sum("size"))
        .collect()
    )
    affected_files = [source.files[i] for i in sorted(moved_bytes_by_file)]
    rows = _assign_leaders(
        _read_with_positions(source, affected_files), group_lookup
    ).select("row", "shard", target)
    files = [
        *(set(source.files) - set(affected_files)),
        *(_rewrite_shards(rows, source, output_dir) if affected_files else ()),
    ]
    new_shards = Shards(source.spark, source.schema, tuple(sorted(files)))
    new_shards.save(output_dir)
    shard_sizes = np.zeros(len(fractions), np.int64)
    np.add.at(shard_sizes, targets, blocks.load)
    return ReshardResult(
        new_shards, shard_sizes.tolist(), sum(moved_bytes_by_file.values())
    )


def assign_blocks(
    blocks: Blocks, limits: np.ndarray, tolerance_bytes: int
) -> np.ndarray:
    """Assign each block to a shard, approximating the minimum-cost flow with whole blocks.

    Blocks are placed largest first so that small ones can fill the remaining space. A block that
    the flow retains stays in its source shard even if it overfills it by up to ``tolerance_bytes``.
    """
    costs = np.ceil(COST_STEPS * blocks.resident / blocks.load).astype(int)
    supply_nodes = list(zip(blocks.home.tolist(), costs.tolist()))
    supplies = Counter()
    for node, load in zip(supply_nodes, blocks.load.tolist()):
        supplies[node] += load
    retained, inflow = _solve_min_cost_flow(supplies, limits.tolist())
    free_bytes = limits.copy()
    targets = np.zeros(len(supply_nodes), np.int32)
    for block in np.lexsort((blocks.first, -blocks.load)):
        node = supply_nodes[block]
        load = blocks.load[block]
        can_retain = load <= retained[node]
        fits_source = (
            node[0] < len(free_bytes)
            and load <= free_bytes[node[0]] + tolerance_bytes * can_retain
        )
        candidate = np.minimum(inflow, free_bytes).argmax()
        fits_candidate = load <= min(inflow[candidate], free_bytes[candidate])
        if fits_source and (can_retain or not fits_candidate):
            targets[block] = node[0]
            retained[node] -= load
        else:
            within_tolerance = (
                load <= min(inflow[candidate], free_bytes[candidate]) + tolerance_bytes
            )
            targets[block] = candidate if within_tolerance else free_bytes.argmax()
            inflow[targets[block]] -= load
        free_bytes[targets[block]] -= load
    return targets


def rebalance_blocks(
    blocks: Blocks, targets: np.ndarray, limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Swap blocks out of overfull shards; return the new targets and a mask of blocks to split.

    Every swap reduces the sum of squared size errors. A block marked for splitting no longer counts
    toward capacity, since its rows can fill any gaps. This often keeps all other groups intact.
    """
    # Add an empty dummy block to each shard so that a one-way move can be treated as a swap.
    loads = np.append(blocks.load, np.zeros(len(limits)))
    targets = np.append(targets, np.arange(len(limits)))
    copy_sizes = np.zeros(len(loads))
    copy_sizes[: len(blocks.load)] = blocks.copy_size
    free_bytes = limits - np.bincount(targets, loads)
    is_active = np.ones(len(limits), bool)
    while (free_bytes[is_active] < 0).any():
        shard = np.where(is_active, free_bytes, 0).argmin()
        shard_blocks = np.flatnonzero((targets == shard) & (loads > 0))
        imbalance = (0 if free_bytes.sum() else free_bytes.max()) - free_bytes[shard]
        splittable = shard_blocks[
            (copy_sizes[shard_blocks] > 0) & (copy_sizes[shard_blocks] < imbalance)
        ]
        if imbalance <= SIZE_TOLERANCE * limits[shard] or not len(splittable):
            is_active[shard] = False
            continue
        candidates = np.flatnonzero(
            np.isin(targets, np.argsort(-free_bytes, kind="stable")[:N_SWAP_CANDIDATES])
        )
        deltas = loads[shard_blocks, None] - loads[candidates]
        gains = np.maximum(deltas, 0) * (
            free_bytes[targets[candidates]] - free_bytes[shard] - deltas
        )
        out_idx, in_idx = np.unravel_index(gains.argmax(), gains.shape)
        if gains[out_idx, in_idx] > 0:
            swap_shard = targets[candidates[in_idx]]
            targets[shard_blocks[out_idx]] = swap_shard
            targets[candidates[in_idx]] = (
                shard if loads[candidates[in_idx]] else swap_shard
            )
            free_bytes[[shard, swap_shard]] += deltas[out_idx, in_idx] * np.array(
                [1, -1]
            )
            is_active[swap_shard] = True
        else:
            free_after_split = loads[splittable] + free_bytes[shard]
            block = splittable[
                np.lexsort((np.abs(free_after_split), free_after_split < 0))[0]
            ]
            free_bytes[shard] += loads[block]
            loads[block] = 0
    return targets[: len(blocks.load)], loads[: len(blocks.load)] == 0


def _solve_min_cost_flow(
    supplies: Counter, limits: list[int]
) -> tuple[Counter, np.ndarray]:
    """Return the bytes retained per ``(source shard, cost)`` and the bytes each shard receives.

    Retaining a byte is free, while moving it incurs a cost to reach a hub connected to every shard.
    The hub keeps the network size linear in the number of shards.
    """
    retain_arcs = [
        Arc(node, node[0], n) for node, n in supplies.items() if node[0] < len(limits)
    ]
    inflow_arcs = [Arc("hub", shard, limit) for shard, limit in enumerate(limits)]
    other_arcs = [
        *(Arc("source", node, n) for node, n in supplies.items()),
        *(Arc(node, "hub", n, cost=node[1]) for node, n in supplies.items()),
        *(Arc(shard, "sink", limit) for shard, limit in enumerate(limits)),
    ]
    flows = min_cost_max_flow(
        [*inflow_arcs, *retain_arcs, *other_arcs], "source", "sink"
    )
    retained = Counter(
        {arc.tail: n for arc, n in zip(retain_arcs, flows[len(limits) :])}
    )
    return retained, np.array(flows[: len(limits)], np.int64)


def _shard_prefix_sums(amounts: Iterable[tuple[int, int]]) -> np.ndarray:
    """Return exclusive prefix sums of ``(shard, amount)`` pairs by shard, followed by the total."""
    totals = Counter()
    for shard, amount in amounts:
        totals[shard] += amount
    return lengths_to_offsets(
        [totals[shard] for shard in range(max(totals, default=0) + 1)]
    )


def _read_with_positions(source: Shards, files: Sequence[ShardFile]) -> DataFrame:
    """Read files and add each row's size, digest and global ``position`` across all shards."""
    shard_offsets = long_array(
        _shard_prefix_sums((file.shard, file.n_rows) for file in source.files)
    )
    return (
        source.rows(files)
        .withColumn("text", col("row.text"))
        .select(
            "row",
            "shard",
            (shard_offsets[col("shard")] + col("slot")).alias("position"),
            document_size().alias("size"),
            text_digest().alias("digest"),
        )
    )


def _find_duplicate_groups(row_sizes: DataFrame) -> DataFrame:
    """Find groups of identical texts, each of which is moved as a unit.

    A group's ``leader`` is the position of its first row in the shard with the most of its bytes.
    """
    shard_stats = row_sizes.groupBy("digest", "shard").agg(
        F.sum("size").alias("resident"),
        F.min("position").alias("leader"),
        count("*").alias("n"),
    )
    primary_shard = F.max(
        struct("resident", xxhash64("digest", "shard"), "leader")
    ).alias("home")
    groups = shard_stats.groupBy("digest").agg(
        primary_shard, F.sum("resident").alias("load"), F.sum("n").alias("n")
    )
    return groups.filter(col("n") > 1).select(
        "digest", "home.leader", "home.resident", "load"
    )


def _assign_leaders(rows: DataFrame, group_lookup: Lookup) -> DataFrame:
    """Add each row's group ``leader``, defaulting to its own position if it has no group."""
    defaults = {"leader": "position", "load": "size", "resident": "size"}
    return group_lookup.join(rows, "left").withColumns(
        {name: coalesce(name, default) for name, default in defaults.items()}
    )


def _blocks(rows: DataFrame, n_rows: int, min_shard_fraction: float) -> Blocks:
    """Split each source shard into blocks wherever its remaining bytes drop by a fixed factor."""
    leaders = rows.filter(col("leader") == col("position"))
    leaders = materialize_as_table(
        leaders.select("shard", "position", "size", "load", "resident")
    )
    shard_offsets = _shard_prefix_sums(
        leaders.groupBy("shard").agg(F.sum("load")).collect()
    )
    bounds = long_array(shard_offsets)
    shard_end = bounds[col("shard") + 1]
    min_shard_bytes = max(float(shard_offsets[-1] * min_shard_fraction), 1.0)
    shard_bytes = shard_end - bounds[col("shard")]
    remaining_fraction = (shard_end - col("so_far") + col("load")) / shard_bytes
    block_index = floor(
        -BLOCKS_PER_SHARD
        * greatest(shard_bytes / min_shard_bytes, lit(1.0))
        * log(remaining_fraction)
    )
    is_heavy = col("load") > min_shard_bytes * HEAVY_GROUP_FRACTION
    running_totals = add_running_total(
        leaders, "position", "load", "so_far", n_rows // N_RUNNING_TOTALS + 64
    )
    copy_size = F.min(when(col("size") < col("load"), col("size")))
    block_stats = (
        running_totals.groupBy(
            col("shard").alias("home"),
            is_heavy.alias("is_heavy"),
            when(is_heavy, col("position")).otherwise(block_index),
        )
        .agg(
            F.min("position").alias("first"),
            *(F.sum(name).alias(name) for name in ("load", "resident")),
            coalesce(copy_size, lit(0)).alias("copy_size"),
        )
        .toArrow()
        .sort_by("first")
    )
    return Blocks(*(block_stats[name].to_numpy() for name in Blocks._fields))


def _find_range_index(position_col: str, starts: np.ndarray) -> Column:
    @arrow_udf("bigint")
    def find_index_udf(positions: pa.Array) -> pa.Array:
        return pa.array(starts.searchsorted(positions.to_numpy(), "right") - 1)

    return find_index_udf(position_col)


def _lookup_block_value(leader: Column, blocks: Blocks, values: np.ndarray) -> Column:
    """Look up the value for a leader's block. Heavy blocks may lie inside another block's range."""
    last_regular_block = np.maximum.accumulate(
        np.where(blocks.is_heavy, 0, np.arange(len(values)))
    )

    @arrow_udf("int")
    def lookup_value_udf(leaders: pa.Array) -> pa.Array:
        positions = leaders.to_numpy()
        preceding = blocks.first.searchsorted(positions, "right") - 1
        block_indices = np.where(
            blocks.first[preceding] == positions,
            preceding,
            last_regular_block[preceding],
        )
        return pa.array(values[block_indices].astype(np.int32))

    return lookup_value_udf(leader)


def _rewrite_shards(
    rows: DataFrame, source: Shards, output_dir: str
) -> list[ShardFile]:
    """Write retained rows without a shuffle, and rebalance moved rows into well-sized files."""
    partition_col = "shard"
    while partition_col in map(str.lower, source.schema.names):
        partition_col += "_"
    is_retained = col("target") == col("shard")
    outputs = {
        "kept": rows.filter(is_retained),
        "moved": rows.filter(~is_retained).hint("rebalance", "target"),
    }
    for subdir, df in outputs.items():
        df.select("row.*", col("target").alias(partition_col)).write.partitionBy(
            partition_col
        ).parquet(f"{output_dir}/data/{subdir}")
    row_counts = count_rows(
        source.spark, source.schema, [Files(source.spark).uri(f"{output_dir}/data")]
    )
    return [
        ShardFile(int(re.findall(r"=(\d+)/", path)[-1]), path, n)
        for path, n in row_counts
    ]
