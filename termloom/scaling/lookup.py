"""Size-aware joins against lookup tables that grow with the data, such as a vocabulary."""

from functools import cached_property
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    explode,
    floor,
    get,
    isnull,
    lit,
    log2,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.types import ArrayType, DataType

from termloom.functions import batches
from termloom.scaling.sieve import Sieve
from termloom.scaling.workspace import (
    limit_arrow_batch_size,
    get_broadcast_limit,
    materialize,
    materialize_as_table,
    measure,
    broadcast_arrow_table,
    read_broadcast_table,
)

# The sample only decides which keys are broadcast; it does not affect the join result.
HOT_KEY_SAMPLE_FRACTION = 0.01


class Lookup:
    """A lookup table with a single join key that picks its join strategy by size.

    The table is materialized and measured once. If it fits the broadcast limit, it is broadcast
    and the large side is never shuffled. Otherwise, only the entries for hot keys are broadcast
    and the rest use a shuffle join, which avoids skew. Rows whose key a Bloom filter rules out
    skip that shuffle, so joining sparse results to a corpus shuffles few documents.
    """

    def __init__(self, table: DataFrame, key: str, **aggregates: Column):
        self.key = key
        self.size = measure(table, **aggregates)
        self.table = self.size.table

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to the lookup table; ``how`` is inner, left, left_semi or left_anti.

        If the table is too large to broadcast, ``df`` is scanned more than once, so materialize
        it first if it is expensive to compute.
        """
        if self.size.fits:
            return df.join(broadcast(self.table), self.key, how)
        sample = df.select(self.key).sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
        hot_keys, hot_entries = self._hot_part(sample)
        map_side_df, shuffle_df = self._divide(df, hot_keys)
        shuffle_joined_df = shuffle_df.join(self.table.hint("merge"), self.key, how)
        return hot_entries.join(map_side_df, how).unionByName(shuffle_joined_df)

    def join_pairs(self, pairs: DataFrame) -> DataFrame:
        """Join on ``KEY_a`` and ``KEY_b``, adding the table's non-key columns with each suffix."""
        for suffix in ("_a", "_b"):
            rename_map = {name: name + suffix for name in self.table.columns}
            keyed_df = pairs.withColumnRenamed(rename_map[self.key], self.key)
            pairs = self.join(keyed_df if self.size.fits else materialize(keyed_df))
            pairs = pairs.withColumnsRenamed(rename_map)
        return pairs

    def translate(
        self,
        df: DataFrame,
        keys: str,
        value_col: str,
        into: str,
        keep_misses: bool = False,
    ) -> DataFrame:
        """Add array ``into`` by mapping each element of ``keys`` to its ``value_col``, in order.

        Unmatched elements are dropped, or become null with ``keep_misses``. All rows are
        preserved, and a null array yields an empty one. The table's keys must be unique.
        """
        limit_arrow_batch_size(df.sparkSession)
        if not self.size.fits:
            return self._translate_in_two_parts(df, keys, value_col, into, keep_misses)
        # Exploding a single-element array is a no-op, but stops Spark from inlining the `keys`
        # expression into the UDF call, where it may be recomputed and nested lambdas fail to plan.
        evaluated_df = df.withColumn(keys, explode(array(keys)))
        return evaluated_df.withColumn(
            into, self._values_of(keys, value_col, keep_misses)
        )

    def _translate_in_two_parts(
        self, df: DataFrame, keys: str, value_col: str, into: str, keep_misses: bool
    ) -> DataFrame:
        """Map hot keys with a broadcast lookup; explode and shuffle-join only the cold keys."""
        indexed_df = materialize_as_table(
            df.withColumn("_row", monotonically_increasing_id())
        )
        sample = indexed_df.sample(HOT_KEY_SAMPLE_FRACTION, seed=0).select(
            explode(keys).alias(self.key)
        )
        hot_keys, hot_entries = self._hot_part(sample)
        patches = (
            indexed_df.withColumn("_cold", hot_keys._places_of_misses(keys))
            .withColumn("_place", explode("_cold"))
            .select("_row", "_place", get(keys, "_place").alias(self.key))
            .join(self.table.hint("merge"), self.key)
            .groupBy("_row")
            .agg(collect_list(struct("_place", value_col)).alias("_patches"))
        )
        return (
            hot_entries.translate(indexed_df, keys, value_col, into, keep_misses=True)
            .join(patches.hint("merge"), "_row", "left")
            .withColumn(
                into,
                _apply_patches(
                    into, "_patches", self._list_type(value_col), keep_misses
                ),
            )
            .drop("_row", "_patches")
        )

    def _divide(self, df: DataFrame, hot_keys: "Lookup") -> list[DataFrame]:
        """Split ``df`` into rows with a hot or definitely unmatched key, and rows to shuffle."""
        if (
            df.select(self.key).dtypes == self.table.select(self.key).dtypes
            and self._sieve
        ):
            flagged_df = self._sieve.mark(df, self.key, "_passes")
        else:
            flagged_df = df.withColumn("_passes", lit(True))
        hot_key_flags = broadcast(
            hot_keys.table.select(self.key, lit(True)).toDF("_hot_key", "_hot")
        )
        flagged_df = flagged_df.join(
            hot_key_flags, col(self.key).eqNullSafe(col("_hot_key")), "left"
        )
        needs_shuffle = col("_passes") & isnull("_hot")
        return [
            flagged_df.where(condition).drop("_passes", "_hot_key", "_hot")
            for condition in (~needs_shuffle, needs_shuffle)
        ]

    @cached_property
    def _sieve(self) -> Sieve | None:
        return Sieve.of(self.size, self.key)

    def _hot_part(self, sample: DataFrame) -> tuple["Lookup", "Lookup"]:
        """Return the sample's most frequent keys and their entries, up to the broadcast limit."""
        bucket = floor(log2(F.count("*"))).alias("_level")
        frequency_buckets = materialize(sample.groupBy(self.key).agg(bucket))
        keys_per_bucket = dict(frequency_buckets.groupBy("_level").count().collect())
        max_keys = (
            get_broadcast_limit(self.table.sparkSession)
            * self.size.n_rows
            // self.size.n_bytes
        )
        # There are no keys above the highest frequency bucket, so the loop always terminates.
        for min_bucket in count():
            if (
                sum(n for bucket, n in keys_per_bucket.items() if bucket >= min_bucket)
                > max_keys
            ):
                continue
            keys = Lookup(
                frequency_buckets.where(col("_level") >= min_bucket).drop("_level"),
                self.key,
            )
            if keys.size.fits:
                entries = Lookup(keys.join(self.table, "left_semi"), self.key)
                if entries.size.fits:
                    return keys, entries

    @cached_property
    def _broadcast(self) -> Broadcast:
        """Broadcast the entries as an Arrow table sorted by key hash.

        Flat arrays stay within the measured size and let an executor's workers share one copy.
        A Python object per key would use several times that memory in every worker.
        """
        entries = self.table.dropna(subset=self.key).toArrow()
        if len(entries[self.key].unique()) < len(entries):
            raise ValueError(
                f"The values of {self.key} must be unique to translate by them"
            )
        hashes = _codes(entries[self.key])
        sort_indices = np.argsort(hashes)
        sorted_entries = entries.take(sort_indices).append_column(
            "_code", pa.array(hashes[sort_indices])
        )
        return broadcast_arrow_table(
            self.table.sparkSession, sorted_entries.combine_chunks()
        )

    def _list_type(self, value_col: str) -> DataType:
        return ArrayType(self.table.schema[value_col].dataType)

    def _values_of(self, keys: str, value_col: str, keep_misses: bool) -> Column:
        """Look up array elements by hash, avoiding the explode and regroup a join would need."""
        broadcast_entries, key = self._broadcast, self.key

        def lookup_values(elements: pa.Array) -> pa.Array:
            entries = read_broadcast_table(broadcast_entries)
            return (
                entries[value_col]
                .take(_find_key_indices(entries, key, elements))
                .combine_chunks()
            )

        @arrow_udf(self._list_type(value_col))
        def map_keys_to_values(key_arrays: pa.Array) -> pa.Array:
            value_arrays = batches.map_elements(key_arrays, lookup_values)
            return (
                value_arrays
                if keep_misses
                else batches.drop_null_elements(value_arrays)
            )

        # Marked nondeterministic so Spark does not copy the UDF into later filters and lookups.
        return map_keys_to_values.asNondeterministic()(keys)

    def _places_of_misses(self, keys: str) -> Column:
        broadcast_entries, key = self._broadcast, self.key

        @arrow_udf("array<int>")
        def find_unmatched_indices(key_arrays: pa.Array) -> pa.Array:
            entry_indices = _find_key_indices(
                read_broadcast_table(broadcast_entries),
                key,
                pc.list_flatten(key_arrays),
            )
            return batches.indices_where(
                key_arrays, np.asarray(entry_indices.is_null())
            )

        return find_unmatched_indices.asNondeterministic()(keys)


def _find_key_indices(entries: pa.Table, key: str, keys: pa.Array) -> pa.Array:
    """Return each key's row index in ``entries``, or null; ``entries`` must be sorted by hash."""
    entry_hashes = entries["_code"].to_numpy()
    entry_keys = entries[key]
    encoded_keys = keys.dictionary_encode()
    probe_hashes = _codes(encoded_keys.dictionary)
    entry_indices = np.full(len(encoded_keys.dictionary), -1)
    pending = np.argsort(probe_hashes)
    slots = entry_hashes.searchsorted(probe_hashes[pending])
    # Hashes can collide, so compare the key of each entry with a matching hash in turn.
    while len(pending):
        hash_matches = slots < len(entry_hashes)
        hash_matches[hash_matches] = (
            entry_hashes[slots[hash_matches]] == probe_hashes[pending[hash_matches]]
        )
        pending = pending[hash_matches]
        slots = slots[hash_matches]
        key_matches = pc.equal(
            entry_keys.take(slots), encoded_keys.dictionary.take(pending)
        )
        found = np.asarray(key_matches.fill_null(False), bool)
        entry_indices[pending[found]] = slots[found]
        pending = pending[~found]
        slots = slots[~found] + 1
    return pa.array(entry_indices, mask=entry_indices < 0).take(encoded_keys.indices)


def _codes(keys: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return hash codes that are stable across processes; numeric keys are returned unchanged."""
    values = keys.to_numpy(zero_copy_only=False)
    return (
        pd.util.hash_array(values, categorize=False)
        if values.dtype == object
        else values
    )


def _apply_patches(
    values: str, patches: str, list_type: DataType, keep_nulls: bool
) -> Column:
    @arrow_udf(list_type)
    def patch_arrays(value_arrays: pa.Array, updates: pa.Array) -> pa.Array:
        patched = batches.replace_elements(value_arrays, updates)
        return patched if keep_nulls else batches.drop_null_elements(patched)

    return patch_arrays.asNondeterministic()(values, patches)
