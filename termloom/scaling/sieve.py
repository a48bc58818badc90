"""A Bloom filter that identifies rows with no join match before a shuffle.

This is a blocked Bloom filter: all bits for a key are in one 64-bit word (Putze, Sanders and
Singler, 2007). It is a table of words, built with a ``groupBy`` and probed with one broadcast join.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from termloom.scaling.workspace import (
    WORD_BYTES,
    MaterializedTable,
    get_broadcast_limit,
    materialize,
)

WORD_BITS, PLACE_BITS = 64, 6
ROW_BYTES = 3 * WORD_BYTES
# These values give a false positive rate of at most 1%.
KEYS_PER_WORD, BITS_PER_KEY = 4, 4


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter over a table's keys, sized to stay within the broadcast limit."""

    words: DataFrame
    n_words: int
    n_bits: int

    @classmethod
    def of(cls, source: MaterializedTable, key: str) -> "Sieve | None":
        """Build a filter on ``key``, or return None if one bit per key is too much to broadcast."""
        max_words = get_broadcast_limit(source.table.sparkSession) // ROW_BYTES
        n_words = min(math.ceil(source.n_rows / KEYS_PER_WORD), max_words)
        if not 0 < source.n_rows <= n_words * WORD_BITS:
            return None
        n_bits = min(
            round(math.log(2) * n_words * WORD_BITS / source.n_rows), BITS_PER_KEY
        )
        grouped_by_word = source.table.groupBy(
            _word_index(key, n_words).alias("_sieve_word")
        )
        bits = bit_or(_bit_mask(key, n_bits)).alias("_sieve_bits")
        return cls(materialize(grouped_by_word.agg(bits)), n_words, n_bits)

    def mark(self, df: DataFrame, key: str, output_col: str) -> DataFrame:
        """Add boolean ``output_col``, which is false only if ``key`` is not in the source table.

        ``key`` must have the same data type as the column the filter was built on.
        """
        join_condition = _word_index(key, self.n_words) == col("_sieve_word")
        missing_bits = _bit_mask(key, self.n_bits).bitwiseAND(
            bitwise_not("_sieve_bits")
        )
        return (
            df.join(broadcast(self.words), join_condition, "left")
            .withColumn(output_col, coalesce(missing_bits == 0, lit(False)))
            .drop("_sieve_word", "_sieve_bits")
        )


def _word_index(key: str, n_words: int) -> Column:
    return pmod(xxhash64(key), lit(n_words))


def _bit_mask(key: str, n_bits: int) -> Column:
    """Set one bit per 6-bit slice of a second hash; shift amounts use only their low six bits."""
    bit_positions = (shiftright(F.hash(key), PLACE_BITS * i) for i in range(n_bits))
    masks = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
