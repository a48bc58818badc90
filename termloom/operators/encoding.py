"""Convert between tokens, term ids and bags of words.

Encoding and decoding return one row per input row, even for empty documents and duplicate ids.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode, try_divide

from termloom.functions.arrays import length
from termloom.functions.bags import count_ids, parse_pairs, remove_and_reindex_ids
from termloom.functions.text import is_stop_word
from termloom.scaling.lookup import Lookup
from termloom.scaling.workspace import limit_arrow_batch_size


def ids_by_term(vocabulary: DataFrame) -> Lookup:
    """Build a term-to-id lookup for encoding, reusable across DataFrames and batches."""
    return Lookup(vocabulary.select("term", "term_id"), "term")


def terms_by_id(vocabulary: DataFrame) -> Lookup:
    """Build an id-to-term lookup for decoding, or for joining terms to rows on ``term_id``."""
    return Lookup(vocabulary.select("term_id", "term"), "term_id")


def encode(tokenized: DataFrame, id_lookup: Lookup) -> DataFrame:
    """Replace ``tokens`` with ``term_ids``, keeping order and duplicates; drop unknown tokens."""
    return id_lookup.translate(tokenized, "tokens", "term_id", into="term_ids").drop(
        "tokens"
    )


def encode_with_coverage(tokenized: DataFrame, id_lookup: Lookup) -> DataFrame:
    """Encode and add total (``n_tokens``) and out-of-vocabulary (``n_unknown``) token counts."""
    encoded = encode(tokenized.withColumn("n_tokens", length("tokens")), id_lookup)
    return encoded.withColumn("n_unknown", col("n_tokens") - length("term_ids"))


def decode(encoded: DataFrame, term_lookup: Lookup) -> DataFrame:
    """Replace ``term_ids`` with ``tokens`` and count unmatched ids as ``n_unknown``."""
    decoded = term_lookup.translate(encoded, "term_ids", "term", into="tokens")
    return decoded.withColumn("n_unknown", length("term_ids") - length("tokens")).drop(
        "term_ids"
    )


def drop_unknown(tokenized: DataFrame, id_lookup: Lookup) -> DataFrame:
    """Drop out-of-vocabulary ``tokens`` and add ``n_known``, ``n_unknown`` and ``coverage``."""
    with_known = id_lookup.translate(tokenized, "tokens", "term", into="known")
    return with_known.withColumns(
        {
            "n_known": length("known"),
            "n_unknown": length("tokens") - length("known"),
            "coverage": try_divide(length("known"), length("tokens")),
            "tokens": col("known"),
        }
    ).drop("known")


def remove_stop_words(
    vocabulary: DataFrame, encoded: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Remove stop words from the vocabulary and encoded documents, and reindex the term ids.

    Equivalent to removing stop words before encoding. The remaining terms keep their frequencies
    and therefore their order, so their ids just shift down to fill the gaps. This needs neither
    the text nor a lookup: only the few stop-word ids are collected.
    """
    is_stop = is_stop_word(col("term"))
    stop_ids = [
        row["term_id"] for row in vocabulary.filter(is_stop).select("term_id").collect()
    ]
    id_shift = sum((col("term_id") > stop_id).cast("int") for stop_id in stop_ids)
    return (
        vocabulary.filter(~is_stop).withColumn("term_id", col("term_id") - id_shift),
        encoded.withColumn("term_ids", remove_and_reindex_ids("term_ids", stop_ids)),
    )


def to_bags(encoded: DataFrame) -> DataFrame:
    """Replace ``term_ids`` with ``pairs`` of each distinct id and its count, sorted by id."""
    limit_arrow_batch_size(encoded.sparkSession)
    return encoded.withColumn("pairs", count_ids("term_ids")).drop("term_ids")


def unpack_bags(bags: DataFrame) -> DataFrame:
    """Explode ``pairs`` into one ``(pair_no, term_id, tf)`` row per stored pair."""
    entries = posexplode(parse_pairs("pairs")).alias("pair_no", "entry")
    return bags.select("*", entries).select("*", "entry.*").drop("pairs", "entry")
