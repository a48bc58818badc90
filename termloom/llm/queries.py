"""Predefined jobs that run each operator on the full tables in a data directory.

    documents    doc_id, text, lang, source
    benchmark    item_id, text
    labels       doc_id, quality, toxic
    embeddings   vec_id, embedding

Models are evaluated on a 20% holdout set, marked by ``held_out``, whose labels are excluded from
training. Jobs that write data also accept ``output``, which defaults to the shared directory.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, octet_length, sha2, size

from termloom.llm.byte_pairs import BytePairCodec, pack_ids
from termloom.llm.class_model import ClassModel
from termloom.llm.decontamination import flag_contaminated
from termloom.llm.encoder import Encoder
from termloom.llm.filter_audit import audit_filters, profile_texts
from termloom.llm.language import LanguageIdentifier
from termloom.llm.mixing import Mixture
from termloom.llm.near_duplicates import group_near_duplicates
from termloom.llm.odd_sketches import Sketcher
from termloom.llm.repeated_spans import RepeatFinder
from termloom.llm.resharding import document_size, reshard
from termloom.llm.rows import assign_fold, text_or_empty
from termloom.llm.search import quantize, top_inner_products
from termloom.llm.shards import Shards
from termloom.llm.token_store import TokenStore
from termloom.llm.toxicity import ToxicityModel
from termloom.scaling.workspace import (
    limit_arrow_batch_size,
    make_temp_path,
    repartition_small_scan,
)
from termloom.sources.tables import table_path

N_SHARDS = 24
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 1
RANKS_FILE = "byte_bpe_50k.tiktoken"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table with all its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def detect_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report the best-matching item."""
    return flag_contaminated(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a calibrated probability."""
    docs = repartition_small_scan(read(spark, data_dir, "documents"))
    predictions = LanguageIdentifier.fit(docs.filter(assign_fold() != 0)).identify(docs)
    return predictions.select(
        "doc_id", (assign_fold() == 0).alias("held_out"), "lang_pred", "score"
    )


def find_near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingle sets have a Jaccard similarity of at least 0.8."""
    docs = repartition_small_scan(read(spark, data_dir, "documents"))
    return group_near_duplicates(docs, Sketcher(shingle_words=4)).drop("digest")


def report_repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all 400-byte substrings that occur more than once, and report per-document stats."""
    deduplicated = RepeatFinder(length=400).remove(
        repartition_small_scan(read(spark, data_dir, "documents"))
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def compute_language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a class model and a unigram model."""
    limit_arrow_batch_size(spark)
    docs = repartition_small_scan(read(spark, data_dir, "documents"))
    model = ClassModel.fit(docs.filter(assign_fold() != 1))
    return model.score(docs).select(
        "doc_id",
        (assign_fold() == 1).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def build_balanced_shards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reshard the documents into 24 shards of equal byte size, and list their contents."""
    source_shards = Shards.adopt(read(spark, data_dir, "documents"), N_SHARDS)
    balanced_shards = reshard(
        source_shards, [1] * N_SHARDS, output or make_temp_path(spark, "shards")
    ).shards
    return balanced_shards.read().select(
        "doc_id",
        document_size().alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def compute_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    docs = repartition_small_scan(read(spark, data_dir, "documents"))
    scores = ToxicityModel.fit(
        docs, read(spark, data_dir, "labels").filter(assign_fold() != 0)
    ).score(docs)
    return scores.select(
        "doc_id", (assign_fold() == 0).alias("held_out"), "score", "predicted"
    )


def round_trip_token_store(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, then fetch each by key and checksum its token ids.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    docs = read(spark, data_dir, "documents")
    store_dir = output or make_temp_path(spark, "tokens")
    written_store = TokenStore.write(
        docs, store_dir, Encoder(spark, tokenizer_path, by_word=True), END_ID
    )
    store = TokenStore.open(written_store.uri)
    fetched = store.fetch(store.keys(spark))
    return fetched.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def find_nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbors by inner product for every 50th embedding, excluding itself."""
    embeddings = read(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding").alias("vector"))
    return top_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def sample_source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents selected for a sample with a more uniform mixture than the corpus."""
    docs = repartition_small_scan(read(spark, data_dir, "documents"))
    return Mixture.fit(docs).decide(docs)


def count_filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count removed documents per language at each step of every ordering of five quality filters."""
    limit_arrow_batch_size(spark)
    profiles = profile_texts(repartition_small_scan(read(spark, data_dir, "documents")))
    return audit_filters(profiles, read(spark, data_dir, "labels"))


def round_trip_byte_pairs(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """BPE-encode and decode every document, returning digests of the token ids and decoded text.

    ``tokenizer_dir`` holds the ranks file and defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    limit_arrow_batch_size(spark)
    ranks_path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    codec = BytePairCodec(spark, ranks_path)
    return codec.encode(
        repartition_small_scan(read(spark, data_dir, "documents"))
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(pack_ids("ids"), 256).alias("ids_sha256"),
        sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )
