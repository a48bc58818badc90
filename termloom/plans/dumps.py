"""Build a dictionary, encoded documents and bags of words from XML dumps for several analyzers.

The dump is read, tokenized and stemmed once, regardless of the number of variants. A variant that
removes stop words is derived from the stored term ids of the matching variant that keeps them.
"""

import logging
from collections.abc import Callable, Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    size,
    split_part,
    struct,
    url_decode,
    when,
)

from termloom.functions.bags import count_ids
from termloom.functions.markup import page_id
from termloom.operators import encoding, matrix
from termloom.operators.analyzers import (
    DEFAULT,
    VARIANTS,
    AnalyzerVariant,
    for_each_variant,
    store_analyzed,
    tokenize,
)
from termloom.operators.dictionary import parse_lines
from termloom.operators.pages import parse_pages
from termloom.operators.vocabulary import (
    MIN_DF,
    assign_ids,
    document_frequencies,
    prune,
)
from termloom.plans.featurize import (
    load_vocabulary,
    report_missing_ids,
    drop_missing_ids,
)
from termloom.scaling.workspace import run_concurrently, repartition_small_scan
from termloom.sources import stores
from termloom.sources.dump import fingerprint_files, read_records
from termloom.sources.names import Paths
from termloom.sources.outputs import Listener, OutputTracker, log_written
from termloom.sources.stores import FeatureFolder

log = logging.getLogger(__name__)

# A page's location in the dump plus its id, which is not unique on its own.
PAGE_KEY = ("folder", "file_name", "row_no", "doc_id")


def read_pages(spark: SparkSession, path: Paths) -> DataFrame:
    """Read dump files as parsed pages with ``folder``, ``file_name``, ``row_no`` and ``record``."""
    return parse_pages(read_records(spark, path))


def variant_folder(output: str, variant: AnalyzerVariant) -> FeatureFolder:
    """Return a variant's feature store within a job's output folder."""
    return FeatureFolder(f"{output}/{variant.name}")


def featurize_dump(
    spark: SparkSession,
    dump_path: Paths,
    output: str,
    variants: Sequence[AnalyzerVariant] = VARIANTS,
    min_df: int = MIN_DF,
    resume: bool = False,
    on_written: Listener = log_written,
) -> None:
    """Write features to ``OUTPUT/VARIANT/``, with separate term ids for each variant.

    ``dump_path`` accepts multiple paths, as a list or comma-separated. They share the dictionaries,
    and a page's ``folder`` distinguishes files with the same name.

    Entire records are tokenized. Pages without a valid id count towards the dictionaries but are
    listed in ``OUTPUT/docs-without-id`` instead of being stored. ``on_written`` is called with the
    path of each output as soon as it is complete.

    With ``resume``, the job continues an interrupted run on the same input: complete outputs are
    reused unchanged, and incomplete ones are moved aside and rewritten.
    """
    folders = {variant: variant_folder(output, variant) for variant in variants}
    rejected_path = FeatureFolder(output).rejected
    paths = [
        path for f in folders.values() for path in (f.dictionary, f.encoded, f.bags)
    ]
    settings = fingerprint_files(spark, dump_path).withColumn("min_df", lit(min_df))
    tracker = OutputTracker(
        output, [*paths, rejected_path], settings, resume, on_written
    )
    derived_variants = _pair_stop_word_variants(variants)

    def count_terms(tokenized: DataFrame) -> DataFrame:
        return prune(document_frequencies(tokenized), min_df)

    def write_variant(
        variant: AnalyzerVariant, tokenized: DataFrame, frequencies: DataFrame
    ) -> None:
        _write_encoded(tokenized, frequencies, folders[variant], tracker)
        write_from_ids(variant)

    def write_from_ids(variant: AnalyzerVariant) -> None:
        folder = folders[variant]
        encoded = stores.read_encoded(spark, folder.encoded)
        writers = {folder.bags: partial(stores.write_bags, encoding.to_bags(encoded))}
        if variant in derived_variants:
            entries = parse_lines(stores.read_lines(spark, folder.dictionary))
            writers |= _build_stop_variant_writers(
                entries, encoded, folders[derived_variants[variant]]
            )
        run_concurrently(
            spark,
            *(partial(tracker.write, path, writer) for path, writer in writers.items()),
        )

    base_folders = {
        v: f for v, f in folders.items() if v not in derived_variants.values()
    }
    to_encode = [
        v for v, f in base_folders.items() if tracker.lacks(f.dictionary, f.encoded)
    ]
    steps = [partial(write_from_ids, v) for v in base_folders if v not in to_encode]
    if to_encode or tracker.lacks(rejected_path):
        analyze = partial(_analyze_dump, spark, dump_path, to_encode)
        pages, _ = run_concurrently(spark, analyze, tracker.save_settings)
        write_rejected = partial(report_missing_ids, pages.select(*PAGE_KEY))
        steps.append(
            partial(for_each_variant, pages, to_encode, count_terms, write_variant)
        )
        steps.append(partial(tracker.write, rejected_path, write_rejected))
    run_concurrently(spark, *steps)


def dump_to_matrix(
    spark: SparkSession,
    dump_path: Paths,
    output: str,
    variant: AnalyzerVariant = DEFAULT,
    min_df: int = MIN_DF,
) -> DataFrame:
    """Featurize a dump, then load the stored bags as a matrix and log its document count.

    Pages are deduplicated by id, keeping the last occurrence in the dump.
    """
    featurize_dump(spark, dump_path, output, [variant], min_df)
    bags = stores.read_bags(spark, variant_folder(output, variant).bags)
    doc_term_matrix, counts = run_concurrently(
        spark, lambda: matrix.from_bags(bags), matrix.count_documents(bags).first
    )
    log.info("The matrix has %d documents", counts["n_docs"])
    return doc_term_matrix


def read_features(
    spark: SparkSession, output: str, variants: Sequence[AnalyzerVariant] = VARIANTS
) -> DataFrame:
    """Read each ``variant``'s stored pages with ``term_ids``, ``pairs`` and ``vocabulary_size``.

    Each page's bag is recomputed from its term ids to avoid joining the encoded and bag tables.
    """
    lines, encoded, _ = _read_outputs(spark, output, variants)
    vocabulary_sizes = lines.groupBy("variant").agg(count("*").alias("vocabulary_size"))
    return (
        encoded.select(
            "variant", *PAGE_KEY, "term_ids", count_ids("term_ids").alias("pairs")
        )
        .join(broadcast(vocabulary_sizes), "variant", "left")
        .fillna(0, "vocabulary_size")
    )


def summarize_outputs(
    spark: SparkSession, output: str, variants: Sequence[AnalyzerVariant] = VARIANTS
) -> DataFrame:
    """Return ``n_rows`` and a checksum ``total`` (sum of df or array lengths) per stored output."""

    def summarize(output_name: str, rows: DataFrame, value: Column) -> DataFrame:
        def aggregate_variant(variant: AnalyzerVariant) -> Column:
            matches_variant = col("variant") == variant.name
            return struct(
                lit(variant.name).alias("variant"),
                lit(output_name).alias("output_name"),
                count_if(matches_variant).alias("n_rows"),
                coalesce(F.sum(when(matches_variant, value)), lit(0)).alias("total"),
            )

        # Unlike grouping by variant, a global aggregate also returns a row for an empty output.
        return rows.agg(array(*map(aggregate_variant, variants)).alias("all")).select(
            inline("all")
        )

    lines, encoded, bags = _read_outputs(spark, output, variants)
    return (
        summarize(stores.DICTIONARY_NAME, parse_lines(lines), col("df"))
        .unionByName(summarize(stores.ENCODED_NAME, encoded, size("term_ids")))
        .unionByName(summarize(stores.BAGS_NAME, bags, size("pairs")))
    )


def _read_outputs(
    spark: SparkSession, output: str, variants: Sequence[AnalyzerVariant]
) -> list[DataFrame]:
    """Read all variants' dictionary lines, encoded pages and bags, adding a ``variant`` column."""
    folders = [variant_folder(output, variant) for variant in variants]
    scans = [
        stores.read_lines(spark, *(folder.dictionary for folder in folders)),
        stores.read_encoded(spark, *(folder.encoded for folder in folders)),
        stores.read_bags(spark, *(folder.bags for folder in folders)),
    ]
    variant_name = url_decode(split_part("_metadata.file_path", lit("/"), lit(-3)))
    return [scan.withColumn("variant", variant_name) for scan in scans]


def _pair_stop_word_variants(
    variants: Sequence[AnalyzerVariant],
) -> dict[AnalyzerVariant, AnalyzerVariant]:
    """Pair each variant that keeps stop words with the one that differs only by removing them."""
    without_stop_words = {v.stems: v for v in variants if v.drops_stop_words}
    with_stop_words = {v.stems: v for v in variants if not v.drops_stop_words}
    return {
        with_stop_words[stems]: without_stop_words[stems]
        for stems in with_stop_words.keys() & without_stop_words.keys()
    }


def _analyze_dump(
    spark: SparkSession, dump_path: Paths, variants: Sequence[AnalyzerVariant]
) -> DataFrame:
    """Read and analyze the dump, materializing the result once for all variants."""
    records = repartition_small_scan(read_records(spark, dump_path), uneven=True)
    return store_analyzed(
        tokenize(records.withColumn("doc_id", page_id("record"))), variants
    )


def _write_encoded(
    tokenized: DataFrame,
    frequencies: DataFrame,
    folder: FeatureFolder,
    tracker: OutputTracker,
) -> None:
    """Write a variant's dictionary, or load the existing one, and write the encoded pages."""
    if tracker.lacks(folder.dictionary):
        entries = assign_ids(frequencies)
    else:
        entries = load_vocabulary(tokenized.sparkSession, folder.dictionary)

    def save_encoded(path: str) -> None:
        id_lookup = encoding.ids_by_term(entries)
        stores.write_encoded(
            encoding.encode(drop_missing_ids(tokenized), id_lookup), path
        )

    tracker.write(
        folder.dictionary, partial(stores.write_dictionary, entries, in_id_order=True)
    )
    tracker.write(folder.encoded, save_encoded)


def _build_stop_variant_writers(
    entries: DataFrame, encoded: DataFrame, target: FeatureFolder
) -> dict[str, Callable[[str], Any]]:
    """Remove stop words from a base variant's dictionary and pages, and return writers by path."""
    entries, encoded = encoding.remove_stop_words(entries, encoded)
    return {
        target.dictionary: partial(stores.write_dictionary, entries),
        target.encoded: partial(
            stores.write_encoded, encoded.select(*PAGE_KEY, "term_ids")
        ),
        target.bags: partial(stores.write_bags, encoding.to_bags(encoded)),
    }
