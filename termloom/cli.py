"""Turn XML page dumps into dictionaries, bags of words and clusters."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from termloom.functions.markup import PAGE_END, PAGE_START, REVISION_START
from termloom.operators import framing, matrix
from termloom.operators.analyzers import VARIANTS
from termloom.operators.encoding import ids_by_term
from termloom.operators.pages import count_repeating
from termloom.operators.retrieval import search
from termloom.operators.vocabulary import MIN_DF
from termloom.plans import clustering, dumps, featurize, maintenance, splitting
from termloom.plans.indexing import PageIndex
from termloom.queries import catalog
from termloom.scaling.workspace import repartition_small_scan
from termloom.session import open_session
from termloom.sources import dump, offsets, stores
from termloom.sources.names import parse_paths
from termloom.streaming.features import PageIngest
from termloom.streaming.inbox import LandingZone

ANALYZERS = {variant.name: variant for variant in VARIANTS}
MAX_REPORT_ROWS = 100


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its report."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("termloom").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or open_session(options.master)
    if (report := options.run(spark, options)) is not None:
        report.show(MAX_REPORT_ROWS, truncate=False)


def _run_featurize(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write a dictionary, encoded documents and bags of words for each analyzer."""
    variants = [ANALYZERS[name] for name in dict.fromkeys(options.analyzers)]
    dumps.featurize_dump(
        spark, options.input, options.output, variants, options.min_df, options.resume
    )
    return dumps.summarize_outputs(spark, options.output, variants)


def _run_featurize_table(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write a dictionary and bags of words for a Parquet table of documents."""
    doc_id = col(options.id_column).try_cast("long").alias("doc_id")
    table = spark.read.parquet(options.input)
    documents = repartition_small_scan(
        table.select(doc_id, col(options.text_column).alias("record"))
    )
    analyzer = ANALYZERS[options.analyzer]
    features = featurize.fit_and_bag(
        documents, options.output, analyzer, min_df=options.min_df
    )
    return features.documents.groupBy().count()


def _run_encode(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Encode the pages of a dump with the dictionary of an earlier run."""
    pages = dumps.read_pages(spark, options.input).select(*dumps.PAGE_KEY, "record")
    vocabulary = featurize.load_vocabulary(spark, options.dictionary)
    analyzer = ANALYZERS[options.analyzer]
    encoded = featurize.encode_documents(pages, vocabulary, options.output, analyzer)
    return encoded.documents.groupBy().count()


def _run_bags(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Convert a directory of encoded documents to bags of words."""
    return (
        featurize.convert_to_bags(spark, options.input, options.output)
        .groupBy()
        .count()
    )


def _run_matrix_size(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Count the files, bags and documents in a bag-of-words directory."""
    return maintenance.measure_bag_folder(spark, options.input)


def _run_compact(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Keep the latest bag for each document, and list the replaced ones in OUTPUT/replaced."""
    bags = stores.read_bags(spark, *parse_paths(options.input))
    maintenance.compact_bags(bags, stores.FeatureFolder(options.output).bags)
    replaced = stores.write_table(
        matrix.diff_replaced_bags(bags), f"{options.output}/replaced"
    )
    return replaced.groupBy("kind").count().orderBy("kind")


def _run_revisions(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Count the pages of a dump in which a pattern occurs more than once."""
    return count_repeating(
        dump.read_records(spark, options.input), options.pattern, "n_repeating"
    )


def _run_records(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write the records delimited by a start and end tag, with their byte offsets."""
    records = offsets.read_records_with_offsets(
        spark, options.input, options.start, options.end
    )
    return stores.write_table(records, options.output).groupBy().count()


def _run_skipped(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write the text outside any record, with its byte offsets and the reason it was skipped."""
    skipped = offsets.read_skipped_text(
        spark, options.input, options.start, options.end
    )
    by_reason = stores.write_table(skipped, options.output).groupBy("reason")
    return by_reason.agg(F.sum(octet_length("text")).alias("n_bytes")).orderBy("reason")


def _run_audit(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write the page count of each dump file, and report the number of truncated files and pages."""
    audit = framing.audit_files(dump.read_chunks(spark, options.input))
    return stores.write_table(audit, options.output).selectExpr(
        "count(*) AS n_files",
        "count_if(cut_head OR cut_tail) AS n_cut_files",
        "sum(n_pages) AS n_pages",
        "sum(n_start_tags - n_pages) AS n_unclosed",
    )


def _run_recover(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Reassemble pages that span files in an export split by lines, and write them as dump files."""
    recovered = framing.recover_cut_pages(dump.read_chunks(spark, options.input))
    recovered.select("record").write.text(options.output)
    return dump.read_records(spark, options.output).groupBy().count()


def _split(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rewrite a dump as evenly sized files that contain only complete pages."""
    splitting.split_dump(spark, options.input, options.output, options.files)
    return dump.fingerprint_files(spark, options.output).drop("listing_hash")


def _run_index(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Index the location of each page in a dump, so that it can be fetched without a scan."""
    index = PageIndex.build(
        spark, options.input, options.output, options.start, options.end
    )
    return index.entries().selectExpr(
        "count(*) AS n_pages",
        "count_if(first_file != last_file) AS n_cut",
        "count_if(doc_id IS NULL) AS n_without_id",
    )


def _run_fetch(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Look up pages by id in an index and write them as dump files."""
    index = PageIndex(spark, options.input)
    pages = index.fetch(options.ids or spark.read.parquet(options.ids_from))
    pages.select("record").write.text(options.output)
    return pages.groupBy().count()


def _run_search(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Find the top documents for each keyword query in one analyzer's feature directory."""
    store = stores.FeatureFolder(options.input)
    queries = spark.createDataFrame(
        enumerate(options.keywords, 1), "search_id int, text string"
    )
    term_ids = ids_by_term(featurize.load_vocabulary(spark, store.dictionary))
    doc_term_matrix = matrix.from_bags(stores.read_bags(spark, store.bags))
    results = search(
        doc_term_matrix, queries, term_ids, options.top, ANALYZERS[options.analyzer]
    )
    return results.orderBy("search_id", "doc_rank")


def _run_cluster_dump(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Featurize a dump and cluster its pages."""
    assignments = clustering.cluster_dump(
        spark,
        options.input,
        options.output,
        options.k,
        ANALYZERS[options.analyzer],
        options.min_df,
    )
    return assignments.groupBy("cluster_id").count().orderBy("cluster_id")


def _run_cluster_bags(spark: SparkSession, options: argparse.Namespace) -> None:
    """Cluster the bags of words in a directory for each value of k."""
    doc_term_matrix = matrix.from_bags(stores.read_bags(spark, options.input))
    clustering.cluster_matrix(doc_term_matrix, options.output, options.k)


def _run_ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append the pages of newly arrived dump files to a table."""
    landing_zone = LandingZone(spark, options.input, options.interval)
    PageIngest(spark, options.output).start(landing_zone).awaitTermination()


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a built-in job on a directory of tables, writing OUTPUT/result and OUTPUT/stored."""
    result = catalog.run(spark, options.job, options.input, f"{options.output}/stored")
    return stores.write_table(result, f"{options.output}/result").groupBy().count()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="termloom", description=__doc__)
    parser.add_argument("--master", help="Spark master, such as local[8]")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, has_output: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "input", help="file or folder to read; several dumps go between commas"
        )
        if has_output:
            subparser.add_argument(
                "output", type=lambda path: path.rstrip("/"), help="folder to write"
            )
        return subparser

    min_df_kwargs = {
        "type": int,
        "default": MIN_DF,
        "help": "fewest documents that a term must occur in",
    }

    command = add_command("featurize", _run_featurize)
    command.add_argument(
        "--analyzers", nargs="+", choices=ANALYZERS, default=list(ANALYZERS)
    )
    command.add_argument("--min-df", **min_df_kwargs)
    command.add_argument(
        "--resume", action="store_true", help="finish a run that was stopped"
    )

    command = add_command("featurize-table", _run_featurize_table)
    command.add_argument(
        "--id-column", default="doc_id", help="a column of whole numbers"
    )
    command.add_argument("--text-column", default="text")
    command.add_argument("--analyzer", choices=ANALYZERS, default="default")
    command.add_argument("--min-df", **min_df_kwargs)

    command = add_command("encode", _run_encode)
    command.add_argument("--dictionary", required=True, help="a saved dict-df.txt")
    command.add_argument("--analyzer", choices=ANALYZERS, default="default")

    add_command("audit", _run_audit)
    add_command("recover", _run_recover)
    add_command("bags", _run_bags)
    add_command("compact", _run_compact)
    add_command("matrix-size", _run_matrix_size, has_output=False)

    command = add_command("split", _split)
    command.add_argument("--files", type=int, default=20)

    command = add_command("search", _run_search, has_output=False)
    command.add_argument("keywords", nargs="+", help="one quoted text for each search")
    command.add_argument("--top", type=int, default=10)
    command.add_argument("--analyzer", choices=ANALYZERS, default="default")

    command = add_command("revisions", _run_revisions, has_output=False)
    command.add_argument("--pattern", default=REVISION_START, help="regular expression")

    for name, handler in {
        "records": _run_records,
        "skipped": _run_skipped,
        "index": _run_index,
    }.items():
        command = add_command(name, handler)
        command.add_argument("--start", default=PAGE_START)
        command.add_argument("--end", default=PAGE_END)

    id_group = add_command("fetch", _run_fetch).add_mutually_exclusive_group(
        required=True
    )
    id_group.add_argument("--ids", type=int, nargs="+")
    id_group.add_argument("--ids-from", help="a Parquet table with column doc_id")

    command = add_command("cluster-dump", _run_cluster_dump)
    command.add_argument("-k", type=int, default=20)
    command.add_argument("--analyzer", choices=ANALYZERS, default="stemStop")
    command.add_argument("--min-df", **min_df_kwargs)

    command = add_command("cluster-bags", _run_cluster_bags)
    command.add_argument("-k", type=int, nargs="+", default=[5, 10, 20, 40])

    command = add_command("ingest", _run_ingest)
    command.add_argument(
        "--interval", help="keep watching at this pace, such as '1 minute'"
    )

    command = add_command("run", _run)
    command.add_argument("--job", required=True, choices=catalog.JOBS, metavar="NAME")
    command.formatter_class = argparse.RawDescriptionHelpFormatter
    command.epilog = "\n".join(
        f"{name}\n    {catalog.purpose(name)}" for name in catalog.JOBS
    )
    return parser
