"""Feature storage: text dictionaries and Parquet tables of encoded documents and bags of words.

Writers fail if the path already exists, so a job can never overwrite a previous result.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    isnull,
    lit,
    raise_error,
    when,
)

from termloom.functions.arrays import empty_if_null
from termloom.sources.files import Files
from termloom.sources.names import source_file_name, source_folder

DICTIONARY_NAME = "dict-df.txt"
ENCODED_NAME = "docs-encoded"
BAGS_NAME = "docs-bagsOfWords"

# Document lineage columns. Any that are missing from a store are read as null.
ORIGIN_SCHEMA = "record_id bigint, folder string, file_name string, row_no bigint"
ENCODED_SCHEMA = f"{ORIGIN_SCHEMA}, doc_id bigint, term_ids array<int>"
BAG_SCHEMA = f"{ORIGIN_SCHEMA}, doc_id bigint, pairs array<int>"


@dataclass(frozen=True)
class FeatureFolder:
    """Output paths for one corpus featurized with one analyzer."""

    root: str

    @property
    def dictionary(self) -> str:
        """Path to text part files that, in name order, list ``term_id TAB term TAB df`` by id."""
        return f"{self.root}/{DICTIONARY_NAME}"

    @property
    def encoded(self) -> str:
        """Path to the encoded documents, stored as term ids in text order."""
        return f"{self.root}/{ENCODED_NAME}"

    @property
    def bags(self) -> str:
        """Path to the bags of words, stored as flattened (term id, count) pairs."""
        return f"{self.root}/{BAGS_NAME}"

    @property
    def rejected(self) -> str:
        """Path to the lineage of records rejected for a missing or invalid id."""
        return f"{self.root}/docs-without-id"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame that reads the written files."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_split_by_condition(
    df: DataFrame, condition: Column, true_path: str, false_path: str
) -> None:
    """Split ``df`` by ``condition`` into two Parquet tables in a single pass."""
    spark = df.sparkSession
    fs = Files(df.sparkSession)
    if existing_paths := list(filter(fs.exists, (true_path, false_path))):
        raise FileExistsError(existing_paths[0])
    staging = f"{true_path.rpartition('/')[0]}/_split-{uuid.uuid4().hex[:8]}"
    df.withColumn("_side", condition).write.partitionBy("_side").parquet(staging)
    for partition_value, path in (("true", true_path), ("false", false_path)):
        if fs.exists(f"{staging}/_side={partition_value}"):
            fs.move(f"{staging}/_side={partition_value}", path)
            fs.mark_complete(path)
        else:
            spark.createDataFrame([], df.schema).limit(0).write.parquet(path)


def write_lines(df: DataFrame, path: str) -> None:
    """Write rows in their current order as UTF-8 TSV, without quoting or a header."""
    line = concat_ws("\t", *df.columns)
    has_delimiter = concat_ws("", *df.columns).rlike("[\t\n]")
    error = raise_error(concat(lit("A field holds a tab or a line feed: "), line))
    df.select(when(has_delimiter, error).otherwise(line)).write.text(path, lineSep="\n")


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read text files or directories into a ``line`` column."""
    return spark.read.text(list(paths), lineSep="\n").select(col("value").alias("line"))


def write_dictionary(
    vocabulary: DataFrame, path: str, in_id_order: bool = False
) -> None:
    """Write ``term_id TAB term TAB df`` lines ordered by id; ``in_id_order`` skips the sort."""
    entries = vocabulary.select("term_id", "term", "df")
    write_lines(entries if in_id_order else entries.orderBy("term_id"), path)


def write_encoded(encoded: DataFrame, path: str) -> DataFrame:
    """Write encoded documents, replacing null arrays with empty ones, and read them back."""
    return write_table(encoded.withColumn("term_ids", empty_if_null("term_ids")), path)


def read_encoded(spark: SparkSession, *paths: str) -> DataFrame:
    """Read encoded documents from Parquet."""
    return spark.read.schema(ENCODED_SCHEMA).parquet(*paths)


def write_bags(bags: DataFrame, path: str) -> DataFrame:
    """Write bags of words, replacing null arrays with empty ones, and read them back."""
    return write_table(bags.withColumn("pairs", empty_if_null("pairs")), path)


def read_bags(spark: SparkSession, *paths: str) -> DataFrame:
    """Read all bags of words in ``paths``, with the lineage used to order bags with the same id.

    Stored lineage is preserved. Where it is missing, it defaults to the source file's directory,
    name and row index, so files with the same name in different directories remain distinct.
    """
    lineage_cols = {
        "folder": coalesce("folder", when(isnull("file_name"), source_folder())),
        "file_name": coalesce("file_name", source_file_name()),
        "row_no": coalesce("row_no", "_metadata.row_index"),
    }
    return spark.read.schema(BAG_SCHEMA).parquet(*paths).withColumns(lineage_cols)
