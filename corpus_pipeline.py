"""Pipeline that turns raw documents into balanced shards of training data.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the table directory, and processes
the full output of the previous stage. All stages except the last preserve their input columns.
Null and empty texts, null and duplicate ids and empty tables are handled as each operator describes.
"""

from pyspark.sql import DataFrame, SparkSession

from termloom.llm.decontamination import drop_contaminated
from termloom.llm.mixing import Mixture
from termloom.llm.near_duplicates import drop_near_duplicates
from termloom.llm.queries import N_SHARDS, read
from termloom.llm.resharding import reshard
from termloom.llm.shards import Shards
from termloom.llm.toxicity import ToxicityModel
from termloom.scaling.workspace import (
    limit_arrow_batch_size,
    materialize_as_table,
    make_temp_path,
    repartition_small_scan,
)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a predicted toxicity probability of at least 0.5.

    Null and empty texts carry no toxicity signal, long texts are not truncated, and duplicate rows
    get the same result.
    """
    limit_arrow_batch_size(spark)
    docs = repartition_small_scan(docs)
    return ToxicityModel.fit(docs, read(spark, sf_dir, "labels")).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep a single row, with the smallest id, from each group of near-duplicates.

    Null texts and texts without words are never grouped. Long texts use all of their shingles.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(repartition_small_scan(docs))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Null and empty texts never match, long texts are searched in full, and duplicate rows get the
    same result.
    """
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 60% of the tokens, flattening the source, language and learned topic distributions.

    A null source or language is treated as its own category. Null and empty texts have no tokens,
    long texts are counted in full, and duplicate rows are sampled together.
    """
    limit_arrow_batch_size(spark)
    return Mixture.fit(docs).sample(docs)


def write_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows to 24 shards of equal byte size; read them back with ``shard`` and ``slot``.

    These two columns replace any with the same name in the result, but not in the files. A row with
    null or empty text is sized by its id, long texts are never split, and identical texts share a
    shard if they fit.
    """
    input_shards = Shards.adopt(docs, N_SHARDS)
    return reshard(
        input_shards, [1] * N_SHARDS, make_temp_path(spark, "shards")
    ).shards.read()


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("sharding", write_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing each result as Parquet in the shared directory."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs
