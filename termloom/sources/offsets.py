"""Read tag-delimited records with their byte offsets in a single pass within the JVM.

Spark's text reader discards the offset that Hadoop's TextInputFormat reports for each line, so this
reader uses TextInputFormat directly, with the start tag as the record delimiter.
"""

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    input_file_name,
    lit,
    octet_length,
    substr,
    substring_index,
    when,
)

from termloom.sources.dump import validate_tags, extract_record
from termloom.sources.names import (
    Paths,
    parse_paths,
    source_file_name,
    source_folder,
    source_offset,
)
from termloom.sources.outline import SegmentIndex

INPUT_CONFIG_PREFIX = "mapreduce.input.fileinputformat"
SPLITTABLE_COMPRESSION = ".bz2"


def read_records_with_offsets(
    spark: SparkSession, path: Paths, start_tag: str, end_tag: str
) -> DataFrame:
    """Read ``(folder, file_name, start_offset, end_offset, record)``, delimited as in ``dump``.

    Offsets count uncompressed bytes up to the start tag and through the end tag. Nothing is
    materialized or shuffled. Invalid UTF-8 bytes decode to U+FFFD, which shifts only the end offset
    of the record that contains them.

    A task that starts in the middle of a bzip2 file cannot know its uncompressed offset, so if the
    input includes such a file, an initial pass builds a ``SegmentIndex``.
    """
    segments = _pieces(spark, path, start_tag, end_tag)
    records = segments.filter(~col("is_head") & col("piece").contains(end_tag))
    start = col("offset") - len(start_tag.encode())
    return records.withColumn(
        "record", extract_record("piece", start_tag, end_tag)
    ).select(
        "folder",
        "file_name",
        start.alias("start_offset"),
        (start + octet_length("record")).alias("end_offset"),
        "record",
    )


def read_skipped_text(
    spark: SparkSession, path: Paths, start_tag: str, end_tag: str
) -> DataFrame:
    """Read the text outside records as ``(folder, file_name, start_offset, reason, text)``.

    ``unclosed``    a start tag and everything up to the next one or the end of the file
    ``unopened``    text with an end tag: a truncated record, or one whose start tag has attributes
    ``between``     anything else, such as a header, a comment or whitespace

    These spans and the records together cover each file, and neither needs a shuffle. The first
    span starts at 0 but omits any byte order mark. A start tag that ends a file is not reported.
    """
    segment = col("piece")
    is_first = col("is_head")
    is_unclosed = ~is_first & ~segment.contains(end_tag)
    consumed_bytes = octet_length(substring_index(segment, end_tag, 1)) + len(
        end_tag.encode()
    )
    shift = (
        when(is_first, 0)
        .when(is_unclosed, -len(start_tag.encode()))
        .otherwise(consumed_bytes)
    )
    remainder = substr(segment.cast("binary"), col("shift") + 1).cast("string")
    text = when(is_unclosed, concat(lit(start_tag), segment)).otherwise(remainder)
    reason = when(is_unclosed, "unclosed").when(
        col("text").contains(end_tag), "unopened"
    )
    return (
        _pieces(spark, path, start_tag, end_tag)
        .withColumn("shift", shift)
        .withColumns({"start_offset": col("offset") + col("shift"), "text": text})
        .withColumn("reason", reason.otherwise("between"))
        .filter(col("text") != "")
        .select("folder", "file_name", "start_offset", "reason", "text")
    )


def _pieces(
    spark: SparkSession, path: Paths, start_tag: str, end_tag: str
) -> DataFrame:
    """Read each segment as ``piece`` with its ``offset``; ``is_head`` flags the first in a file."""
    validate_tags(start_tag, end_tag)
    files = spark.read.text(parse_paths(path)).inputFiles()
    if not files or any(file.endswith(SPLITTABLE_COMPRESSION) for file in files):
        return SegmentIndex(spark, path, start_tag, end_tag).reread_pieces()
    source = col("source")
    return _read_segments_with_offsets(spark, files, start_tag).select(
        source_folder(source).alias("folder"),
        source_file_name(source).alias("file_name"),
        (source_offset(source) + col("offset")).alias("offset"),
        (col("offset") == 0).alias("is_head"),
        "piece",
    )


def _read_segments_with_offsets(
    spark: SparkSession, uris: list[str], delimiter: str
) -> DataFrame:
    """Read each delimited segment as ``piece``, with its ``offset`` and ``source`` path."""
    jvm = spark.sparkContext._jvm
    session = spark._jsparkSession
    hadoop = jvm.org.apache.hadoop
    python_api = jvm.org.apache.spark.api.python
    input_format = hadoop.mapreduce.lib.input.TextInputFormat
    split_bytes = str(session.sessionState().conf().filesMaxPartitionBytes())
    globs = (re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri)) for uri in uris)
    input_paths = ",".join(re.sub(r"[\\,]", r"\\\g<0>", glob) for glob in globs)
    hadoop_conf = session.sessionState().newHadoopConf()
    hadoop_conf.set("textinputformat.record.delimiter", delimiter)
    hadoop_conf.set(f"{INPUT_CONFIG_PREFIX}.inputdir", input_paths)
    hadoop_conf.set(f"{INPUT_CONFIG_PREFIX}.split.minsize", split_bytes)
    hadoop_conf.set(f"{INPUT_CONFIG_PREFIX}.split.maxsize", split_bytes)
    classes = (
        cls._java_lang_class
        for cls in (input_format, hadoop.io.LongWritable, hadoop.io.Text)
    )
    lines = spark.sparkContext._jsc.newAPIHadoopRDD(hadoop_conf, *classes)
    # PySpark's Hadoop readers use the same converter, but pickle the rows and lose the source file.
    converter = python_api.WritableToJavaConverter(None)
    pairs = python_api.PythonHadoopUtil.convertRDD(lines.rdd(), converter, converter)
    encoders = jvm.org.apache.spark.sql.Encoders
    rows = session.createDataset(
        pairs, encoders.tuple(encoders.LONG(), encoders.STRING())
    )
    segments = DataFrame(rows.toDF(), spark).toDF("offset", "piece")
    return segments.withColumn("source", input_file_name())
