"""Shared test assertions, data builders and query plan helpers."""

from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termloom.scaling.workspace import BROADCAST_LIMIT_CONFIG_KEY
from termloom.sources.tables import SCHEMAS, table_path


def run_sql(data_dir, statement):
    """Run a DuckDB statement against the tables in a data directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return pa.table(connection.sql(statement))


def assert_same_rows(actual, expected):
    """Assert that Arrow tables match in schema and rows, in any order, with a float tolerance."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert len(actual) == len(expected)
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for actual_row, expected_row in zip(
        actual.select(exact_cols).to_pylist(), expected.select(exact_cols).to_pylist()
    ):
        assert actual_row == expected_row
    for name in float_cols:
        assert actual[name].is_null().equals(expected[name].is_null())
        np.testing.assert_allclose(
            actual[name], expected[name], rtol=1e-9, atol=1e-12, err_msg=name
        )


def make_arrow_table(rows, schema):
    """Build an Arrow table from tuples and a Spark DDL schema string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark, rows, schema):
    """Build a DataFrame from tuples, given a DDL schema string or the name of an input table."""
    return spark.createDataFrame(make_arrow_table(rows, SCHEMAS.get(schema, schema)))


def collect_sorted(df, *columns):
    """Collect a DataFrame, or the given columns, as tuples sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    rows = map(tuple, selected_df.collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_text_output(output_dir):
    """Concatenate the part files of a text output in filename order."""
    return b"".join(
        part.read_bytes() for part in sorted(Path(output_dir).glob("part-*"))
    ).decode()


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_files_read(df):
    """Execute a DataFrame and count the files scanned after pruning."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": False}):
        plan = df.select("*")._jdf.queryExecution().executedPlan()
        plan.executeCollect()
    leaves = plan.collectLeaves()
    leaf_metrics = (leaves.apply(i).metrics() for i in range(leaves.size()))
    return sum(
        m.apply("numFiles").value() for m in leaf_metrics if m.contains("numFiles")
    )


def count_shuffled_rows(df):
    """Execute a DataFrame and count the shuffle records written by its own physical plan."""

    def sum_shuffle_records(node):
        metrics = node.metrics()
        children = node.children()
        records_written = metrics.get("shuffleRecordsWritten")
        child_total = sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )
        return child_total + (
            records_written.get().value() if records_written.isDefined() else 0
        )

    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": False}):
        plan = df.select("*")._jdf.queryExecution().executedPlan()
        plan.executeCollect()
    return sum_shuffle_records(plan)


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def simulate_large_data(spark, broadcast_bytes=100):
    """Force large-data code paths on small inputs: limited broadcasts and multiple partitions."""
    return settings(
        spark,
        {
            BROADCAST_LIMIT_CONFIG_KEY: broadcast_bytes,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 2,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 25,
        },
    )


def page(
    doc_id, text="", title="Title", timestamp="2012-01-04T08:00:00Z", author="editor"
):
    """Build a synthetic XML page record."""
    return (
        f"<page>\n<title>{title}</title>\n<id>{doc_id}</id>\n<revision>\n"
        f"<timestamp>{timestamp}</timestamp>\n<contributor><username>{author}</username>"
        f'</contributor>\n<text xml:space="preserve">{text}</text>\n</revision>\n</page>'
    )
