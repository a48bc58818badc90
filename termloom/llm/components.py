"""Connected components of a distributed graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from termloom.scaling.workspace import materialize_as_table


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for ``(a, b)`` edges, labeled by the smallest reachable node.

    Nodes that are their own label are omitted. Each iteration relabels every node with its
    smallest neighbor and contracts the graph. When node ids are hashes, and so randomly ordered,
    a long chain converges in a logarithmic number of iterations. Skew from high-degree nodes is
    limited to partial aggregates and to joins that adaptive query execution splits.
    """
    edges, parent_tables = _simple(raw_edges), []
    while not edges.isEmpty():
        parents = materialize_as_table(
            edges.groupBy("a").agg(F.min("b")).toDF("node", "component")
        )
        parent_tables.append(parents)
        edges = _simple(relabel(relabel(edges, "a", parents), "b", parents))
    labels = parent_tables.pop() if parent_tables else edges.toDF("node", "component")
    for earlier in reversed(parent_tables):
        labels = materialize_as_table(compose_labels(earlier, labels))
    return labels


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their component labels."""
    joined = df.join(labels.toDF(column, "_component"), column, "left")
    return joined.withColumn(column, coalesce("_component", column)).select(*df.columns)


def compose_labels(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Compose two label mappings, merging the components of ``earlier`` according to ``later``."""
    combined = relabel(earlier, "component", later).union(later)
    return combined.groupBy("node").agg(F.min("component").alias("component"))


def _simple(edges: DataFrame) -> DataFrame:
    """Materialize the deduplicated edges, oriented so that ``a > b`` and without self-loops."""
    endpoints = greatest("a", "b").alias("a"), least("a", "b").alias("b")
    return materialize_as_table(
        edges.filter(col("a") != col("b")).select(*endpoints).distinct()
    )
