"""Category membership, overlap and hierarchy for parsed pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    greatest,
    lit,
    nullif,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    stack,
    struct,
    substr,
    when,
)

from termloom.functions.markup import CATEGORY_PREFIX, category_name, category_names
from termloom.scaling.lookup import Lookup
from termloom.scaling.workspace import materialize, materialize_with_aggregates

# For pages with many categories, pairs are generated in slices of this many left-side categories.
PAIR_STRIP = 64
# Path doubling continues only while the self-join produces at most this many rows per path.
DOUBLING_FAN_OUT = 4


def explode_category_links(pages: DataFrame, *keys: str) -> DataFrame:
    """Return ``(keys, pos, link, category)`` for every category link, including duplicates."""
    links = pages.select(*keys, posexplode_outer("categories").alias("pos", "link"))
    return links.filter(col("pos").isNotNull()).withColumn(
        "category", category_name("link")
    )


def category_sizes(pages: DataFrame) -> DataFrame:
    """Count records, distinct pages and distinct non-empty authors per category."""
    members = pages.withColumn("category", explode(category_names("record")))
    return members.groupBy("category").agg(
        count("*").alias("n_records"),
        count_distinct("doc_id").alias("n_pages"),
        count_distinct(nullif("author", lit(""))).alias("n_authors"),
    )


def category_overlap(pages: DataFrame) -> DataFrame:
    """Compute the shared record count and Jaccard index for each pair of overlapping categories.

    Pairs are generated from each page's category list, avoiding a self-join on category members.
    Identical lists are pre-aggregated, and long lists are split across tasks to limit skew.
    """
    lists = pages.select(sort_array(category_names("record")).alias("names"))
    starts = sequence(lit(1), greatest(size("names"), lit(1)), lit(PAIR_STRIP))
    slice_counts = materialize(
        lists.select("names", explode(starts).alias("strip"))
        .groupBy("names", "strip")
        .count()
    )
    left = slice_counts.select(
        "*",
        posexplode(F.slice("names", col("strip"), PAIR_STRIP)).alias("i", "category_a"),
    )
    right_names = F.slice("names", col("strip") + col("i") + 1, size("names"))
    pairs = (
        left.select("category_a", explode(right_names).alias("category_b"), "count")
        .groupBy("category_a", "category_b")
        .agg(F.sum("count").alias("n_records"))
    )
    sizes = left.groupBy(col("category_a").alias("category")).agg(
        F.sum("count").alias("size")
    )
    pairs_with_sizes = Lookup(sizes, "category").join_pairs(pairs)
    union_size = col("size_a") + col("size_b") - col("n_records")
    jaccard = (col("n_records") / union_size).alias("jaccard")
    return pairs_with_sizes.select("category_a", "category_b", "n_records", jaccard)


def parent_links(pages: DataFrame) -> DataFrame:
    """Return the distinct ``(category, parent)`` links declared by category pages."""
    name = substr("title", lit(len(CATEGORY_PREFIX) + 1))
    return (
        pages.filter(col("record").contains(f"<title>{CATEGORY_PREFIX}"))
        .filter(col("title").startswith(CATEGORY_PREFIX) & (name != ""))
        .select(
            name.alias("category"), explode(category_names("record")).alias("parent")
        )
        .filter(col("category") != col("parent"))
        .distinct()
    )


def find_ancestors(links: DataFrame, excluded: Lookup | None = None) -> DataFrame:
    """Return the transitive closure as ``(category, ancestor, distance)``. Cycles are supported.

    Each iteration extends only the frontier of longest known paths. While the join fan-out is low,
    the frontier is joined to all known paths, doubling the depth per iteration. In a dense
    hierarchy the stride stops growing, and paths to an ``excluded`` ancestor are pruned from the
    frontier. Excluded ancestors never appear in the result.
    """
    edges = links.select(
        "category", col("parent").alias("ancestor"), lit(1).alias("distance")
    )
    closure, stats = materialize_with_aggregates(edges, longest=F.max("distance"))
    step_paths = closure
    stride = 1
    depth = 1
    doubling = True

    def drop_excluded(paths: DataFrame) -> DataFrame:
        return (
            excluded.join(paths, "left_anti").select(paths.columns)
            if excluded
            else paths
        )

    while stats["longest"] == depth:
        frontier = closure.filter(col("distance") == depth)
        doubling = doubling and (
            depth <= 2 or _fan_out(closure, depth) <= DOUBLING_FAN_OUT
        )
        if doubling:
            step_paths, stride = closure, depth
        else:
            frontier = drop_excluded(frontier)
        extended = (
            Lookup(frontier.withColumnRenamed("category", "via"), "via")
            .join(step_paths.toDF("category", "via", "first_part"))
            .filter(col("category") != col("ancestor"))
            .groupBy("category", "ancestor")
            .agg(F.min(col("first_part") + col("distance")).alias("distance"))
            .join(closure, ["category", "ancestor"], "left_anti")
        )
        new_paths, stats = materialize_with_aggregates(
            extended, longest=F.max("distance")
        )
        closure = closure.unionByName(new_paths)
        depth = depth + stride
    return drop_excluded(closure)


def top_categories(pages: DataFrame, key: str = "record_id") -> DataFrame:
    """Return each page's nearest root category, its ``distance``, and the reachable root count.

    A root (top-level) category has no parent. Ties are broken by ascending name.
    """
    links = materialize(parent_links(pages))
    non_roots = Lookup(
        links.select(col("category").alias("ancestor")).distinct(), "ancestor"
    )
    # Marker rows distinguish categories that only lead into a cycle from root categories.
    markers = non_roots.table.select(col("ancestor").alias("category"))
    roots = find_ancestors(links, excluded=non_roots).unionByName(
        markers, allowMissingColumns=True
    )
    root_lookup = Lookup(roots.withColumn("has_parent", lit(True)), "category")

    members = pages.select(
        key, explode_outer(category_names("record")).alias("category")
    )
    root = when(col("has_parent"), col("ancestor")).otherwise(col("category"))
    reachable_roots = (
        root_lookup.join(members, "left")
        .groupBy(key, root.alias("top_category"))
        .agg(F.min(coalesce("distance", lit(0))).alias("distance"))
    )
    nearest = F.min(
        when(col("top_category").isNotNull(), struct("distance", "top_category"))
    )
    return (
        reachable_roots.groupBy(key)
        .agg(nearest.alias("nearest"), count("top_category").alias("n_top_categories"))
        .select(key, "nearest.top_category", "nearest.distance", "n_top_categories")
    )


def _fan_out(paths: DataFrame, depth: int) -> float:
    """Return the average rows per path that joining the frontier to all paths would produce."""
    endpoints = stack(lit(2), "ancestor", lit(True), "category", lit(False))
    n_incoming = count_if("arrives").cast("double")
    n_outgoing = count_if(~col("arrives") & (col("distance") == depth))
    node_counts = (
        paths.select("distance", endpoints.alias("via", "arrives"))
        .groupBy("via")
        .agg(n_incoming.alias("n_paths"), (n_incoming * n_outgoing).alias("n_joined"))
    )
    return node_counts.agg(F.sum("n_joined") / F.sum("n_paths")).first()[0]
