"""Resolve redirect pages to their target articles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from termloom.scaling.lookup import Lookup
from termloom.scaling.workspace import materialize_as_table


def resolve_redirects(pages: DataFrame) -> DataFrame:
    """Follow each page's ``target`` title (empty for articles) to the end of its redirect chain.

    Expects one row per ``doc_id``, with its ``title``. Adds ``status`` (article, resolved, broken
    or loop), the ``article_id`` reached in ``n_hops``, and ``n_redirects``, the number of redirects
    that resolve to the page. A duplicate title resolves to its lowest id. Each iteration doubles
    the hops covered (pointer jumping), so a chain of length n takes O(log n) iterations.
    """
    is_article = col("target") == ""
    min_id_page = F.min(struct("doc_id", is_article.alias("is_article"))).alias("page")
    pages_by_title = pages.groupBy(col("title").alias("target")).agg(min_id_page)
    status = when(col("page").isNull(), "broken").when(
        col("page.is_article"), "resolved"
    )
    first_hops = Lookup(pages_by_title, "target").join(
        pages.filter(~is_article), "left"
    )
    chains = _follow_chains(
        first_hops.select("doc_id", "page.doc_id", lit(1).cast("long"), status).toDF(
            "doc_id", "reached", "n_hops", "status"
        )
    )
    is_resolved = col("status") == "resolved"
    redirect_counts = (
        chains.filter(is_resolved).groupBy(col("reached").alias("doc_id")).count()
    )
    return (
        pages.join(chains, "doc_id", "left")
        .join(redirect_counts, "doc_id", "left")
        .select(
            "doc_id",
            "title",
            coalesce(when(is_article, "article"), "status", lit("loop")).alias(
                "status"
            ),
            when(is_article, col("doc_id"))
            .when(is_resolved, col("reached"))
            .alias("article_id"),
            when(is_article, 0)
            .when(is_resolved, col("n_hops").cast("int"))
            .alias("n_hops"),
            coalesce("count", lit(0)).alias("n_redirects"),
        )
    )


def _follow_chains(chains: DataFrame) -> DataFrame:
    """Extend unresolved chains by self-join until none remain or their count stops decreasing."""
    n_unresolved = None
    while True:
        chains = materialize_as_table(chains)
        unresolved = chains.filter(isnull("status"))
        prev_n_unresolved = n_unresolved
        if (n_unresolved := unresolved.count()) in (0, prev_n_unresolved):
            return chains
        next_hops = Lookup(chains.toDF("reached", "end", "more", "ending"), "reached")
        extended = next_hops.join(unresolved).selectExpr(
            "doc_id", "end", "n_hops + more", "ending"
        )
        chains = chains.dropna(subset="status").union(extended)
