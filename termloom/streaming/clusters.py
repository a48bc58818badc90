"""Streaming cluster assignment for pages, and incremental clustering of bags of words."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, explode, isnull, lit, struct
from pyspark.sql.streaming import StreamingQuery

from termloom.functions.bags import to_cells
from termloom.learning.centroids import Centroids, update_centroids, assign
from termloom.learning.sparse import safe_reciprocal
from termloom.learning.vectors import SparseVectors
from termloom.operators import matrix
from termloom.operators.weighting import TfIdf
from termloom.scaling.lookup import Lookup
from termloom.scaling.workspace import run_concurrently, materialize
from termloom.sources.versioned import AppendOnlyTable, UpsertTable
from termloom.streaming.features import (
    encode_updates_as_bags,
    read_deduplicated_updates,
    get_latest_bags,
)
from termloom.streaming.inbox import LandingZone

MEMBER_SCHEMA = (
    "doc_id bigint, file_name string, row_no bigint, cluster_id bigint, added bigint, "
    "vector struct<term_ids: array<int>, weights: array<double>>"
)


class ClusterAssigner:
    """Append the nearest cluster for each page update, using fixed weighting and centroids."""

    def __init__(
        self, ids: Lookup, weighting: TfIdf, centroids: Centroids, output: str
    ):
        schema = "update_id bigint, doc_id bigint, cluster_id bigint, similarity double"
        self.table = AppendOnlyTable(
            ids.table.sparkSession, f"{output}/assignments", schema
        )
        self.ids = ids
        self.weighting = weighting
        self.centroids = centroids
        self.output = output

    def start(self, landing_zone: LandingZone) -> StreamingQuery:
        """Start streaming page updates from the landing zone."""
        return landing_zone.start_batches(
            read_deduplicated_updates(landing_zone), self._append, self.output
        )

    def _append(self, updates: DataFrame, batch: int) -> None:
        bags = encode_updates_as_bags(updates, self.ids)
        matrix_rows = bags.select(
            "update_id", "doc_id", to_cells("pairs").alias("cells")
        )
        vectors = SparseVectors(self.weighting.weigh(matrix_rows).drop("tfs", "dfs"))
        self.table.write(assign(vectors, self.centroids), batch)


class ClusterTracker:
    """Update centroids from incoming bags by mini-batch spherical k-means, saving them each batch.

    Each document counts once: a newer bag retracts the previous version's contribution to the
    document frequencies and to its centroid, and a stale bag that arrives late is ignored. Bags are
    weighted by the running frequencies. An initial centroid counts as one document. Before each
    batch, a centroid's ``mass`` is multiplied by ``decay``; values below 1 downweight old documents.
    """

    def __init__(self, start: Centroids, output: str, decay: float = 1.0):
        spark = start.matrix.spark
        schema = "cluster_id bigint, term_id int, weight double, mass double"
        self.history = AppendOnlyTable(spark, f"{output}/centroids", schema)
        self.frequencies = AppendOnlyTable(
            spark, f"{output}/frequencies", "term_id int, df bigint"
        )
        self._members = UpsertTable(spark, f"{output}/members", MEMBER_SCHEMA, "doc_id")
        self._start = start
        self.output = output
        self.decay = decay

    def start(self, landing_zone: LandingZone) -> StreamingQuery:
        """Start streaming stored bags from the landing zone."""
        return landing_zone.start_batches(
            landing_zone.rows("stored_bags"), self._follow, self.output
        )

    def current(self, before: int | None = None) -> tuple[Centroids, np.ndarray]:
        """Return the last saved centroids and their masses."""
        if self.history.last_batch(before) < 0:
            scales = safe_reciprocal(self._start.matrix.lengths())
            normalized = Centroids(
                self._start.clusters, self._start.matrix.scaled(scales)
            )
            return normalized, np.ones(len(scales))
        saved = self.history.read_last(before)
        centroids = Centroids.of_cells(saved)
        return centroids, centroids.clusters.figures(
            saved.filter(isnull("term_id")), "mass"
        )

    def _follow(self, bags: DataFrame, batch: int) -> None:
        if self.history.has(batch):
            return
        existing = self._members.read(before=batch, near=bags)
        latest = (
            get_latest_bags(bags, existing)
            .withColumn("cells", to_cells("pairs"))
            .drop("pairs")
        )
        incoming = materialize(matrix.positive(latest))
        replaced = materialize(
            existing.join(incoming.select("doc_id"), "doc_id", "left_semi")
        )
        vectors, (centroids, masses) = run_concurrently(
            bags.sparkSession,
            lambda: self._weigh(incoming, replaced, batch),
            lambda: self.current(before=batch),
        )
        assignments = assign(vectors, centroids).drop("similarity")
        members = materialize(assignments.withColumn("added", lit(batch).cast("long")))
        retractions = replaced.withColumn(
            "mass", -F.pow(self.decay, batch - col("added"))
        )
        deltas = members.withColumn("mass", lit(1.0)).unionByName(retractions)
        deltas = deltas.dropna(subset="cluster_id").select(
            "cluster_id", "mass", "vector.*"
        )
        (centroids, masses), _ = run_concurrently(
            bags.sparkSession,
            lambda: update_centroids(
                vectors.with_table(deltas), centroids, masses * self.decay
            ),
            lambda: self._members.write(members, batch),
        )
        masses_df = centroids.clusters.side_table(mass=masses)
        self.history.write(centroids.cells().join(masses_df, "cluster_id"), batch)

    def _weigh(
        self, incoming: DataFrame, replaced: DataFrame, batch: int
    ) -> SparseVectors:
        """Update the running document frequencies and return TF-IDF vectors for ``incoming``.

        The frequency row with a null ``term_id`` holds the total document count.
        """

        def get_frequency_deltas(
            documents: DataFrame, term_ids_col: str, sign: int
        ) -> DataFrame:
            terms = explode(array_append(term_ids_col, lit(None).cast("int")))
            return documents.select(terms.alias("term_id"), lit(sign).alias("df"))

        deltas = get_frequency_deltas(incoming, "cells.term_id", 1).union(
            get_frequency_deltas(replaced, "vector.term_ids", -1)
        )
        by_term = deltas.unionByName(self.frequencies.read_last(before=batch)).groupBy(
            "term_id"
        )
        doc_freqs = Lookup(by_term.agg(F.sum("df").alias("df")), "term_id")
        self.frequencies.write(doc_freqs.table.filter(col("df") > 0), batch)
        n_documents = doc_freqs.table.agg(F.max("df")).first()[0] or 0
        weighted = TfIdf(n_documents, doc_freqs).weigh(incoming).drop("tfs", "dfs")
        vector = struct("term_ids", "weights")
        return SparseVectors(
            weighted.withColumn("vector", vector), doc_freqs.size.n_rows
        )
