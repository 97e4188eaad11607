"""Clusters of embeddings around centroids, in exact whole numbers.

Vectors are turned into whole numbers first, so that distances, ties and means do not
depend on the order in which tasks add them up.

Each round builds a vantage-point tree over the centroids and sends it to all tasks. A
node holds one centroid, and its children hold the centroids nearer to and farther from
it. A vector walks the tree best first: it always takes the open node with the smallest
possible distance, and stops when no open node can be as near as the best centroid found.
Equal distances stay open, so that a tie goes to the centroid with the smaller number.
All vectors of a batch walk together, grouped by the node that they visit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import read_table, stored

#: Largest whole number of a component: squared distances then fit 64 bits for up to 128 components.
LIMIT = 1 << 27


def cluster_vectors(
    vectors: DataFrame, clusters: int = 16, rounds: int = 3, length: int = 64, scale: float = 64, seed: int = 1, id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """Assign vectors to the nearest of ``clusters`` centroids after ``rounds`` rounds of k-means.

    Components become ``floor(scale * x)``. The first centroids are the vectors whose
    ``<seed>:<id>`` has the smallest SHA-256. Each round moves a centroid to the mean of its vectors,
    rounded down; one without vectors stays. Returns ``(vec_id, cluster, distance, centroid)``: the
    number of the nearest centroid (the smaller one on ties), the squared distance and the centroid.

    Left out are vectors that are null, have another length, or hold a null or a number that is not
    finite. Components beyond :data:`LIMIT` count as that. Rows that share an id are vectors of their
    own. With fewer vectors than clusters, each starts a cluster. An empty table gives no rows.
    """
    if clusters < 1 or not 0 < length <= 128:
        raise ValueError("clusters must be positive and length at most 128")
    v = F.col(vector_col).cast("array<double>")
    usable = (F.size(v) == length) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(v, lambda x: F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), F.floor(F.greatest(F.lit(-2.0 * LIMIT), F.least(F.lit(2.0 * LIMIT), x * scale))))).cast("int"))
    rows = stored(vectors.where(usable).select(F.col(id_col).alias("vec_id"), whole.alias("v")), "whole-vectors")
    start = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    centroids = np.array([r.v for r in rows.orderBy(start, "v").limit(clusters).collect()], np.int64).reshape(-1, length)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _means(rows, centroids)
    tree = VantageTree(centroids)
    return rows.mapInArrow(lambda b: _assign(b, tree), "vec_id long, cluster int, distance long, centroid array<long>")


def clusters_report(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings in 16 clusters, with the summed distances of each cluster and of all."""
    found = stored(cluster_vectors(read_table(spark, folder, "embeddings")), "clusters")
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))  # one row per cluster
    total = sums.agg(F.sum("cluster_inertia")).scalar()
    digest = F.sha2(F.array_join("centroid", ","), 256)
    return found.join(F.broadcast(sums), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", total.alias("inertia"), digest.alias("centroid_sha256"))


def _means(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids moved to the means of their vectors. Only their counts and sums reach the driver."""
    tree, (n, length) = VantageTree(centroids), centroids.shape

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n, length + 1), np.int64)  # the last column counts
        for batch in batches:
            v = _matrix(batch["v"], length)
            np.add.at(sums, tree.nearest(v)[0], np.column_stack((v, np.ones(len(v), np.int64))))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["cell", "total"])

    cells = rows.mapInArrow(task, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total")).collect()
    sums = np.array([total for _, total in sorted(map(tuple, cells))], np.int64).reshape(n, length + 1)
    held = sums[:, -1] > 0
    return np.where(held[:, None], sums[:, :-1] // np.maximum(sums[:, -1:], 1), centroids)


def _assign(batches: Iterator[pa.RecordBatch], tree: VantageTree) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cluster, distance = tree.nearest(_matrix(batch["v"], tree.points.shape[1]))
        centroid = pa.array(list(tree.points), pa.list_(pa.int64())).take(pa.array(cluster)) if len(cluster) else pa.array([], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(cluster, pa.int32()), pa.array(distance), centroid], ["vec_id", "cluster", "distance", "centroid"])


def _matrix(column: pa.Array, length: int) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64).reshape(-1, length)


class VantageTree:
    """Exact nearest neighbours among a few points with whole-number components."""

    def __init__(self, points: np.ndarray):
        self.points = points
        #: Per node: its point, and for both children their node with the least and largest distance from the point.
        self.nodes: list[tuple[int, list[tuple[int, float, float]]]] = []
        if len(points):
            self._build(np.arange(len(points)))

    def _build(self, members: np.ndarray) -> int:
        at, point, rest = len(self.nodes), members[0], members[1:]
        self.nodes.append((int(point), []))
        far = np.sqrt(((self.points[rest] - self.points[point]) ** 2).sum(axis=1))
        order = np.argsort(far, kind="stable")
        for part in np.split(order, [(len(order) + 1) // 2]):
            if len(part):
                self.nodes[at][1].append((self._build(rest[part]), far[part].min(), far[part].max()))
        return at

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each vector's nearest point; the smaller number on ties."""
        n = len(vectors)
        best, distance = np.full(n, len(self.points)), np.full(n, np.iinfo(np.int64).max)
        # Least possible distance of each open node; infinite for nodes that are closed or not reached yet.
        bound = np.full((n, len(self.nodes)), np.inf)
        bound[:, :1] = 0
        live = np.arange(n)
        while len(live):
            node = bound[live].argmin(axis=1)
            # Bounds are rounded, so the radius is a little wider than the best distance. Exact distances decide.
            radius = np.sqrt(distance[live].astype(float)) * (1 + 1e-9) + 1e-6
            open_ = bound[live, node] <= radius
            live, node = live[open_], node[open_]
            for at in np.unique(node):
                rows, (point, children) = live[node == at], self.nodes[at]
                exact = ((vectors[rows] - self.points[point]) ** 2).sum(axis=1)
                better = (exact < distance[rows]) | (exact == distance[rows]) & (point < best[rows])
                best[rows[better]], distance[rows[better]] = point, exact[better]
                away = np.sqrt(exact.astype(float))
                for child, low, high in children:
                    bound[rows, child] = np.maximum(bound[rows, at], np.maximum(low - away, away - high))
                bound[rows, at] = np.inf
        return best, distance
