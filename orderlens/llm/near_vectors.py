"""Groups of near-duplicate embeddings by a tiled, early-stopping comparison.

Vectors are turned onto their principal axes, so that the first dimensions carry
most of every product. Vectors with equal labels are dealt into tiles, and every
two tiles of a label are compared in a task of their own. Products are summed
over the leading dimensions first; what the rest can still add is bounded by the
product of the two vectors' remaining norms. Pairs that cannot reach the threshold
any more are dropped before the next dimensions. What is left is confirmed on the
given vectors in double precision.

Equal vectors are compared once and counted with their number, and a task returns
link counts and a spanning set of links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import connected_groups, read_table, stored

TILE = 2048
_STEP = 16


def near_duplicate_vectors(
    vectors: DataFrame, cosine: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """Link vectors with equal labels and a cosine of at least ``cosine``.

    Returns ``(vec_id, n_links, component_id, kept)``: the number of other vectors linked
    directly, the smallest id reachable over links, and whether the vector is that one.

    A vector that is null, empty or zero, or holds a null or a non-finite number, links with
    nothing; so does one with a null label or a null id (the latter has a null component and is kept). Vectors of different
    lengths never link. Ids are expected to be unique; rows that share one are one node, and its
    links are counted for each row. An empty table gives no rows.
    """
    if not 0 < cosine <= 1:
        raise ValueError("cosine must be above 0 and at most 1")
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("v"))
    bad = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("v") > 0) & ~bad & F.exists("v", lambda x: x != 0)
    valid = rows.where(usable).select("vec_id", "label", "v", F.sha2(F.to_json(F.struct("label", "v")), 256).alias("class"))
    classes = valid.groupBy("class").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    heads = valid.join(classes.select(F.col("first").alias("vec_id"), "class", "copies"), ["vec_id", "class"]).dropDuplicates(["vec_id", "class"])
    heads = stored(heads.select("vec_id", "label", "v", "copies", F.size("v").alias("size")), "vectors")

    axes = _principal_axes(heads)
    tiles = heads.groupBy("label", "size").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    dealt = heads.join(tiles, ["label", "size"]).withColumn("mine", F.pmod(F.xxhash64("vec_id"), "tiles").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    dealt = dealt.select("label", "size", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"), "mine", "vec_id", "v", "copies")
    found = stored(dealt.groupBy("label", "size", "i", "j").applyInArrow(lambda t: _compare(t, axes, cosine), "a long, b long, n long"), "vector-links")

    same = valid.join(classes, "class")
    links = found.where("b is not null").select("a", "b").union(same.where("vec_id <> first").select("vec_id", "first"))
    groups = connected_groups(links).withColumnRenamed("node", "vec_id")
    counts = found.groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("n"))
    counts = same.join(counts, "first", "left").groupBy("vec_id").agg(F.max(F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    component = F.coalesce("component", "vec_id")
    return rows.select("vec_id").join(counts, "vec_id", "left").join(groups, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def near_vectors_report(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def _principal_axes(heads: DataFrame) -> dict[int, np.ndarray]:
    """By vector length: an orthogonal basis, the directions of most weight first.

    Each task sums products of its vectors. The matrix rows of all tasks are added up, packed,
    before the driver gets them: one matrix of length x length numbers per vector length.
    """
    schema = "size int, i int, v binary"

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            size = batch["size"].to_numpy()
            for n in np.unique(size):
                x = _unit(np.array(batch["v"].filter(pa.array(size == n)).to_pylist()))
                total[n] = total.get(n, 0) + x.T @ x
        for n, m in total.items():
            yield pa.RecordBatch.from_arrays([pa.array([n] * n, pa.int32()), pa.array(range(n), pa.int32()), pa.array([row.tobytes() for row in m])], ["size", "i", "v"])

    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(v.as_buffer()) for v in rows["v"])
        return rows.slice(0, 1).set_column(2, "v", pa.array([total.tobytes()]))

    sums = heads.select("size", "v").mapInArrow(task, schema).groupBy("size", "i").applyInArrow(add, schema)
    matrices: dict[int, np.ndarray] = {}
    for size, i, row in sums.collect():
        matrices.setdefault(size, np.empty((size, size)))[i] = np.frombuffer(row)
    return {size: np.linalg.eigh(m)[1][:, ::-1] for size, m in matrices.items()}


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _compare(table: pa.Table, axes: dict[int, np.ndarray], cosine: float) -> pa.Table:
    """Link counts (``a, null, n``) and spanning links (``a, b, 0``) of one pair of tiles."""
    i, j, mine = table["i"][0].as_py(), table["j"][0].as_py(), table["mine"].to_numpy()
    ids, copies = table["vec_id"].to_numpy(), table["copies"].to_numpy()
    x = _unit(np.array(table["v"].to_pylist()))
    turned = x @ axes[x.shape[1]]
    # Norms of what is left after each step of leading dimensions.
    rest = np.sqrt(np.maximum(0, np.cumsum((turned ** 2)[:, ::-1], axis=1)[:, ::-1]))
    left, right = np.flatnonzero(mine == i), np.flatnonzero(mine == j)
    slack, width = cosine - 1e-9, x.shape[1]
    after = lambda rows, at: rest[rows, at] if at < width else np.zeros(len(rows))
    part = turned[left, :_STEP] @ turned[right, :_STEP].T
    a, b = np.nonzero(part + np.outer(after(left, _STEP), after(right, _STEP)) >= slack)
    part, a, b = part[a, b], left[a], right[b]
    if i == j:
        once = a < b
        part, a, b = part[once], a[once], b[once]
    for at in range(_STEP, width, _STEP):
        part = part + _products(turned[:, at:at + _STEP], a, b)
        near = part + after(a, at + _STEP) * after(b, at + _STEP) >= slack
        part, a, b = part[near], a[near], b[near]
    near = _products(x, a, b) >= cosine
    a, b = a[near], b[near]
    n = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    group = np.arange(len(ids))
    while True:
        low = np.minimum(group[a], group[b])
        new = group.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == group).all():
            break
        group = new
    counted, joined = np.flatnonzero(n), np.flatnonzero(group != np.arange(len(ids)))
    return pa.table({
        "a": pa.array(np.concatenate((ids[counted], ids[joined]))),
        "b": pa.array([None] * len(counted) + ids[group[joined]].tolist(), pa.int64()),
        "n": pa.array(np.concatenate((n[counted].astype(np.int64), np.zeros(len(joined), np.int64)))),
    })


def _products(x: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row products of many pairs, a bounded number at a time."""
    parts = [np.einsum("ij,ij->i", x[a[k:k + 100_000]], x[b[k:k + 100_000]]) for k in range(0, len(a), 100_000)]
    return np.concatenate(parts) if parts else np.zeros(0)
