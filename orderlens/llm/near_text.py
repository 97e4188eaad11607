"""Groups of near-duplicate texts by a forest of sorted MinHash signatures.

1. Each text becomes its set of distinct five-word shingles; texts with equal
   sets are one class, and only the smallest id of a class goes on.
2. A class gets one signature per tree. All signatures of a tree are sorted
   across the cluster. Texts that share a long prefix stand side by side, so a
   link from each row to the one before it, where their common prefix is long
   enough, joins all of them at one link a row. How long it must be adapts to
   the region: the more rows share a prefix, the more of it must agree.
3. Linked texts form candidate groups. Within each, the full shingle sets are
   compared, starting from texts already linked, until no text outside the
   linked ones is left to compare. A group too large for one task is compared
   in tiles, and tiles whose texts are already connected never meet.

Signatures only propose; every reported link has been confirmed on full sets.
For two texts with similarity 0.85, 32 trees miss the pair with a chance of
about 4 in 100,000 in the most crowded regions and far less elsewhere. A lower
threshold gets more trees, so that a pair at the threshold is missed no more often:
56 trees for 0.8.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import connected_groups, read_table, stored

#: Trees for a similarity of 0.85 or more, and the length of their signatures.
TREES, DEPTH = 32, 8
#: Rows that share a prefix, and the prefix length that then counts.
DEPTH_BY_CROWD = ((0, 5), (64, 6), (512, 8))
TILE_BYTES = 8 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)
_WORDS = 5


def near_duplicates(docs: DataFrame, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group texts whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Returns ``(doc_id, n_shingles, component_id, kept)``: ``component_id`` is the
    smallest id reachable over links, ``kept`` marks that document.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case. A text of fewer than five words has its whole word sequence as its one
    shingle. A null text, or one without words, is linked with nothing. Rows that
    share an id are one node. A row with a null id stands alone: its component is
    null and it is kept. Other columns are ignored; an empty table gives no rows.
    """
    trees = tree_count(percent)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    signed = stored(rows.mapInArrow(lambda b: _sign(b, trees), "doc_id long, n_shingles long, class binary, signature binary"), "signatures")
    known = signed.where("doc_id is not null and n_shingles > 0")
    classes = known.groupBy("class").agg(F.min("doc_id").alias("first"))
    same = known.select("class", "doc_id").join(classes, "class").where("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    heads = known.join(classes.select(F.col("first").alias("doc_id")).distinct(), "doc_id", "left_semi")
    groups = connected_groups(_neighbours(heads, trees))
    links = same.union(_confirmed(rows.where("doc_id is not null"), groups, percent))
    found = connected_groups(links).withColumnRenamed("node", "doc_id")
    out = signed.select("doc_id", "n_shingles").join(found, "doc_id", "left")
    component = F.coalesce("component", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def near_duplicates_report(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read_table(spark, folder, "documents"))


def tree_count(percent: int) -> int:
    """Trees that miss a pair with this similarity no more often than :data:`TREES` miss one with 85 percent."""
    if percent >= 85:
        return TREES
    return math.ceil(TREES * math.log1p(-(0.85 ** DEPTH)) / math.log1p(-((percent / 100) ** DEPTH)))


def _neighbours(heads: DataFrame, trees: int) -> DataFrame:
    """Links between neighbours in each tree's sorted order."""
    order = ["tree", "signature", "doc_id"]
    rows = heads.select("doc_id", "signature").mapInArrow(lambda b: _per_tree(b, trees), "tree int, signature binary, doc_id long")
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    found = stored(ranged.mapInArrow(_links, "a long, b long, tree int, signature binary, doc_id long"), "neighbours")
    # The first and last row of every task: neighbours across a border of the sort.
    ends = found.where("a is null").select(order)
    border = ends.groupBy("tree", F.substring("signature", 1, 2 * DEPTH_BY_CROWD[0][1]).alias("prefix")).agg(F.min("doc_id").alias("b"), F.collect_set("doc_id").alias("all"))
    return found.where("a is not null").select("a", "b").union(border.select(F.explode("all").alias("a"), "b")).where("a <> b")


def _confirmed(rows: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links inside candidate groups that hold on full shingle sets."""
    groups = groups.withColumnRenamed("node", "doc_id")
    rows = rows.withColumn("bytes", F.octet_length("text"))
    sizes = stored(rows.select("doc_id", "bytes").join(groups, "doc_id").groupBy("component").agg(F.sum("bytes").alias("n")), "group-sizes")
    total, largest = (x or 0 for x in sizes.agg(F.sum("n"), F.max("n")).first())
    # A merge join at every size: the group table grows with the corpus, so it is never broadcast.
    members = rows.join(groups.hint("merge"), "doc_id").join(sizes, "component")
    if largest > TILE_BYTES:
        members = stored(members, "candidates")
    buckets = max(1, 4 * total // TILE_BYTES)
    links = _compared(members.where(F.col("n") <= TILE_BYTES), F.pmod(F.xxhash64("component"), F.lit(buckets)), percent)
    return links.union(_confirmed_large(members.where(F.col("n") > TILE_BYTES).drop("n"), percent)) if largest > TILE_BYTES else links


def _confirmed_large(members: DataFrame, percent: int) -> DataFrame:
    """Links inside groups beyond one tile, without comparing texts that are known to be connected.

    Each tile is compared within itself, which leaves one leader for all texts it connects. Leaders are
    dealt anew and compared as long as that halves their number. Then only tiles from different connected
    parts meet. So a group of near copies is read about once, however large it is; only texts that stay
    apart from the rest of their group meet all of it.
    """
    leaders, left, links = members, members.count(), None
    while True:
        tiles = leaders.groupBy("component").agg(_tiles(F.sum("bytes")).alias("tiles"))
        task = F.xxhash64("component", F.pmod(F.xxhash64("doc_id"), "tiles"))
        found = stored(_compared(leaders.join(tiles, "component"), task, percent), "tile-links")
        links = found if links is None else links.union(found)
        joined = found.count()
        if 2 * joined < left or left <= 1:
            break
        left -= joined
        leaders = members.join(links.select(F.col("b").alias("doc_id")), "doc_id", "left_anti")

    parts = connected_groups(links).select(F.col("node").alias("doc_id"), F.col("component").alias("part"))
    members = members.join(parts, "doc_id", "left").withColumn("part", F.coalesce("part", "doc_id"))
    # A part beyond one tile has tiles of its own; the others of its group share some.
    sizes = members.groupBy("component", "part").agg(F.sum("bytes").alias("n"))
    own = F.col("n") > TILE_BYTES
    split = sizes.groupBy("component").agg(F.count("*").alias("parts"), F.sum(F.when(~own, F.col("n"))).alias("rest")).where("parts > 1")
    spread = sizes.join(split, "component").select("component", "part", F.when(own, F.col("part")).alias("only"), _tiles(F.when(own, F.col("n")).otherwise(F.col("rest"))).alias("tiles"))
    place = F.when(F.col("only").isNull(), F.xxhash64("part")).otherwise(F.xxhash64("doc_id"))
    dealt = members.join(spread, ["component", "part"]).withColumn("tile", F.xxhash64("component", "only", F.pmod(place, "tiles")))
    tiles = stored(dealt.select("component", "tile", "only").distinct(), "tiles")
    others = tiles.select("component", F.col("tile").alias("other"), F.col("only").alias("other_only"))
    meet = tiles.join(others, "component").where(F.coalesce(F.col("only") != F.col("other_only"), F.lit(True)))
    meet = meet.select("tile", F.xxhash64(F.least("tile", "other"), F.greatest("tile", "other")).alias("pair"))
    return links.union(_compared(dealt.join(meet, "tile"), F.col("pair"), percent))


def _tiles(size: Column) -> Column:
    return F.greatest(F.ceil(size / TILE_BYTES), F.lit(1)).cast("int")


def _compared(members: DataFrame, task: Column, percent: int) -> DataFrame:
    """Links ``(a, b)`` found in each task: every text ``b`` that its leader ``a`` is connected to."""
    dealt = members.select(task.alias("task"), "component", "doc_id", "text")
    return dealt.groupBy("task").applyInArrow(lambda t: _compare(t, percent), "a long, b long")


# --- inside a task ---------------------------------------------------------------------


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = h = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        return h


def shingles(text: str | None, words: dict[bytes, int]) -> np.ndarray:
    """Sorted distinct hashes of a text's five-word shingles."""
    parts = (text or "").encode("utf-8", "replace").lower().split()
    if not parts:
        return np.zeros(0, np.uint64)
    h = np.fromiter(map(words.__getitem__, parts), np.uint64, len(parts))
    n = min(_WORDS, len(h))
    out = h[:len(h) - n + 1] + np.uint64(n)
    for i in range(1, n):
        out *= _MIX
        out ^= out >> np.uint64(32)
        out += h[i:len(h) - n + 1 + i]
    out *= _MIX
    return np.unique(out ^ (out >> np.uint64(29)))


def _sign(batches: Iterator[pa.RecordBatch], trees: int) -> Iterator[pa.RecordBatch]:
    words, rng = _WordHashes(), np.random.default_rng(7)
    factors = rng.integers(1 << 62, size=(trees * DEPTH, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for batch in batches:
        sizes, classes, signatures = [], [], []
        for text in batch["text"]:
            s = shingles(text.as_py(), words)
            low = np.full(trees * DEPTH, np.iinfo(np.uint64).max)
            for at in range(0, len(s), 256):
                low = np.minimum(low, (factors * s[at:at + 256]).min(axis=1))
            sizes.append(len(s))
            classes.append(blake2b(s.tobytes(), digest_size=16).digest())
            signatures.append(((low * _MIX) >> np.uint64(48)).astype(">u2").tobytes())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(classes, pa.binary()), pa.array(signatures, pa.binary())], ["doc_id", "n_shingles", "class", "signature"])


def _per_tree(batches: Iterator[pa.RecordBatch], trees: int) -> Iterator[pa.RecordBatch]:
    width = 2 * DEPTH
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            cut = [s[i:i + width] for s in part["signature"].to_pylist() for i in range(0, trees * width, width)]
            tree = np.tile(np.arange(trees, dtype=np.int32), part.num_rows)
            ids = np.repeat(part["doc_id"].to_numpy(), trees)
            yield pa.RecordBatch.from_arrays([pa.array(tree), pa.array(cut, pa.binary()), pa.array(ids)], ["tree", "signature", "doc_id"])


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each row to the one before it when enough of their signatures agrees."""
    kinds = {"a": pa.int64(), "b": pa.int64(), "tree": pa.int32(), "signature": pa.binary(), "doc_id": pa.int64()}
    make = lambda *columns: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True)], list(kinds))
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        trees, signatures, ids = batch["tree"].to_pylist(), batch["signature"].to_pylist(), batch["doc_id"].to_pylist()
        if last is None:
            yield make([None], [None], trees[:1], signatures[:1], ids[:1])
        else:
            trees, signatures, ids = [last[0], *trees], [last[1], *signatures], [last[2], *ids]
        last = trees[-1], signatures[-1], ids[-1]
        rows = np.frombuffer(b"".join(signatures), np.uint16).reshape(-1, DEPTH)
        tree, doc = np.array(trees), np.array(ids)
        common = np.cumprod(rows[1:] == rows[:-1], axis=1).sum(axis=1) * (tree[1:] == tree[:-1])
        linked = np.zeros(len(common), bool)
        for crowd, depth in DEPTH_BY_CROWD:
            # Rows of this region: neighbours that share the least prefix without a break.
            region = np.cumsum(np.append(True, common < DEPTH_BY_CROWD[0][1]))
            size = np.bincount(region)[region][1:]
            linked = np.where(size > crowd, common >= depth, linked)
        n = int(linked.sum())
        yield make(doc[1:][linked], doc[:-1][linked], [None] * n, [None] * n, [None] * n)
    if last:
        yield make([None], [None], *([x] for x in last))


def _compare(table: pa.Table, percent: int) -> pa.Table:
    """Connected texts of each candidate group, each linked to the leader that the search began with."""
    words, groups = _WordHashes(), {}
    for group, doc, text in zip(table["component"].to_pylist(), table["doc_id"].to_pylist(), table["text"], strict=True):
        groups.setdefault(group, {})[doc] = shingles(text.as_py(), words)
    links = []
    for members in groups.values():
        ids, sets = np.array(list(members)), list(members.values())
        sizes = np.array([len(s) for s in sets])
        owner, values = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
        left, reached = np.ones(len(sets), bool), []
        while left.any():
            if reached:
                at = reached.pop()
            else:
                leader = at = int(np.flatnonzero(left)[0])
                left[at] = False
            open_ = left[owner]
            owner, values = owner[open_], values[open_]
            if not len(values) or not sizes[at]:
                continue
            own = sets[at]
            hit = own[np.minimum(np.searchsorted(own, values), len(own) - 1)] == values
            shared = np.bincount(owner[hit], minlength=len(sets))
            near = np.flatnonzero(left & (shared > 0) & (100 * shared >= percent * (sizes + sizes[at] - shared)))
            left[near] = False
            reached += near.tolist()
            links += [(int(ids[leader]), int(ids[i])) for i in near]
    return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([x for _, x in links], pa.int64())})
