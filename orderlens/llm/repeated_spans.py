"""Removal of passages that an earlier document already holds.

A passage counts as repeated when a string of ``length`` bytes starts in it that
also starts in a document with a smaller id. The suffixes of all texts are
ordered only through their first ``length`` bytes, by most-significant-digit
radix passes over hashed digits:

1. the window's smallest 25-byte gram (neighbouring windows share it, so a run
   of windows costs one key);
2. the run of neighbouring windows with the same gram;
3. the window itself.

After each pass, a group that no second text shares is dropped, and a group
whose members are equal throughout is settled; only groups that still differ go
to the next digit. What is left equal after the last digit is exactly the set of
repeated windows (digits are 64-bit hashes).

Texts are dealt into blocks of a few MB. A block sends each distinct digit once,
packed, so a passage that a third of all documents share costs one key per block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import block_count, read_table

BLOCK_BYTES = 2 << 20
_SLICE = 1 << 16  # window positions hashed at a time; the arrays stay in a core's cache
_ODD = [np.uint64(x) for x in (
    0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD, 0xA0761D6478BD642F,
)]
_KEYS = "bucket long, block long, keys binary, more binary, ids binary"
_MARKS = "block long, level int, keys binary, marks binary"


def remove_repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that starts in an earlier document.

    Returns ``(doc_id, n_bytes, n_removed, n_spans, spans, kept)``: ``spans`` lists
    the maximal removed runs as ``start, end`` byte offsets, ``kept`` is the
    remaining bytes (binary, since a cut may fall inside a character).

    Overlapping matches count; strings are judged on the input texts. A null text
    is an empty one. A text shorter than ``length`` is kept whole. Rows with a null
    id come after all others; rows that share an id never match each other. Other
    columns are ignored. An empty table gives an empty result.
    """
    if length < 32:
        raise ValueError("length must be at least 32 bytes")
    n = block_count(docs, text_col, BLOCK_BYTES)
    texts = docs.select(
        F.pmod(F.xxhash64(id_col), F.lit(n)).alias("block"), F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
    )
    by_block = texts.groupBy("block")
    grams = by_block.applyInArrow(lambda t: _send_grams(t, length, n), _KEYS)
    shared = grams.groupBy("bucket").applyInArrow(_shared_grams, _MARKS)
    runs = by_block.cogroup(shared.groupBy("block")).applyInArrow(lambda t, m: _send_runs(t, m, length, n), _KEYS)
    settled = runs.groupBy("bucket").applyInArrow(_settle_runs, _MARKS)
    windows = by_block.cogroup(settled.groupBy("block")).applyInArrow(lambda t, m: _send_windows(t, m, length, n), _KEYS)
    earlier = windows.groupBy("bucket").applyInArrow(_earlier_windows, _MARKS)
    marks = settled.union(earlier).groupBy("block")
    out = "doc_id long, n_bytes long, n_removed long, n_spans long, spans array<struct<start:long,end:long>>, kept binary"
    return by_block.cogroup(marks).applyInArrow(lambda t, m: _cut(t, m, length), out)


def repeated_spans_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated 50-byte passages cut from all documents, with a digest of what remains."""
    cut = remove_repeated_spans(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


# --- inside a task ---------------------------------------------------------------------


def _mix(a: np.ndarray, b: np.ndarray, i: int) -> np.ndarray:
    h = a * _ODD[i]
    h += b
    h ^= h >> np.uint64(29)
    return h


class _Block:
    """The texts of one block as one byte string, with the owner of each byte."""

    def __init__(self, table: pa.Table):
        table = table.combine_chunks().sort_by("doc_id") if table.num_rows else table
        ids = table["doc_id"].combine_chunks().fill_null(np.iinfo(np.int64).max)
        self.ids = ids.to_numpy(zero_copy_only=False)
        self.raw = table["doc_id"].to_pylist()
        texts = table["text"].to_pylist()
        self.ends = np.cumsum([len(x) for x in texts], dtype=np.int64) if texts else np.zeros(0, np.int64)
        self.starts = self.ends - [len(x) for x in texts]
        self.data = b"".join(texts)

    def runs(self, length: int):
        """Per slice: first windows of runs, their sizes, gram, run hash, owner's id, and window hashes with positions."""
        for at in range(0, max(0, len(self.data) - length + 1), _SLICE):
            part = np.frombuffer(self.data, np.uint8, min(_SLICE + length - 1, len(self.data) - at), at)
            gram, window = _hashes(part, length)
            doc = self._owner(at, len(window))
            inside = np.ones(len(window), bool)
            for e in self.ends[(self.ends > at) & (self.ends < at + len(window) + length)]:
                inside[max(0, e - at - length + 1):max(0, e - at)] = False
            new = np.empty(len(window), bool)
            new[0] = True
            new[1:] = (gram[1:] != gram[:-1]) | (inside[1:] != inside[:-1])
            cuts = self.starts[(self.starts > at) & (self.starts < at + len(window))] - at
            new[cuts] = True
            first = np.flatnonzero(new)
            size = np.diff(np.append(first, len(window)))
            total = np.add.reduceat(window, first)
            ok = inside[first]
            first, size, total = first[ok], size[ok], total[ok]
            run = _mix(total, window[first], 1)
            yield at, first, size, gram[first] * _ODD[2], run * _ODD[3], self.ids[doc[first]], window

    def _owner(self, at: int, n: int) -> np.ndarray:
        inner = self.ends[(self.ends > at) & (self.ends < at + n)] - at
        steps = np.zeros(n, np.int32)
        np.add.at(steps, inner, 1)
        return np.cumsum(steps, dtype=np.int32) + np.int32(np.searchsorted(self.ends, at, side="right"))


def _hashes(part: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Smallest gram and full hash of every window of ``length`` bytes."""
    h = part.astype(np.uint64)
    h *= _ODD[5]
    h ^= h >> np.uint64(31)
    size, grams = 1, None
    while size * 2 <= length:
        h = _mix(h[:-size], h[size:], size.bit_length() % 5)
        size *= 2
        if size == 16:
            grams = _mix(h[:-9], h[9:], 4)
    rest = length - size
    window = _mix(h[:len(h) - rest], h[rest:], 0) if rest else h
    low, width, span = grams, 1, length - 25 + 1
    while width * 2 <= span:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    if width < span:
        low = np.minimum(low[:len(low) - (span - width)], low[span - width:])
    return low, window


def _first_ids(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, the place of their first row, and the smallest id of each."""
    order = np.argsort(keys, kind="stable")
    sorted_keys = keys[order]
    first = np.flatnonzero(np.append(True, sorted_keys[1:] != sorted_keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    low = np.minimum.reduceat(ids[order], first) if len(keys) else ids
    return sorted_keys[first], order[first], low


def _packed(block: int, n: int, keys: np.ndarray, more: np.ndarray | None = None, ids: np.ndarray | None = None) -> pa.Table:
    """One row per bucket of keys that are in ascending order."""
    bucket = ((keys >> np.uint64(32)) * np.uint64(n)) >> np.uint64(32)
    first = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(keys) else np.zeros(0, np.int64)
    cut = list(zip(first, np.append(first[1:], len(keys)), strict=True))
    part = lambda x: [None if x is None else _planes(x[a:b]) for a, b in cut]
    return pa.table({
        "bucket": pa.array(bucket[first].astype(np.int64)), "block": pa.array([block] * len(cut), pa.int64()),
        "keys": pa.array(part(keys), pa.binary()), "more": pa.array(part(more), pa.binary()), "ids": pa.array(part(ids), pa.binary()),
    })


def _planes(x: np.ndarray) -> bytes:
    """Values byte plane by byte plane: leading bytes of sorted keys and of ids then compress well."""
    return x.view(np.uint8).reshape(len(x), -1).T.tobytes()


def _column(table: pa.Table, name: str, kind) -> np.ndarray:
    size = np.dtype(kind).itemsize
    parts = [np.frombuffer(x, np.uint8).reshape(size, -1).T for x in table[name].to_pylist()]
    return np.ascontiguousarray(np.concatenate(parts)).view(kind)[:, 0] if parts else np.zeros(0, kind)


def _marks(table: pa.Table, level: int, keys: np.ndarray, marks: np.ndarray) -> pa.Table:
    """Marked keys, back to the blocks they came from."""
    ends = np.cumsum([len(x) // 8 for x in table["keys"].to_pylist()])
    rows = []
    for block, a, b in zip(table["block"].to_pylist(), np.append(0, ends[:-1]), ends, strict=True):
        hit = np.flatnonzero(marks[a:b])
        if len(hit):
            rows.append((block, level, _planes(keys[a:b][hit]), _planes(marks[a:b][hit])))
    kinds = (pa.int64(), pa.int32(), pa.binary(), pa.binary())
    return pa.table({c: pa.array([r[i] for r in rows], k) for i, (c, k) in enumerate(zip(("block", "level", "keys", "marks"), kinds, strict=True))})


def _block_id(table: pa.Table) -> int:
    return table["block"][0].as_py() if table.num_rows else 0


def _send_grams(table: pa.Table, length: int, n: int) -> pa.Table:
    # A gram that only one document of the block holds still goes out once; one that several hold goes out twice.
    keys, ids = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for _, _, _, gram, _, doc, _ in _Block(table).runs(length):
        keys.append(gram)
        ids.append(doc)
    keys, ids = np.concatenate(keys), np.concatenate(ids)
    distinct, _, low = _first_ids(keys, ids)
    high = -_first_ids(keys, -ids)[2]
    return _packed(_block_id(table), n, distinct, (high > low).astype(np.uint8))


def _shared_grams(table: pa.Table) -> pa.Table:
    keys, several = _column(table, "keys", np.uint64), _column(table, "more", np.uint8)
    _, place, count = np.unique(keys, return_inverse=True, return_counts=True)
    shared = count[place] > 1
    return _marks(table, 1, keys, (shared | (several > 0)).astype(np.uint8))


def _send_runs(table: pa.Table, marks: pa.Table, length: int, n: int) -> pa.Table:
    shared = np.sort(_column(marks, "keys", np.uint64))
    grams, runs, ids = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for _, _, _, gram, run, doc, _ in _Block(table).runs(length) if len(shared) else ():
        hit = _among(gram, shared)
        grams.append(gram[hit])
        runs.append(run[hit])
        ids.append(doc[hit])
    grams, runs, ids = map(np.concatenate, (grams, runs, ids))
    distinct, place, low = _first_ids(runs, ids)
    order = np.argsort(grams[place], kind="stable")
    return _packed(_block_id(table), n, grams[place][order], distinct[order], low[order])


def _settle_runs(table: pa.Table) -> pa.Table:
    """Mark 1: an earlier document has the whole run. Mark 2: the gram also has other runs."""
    grams, runs, ids = _column(table, "keys", np.uint64), _column(table, "more", np.uint64), _column(table, "ids", np.int64)
    distinct, place, low = _first_ids(runs, ids)
    _, gram_of, several = np.unique(grams[place], return_inverse=True, return_counts=True)
    at = np.searchsorted(distinct, runs)
    marks = (low[at] < ids) * 1 + (several[gram_of][at] > 1) * 2
    return _marks(table, 2, runs, marks.astype(np.uint8))


def _among(keys: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    if not len(sorted_keys):
        return np.zeros(len(keys), bool)
    return sorted_keys[np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)] == keys


def _open_windows(block: _Block, marks: pa.Table, length: int):
    """Split runs into settled ones (all windows repeated) and windows that still need their own digit."""
    level = np.array(marks["level"].to_pylist(), np.int32)
    two = marks.filter(pa.array(level == 2))
    runs, mark = _column(two, "keys", np.uint64), _column(two, "marks", np.uint8)
    order = np.argsort(runs, kind="stable")
    runs, mark = runs[order], mark[order]
    settled, first, windows, ids = [], [], [], []
    if len(runs) or len(block.ids) > 1:
        parts = []
        for at, start, size, _, run, doc, window in block.runs(length):
            parts.append((at + start, size, run, doc))
            if len(runs):
                place = np.minimum(np.searchsorted(runs, run), len(runs) - 1)
                known = np.where(runs[place] == run, mark[place], 0)
            else:
                known = np.zeros(len(run), np.uint8)
            settled.append(known & 1 > 0)
            ask = np.flatnonzero(known == 2)
            each = _spread(start[ask], size[ask])
            first.append(at + each)
            windows.append(window[each] * _ODD[4])
            ids.append(np.repeat(doc[ask], size[ask]))
        if parts:
            start, size, run, doc = (np.concatenate(x) for x in zip(*parts, strict=True))
            distinct, _, low = _first_ids(run, doc)
            late = low[np.searchsorted(distinct, run)] < doc
            done = np.concatenate(settled) | late
            join = lambda x, kind: np.concatenate(x) if x else np.zeros(0, kind)
            return _spread(start[done], size[done]), join(first, np.int64), join(windows, np.uint64), join(ids, np.int64)
    none = np.zeros(0, np.int64)
    return none, none, none.astype(np.uint64), none


def _spread(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All positions of runs given by start and size."""
    ends = np.cumsum(size)
    return np.repeat(start - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)


def _send_windows(table: pa.Table, marks: pa.Table, length: int, n: int) -> pa.Table:
    _, _, windows, ids = _open_windows(_Block(table), marks, length)
    distinct, _, low = _first_ids(windows, ids)
    return _packed(_block_id(table), n, distinct, None, low)


def _earlier_windows(table: pa.Table) -> pa.Table:
    keys, ids = _column(table, "keys", np.uint64), _column(table, "ids", np.int64)
    distinct, _, low = _first_ids(keys, ids)
    return _marks(table, 3, keys, (low[np.searchsorted(distinct, keys)] < ids).astype(np.uint8))


def _cut(table: pa.Table, marks: pa.Table, length: int) -> pa.Table:
    block = _Block(table)
    done, first, windows, ids = _open_windows(block, marks, length)
    three = marks.filter(pa.array(np.array(marks["level"].to_pylist(), np.int32) == 3))
    hit = _among(windows, np.sort(_column(three, "keys", np.uint64)))
    if len(windows):
        distinct, _, low = _first_ids(windows, ids)
        hit |= low[np.searchsorted(distinct, windows)] < ids
    begun = np.zeros(len(block.data), np.int32)
    begun[done] = 1
    begun[first[hit]] = 1
    begun = np.cumsum(begun, dtype=np.int32)
    gone = begun > 0
    gone[length:] = begun[length:] > begun[:-length]
    data = np.frombuffer(block.data, np.uint8)
    rows = []
    for doc, a, b in zip(block.raw, block.starts, block.ends, strict=True):
        cut = gone[a:b]
        edge = np.flatnonzero(np.diff(np.concatenate(([0], cut.view(np.int8), [0]))))
        spans = [{"start": int(s), "end": int(e)} for s, e in edge.reshape(-1, 2)]
        rows.append((doc, int(b - a), int(cut.sum()), len(spans), spans, data[a:b][~cut].tobytes()))
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    kinds = {"doc_id": pa.int64(), "n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "spans": span, "kept": pa.binary()}
    return pa.table({c: pa.array([r[i] for r in rows], k) for i, (c, k) in enumerate(kinds.items())})
