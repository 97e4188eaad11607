"""Removal of word passages that an earlier document already holds.

A passage counts as repeated when a window of ``length`` words starts in it that also
starts in a document with a smaller id. Most windows occur once, so repeated ones are found
in two passes:

1. Every document adds its windows to a count-min sketch. Neighbouring windows share a
   mark, the smallest hash of the word runs inside them, and the sketch counts in how
   many documents a mark occurs. Each task sums its own documents before the sketches are
   merged. Counts in a sketch are never too small, so a window whose estimate is one
   document is certainly not repeated.
2. Only windows that may be repeated are grouped, by hashes of all their words. First
   whole runs of neighbouring windows, so that a copied text costs one row per run. Where
   a mark has different runs, the windows of each different run are grouped one by one.

The sketch grows with the corpus and is stored by cell, so no task ever holds it whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import read_table, stored
from orderlens.llm.near_text import _WordHashes

#: Rows of the sketch, and its cells per mark in each row. With these, about one mark in twenty passes by chance.
SKETCH_ROWS = 2
CELLS_PER_MARK = 4
_GRAM = 16  # words in the runs that marks are chosen from
_LAST = np.iinfo(np.int64).max
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """Cut every word covered by a window of ``length`` words that starts in an earlier document.

    Returns ``(doc_id, n_words, n_removed, kept)``, where ``kept`` has the remaining words joined by
    one blank. Words are whatever stands between ASCII white space, compared exactly. Windows are
    judged on the input texts, and overlapping ones count.

    A null text has no words. A text of fewer than ``length`` words is kept whole. Rows with a null id
    come after all others; rows that share an id never match each other. Other columns are ignored.
    An empty table gives no rows.
    """
    if length < 2 * _GRAM:
        raise ValueError(f"length must be at least {2 * _GRAM} words")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST)).alias("doc"), F.col(text_col).alias("text"))
    texts = rows.select("doc", "text").where("text is not null")
    marks = stored(texts.mapInArrow(lambda b: _marks(b, length), "doc long, marks array<long>"), "passage-marks")
    asked = _often(marks).groupBy("doc").agg(F.collect_set("mark").alias("marks"))

    # Whole runs: the first document of each, and the marks that have several runs.
    open_ = texts.join(asked.hint("merge"), "doc")
    runs = stored(open_.mapInArrow(lambda b: _runs_of(b, length), "doc long, mark long, run long"), "passage-runs")
    first = runs.groupBy("mark", "run").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
    first = stored(first, "first-runs")
    mixed = first.groupBy("mark").agg(F.count("*").alias("runs")).where("runs > 1").select("mark")

    # Single windows, from one document per run: an earlier holder of a window is always among them.
    split = first.join(mixed, "mark").groupBy(F.col("first").alias("doc")).agg(F.collect_list("run").alias("runs"))
    open_ = texts.join(split.hint("merge"), "doc")
    windows = stored(open_.mapInArrow(lambda b: _windows_of(b, length), "doc long, mark long, window long"), "passage-windows")
    early = windows.groupBy("mark", "window").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
    early = stored(early.where("first < last").select("mark", "window", "first"), "first-windows")

    known = runs.join(first.where("first < last").select("mark", "run", "first"), ["mark", "run"]).where("first < doc")
    late = windows.join(early, ["mark", "window"]).where("first < doc")
    gone = known.select("doc", "run", F.lit(None).cast("long").alias("window")).union(late.select("doc", F.lit(None).cast("long"), "window"))
    gone = gone.groupBy("doc").agg(F.collect_set("run").alias("runs"), F.collect_set("window").alias("windows"))
    cut = rows.join(gone.hint("merge"), "doc", "left").select("doc_id", "text", "runs", "windows")
    return cut.mapInArrow(lambda b: _cut(b, length), "doc_id long, n_words long, n_removed long, kept string")


def repeated_passages_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages of 50 words cut from all documents, with a digest of what remains."""
    cut = remove_repeated_passages(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def _often(marks: DataFrame) -> DataFrame:
    """``(doc, mark)`` of the marks that several documents hold by the sketch's estimate."""
    width = max(1, CELLS_PER_MARK * (marks.agg(F.sum(F.size("marks"))).first()[0] or 0))
    each = marks.select("doc", F.explode("marks").alias("mark"))
    cell = lambda row: (F.pmod(F.xxhash64("mark", F.lit(row)), F.lit(width)) * SKETCH_ROWS + row).alias("cell")
    cells = each.select(F.explode(F.array(*[cell(i) for i in range(SKETCH_ROWS)])).alias("cell"))
    full = stored(cells.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1").select("cell"), "sketch")
    # The estimate is the least of a mark's cells: it passes if every one of them counts several documents.
    for row in range(SKETCH_ROWS):
        each = each.select("doc", "mark", cell(row)).join(full.where(F.col("cell") % SKETCH_ROWS == row).hint("merge"), "cell", "left_semi")
    return each.select("doc", "mark")


# --- inside a task ---------------------------------------------------------------------


def _mixed(a: np.ndarray, b: np.ndarray, i: int) -> np.ndarray:
    h = a * _MIX[i % len(_MIX)]
    h += b
    h ^= h >> np.uint64(29)
    return h


def _runs(hashes: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Start, size, mark and hash of each run of windows with the same mark, and the hash of every window."""
    none = np.zeros(0, np.uint64)
    if len(hashes) < length:
        return none.view(np.int64), none.view(np.int64), none, none, none
    h, size, grams = hashes, 1, hashes
    while 2 * size <= length:
        h = _mixed(h[:-size], h[size:], size.bit_length())
        size *= 2
        grams = h if size == _GRAM else grams
    windows = _mixed(h[:len(h) - length + size], h[length - size:], 0)
    span, width, marks = length - _GRAM + 1, 1, grams
    while 2 * width <= span:
        marks = np.minimum(marks[:-width], marks[width:])
        width *= 2
    marks = np.minimum(marks[:len(marks) - span + width], marks[span - width:])
    start = np.flatnonzero(np.append(True, marks[1:] != marks[:-1]))
    sizes = np.diff(np.append(start, len(windows)))
    return start, sizes, marks[start], _mixed(np.add.reduceat(windows, start), windows[start], 1), windows


def _each(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Batches with the runs of each of their texts."""
    words = _WordHashes()
    for batch in batches:
        out = []
        for text in batch["text"]:
            parts = text.as_py().encode("utf-8", "replace").split()
            out.append(_runs(np.fromiter(map(words.__getitem__, parts), np.uint64, len(parts)), length))
        yield batch, out


def _rows(ids: pa.Array, columns: dict[str, list[np.ndarray]]) -> pa.RecordBatch:
    """One row per value, with the id of the text it comes from."""
    sizes = [len(x) for x in next(iter(columns.values()))]
    flat = [pa.array(np.concatenate([np.zeros(0, np.uint64), *x]).view(np.int64)) for x in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array(np.repeat(ids.to_numpy(), sizes)), *flat], ["doc", *columns])


def _marks(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch, texts in _each(batches, length):
        marks = [np.unique(mark).view(np.int64) for _, _, mark, _, _ in texts]
        yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(marks, pa.list_(pa.int64()))], ["doc", "marks"])


def _among(values: np.ndarray, asked: pa.Scalar) -> np.ndarray:
    return np.isin(values.view(np.int64), asked.values.to_numpy() if asked.is_valid else [])


def _runs_of(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch, texts in _each(batches, length):
        marks, runs = [], []
        for (_, _, mark, run, _), asked in zip(texts, batch["marks"], strict=True):
            run, at = np.unique(run, return_index=True)
            hit = _among(mark[at], asked)
            marks.append(mark[at][hit])
            runs.append(run[hit])
        yield _rows(batch["doc"], {"mark": marks, "run": runs})


def _windows_of(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch, texts in _each(batches, length):
        marks, windows = [], []
        for (_, size, mark, run, window), asked in zip(texts, batch["runs"], strict=True):
            hit = np.repeat(_among(run, asked), size)
            window, at = np.unique(window[hit], return_index=True)
            marks.append(np.repeat(mark, size)[hit][at])
            windows.append(window)
        yield _rows(batch["doc"], {"mark": marks, "window": windows})


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    words = _WordHashes()
    for batch in batches:
        sizes, removed, kept = [], [], []
        for text, runs, windows in zip(batch["text"], batch["runs"], batch["windows"], strict=True):
            parts = (text.as_py() or "").encode("utf-8", "replace").split()
            sizes.append(len(parts))
            if runs.is_valid:
                _, size, _, run, window = _runs(np.fromiter(map(words.__getitem__, parts), np.uint64, len(parts)), length)
                hit = np.repeat(_among(run, runs), size) | _among(window, windows)
                # A word goes if one of the windows that reach it does.
                ends = np.cumsum(np.concatenate(([0], hit, np.zeros(length - 1, bool))))
                left = ends[1:] == ends[np.maximum(np.arange(len(parts)) + 1 - length, 0)]
                parts = [parts[i] for i in np.flatnonzero(left)]
            removed.append(sizes[-1] - len(parts))
            kept.append(b" ".join(parts).decode())
        columns = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept"])
