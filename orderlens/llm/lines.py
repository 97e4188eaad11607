"""Removal of lines that a document shares with an earlier one.

Documents are paired through lines they share: each line of a document points to
the earliest document that holds the same line. Short lines count together with their
neighbours, so that copies of lists, verse or code are found too. A pair is then aligned by
patience diff: lines that occur once in both documents and keep their order are
fixed points, and the gaps between them are aligned in the same way. A gap without
such lines is aligned by its longest common subsequence. Aligned blocks are deleted
from the later document.

Lines that are left although an earlier document holds them, say because the order
differs, are tried again with the next earlier holders, until none has a new partner.
Only what the partners before have left of the document is aligned. Each pass tries twice
as many holders as the one before, so that a line repeated a thousand times takes ten passes.
A document only gets so far if each partner deletes a line, so the number of pairs stays
below twice the number of lines, however many documents share one.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.common import read_table, stored

#: Lines must have this many characters to pair documents; a shorter one is common by chance and counts with those after it.
RARE_CHARS = 20
#: Size of the largest table that an alignment keeps whole, in bits.
TABLE_BITS = 1 << 26


def drop_shared_lines(docs: DataFrame, rare_chars: int = RARE_CHARS) -> DataFrame:
    """Delete from each document the lines aligned with an earlier document.

    Returns all rows and columns of ``docs`` with the remaining lines in ``text``, plus
    ``removed_lines`` (their numbers from 0, or null) as the last column. Lines end at a line feed
    and must be equal to the last character. "Earlier" means a smaller ``doc_id``. Null texts and
    rows with a null id stay as they are. Rows that share an id are not compared with each other;
    each loses what earlier documents hold, and one of their texts stands for the id when later
    documents are aligned. An empty table gives no rows.
    """
    split = F.split("text", "\n")
    hashes = F.transform(split, lambda x: F.when(F.trim(x) == "", F.lit(0)).otherwise(F.xxhash64(x)))
    copy = F.xxhash64("text").alias("copy")
    known = docs.where("doc_id is not null and text is not null").select("doc_id", copy, F.struct(hashes.alias("lines"), F.transform(split, F.char_length).alias("sizes")).alias("x"))
    own = ["doc_id", "copy"]
    lists = stored(known.groupBy(own).agg(F.min("x").alias("x")).select(*own, "x.*"), "line-hashes")
    heads = lists.groupBy("doc_id").agg(F.min("copy").alias("copy"))
    none, nobody = F.array().cast("array<int>"), F.array().cast("array<long>")
    keys = lambda rows: rows.mapInArrow(lambda b: _keys(b, rare_chars), "doc_id long, copy long, line long")
    each = stored(keys(lists.withColumn("gone", none)), "line-keys")
    holders = each.join(heads, own, "left_semi").select("doc_id", "line")
    last = each.groupBy("line").agg(F.max("doc_id").alias("last"))
    # Stored, so that both sides of each join are plain shuffles and Spark can split a line that very many documents hold.
    next_ = holders.groupBy("line").agg(F.min("doc_id").alias("first")).join(last, "line").where("first < last").select("line", "first")
    next_ = stored(next_, "shared-lines")
    holders = stored(holders.join(next_.select("line"), "line", "left_semi"), "line-holders")
    bases = lists.join(heads, own, "left_semi").select(F.col("doc_id").alias("first"), F.col("lines").alias("base"))
    left, open_, tries = lists.select("*", none.alias("gone"), nobody.alias("tried")), each, 1
    while True:
        pairs = open_.join(next_, "line").where("first < doc_id").select(*own, "first").distinct()
        pairs = stored(pairs.join(left.select(*own, "tried"), own).where(~F.array_contains("tried", F.col("first"))).drop("tried"), "line-pairs")
        if pairs.isEmpty():
            break
        asking = left.join(pairs.select(own), own, "left_semi").select(*own, F.lit(None).cast("long").alias("first"), "lines", "gone")
        dealt = asking.union(pairs.join(bases, "first").select(*own, "first", "base", none)).repartition(*own).sortWithinPartitions(*own, "first")
        new = dealt.mapInArrow(_align, "doc_id long, copy long, more array<int>, partners array<long>")
        gone = F.array_sort(F.concat("gone", F.coalesce("more", none))).alias("gone")
        left = left.join(new, own, "left").select(*own, "lines", "sizes", gone, F.concat("tried", F.coalesce("partners", nobody)).alias("tried"))
        left = stored(left, "lines-left")
        # All documents try the holders of a line in the same order, so one list of next holders a line is enough.
        open_ = stored(keys(left.where(F.size("tried") > 0)).join(next_.select("line").distinct(), "line", "left_semi"), "open-lines")
        tries *= 2
        passed = next_.groupBy("line").agg(F.max("first").alias("passed")).join(open_.select("line").distinct(), "line", "left_semi")
        later = holders.join(passed, "line").where("doc_id > passed").select("line", F.col("doc_id").alias("first"))
        place = F.row_number().over(Window.partitionBy("line").orderBy("first"))
        next_ = stored(later.withColumn("place", place).where(F.col("place") <= tries).drop("place"), "next-holders")
    flags = F.pandas_udf(lambda gone, n: pd.Series([_flags(g, k) for g, k in zip(gone, n, strict=True)]), "array<boolean>")
    gone = left.where(F.size("gone") > 0).select(*own, F.col("gone").alias("removed_lines"), flags("gone", F.size("lines")).alias("flags"))
    # The rows travel as one column, so that their own column names can't clash.
    rows = docs.drop("removed_lines").select(F.struct("*").alias("row"))
    joined = rows.join(gone, (F.col("row.doc_id") == F.col("doc_id")) & (F.xxhash64("row.text") == F.col("copy")), "left")
    kept = F.array_join(F.filter(F.split("row.text", "\n"), lambda x, i: ~F.col("flags")[i]), "\n")
    text = F.when(F.col("flags").isNull(), F.col("row.text")).otherwise(kept)
    return joined.select(F.col("row").withField("text", text).alias("row"), "removed_lines").select("row.*", "removed_lines")


def shared_lines_report(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines they share with earlier ones."""
    return drop_shared_lines(read_table(spark, folder, "documents"))


def _keys(batches: Iterator[pa.RecordBatch], rare_chars: int) -> Iterator[pa.RecordBatch]:
    """The runs of lines, still in each document at least in part, that can pair it with others."""
    for batch in batches:
        counts, keys = [], []
        for lines, sizes, gone in zip(*(batch[c].to_pylist() for c in ("lines", "sizes", "gone")), strict=True):
            gone, found = set(gone), set()
            for run in _runs([i for i, x in enumerate(lines) if x], sizes, rare_chars) if len(gone) < len(lines) else ():
                if not gone or not gone.issuperset(run):
                    found.add(lines[run[0]] if len(run) == 1 else hash(tuple([lines[i] for i in run])))
            counts.append(len(found))
            keys += found
        own = [pa.array(np.repeat(batch[c].to_numpy(), counts)) for c in ("doc_id", "copy")]
        yield pa.RecordBatch.from_arrays([*own, pa.array(keys, pa.int64())], ["doc_id", "copy", "line"])


def _flags(gone: list[int], n: int) -> np.ndarray:
    """For each of ``n`` lines whether it is gone."""
    flags = np.zeros(n, bool)
    flags[gone] = True
    return flags


def _runs(places: list[int], sizes: list[int], least: int) -> Iterator[list[int]]:
    """From each line the shortest run of neighbours with ``least`` characters; one that ends the text stands for the last lines."""
    end, held = 0, 0
    for start, i in enumerate(places):
        while held < least and end < len(places):
            held += sizes[places[end]]
            end += 1
        if held < least:
            while held < least and start:
                start -= 1
                held += sizes[places[start]]
            if held >= least:
                yield places[start:]
            return
        yield places[start:end]
        held -= sizes[i]


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Align each text with its partners, one after the other. Its own row comes first, with an empty ``first``."""
    names, kinds = ["doc_id", "copy", "more", "partners"], [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64())]
    make = lambda rows: pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)
    now, left = None, []
    for batch in batches:
        done = []
        for doc, copy, first, lines, gone in zip(*(batch[c] for c in ("doc_id", "copy", "first", "lines", "gone")), strict=True):
            lines = lines.as_py()
            if not first.is_valid:
                done += [now] if now else []
                now, gone = (doc.as_py(), copy.as_py(), [], []), set(gone.as_py())
                left = [(i, x) for i, x in enumerate(lines) if i not in gone]
                continue
            hit = set(aligned_lines(lines, [x for _, x in left]))
            now[2].extend(left[i][0] for i in hit)
            now[3].append(first.as_py())
            left = [x for i, x in enumerate(left) if i not in hit]
        if done:
            yield make(done)
    if now:
        yield make([now])


def aligned_lines(base: list[int], lines: list[int]) -> list[int]:
    """Places in ``lines`` that patience diff aligns with ``base``; blank lines (0) only inside a block."""
    left, right = [i for i, x in enumerate(base) if x], [j for j, x in enumerate(lines) if x]
    gone = set()
    for i, j in _matches([base[i] for i in left], [lines[j] for j in right]):
        gone.add(right[j])
        for step in (-1, 1):
            a, b = left[i] + step, right[j] + step
            while 0 <= a < len(base) and 0 <= b < len(lines) and base[a] == lines[b] == 0:
                gone.add(b)
                a, b = a + step, b + step
    return sorted(gone)


def _matches(base: list[int], lines: list[int]) -> Iterator[tuple[int, int]]:
    """Aligned places: equal ends of a gap, then lines that are unique inside it, then the gaps between those."""
    gaps = [(0, len(base), 0, len(lines))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and base[a] == lines[c]:
            yield a, c
            a, c = a + 1, c + 1
        while a < b and c < d and base[b - 1] == lines[d - 1]:
            b, d = b - 1, d - 1
            yield b, d
        held, asked = Counter(base[a:b]), Counter(lines[c:d])
        place = {x: i for i, x in enumerate(base[a:b], a) if held[x] == asked[x] == 1}
        if place:
            for i, j in _longest_rising([(place[x], j) for j, x in enumerate(lines[c:d], c) if x in place]):
                yield i, j
                gaps.append((a, i, c, j))
                a, c = i + 1, j + 1
            gaps.append((a, b, c, d))
        else:
            left, right = [i for i in range(a, b) if base[i] in asked], [j for j in range(c, d) if lines[j] in held]
            for i, j in _common_subsequence([base[i] for i in left], [lines[j] for j in right]):
                yield left[i], right[j]


def _common_subsequence(base: list[int], lines: list[int]) -> Iterator[tuple[int, int]]:
    """Places of a longest common subsequence, from the last to the first.

    The table of lengths is only built for short lists. Longer ones are cut in two where the
    lengths of both parts add up to the most, so memory grows with the lines and not their square.
    """
    parts = [(0, len(base), 0, len(lines))]
    while parts:
        a, b, c, d = parts.pop()
        if (b - a) * (d - c) <= TABLE_BITS or d - c == 1:
            yield from ((a + i, c + j) for i, j in _from_table(base[a:b], lines[c:d]))
            continue
        half = (c + d) // 2
        ahead, back = _lengths(base[a:b], lines[c:half]), _lengths(base[a:b][::-1], lines[half:d][::-1])
        cut = a + int((ahead + back[::-1]).argmax())
        parts += [(a, cut, c, half), (cut, b, half, d)]


def _rows(base: list[int], lines: list[int]) -> Iterator[int]:
    """Rows of the usual table of lengths, each as one integer: a bit is 0 where the length grows."""
    held: dict[int, list[int]] = {}
    for i, x in enumerate(base):
        held.setdefault(x, []).append(i)
    places = lru_cache(maxsize=1024)(lambda x: sum(1 << i for i in held.get(x, ())))
    row = full = (1 << len(base)) - 1
    yield row
    for x in lines:
        hit = row & places(x)
        row = (row + hit | row - hit) & full
        yield row


def _lengths(base: list[int], lines: list[int]) -> np.ndarray:
    """Length of the longest common subsequence of ``lines`` and each beginning of ``base``."""
    for row in _rows(base, lines):
        pass
    bits = np.unpackbits(np.frombuffer(row.to_bytes(len(base) // 8 + 1, "little"), np.uint8), bitorder="little")
    return np.append(0, np.cumsum(bits[:len(base)] == 0))


def _from_table(base: list[int], lines: list[int]) -> Iterator[tuple[int, int]]:
    rows, i, j = list(_rows(base, lines)), len(base), len(lines)
    while i and j:
        if rows[j] >> i - 1 & 1:
            i -= 1
        elif rows[j - 1] >> i - 1 & 1:
            i, j = i - 1, j - 1
            yield i, j
        else:
            j -= 1


def _longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Longest run of pairs, in order, whose first numbers rise."""
    tops, piles, before = [], [], {}
    for pair in pairs:
        at = bisect_left(tops, pair[0])
        before[pair] = piles[at - 1] if at else None
        tops[at:at + 1], piles[at:at + 1] = [pair[0]], [pair]
    out, pair = [], piles[-1] if piles else None
    while pair:
        out.append(pair)
        pair = before[pair]
    return out[::-1]
