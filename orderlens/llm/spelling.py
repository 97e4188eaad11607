"""Grouping of spelling variants: rare words with a frequent word one edit away.

Words one edit apart share their first or their last half, so the vocabulary is dealt
into blocks of words with equal halves. The words of a block are sorted, from the end
for shared last halves, and all of them are compared with the sorted list at once:

* a row of the edit matrix is computed once per different beginning and reused by all
  words that share it, as told by the common prefix of neighbours in the list;
* only the band that one edit can reach is kept;
* a range of words goes as soon as its shared beginning needs more than one edit.

A block with very many words is dealt again by the place of the edit. Its words then
agree in all but one or two characters, so such a block is bounded by the alphabet.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.common import stored

#: Letters of Latin scripts, as far as one byte reaches.
LETTERS = "A-Za-zÀ-ÿ"
#: Words of one block that a task compares, at most; larger blocks are dealt again.
BLOCK_WORDS = 50_000
_QUERIES = 20_000  # words compared with the list at a time


def letter_runs(docs: DataFrame, least_length: int = 7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Longest runs of :data:`LETTERS` in whole texts, one row ``(doc_id, word)`` per occurrence.

    Only A to Z become lower case. Null texts have no runs, and shorter runs are left out.
    """
    found = F.explode(F.regexp_extract_all(text_col, F.lit(f"[{LETTERS}]{{{least_length},}}"), F.lit(0)))
    lower = F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select(F.col(id_col).alias("doc_id"), found.alias("word")).withColumn("word", lower)


def spelling_variants(words: DataFrame, least_length: int = 7, least_count: int = 2, ratio: int = 10, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Lead each rare word to the frequent word that it is probably a variant of.

    ``words`` has one row per occurrence with a column ``word``; other columns are ignored. Two words
    are near if one inserted, deleted or replaced character makes them equal. Returns one row per
    different word with at least ``least_length`` characters and ``least_count`` occurrences:

    * ``n`` and ``n_near``, its occurrences and the number of near words;
    * ``form`` and ``form_n``, the most frequent near word and its occurrences, if those are at least
      ``ratio`` times ``n``, else null; ties go to the first word in code-point order;
    * ``root``, the last word reached by going from form to form, or the word itself.

    Null words are left out. An empty table gives no rows.
    """
    if least_length < 2 or ratio < 2:
        raise ValueError("least_length and ratio must be at least 2")
    counts = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = stored(counts.where(F.col("n") >= least_count), "vocabulary")
    near = _near_words(vocabulary, least_length, block_words).groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    near = near.select("word", "n_near", (-F.col("best.order")).alias("best_n"), F.col("best.near").alias("best"))
    found = vocabulary.join(near, "word", "left")
    frequent = F.col("best_n") >= ratio * F.col("n")
    found = found.select(
        "word", F.when(frequent, F.col("best")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, F.col("best_n")).alias("form_n"),
    )
    found = stored(found, "word-forms")
    roots = _roots(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _near_words(vocabulary: DataFrame, least_length: int, block_words: int) -> DataFrame:
    """Per word and block: the number of near words and the most frequent one, as ``(word, n_near, best)``."""
    # A pair is found among words of length m and m + 1, where m is the length of its shorter word.
    size = F.length("word")
    lengths = F.filter(F.array(size, size - 1), lambda m: m >= least_length)
    asked = vocabulary.select("word", "n", F.explode(lengths).alias("m")).select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("side"))
    half = F.floor(F.col("m") / 2).cast("int")
    asked = asked.withColumn("part", F.when(F.col("side") == 0, F.left("word", half)).otherwise(F.right("word", F.col("m") - half)))
    block = ["m", "side", "part"]
    # One row per crowded block: fewer than four per block_words words, small enough to broadcast.
    crowded = F.broadcast(asked.groupBy(block).agg(F.count("*").alias("words")).where(F.col("words") > block_words).select(block))
    usual = asked.join(crowded, block, "left_anti").withColumn("place", F.lit(None).cast("int"))
    places = F.when(F.col("side") == 0, F.sequence(half, F.col("m"))).otherwise(F.sequence(F.lit(0), half - 1))
    split = asked.join(crowded, block, "left_semi").withColumn("place", F.explode(places))
    rest = F.concat(F.left("word", F.col("place")), F.right("word", F.greatest(F.col("m") - F.col("place") - 1, F.lit(0))))
    split = split.withColumn("part", rest).withColumn("side", F.lit(0))
    tasks = max(1, math.ceil(4 * vocabulary.count() / block_words))
    dealt = usual.unionByName(split).withColumn("task", F.pmod(F.xxhash64("m", "side", "place", "part"), F.lit(tasks)))
    return dealt.select("task", "m", "side", "place", "word", "n").groupBy("task").applyInArrow(_compare, "word string, n_near long, best struct<order:long,near:string>")


def _roots(links: DataFrame) -> DataFrame:
    """The last word of each chain of forms. Every pass doubles the steps taken, and a chain is short: its counts grow by the ratio."""
    now = stored(links, "word-roots")
    while True:
        ahead = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        new = stored(now.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        now = new.select("word", "root")
        if new.where("moved").isEmpty():
            return now


# --- inside a task ---------------------------------------------------------------------


def _compare(table: pa.Table) -> pa.Table:
    words, counts = np.array(table["word"].to_pylist(), object), table["n"].to_numpy()
    lists = np.stack([table["m"].to_numpy(), table["side"].to_numpy(), table["place"].fill_null(-1).to_numpy()], axis=1)
    out = {"word": [], "n_near": [], "order": [], "near": []}
    kinds, which = np.unique(lists, axis=0, return_inverse=True)
    order = np.argsort(which, kind="stable")
    for (m, side, place), rows in zip(kinds.tolist(), np.split(order, np.cumsum(np.bincount(which))[:-1]), strict=True):
        if len(rows) < 2:
            continue
        turned = np.array([w[::-1] for w in words[rows]] if side else words[rows], f"U{m + 1}")
        by = np.argsort(turned)
        rows, codes = rows[by], turned[by].view(np.uint32).reshape(len(by), m + 1)
        for a, b in _near_pairs(codes, m, m - m // 2 if side else m // 2 if place < 0 else place):
            keep = np.ones(len(a), bool)
            if side:  # words that also share their first half are found there
                longer, half = codes[b, m] != 0, m // 2
                keep[longer] = (codes[a[longer], m - half:m] != codes[b[longer], m + 1 - half:]).any(axis=1)
            elif place >= 0:
                keep = codes[a, place] != codes[b, place]
            a, b = a[keep], b[keep]
            longer = codes[b, m] != 0  # pairs of equal length come up once for each of the two
            left, right = rows[np.concatenate((a, b[longer]))], rows[np.concatenate((b, a[longer]))]
            _add_best(out, words, counts, left, right)
    best = pa.StructArray.from_arrays([pa.array(out["order"], pa.int64()), pa.array(out["near"], pa.string())], ["order", "near"])
    return pa.table({"word": pa.array(out["word"], pa.string()), "n_near": pa.array(out["n_near"], pa.int64()), "best": best})


def _add_best(out: dict[str, list], words: np.ndarray, counts: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Add the number of near words and the best one for each word in ``left``."""
    if not len(left):
        return
    order = np.lexsort((-counts[right], left))
    left, right = left[order], right[order]
    first = np.flatnonzero(np.append(True, left[1:] != left[:-1]))
    sizes = np.diff(np.append(first, len(left)))
    top = counts[right] == np.repeat(counts[right[first]], sizes)
    best: dict[int, str] = {}
    for at, word in zip(left[top].tolist(), words[right[top]], strict=True):
        best[at] = min(word, best.get(at, word))
    out["word"] += words[left[first]].tolist()
    out["n_near"] += sizes.tolist()
    out["order"] += (-counts[right[first]]).tolist()
    out["near"] += best.values()


def _near_pairs(codes: np.ndarray, m: int, shared: int):
    """Pairs one edit apart that agree in their first ``shared`` characters, the first of them with ``m`` characters.

    ``codes`` are the characters of sorted words with ``m`` or ``m + 1`` of them, filled up with 0.
    """
    common = np.append(-1, (codes[1:] != codes[:-1]).argmax(axis=1))
    asking = np.flatnonzero(codes[:, m] == 0)
    for at in range(0, len(asking), _QUERIES):
        word = asking[at:at + _QUERIES]
        start = np.flatnonzero(common < shared)
        range_ = np.searchsorted(start, word, side="right") - 1
        # The two cells of a matrix row that matter: as many characters of both words read, or one less of the asking word.
        even, behind = np.zeros(len(word), np.int8), np.full(len(word), 1 if shared else 2, np.int8)
        for depth in range(shared, m + 1):
            finer = np.flatnonzero(common <= depth)
            child = np.append(np.searchsorted(finer, start), len(finer))
            sizes = child[range_ + 1] - child[range_]
            ends = np.cumsum(sizes)
            range_ = np.repeat(child[range_] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)
            word, even, behind, start = np.repeat(word, sizes), np.repeat(even, sizes), np.repeat(behind, sizes), finer
            read = codes[start[range_], depth]
            behind = np.minimum(even + 1, behind + (read != codes[word, depth - 1]))
            if depth == m:
                near = np.where(read == 0, even, behind) == 1
                yield word[near], start[range_[near]]
                break
            even = even + (read != codes[word, depth])
            live = np.minimum(even, behind) <= 1
            word, range_, even, behind = word[live], range_[live], even[live], behind[live]
