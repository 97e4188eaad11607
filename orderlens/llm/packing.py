"""Fixed-length training sequences packed from tokenised documents.

Documents are encoded, ended with the end-of-text token, and packed best fit in
decreasing order of length: each piece goes to the open sequence with the least
room that still holds it, found in a segment tree over free room. A document
longer than a sequence is split into full pieces and a rest; nothing is lost.

Every task packs its own documents, a bounded number of tokens at a time, so no
rows are shuffled and a source of any share of the rows needs no care. Only the
last sequences of each pack are partly empty.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.bpe import WORDS
from orderlens.llm.common import read_table

PACK_TOKENS = 4 << 20


def pack_sequences(
    docs: DataFrame, length: int = 2048, tokenizer: str | None = None, end_token: int = 50256,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Pack all documents into rows of an id matrix ``length`` tokens wide.

    One row per sequence:

    ``tokenizer`` is a rank file of a byte-level BPE (default: the one in the folder that
    TOKENIZER_DIR names); a special token's string in a text is ordinary text, so only real ends
    of documents carry ``end_token``.

    * ``token_ids``: ``length`` little-endian unsigned 32-bit ids, padded with ``end_token``;
    * ``positions``: the position of each token in its segment, unsigned 32-bit, 0 where a
      segment starts and throughout the padding;
    * ``cu_seqlens``: cumulative segment lengths, starting with 0; the last is the number of
      tokens that are not padding;
    * ``doc_ids`` and ``offsets``: the document of each segment and where in that document's
      tokens it starts, which is enough to rebuild every document.

    A null or empty text gives the end token alone. Rows with null or repeated ids are packed
    like others. An empty table gives no rows.
    """
    if length < 2:
        raise ValueError("length must be at least 2")
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        blob = docs.sparkSession.sparkContext.broadcast(f.read())  # a few MB

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _load(blob.value)
        pieces, held = [], 0
        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = np.append(encoder.encode_to_numpy(text.as_py() or "", disallowed_special=()), np.uint32(end_token))
                pieces += [(doc, at, ids[at:at + length]) for at in range(0, len(ids), length)]
                held += len(ids)
                if held >= PACK_TOKENS:
                    yield from _matrix(pieces, length, end_token)
                    pieces, held = [], 0
        yield from _matrix(pieces, length, end_token)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(task, "token_ids binary, positions binary, cu_seqlens array<int>, doc_ids array<long>, offsets array<long>")


@lru_cache(maxsize=2)
def _load(blob: bytes) -> tiktoken.Encoding:
    """The encoder of a rank file, kept per worker process."""
    ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, blob.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=WORDS.pattern, mergeable_ranks=ranks, special_tokens={})


def packed_sequences_report(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed sequences of 2,048 tokens."""
    return pack_sequences(read_table(spark, folder, "documents"))


class RoomTree:
    """Open sequences by free room, with a search for the least room that suffices."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(length + 1)]

    def _add(self, room: int, by: int) -> None:
        at = room + self.leaves
        while at:
            self.count[at] += by
            at >>= 1

    def put(self, room: int, sequence: int) -> None:
        """Register a sequence with this much room."""
        self.open[room].append(sequence)
        self._add(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return ``(room, sequence)`` of the tightest fit; None if nothing fits."""
        at = need + self.leaves
        while not self.count[at]:
            while at & 1:
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if self.count[2 * at] else 2 * at + 1
        room = at - self.leaves
        self._add(room, -1)
        return room, self.open[room].pop()


def best_fit(sizes: list[int], length: int) -> list[list[int]]:
    """Group piece numbers into sequences, best fit decreasing."""
    tree, out = RoomTree(length), []
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        room, at = tree.take(sizes[i]) or (length, len(out))
        if at == len(out):
            out.append([])
        out[at].append(i)
        if room > sizes[i]:
            tree.put(room - sizes[i], at)
    return out


def _matrix(pieces: list[tuple], length: int, pad: int) -> Iterator[pa.RecordBatch]:
    groups = best_fit([len(p[2]) for p in pieces], length)
    count = np.arange(length, dtype="<u4")
    for at in range(0, len(groups), 1000):
        rows = []
        for group in groups[at:at + 1000]:
            ids, places = np.full(length, pad, "<u4"), np.zeros(length, "<u4")
            ends = [0]
            for i in group:
                part = pieces[i][2]
                a, b = ends[-1], ends[-1] + len(part)
                ids[a:b], places[a:b] = part, count[:b - a]
                ends.append(b)
            rows.append((ids.tobytes(), places.tobytes(), ends, [pieces[i][0] for i in group], [pieces[i][1] for i in group]))
        kinds = {"token_ids": pa.binary(), "positions": pa.binary(), "cu_seqlens": pa.list_(pa.int32()), "doc_ids": pa.list_(pa.int64()), "offsets": pa.list_(pa.int64())}
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds.values())], list(kinds))
