"""Byte-pair encoding and decoding of whole texts.

Each text is split into words by the tokenizer's pattern. A word is encoded with
a contiguous rank array: the list of its parts and, beside it, the merge rank of
every two neighbours. The smallest rank is found by a scan, the boundary at that
place is deleted, and the ranks left and right of it are looked up again. Scans
of short lists are fast; words over 200 bytes take a heap instead of the scan,
with the same merges in the same order. Encoded words are remembered per worker.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import read_table

#: How byte-level tokenizer files split a text into words.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Two ids, or a rank and an id, are held in one number: the first shifted by so many bits.
_SHIFT = 24
_ID = (1 << _SHIFT) - 1
_NEVER = 1 << 60
_SCAN_BYTES = 200
_REMEMBERED = 300_000


def default_tokenizer() -> str:
    """The byte-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: ``(doc_id, n_tokens, ids)``.

    ``ids`` is binary: little-endian unsigned 32-bit integers. ``tokenizer`` is a
    byte-level BPE file in JSON. A special token's string inside a text becomes
    that token; none are added. Null texts count as empty and give no tokens.
    Other columns are ignored, repeated rows are encoded each, and an empty table
    gives an empty result.
    """
    blob = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load(blob.value)
        for batch in batches:
            for part in small_batches(batch):
                ids = [encoder.encode(x or "") for x in part["text"].to_pylist()]
                counts = pa.array([len(x) // 4 for x in ids], pa.int64())
                yield pa.RecordBatch.from_arrays([part["doc_id"], counts, pa.array(ids, pa.binary())], ["doc_id", "n_tokens", "ids"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(task, "doc_id long, n_tokens long, ids binary")


def decode(tokens: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Texts of encoded rows: ``tokens`` (from :func:`encode`) with a column ``decoded``.

    Special tokens are written out. Bytes that are no valid UTF-8 become U+FFFD.
    Null ids give an empty text.
    """
    blob = tokens.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load(blob.value)
        for batch in batches:
            texts = pa.array([encoder.decode(x or b"") for x in batch["ids"].to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("doc_id", "n_tokens", "ids")), texts], ["doc_id", "n_tokens", "ids", "decoded"])

    rows = tokens.select("doc_id", "n_tokens", "ids")
    return rows.mapInArrow(task, "doc_id long, n_tokens long, ids binary, decoded string")


def round_trip_report(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for all documents."""
    rows = decode(encode(read_table(spark, folder, "documents")))
    return rows.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def small_batches(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Cut a batch, so that results of long texts leave the worker early."""
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def read_tokenizer(path: str | None) -> bytes:
    """A tokenizer file's bytes (a few MB), read once where the job is planned."""
    with open(path or default_tokenizer(), "rb") as f:
        return f.read()


@lru_cache(maxsize=2)
def load(blob: bytes) -> Encoder:
    """The encoder of a tokenizer file, kept per worker process."""
    return Encoder(json.loads(blob))


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Encoder:
    """Encodes and decodes single texts with one tokenizer file."""

    def __init__(self, spec: dict):
        letters, vocab = _byte_letters(), spec["model"]["vocab"]
        special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        size = max([*vocab.values(), *special.values()]) + 1
        self.tokens = [b""] * size
        for word, i in vocab.items():
            self.tokens[i] = bytes(letters[c] for c in word) if word not in special else word.encode()
        for word, i in special.items():
            self.tokens[i] = word.encode()
        self.of_byte = [0] * 256
        for c, b in letters.items():
            self.of_byte[b] = vocab[c]
        self.merges = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[vocab[left] << _SHIFT | vocab[right]] = rank << _SHIFT | vocab[left + right]
        self.special = {k: np.uint32(v).tobytes() for k, v in special.items()}
        self.split = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.words = _Words(self)

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        if self.split and any(x in text for x in self.special):
            parts = self.split.split(text)
            return b"".join(self.special[x] if i % 2 else self._plain(x) for i, x in enumerate(parts))
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        if len(self.words) > _REMEMBERED:
            self.words.clear()
        return b"".join(map(self.words.__getitem__, WORDS.findall(text)))

    def decode(self, ids: bytes) -> str:
        """The text of packed ids."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")

    def merge(self, word: bytes) -> list[int]:
        """Ids of one word."""
        parts = [self.of_byte[b] for b in word]
        if len(word) > _SCAN_BYTES:
            return self._merge_long(parts)
        known = self.merges.get
        ranks = [known(a << _SHIFT | b, _NEVER) for a, b in zip(parts, parts[1:], strict=False)]
        while ranks and (low := min(ranks)) < _NEVER:
            i = ranks.index(low)
            parts[i] = new = low & _ID
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = known(parts[i - 1] << _SHIFT | new, _NEVER)
            if i < len(ranks):
                ranks[i] = known(new << _SHIFT | parts[i + 1], _NEVER)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        known, n = self.merges.get, len(parts)
        after, before = [*range(1, n), -1], [*range(-1, n - 1)]
        heap = [(m, i, parts[i], parts[i + 1]) for i in range(n - 1) if (m := known(parts[i] << _SHIFT | parts[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            m, i, left, right = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j < 0 or parts[j] != right:
                continue
            parts[i], parts[j], after[i] = m & _ID, -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] >= 0 and (m := known(parts[k] << _SHIFT | parts[after[k]])) is not None:
                    heapq.heappush(heap, (m, k, parts[k], parts[after[k]]))
        return [x for x in parts if x >= 0]


class _Words(dict):
    """Packed ids of words seen so far."""

    def __init__(self, encoder: Encoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, word: str) -> bytes:
        ids = self.encoder.merge(word.encode("utf-8", "replace"))
        ids = pack(f"<{len(ids)}I", *ids)
        if len(word) <= _SCAN_BYTES:
            self[word] = ids
        return ids
