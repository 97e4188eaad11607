import os
import random

import numpy as np
from tokenizers import Tokenizer

from orderlens.llm.bpe import decode, default_tokenizer, encode, load, read_tokenizer
from orderlens.llm.packing import best_fit, pack_sequences

ODD = [
    None, "", " ", "  \n\n  x", "it's we'll I'D", "naïve café ÉÈ 東京 1234567 ½ ²", "a<|endoftext|> b  <|endoftext|>", "\x00\x1c\x85  x", "🙂👩‍👩‍👧 é",
    "ab" * 3000, "x" * 999, "ñ" * 500, "".join(random.Random(1).choices("etaoin shrdlu", k=5000)), "!" * 700,
]


def theirs():
    return Tokenizer.from_file(default_tokenizer())


def test_encodes_and_decodes_like_the_library(spark):
    rows = [(i, t, 0) for i, t in enumerate(ODD)] + [(3, ODD[5], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    t = theirs()
    got = sorted((r.doc_id, bytes(r.ids), r.n_tokens, r.decoded) for r in decode(encode(docs)).collect())
    want = []
    for i, text, _ in rows:
        ids = t.encode(text or "", add_special_tokens=False).ids
        want.append((i, np.array(ids, "<u4").tobytes(), len(ids), t.decode(ids, skip_special_tokens=False)))
    assert got == sorted(want)


def test_every_character_class_splits_alike():
    mine, t = load(read_tokenizer(None)), theirs()
    for at in range(1, 0x30000, 64):
        text = "".join(f"a{chr(c)}{chr(c)} 1" for c in range(at, at + 64) if not 0xD800 <= c < 0xE000)
        assert np.frombuffer(mine.encode(text), "<u4").tolist() == t.encode(text, add_special_tokens=False).ids, hex(at)


def test_packing_is_lossless(spark):
    odd = [*ODD, " " * 300_000 + "x", "y" * 300_000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(odd)] + [(None, "no id")], "doc_id long, text string")
    found = {}
    for r in pack_sequences(docs, length=64).collect():
        ids, places = np.frombuffer(r.token_ids, "<u4"), np.frombuffer(r.positions, "<u4")
        assert len(ids) == len(places) == 64 and r.cu_seqlens[0] == 0
        for doc, at, a, b in zip(r.doc_ids, r.offsets, r.cu_seqlens, r.cu_seqlens[1:]):
            found.setdefault(doc, []).append((at, ids[a:b].tolist()))
            assert places[a:b].tolist() == list(range(b - a))
    t = theirs()
    t.encode_special_tokens = True
    for i, text in [*enumerate(odd), (None, "no id")]:
        assert sum((x for _, x in sorted(found[i])), []) == [*t.encode(text or "", add_special_tokens=False).ids, 50256]


def test_best_fit_takes_the_tightest_room():
    sizes = [6, 5, 4, 3, 2]
    assert best_fit(sizes, 10) == [[0, 2], [1, 3, 4]]
    rng = random.Random(2)
    sizes = [rng.randint(1, 100) for _ in range(500)]
    room = []
    for s in sorted(sizes, reverse=True):
        fits = [r for r in room if r >= s]
        if fits:
            room[room.index(min(fits))] -= s
        else:
            room.append(100 - s)
    groups = best_fit(sizes, 100)
    assert sorted(100 - sum(sizes[i] for i in g) for g in groups) == sorted(room)


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert encode(none).count() == pack_sequences(none).count() == 0
    assert os.path.exists(default_tokenizer())
