import random

from orderlens.llm.repeated_spans import remove_repeated_spans


def brute_force(rows, length):
    first = {}
    for doc, text in sorted(rows):
        data = (text or "").encode()
        for i in range(len(data) - length + 1):
            first.setdefault(data[i:i + length], doc)
    out = {}
    for doc, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            if first[data[i:i + length]] < doc:
                gone[i:i + length] = [True] * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc] = (len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone, strict=True) if not g))
    return out


def test_equals_brute_force(spark, monkeypatch):
    from orderlens.llm import repeated_spans

    monkeypatch.setattr(repeated_spans, "BLOCK_BYTES", 6000)
    rng = random.Random(5)
    pieces = ["".join(rng.choices("abcé \n", k=rng.randint(20, 160))) for _ in range(30)]
    rows = [(i, "".join(rng.choices(pieces, k=rng.randint(0, 6))) + "".join(rng.choices("xyz", k=rng.randint(0, 70)))) for i in range(120)]
    rows += [(200, None), (201, ""), (202, "ab" * 400), (203, "ab" * 300), (204, "a" * 500), (205, "a" * 49), (206, rows[3][1]), (207, rows[3][1])]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(d, t, "k", 1) for d, t in rows], "doc_id long, text string, block string, kept int")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_spans(docs).collect()}
    assert got == brute_force(rows, 50)


def test_empty_table(spark):
    assert remove_repeated_spans(spark.createDataFrame([], "doc_id long, text string")).count() == 0
