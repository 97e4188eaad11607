import random

from orderlens.llm.repeated_passages import remove_repeated_passages


def brute_force(rows, length):
    words = {(doc, i): (text or "").encode().split() for i, (doc, text) in enumerate(rows)}
    first = {}
    for (doc, _), w in sorted(words.items(), key=lambda x: (x[0][0] is None, x[0][0] or 0)):
        for i in range(len(w) - length + 1):
            first.setdefault(tuple(w[i:i + length]), doc)
    out = []
    for (doc, _), w in words.items():
        gone = set()
        for i in range(len(w) - length + 1):
            if first[tuple(w[i:i + length])] != doc:
                gone.update(range(i, i + length))
        out.append((doc, len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    return sorted(out, key=repr)


def test_equals_brute_force(spark):
    rng = random.Random(3)
    pieces = [" ".join(rng.choices(["a", "b", "çé", "D", "d e"], k=rng.randint(10, 90))) for _ in range(25)]
    rows = [(i, rng.choice([" ", "\n\t ", "\x0b"]).join(rng.choices(pieces, k=rng.randint(0, 6)) + [str(i)] * rng.randint(0, 60))) for i in range(150)]
    rows += [(200, None), (201, ""), (202, " \n"), (203, "a b " * 300), (204, "a b " * 200), (205, "a " * 500), (206, "a " * 49), (207, "a " * 50)]
    rows += [(208, rows[3][1]), (209, rows[3][1]), (210, "x " * 80), (210, "x " * 80), (None, "a " * 60), (None, "own " * 60)]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(d, t, "k", 1, 2) for d, t in rows], "doc_id long, text string, doc string, mark int, runs int")
    got = sorted(((r.doc_id, r.n_words, r.n_removed, r.kept) for r in remove_repeated_passages(docs).collect()), key=repr)
    assert got == brute_force(rows, 50)
    assert sum(r[2] > 0 for r in got) > 20


def test_one_changed_word_ends_a_passage(spark):
    words = [f"w{i}" for i in range(200)]
    changed = words[:99] + ["new"] + words[100:]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed)), (3, " ".join(["own"] + words[60:110]))], "doc_id long, text string")
    got = {r.doc_id: (r.n_removed, r.kept) for r in remove_repeated_passages(docs).collect()}
    assert got == {1: (0, " ".join(words)), 2: (199, "new"), 3: (50, "own")}


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
