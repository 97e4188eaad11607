import random
from collections import Counter

import pytest

from orderlens.llm.spelling import letter_runs, spelling_variants


def near(a, b):
    """Exactly one inserted, deleted or replaced character."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(words):
    n = {w: c for w, c in Counter(w for w in words if w and len(w) >= 7).items() if c >= 2}
    form, close = {}, {w: [x for x in n if near(w, x)] for w in n}
    for w, others in close.items():
        best = min(others, key=lambda x: (-n[x], x), default=None)
        form[w] = best if best and n[best] >= 10 * n[w] else None
    out = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n[w], len(close[w]), n.get(form[w])))
    return out


@pytest.mark.parametrize("block_words", [50_000, 12])
def test_equals_brute_force(spark, block_words):
    rng = random.Random(8)
    words = []
    for _ in range(60):
        word = "".join(rng.choices("abé", k=rng.randint(6, 10)))
        words += [word] * rng.choice([1, 2, 30, 400])
        for _ in range(12):
            i, kind = rng.randint(0, len(word)), rng.randint(0, 2)
            words += [word[:i] + rng.choice(["", "a", "ö"]) + word[i + (kind > 0):]] * rng.choice([1, 2, 3, 35])
    words += ["aaaaaaa"] * 2 + ["aaaaaaaa"] * 20 + ["aaaaaaaaa"] * 200 + [None, None, "", ""] + ["x" * 3000] * 2 + ["x" * 3001] * 20
    df = spark.createDataFrame([(w, 1, 2) for w in words], "word string, n int, root int")
    got = [tuple(r) for r in spelling_variants(df, block_words=block_words).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(words)
    assert any(r[1] and r[2] != r[1] for r in got)


def test_letter_runs(spark):
    rows = [(1, "Straßen-Namen ÄPFELKUCHEN, abcdefg1hijklmn"), (2, None), (3, ""), (4, "short words only"), (None, "Another")]
    got = sorted((r.word, r.doc_id) for r in letter_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == [("abcdefg", 1), ("another", None), ("hijklmn", 1), ("straßen", 1), ("Äpfelkuchen", 1)]


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0
