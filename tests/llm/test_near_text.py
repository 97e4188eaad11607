import random

import pytest

from orderlens.llm import near_text
from orderlens.llm.common import connected_groups


def brute_force(rows, percent=85):
    sets = {}
    for doc, text in rows:
        words = (text or "").encode().lower().split()
        n = min(5, len(words))
        sets[doc] = {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set()
    group = {d: d for d in sets}
    for a in sorted(sets):
        for b in sets:
            if a < b and (same := len(sets[a] & sets[b])) and 100 * same >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    return {d: (len(sets[d]), group[d], group[d] == d) for d in sets}


def made_rows(rng):
    """Invented texts: families of edited copies, exact copies, and odd texts."""
    vocabulary = [f"w{i}" for i in range(400)] + ["Ünï", "ΣΑΣ"]
    rows = []
    for _ in range(25):
        base = rng.choices(vocabulary, k=rng.randint(8, 300))
        for _ in range(rng.randint(1, 9)):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 60))):
                copy[rng.randrange(len(copy))] = "edited"
            rows.append(" ".join(copy) if rng.random() < 0.7 else "\n".join(copy).upper().replace("Ü", "Ü"))
    rows += [None, "", " \t\n", "one two", "ONE  two", "one two three", "x " * 5000, "x " * 9000, "a b", "a b"]
    ids = rng.sample(range(10_000), len(rows))
    return list(zip(ids, rows, strict=True))


def check(spark, rows, percent=85):
    docs = spark.createDataFrame([(d, t, 1, True) for d, t in rows], "doc_id long, text string, component long, kept boolean")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_text.near_duplicates(docs, percent).collect()}
    assert got == brute_force(rows, percent)


def test_equals_brute_force(spark):
    check(spark, made_rows(random.Random(3)))


@pytest.mark.parametrize("percent", [80, 85])
def test_finds_every_link_of_a_whole_table(spark, data_dir, percent):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    assert sum(not kept for _, _, kept in brute_force(rows, percent).values()) > 50
    check(spark, rows, percent)


def test_group_beyond_one_tile(spark, monkeypatch):
    monkeypatch.setattr(near_text, "TILE_BYTES", 3000)
    check(spark, made_rows(random.Random(4)))


def test_large_group_of_near_copies_and_strays(spark, monkeypatch):
    """Invented texts: one large group of near copies, a chain that only its neighbours connect, and texts near the group but below the threshold."""
    monkeypatch.setattr(near_text, "TILE_BYTES", 4000)
    monkeypatch.setattr(near_text, "_neighbours", lambda heads, trees: heads.selectExpr("doc_id a", "0L b"))  # all are candidates of each other
    words = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join([*words, f"end{i}"])) for i in range(0, 300, 2)]
    rows += [(1000 + i, " ".join(f"c{k}" for k in range(5 * i, 5 * i + 100))) for i in range(60)]
    rows += [(2000 + i, " ".join([*words[:50], *(f"s{i}-{k}" for k in range(50))])) for i in range(40)]
    check(spark, rows)


def test_odd_rows(spark):
    assert near_text.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = [(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f"), (2, "A b c d e f")]
    got = near_text.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [(0, 0, True), (1, 1, True), (1, 1, True), (2, 1, False)]


def test_connected_groups_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(300)] + [(1000, 1001), (1001, 1000), (7000, 7000)]
    got = {r.node: r.component for r in connected_groups(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(301)} | {1000: 1000, 1001: 1000}


def test_lower_thresholds_miss_no_more():
    missed = lambda percent, depth: (1 - (percent / 100) ** depth) ** near_text.tree_count(percent)
    assert near_text.tree_count(85) == near_text.tree_count(95) == near_text.TREES
    for _, depth in near_text.DEPTH_BY_CROWD:
        assert missed(80, depth) <= missed(85, depth)
