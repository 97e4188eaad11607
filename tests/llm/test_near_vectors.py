import math
import random

from orderlens.llm import near_vectors


def brute_force(rows, cosine):
    good = {d: (label, v) for d, label, v in rows if label is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    links, group = {d: 0 for d, *_ in rows}, {d: d for d, *_ in rows}
    for a, (la, va) in good.items():
        for b, (lb, vb) in good.items():
            if a < b and la == lb and len(va) == len(vb) and sum(x * y for x, y in zip(va, vb, strict=True)) / math.hypot(*va) / math.hypot(*vb) >= cosine:
                links[a] += 1
                links[b] += 1
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    return {d: (links[d], group[d], group[d] == d) for d in links}


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "TILE", 40)
    rng, vectors = random.Random(1), []
    for _ in range(60):
        base = [rng.gauss(0, 1 / (i + 1) ** 0.5) for i in range(40)]
        for _ in range(rng.randint(1, 6)):
            noise = rng.choice([0, 0.05, 0.1])
            vectors.append((rng.choice([1, 1, 2]), [x + rng.gauss(0, noise) for x in base]))
    odd = [None, [], [0.0] * 40, [None] * 40, [math.nan] * 40, [math.inf] * 40, [1.0, 2.0], [2.0, 4.0], [1e300, 2e300]]
    vectors += [(1, v) for v in odd] + [(None, [1.0, 2.0])]
    ids = rng.sample(range(1000), len(vectors))
    rows = [(d, *v) for d, v in zip(ids, vectors, strict=True)]
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, label int, embedding array<double>, copies int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors.near_duplicate_vectors(table).collect()}
    want = brute_force([r for r in rows if r[2] != [1e300, 2e300]], 0.93)
    for r in rows:
        if r[2] == [1e300, 2e300]:  # too large to multiply: the plain formula above overflows
            assert got.pop(r[0])[0] == 2
            low = min(d for d, _, v in rows if v in ([1.0, 2.0], [2.0, 4.0], [1e300, 2e300]) and _ is not None)
            for d, label, v in rows:
                if v in ([1.0, 2.0], [2.0, 4.0]) and label is not None:
                    want[d] = (2, low, d == low)
    assert got == want


def test_empty_table(spark):
    assert near_vectors.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, label int, embedding array<float>")).count() == 0
