import random

from orderlens.llm.lines import _common_subsequence, aligned_lines, drop_shared_lines

A, B, C, D = ("this line is long enough %s" % x for x in "abcd")


def test_later_copies_lose_shared_lines(spark):
    rows = [
        (5, f"{A}\n{B}\nshort\n\n{C}", "x"), (7, f"own first line\n{A}\n{B}\nshort\n\nown last line", "x"), (9, A, None), (10, f"{C}\n{A}", "x"),
        (11, D, "x"), (12, None, "x"), (13, "", "x"), (14, "short", "x"), (15, "short", "x"), (None, A, "x"), (16, f"{D}\n{D}", "x"), (16, D, "x"),
    ]
    got = drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string, first string"))
    assert got.columns == ["doc_id", "text", "first", "removed_lines"]
    texts = {}
    for r in got.collect():
        texts.setdefault(r.doc_id, []).append(r.text)
    assert texts[5] == [rows[0][1]] and texts[7] == ["own first line\nown last line"] and texts[9] == [""]
    assert len(texts[10][0].split("\n")) == 1  # both lines are in an earlier text, in another order: one block stays
    assert texts[11] == [D] and texts[12] == [None] and texts[13] == [""] and texts[14] == texts[15] == ["short"] and texts[None] == [A]
    assert sorted(texts[16]) == ["", D]  # both held by document 11, once


def test_texts_that_share_an_id_lose_only_their_own_lines(spark):
    rows = [(1, f"{A}\n{B}"), (2, f"{A}\nown"), (2, f"first line that no other document has\n{B}"), (3, "first line that no other document has")]
    got = sorted((r.doc_id, r.text) for r in drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got[:3] == [(1, rows[0][1]), (2, "first line that no other document has"), (2, "own")]


def test_line_with_very_many_holders(spark, monkeypatch):
    from orderlens.llm import lines

    passes = []
    monkeypatch.setattr(lines, "stored", lambda df, name, store=lines.stored: passes.append(name) or store(df, name))
    rows = [(i, f"text {i}\n{A}") for i in range(200)] + [(500, "\n".join([A] * 150 + ["end"])), (501, "\n".join([A, "x"] * 400))]
    got = {r.doc_id: r.text for r in drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[0] == f"text 0\n{A}" and all(got[i] == f"text {i}" for i in range(1, 200)) and got[500] == "end"
    # 200 holders have the line once, and document 500 has it 150 times.
    assert got[501].count(A) == 50 and passes.count("line-pairs") < 11


def test_lines_left_over_meet_the_next_holder(spark):
    rows = [(1, f"{A}\n{B}"), (2, f"x\n{B}\n{A}"), (3, f"{B}\n{A}\ny"), (4, f"{C}\n{D}"), (5, f"{D}\nz"), (6, f"{D}\n{C}\n{D}")]
    got = {r.doc_id: r.text for r in drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(got[2].split("\n")) == 2  # one of two lines in another order stays: there is no other holder
    assert got[3] == "y" and got[5] == "z" and got[6] == ""


def test_short_lines_pair_documents_together(spark):
    verse = "\n".join(f"verse {i}" for i in range(9))
    rows = [(1, verse), (2, verse), (3, f"new\n{verse}\n\nend"), (4, "verse 1\nother"), (5, f"{A}\n1\n2"), (6, f"{A}\n1\n2")]
    got = {r.doc_id: r.text for r in drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: verse, 2: "", 3: "new\n\nend", 4: "verse 1\nother", 5: f"{A}\n1\n2", 6: ""}


def test_empty_table(spark):
    assert drop_shared_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_alignment():
    assert aligned_lines([1, 2, 3, 4], [9, 1, 2, 8, 4]) == [1, 2, 4]
    assert aligned_lines([1, 2, 3], [3, 1, 2]) == [1, 2]
    assert aligned_lines([5, 1, 5], [5, 1, 5]) == [0, 1, 2]  # repeated lines join a block
    assert aligned_lines([0, 7], [0, 8]) == []
    assert aligned_lines([4, 4], [4, 4]) == [0, 1]


def test_alignment_inside_gaps():
    assert aligned_lines([1, 2, 8, 1, 2], [9, 1, 2, 7]) == [1, 2]  # no line is unique in both
    assert aligned_lines([1, 2, 5, 1, 3], [6, 1, 7, 5, 8, 1]) == [1, 3, 5]  # unique only between fixed points
    rng = random.Random(5)
    for _ in range(300):
        a, b = (rng.choices([1, 2, 3], k=rng.randint(0, 9)) for _ in "ab")
        size = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                size[i + 1][j + 1] = size[i][j] + 1 if x == y else max(size[i][j + 1], size[i + 1][j])
        found = list(_common_subsequence(a, b))[::-1]
        assert len(found) == size[-1][-1] and all(a[i] == b[j] for i, j in found)
        assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(found, found[1:], strict=False))


def test_long_alignments_take_little_memory(monkeypatch):
    from orderlens.llm import lines

    rng = random.Random(9)
    a, b = (rng.choices(range(1, 9), k=700) for _ in "ab")
    whole = list(_common_subsequence(a, b))
    monkeypatch.setattr(lines, "TABLE_BITS", 200)
    cut = list(_common_subsequence(a, b))
    assert len(cut) == len(whole) and all(a[i] == b[j] for i, j in cut) and all(p[0] > q[0] and p[1] > q[1] for p, q in zip(cut, cut[1:], strict=False))


def test_very_long_text(spark):
    rows = [(1, "\n".join([A, B] * 100_000)), (2, "\n".join([B, B, A] * 66_000))]
    got = {r.doc_id: r for r in drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].text == rows[0][1] and len(got[2].removed_lines) > 120_000
