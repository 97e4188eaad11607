import pytest

from orderlens.llm.common import read_table
from orderlens.llm.mixing import LANGUAGE_TARGETS, expected_shares, language_labels, mixing_rates, repeat_documents, token_count


@pytest.mark.parametrize("least", [0.0, 1.0])
def test_expected_totals_meet_targets(spark, data_dir, least):
    docs = read_table(spark, f"{data_dir}/sf0.01", "documents")
    labelled = language_labels(docs, read_table(spark, f"{data_dir}/sf0.01", "labels"))
    rows = mixing_rates(docs, labelled, LANGUAGE_TARGETS, least=least).collect()
    totals = [sum(r.n_tokens * r.rate * r.posteriors[k] for r in rows) for k in range(4)]
    for got, (_, want) in zip(totals, sorted(LANGUAGE_TARGETS.items()), strict=True):
        assert got / sum(totals) == pytest.approx(want, abs=0.01)
    assert min(r.rate for r in rows) >= least and all(abs(r.copies - r.rate) < 1 for r in rows)
    lang = {r.doc_id: r.lang for r in docs.where("length(text) > 300").collect()}
    right = [r.posteriors[sorted(LANGUAGE_TARGETS).index(lang[r.doc_id])] > 0.5 for r in rows if lang.get(r.doc_id)]
    assert sum(right) > 0.9 * len(right)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 3), (None, "", 3), (2, "a b c", 3), (2, "a b c", 3)], "doc_id long, text string, rate int")
    none = spark.createDataFrame([], "doc_id long, domain string")
    rows = mixing_rates(docs, none, {"x": 1, "y": 1}).collect()
    assert len(rows) == 4 and all(r.rate == 1 for r in rows)
    assert mixing_rates(docs.limit(0), none, {"x": 1}).count() == 0
    with pytest.raises(ValueError):
        mixing_rates(docs, none, {"x": 0})


def test_scarce_domain_stops_at_the_highest_rate(spark):
    texts = {"de": "der Hund und die Katze gehen nach Hause", "en": "the dog and the cat are walking home"}
    docs = spark.createDataFrame([(i, texts["de" if i % 50 == 0 else "en"] + f" {i}", "de" if i % 50 == 0 else "en") for i in range(500)], "doc_id long, text string, domain string")
    rates = mixing_rates(docs, docs.select("doc_id", "domain"), {"en": 1, "de": 1}, most=5)
    assert max(r.rate for r in rates.collect()) == 5
    shares = {r.domain: r for r in expected_shares(rates, {"en": 1, "de": 1}).collect()}
    assert shares["de"].target == 0.5 and 0.05 < shares["de"].share < 0.2 and sum(r.share for r in shares.values()) == pytest.approx(1)


def test_repeated_ids_and_clashing_columns(spark):
    rows = [(1, "ein Hund und eine Katze", "de", 7), (1, "a dog and a cat", "en", 8), (2, "the dog and the cat", "en", 9), (3, None, None, 1), (None, "x", "en", 2)]
    rows += [(i, "the dog and the cat again", "en", 3) for i in range(10, 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string, copies int")
    due = {(r.doc_id, round(r.posteriors[0], 6)): r.copies for r in mixing_rates(docs, docs, {"de": 1, "en": 1}).collect()}
    got = repeat_documents(docs, docs, {"de": 1, "en": 1})
    assert got.columns == docs.columns
    out = [tuple(r) for r in got.collect()]
    assert set(out) == set(rows) and out.count(rows[3]) == out.count(rows[4]) == 1
    assert sorted(out.count(r) for r in rows[:2]) == sorted(n for (i, _), n in due.items() if i == 1) and out.count(rows[0]) > 1


def test_tokens_of_scripts_without_blanks():
    assert token_count("two words") == 2 and token_count("\u4f60\u597d\u4e16\u754c") == 5 and token_count(None) == token_count("") == 0
