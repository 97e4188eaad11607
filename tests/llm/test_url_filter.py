from orderlens.llm.common import read_table
from orderlens.llm.url_filter import RULES, judge_urls

CASES = [
    ("http://A.Example.NET/en/1?x=/de/", "a.example.net", "/en/1", "example.net/en/", "allow"),
    ("https://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
    ("http://notexample.com/de/1", "notexample.com", "/de/1", None, None),
    ("http://example.com/de/1#a?b", "example.com", "/de/1", "example.com/de/", "block"),
    ("http://x.org/fr/", "x.org", "/fr/", "org/fr/", "allow"),
    ("http://x.org?/fr/", "x.org", "", None, None),
    ("http://x.net", "x.net", "", None, None),
    ("a?b://y.net/://z.org/fr/", "y.net", "/://z.org/fr/", "net/", "block"),
    ("no scheme.net/", "", "", None, None), ("", "", "", None, None), (None, "", "", None, None), ("://", "", "", None, None),
    ("http://É.Net/\n/x", "É.net", "/\n/x", "net/", "block"),
]


def test_rules(spark):
    pages = spark.createDataFrame([(i, c[0], "h", 1) for i, c in enumerate(CASES)], "page_id long, url string, host string, label int")
    rows = judge_urls(pages).orderBy("page_id").collect()
    assert len(rows) == len(CASES)
    for r, (_, host, path, rule, verdict) in zip(rows, CASES, strict=True):
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict or rule is None and r.verdict in ("allow", "block")


def test_nothing_to_learn_from(spark):
    pages = spark.createDataFrame([(1, "http://a.b/"), (2, None)], "page_id long, url string")
    assert [r.verdict for r in judge_urls(pages).collect()] == ["allow", "allow"]
    assert judge_urls(pages, rules={}).where("rule is null").count() == 2
    assert judge_urls(pages.limit(0)).count() == 0


def test_model_repeats_held_out_rule_verdicts(spark, data_dir):
    pages = read_table(spark, f"{data_dir}/sf0.1", "pages")
    held = judge_urls(pages, training_rows=800).where("rule is not null").collect()
    right = [RULES[r.rule] == ("block" if r.score >= 0.5 else "allow") for r in held]
    assert sum(right) > 0.7 * len(right)
