import datetime as dt

from pyspark.sql import functions as F

from orderlens.functions.text import nan_to_null, null_if_missing
from orderlens.functions.time import fractional_days, parse_timestamp, round_half_away, weekday_name, whole_days


def test_missing_tokens_become_null_other_text_kept(spark):
    texts = ["", "NA", "N/A", "null", "NULL", "nan", "None", None, " ", "na", "none ", "São Paulo"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = [r[0] for r in df.select(null_if_missing("t")).collect()]
    assert out == [None] * 8 + [" ", "na", "none ", "São Paulo"]


def test_parse_timestamp_strict_and_never_failing(spark):
    cases = {
        "2017-10-02 10:56:33": dt.datetime(2017, 10, 2, 10, 56, 33),
        "2017-10-02T10:56:33": dt.datetime(2017, 10, 2, 10, 56, 33),
        "bad": None,
        "2017-02-30 10:15:00": None,
        "0000-00-00 00:00:00": None,
        "31/12/2017 10:00": None,
        "2017-1-5 10:00:00": None,
        "2017-01-05 10:00:00.5": None,
        "2017-01-05 24:00:00": None,
        "NA": None,
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.p for r in df.select("t", parse_timestamp("t").alias("p")).collect()}
    assert got == cases


def test_whole_days_are_floored_and_fractions_exact(spark):
    rows = [
        (dt.datetime(2017, 1, 1, 23), dt.datetime(2017, 1, 2, 1)),
        (dt.datetime(2017, 1, 1, 12), dt.datetime(2017, 1, 1, 11)),
        (dt.datetime(2017, 1, 1, 12), dt.datetime(2017, 1, 5, 18)),
        (None, dt.datetime(2017, 1, 5, 18)),
    ]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    out = df.select(whole_days("a", "b").alias("w"), fractional_days("a", "b").alias("f")).collect()
    assert [r.w for r in out] == [0, -1, 4, None]
    assert out[2].f == 4.25 and out[1].f == -1 / 24 and out[3].f is None


def test_fractional_days_ignore_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame([("2017-10-14 12:00:00", "2017-10-15 12:00:00")], "a string, b string")
        r = df.select(fractional_days(parse_timestamp("a"), parse_timestamp("b")).alias("d")).first()
        assert r.d == 1.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_round_half_away_is_exact(spark):
    df = spark.createDataFrame([(201, 200), (-201, 200), (1, 3), (2, 3), (5, 0), (0, 4)], "s long, n long")
    out = [r[0] for r in df.select(round_half_away("s", "n", 2)).collect()]
    assert out == [1.01, -1.01, 0.33, 0.67, None, 0.0]


def test_weekday_name(spark):
    df = spark.createDataFrame([(dt.date(2016, 11, 5),), (dt.date(2017, 3, 15),)], "d date")
    assert [r[0] for r in df.select(weekday_name("d")).collect()] == ["Saturday", "Wednesday"]
    assert df.select(F.lit(1)).count() == 2


def test_nan_becomes_null(spark):
    df = spark.createDataFrame([(float("nan"),), (1.5,), (None,)], "x double")
    assert [r[0] for r in df.select(nan_to_null("x")).collect()] == [None, 1.5, None]
