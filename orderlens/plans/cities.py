"""One name per city, whatever its spelling in the customer, seller and geolocation data."""

from __future__ import annotations

import re
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.text import without_accents

# Unicode's white space.
_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
# A state after the name, as in 'sao rita / NR'.
_STATE = re.compile(r" / [^\W\d_]{2}\Z")


def plain_city(text: str) -> str:
    """The form that all spellings of a city share: lower case, no accents, single blanks, no state."""
    return _STATE.sub("", _BLANKS.sub(" ", without_accents(text.lower())).strip(" "))


def city_name_lookup(*texts: DataFrame) -> DataFrame:
    """Map every spelling to the most used one of its city: ``(city_text, uses, city_name)``.

    Each of ``texts`` has one column of city texts, a row per use. Nulls and texts with nothing left
    of them are left out. Only distinct texts pass through Python. Ties go to the first spelling in
    code-point order.
    """
    counts = [t.toDF("city_text").groupBy("city_text").agg(F.count(F.lit(1)).alias("uses")) for t in texts]
    used = reduce(DataFrame.unionByName, counts).where("city_text is not null").groupBy("city_text").agg(F.sum("uses").alias("uses"))
    city = F.pandas_udf(lambda s: pd.Series([plain_city(t) for t in s]), "string")
    spelled = used.withColumn("_city", city("city_text")).where("_city <> ''")
    best = spelled.groupBy("_city").agg(F.min(F.struct((-F.col("uses")).alias("order"), "city_text")).alias("_best"))
    return spelled.join(best, "_city").select("city_text", "uses", F.col("_best.city_text").alias("city_name"))
