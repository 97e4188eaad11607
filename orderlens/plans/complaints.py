"""Words that mark bad reviews."""

from __future__ import annotations

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.text import null_if_missing, without_accents
from orderlens.session import staged

_WORD = regex.compile(r"[\p{L}\p{Nd}]+")


def comment_words(text: str) -> list[str]:
    """The different words of a comment, in lower case and without accents."""
    return sorted(set(_WORD.findall(without_accents(text.lower()))))


def review_complaint_words(reviews: DataFrame) -> DataFrame:
    """Per word: the low (1 or 2) and high (4 or 5) reviews that hold it, and the odds ratio between them.

    ``reviews`` has the raw review columns as exported; rows that are equal in all of them count once.
    Reviews without words are left out. Half a review is added to every count, so that words of one
    kind of review have a ratio too. A ratio above 1 marks a complaint.
    """
    low = F.when(F.col("review_score").isin(1, 2), True).when(F.col("review_score").isin(4, 5), False)
    text = F.concat_ws(" ", null_if_missing("review_comment_title"), null_if_missing("review_comment_message"))
    words = F.pandas_udf(lambda s: pd.Series([comment_words(t) for t in s]), "array<string>")
    rated = reviews.distinct().select(low.alias("low"), text.alias("text")).where("low is not null and text <> ''")
    held = staged(rated.select("low", words("text").alias("words")).where(F.size("words") > 0), "review-words")
    lows, highs = (held.where(F.col("low") == x).select(F.count(F.lit(1))).scalar() for x in (True, False))
    counts = held.select("low", F.explode("words").alias("word")).groupBy("word").agg(
        F.count(F.when(F.col("low"), 1)).alias("low_reviews"), F.count(F.when(~F.col("low"), 1)).alias("high_reviews")
    )
    odds = lambda n, everything: (F.col(n) + 0.5) / (everything - F.col(n) + 0.5)
    return counts.withColumn("odds_ratio", odds("low_reviews", lows) / odds("high_reviews", highs))
