"""Allow or block web pages by their address.

Rules decide first: each names a host (with all its subdomains) and the start of a
path, and the longest fitting rule wins. Addresses that no rule covers are judged
by gradient-boosted trees over lexical features, learned from the addresses that
rules have labelled. Everything runs as column expressions and MLlib stages.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import read_table, stored

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Labelled addresses used for fitting, at most: the ones with the smallest hashes.
TRAINING_ROWS = 20_000
#: Largest table of suffixes that is sent to all tasks; a larger one is joined by shuffle.
BROADCAST_BYTES = 16 << 20
FEATURES = ("length", "depth", "digit_ratio", "entropy", "parameters", "host_parts", "suffix_length", "suffix_log_count")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column | str) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column | str) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _after_scheme(url: Column | str) -> Column:
    url = F.col(url) if isinstance(url, str) else url
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3, F.length(url)))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (like ``example.com/de/``) that fits host and path; else null."""
    fits = lambda h, p: ((host == h) | host.endswith("." + h)) & path.startswith(p)
    cases = [(r, fits(r[:r.index("/")], r[r.index("/"):])) for r in sorted(rules, key=lambda r: (-len(r), r))]
    return F.coalesce(*(F.when(fit, F.lit(r)) for r, fit in cases), F.lit(None).cast("string"))


def _with_features(rows: DataFrame, suffixes: DataFrame) -> DataFrame:
    url, n = F.coalesce("url", F.lit("")), F.greatest(F.length(F.coalesce("url", F.lit(""))), F.lit(1))
    # Each distinct character's share comes from the length that goes when it is taken out.
    share = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / n
    entropy = F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0), lambda sum_, c: sum_ - F.when(share(c) > 0, share(c) * F.log2(share(c))).otherwise(0.0))
    values = {
        "length": F.length(url), "depth": F.size(F.filter(F.split("path", "/"), lambda x: x != "")),
        "digit_ratio": F.length(F.regexp_replace(url, r"[^0-9]", "")) / n, "entropy": entropy,
        "parameters": F.regexp_count(url, F.lit(r"[?&][^=&#]+=")), "host_parts": F.size(F.split("host", r"\.")),
        "suffix_length": F.length("suffix"), "suffix_log_count": F.coalesce("suffix_log_count", F.lit(0.0)),
    }
    rows = rows.join(suffixes, "suffix", "left")
    return rows.withColumns({k: v.cast("double") for k, v in values.items()})


def judge_urls(pages: DataFrame, rules: dict[str, str] | None = None, threshold: float = 0.5, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Verdicts on all pages: ``(page_id, host, path, rule, score, verdict)``.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``; it is a short list, read as one
    column expression. ``rule`` is the one that decided, or null; then ``verdict`` is ``block``
    if ``score``, the model's probability of that, is at least ``threshold``.

    A null address, or one without ``://``, has an empty host and path and no rule; the model
    judges it too. If the rules label only one kind of address or none, there is nothing to learn:
    the score is null and the verdict ``allow``. Repeated rows are judged each. An empty table
    gives no rows.
    """
    rules = RULES if rules is None else rules
    rows = pages.select("page_id", "url", host_of("url").alias("host"), path_of("url").alias("path"))
    rows = rows.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdicts = reduce(lambda c, r: c.when(F.col("rule") == r, rules[r]), rules, F.when(F.lit(False), ""))
    rows = rows.withColumn("known", verdicts).withColumn("suffix", F.substring_index("host", ".", -1))
    suffixes = stored(rows.groupBy("suffix").agg(F.log1p(F.count("*")).alias("suffix_log_count")), "suffixes")
    # Most pages share a few suffixes, so a join by suffix would leave the work to a few tasks.
    if (suffixes.agg(F.sum(F.octet_length("suffix") + 16)).first()[0] or 0) <= BROADCAST_BYTES:
        suffixes = F.broadcast(suffixes)
    labelled = rows.where("known is not null").select("url", "host", "path", "suffix", (F.col("known") == "block").cast("double").alias("label"))
    labelled = labelled.orderBy(F.xxhash64("url"), "url").limit(training_rows)
    assemble = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    fit_on = assemble.transform(_with_features(labelled, suffixes)).select("features", "label").persist()
    kinds = fit_on.select("label").distinct().count()
    every = _with_features(rows, suffixes)
    if kinds == 2:
        model = GBTClassifier(maxDepth=4, maxIter=20, seed=11).fit(fit_on)
        scored = model.transform(assemble.transform(every)).withColumn("score", vector_to_array("probability")[1])
    else:
        scored = every.withColumn("score", F.lit(None).cast("double"))
    fit_on.unpersist()
    judged = F.when(F.col("score") >= threshold, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", "score", F.coalesce("known", judged).alias("verdict"))


def url_report(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on all web pages."""
    return judge_urls(read_table(spark, folder, "pages"))
