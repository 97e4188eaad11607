"""Descriptive statistics as distributed aggregations: equal-width histograms,
box-plot figures (exact and approximate), outlier rows, Pearson matrices and
approximate percentiles. Each returns the numbers behind a chart as a table."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators.ranks import with_total_before
from orderlens.session import staged

BOX_COLUMNS = ["state", "n", "q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers"]


def equal_width_histogram(df: DataFrame, value: str, bins: int = 40) -> DataFrame:
    """Counts of ``value`` in ``bins`` equal-width bins from its minimum to its
    maximum (a constant spans value - 0.5 to value + 0.5). Bins are half-open,
    the last one also holds the maximum; empty bins are listed with n = 0.

    Rows are counted per distinct value first; the range (a scalar subquery) and
    the bins both come from those counts.
    """
    v = df.select(F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull()).groupBy("v").agg(F.count(F.lit(1)).alias("f"))
    s = v.agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.sum("f").alias("n"))
    s = s.select(
        F.struct(
            F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
            F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"),
            F.col("n").alias("n"),
        )
    ).scalar()
    lo, hi, n = s.getField("lo"), s.getField("hi"), s.getField("n")
    width = (hi - lo) / F.lit(float(bins))
    b = F.least(F.floor((F.col("v") - lo) / width) + 1, F.lit(bins)).cast("int")
    counts = v.groupBy(b.alias("bin")).agg(F.sum("f").alias("n"))
    frame = (
        v.sparkSession.range(1, bins + 1)
        .select(F.col("id").cast("int").alias("bin"))
        .where(n > 0)
    )
    return (
        frame.join(counts, "bin", "left")
        .select(
            "bin",
            (lo + (F.col("bin") - 1) * width).alias("bin_lo"),
            F.when(F.col("bin") == bins, hi).otherwise(lo + F.col("bin") * width).alias("bin_hi"),
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        )
    )


def _value_counts(df: DataFrame, group: str, value: str) -> DataFrame:
    """Rows per group and distinct value: columns _g, _v, _f.

    The shuffle is on both, so a group that holds most rows is counted by many
    tasks, and what reaches the group's own task is one row per distinct value."""
    pairs = df.select(F.col(group).alias("_g"), F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    return pairs.groupBy("_g", "_v").agg(F.count(F.lit(1)).alias("_f"))


def group_quantiles(counts: DataFrame, probabilities: list[float]) -> tuple[DataFrame, DataFrame]:
    """Exact quantiles per group from value counts, interpolated at p(n - 1).

    Returns one row per group (_g, n, and _q with a value per probability), and the counts, stored.
    The values of a group are ranked by running totals over ranges, so no task holds them all."""
    ranked = with_total_before(counts, "_v", "_f", "_before", group="_g")
    ranked = staged(ranked, "ranked-values")
    sizes = ranked.groupBy(F.col("_g").alias("g")).agg(F.sum("_f").alias("n"))
    joined = ranked.join(sizes, F.col("_g").eqNullSafe(F.col("g")))
    place = [F.lit(float(p)) * (F.col("n") - 1) for p in probabilities]
    at = lambda i: F.max(F.when((F.col("_before") <= i) & (i < F.col("_before") + F.col("_f")), F.col("_v")))
    ends = [at(end(p)).alias(f"_{name}{i}") for i, p in enumerate(place) for name, end in (("lo", F.floor), ("hi", F.ceil))]
    found = joined.groupBy("_g", "n").agg(*ends)
    share = [p - F.floor(p) for p in place]
    q = [F.col(f"_lo{i}") + (F.col(f"_hi{i}") - F.col(f"_lo{i}")) * x for i, x in enumerate(share)]
    return found.select("_g", "n", F.array(*q).alias("_q")), ranked.select("_g", "_v", "_f")


def _whiskers(vals: DataFrame, quartiles: DataFrame) -> DataFrame:
    """Whiskers and outlier counts from value counts and per-group quartiles (one
    row per group, columns g, n, q1, median, q3). Values are joined to their
    group's fences and reduced with conditional min, max and sum: partial
    aggregations."""
    iqr = F.col("q3") - F.col("q1")
    fences = quartiles.select(
        "*", (F.col("q1") - 1.5 * iqr).alias("_lo_f"), (F.col("q3") + 1.5 * iqr).alias("_hi_f")
    )
    joined = vals.join(fences, vals["_g"].eqNullSafe(fences["g"]))
    v = F.col("_v")
    agg = joined.groupBy("g", "n", "q1", "median", "q3").agg(
        F.min(F.when(v >= F.col("_lo_f"), v)).alias("_wl"),
        F.max(F.when(v <= F.col("_hi_f"), v)).alias("_wh"),
        F.sum(F.when((v < F.col("_lo_f")) | (v > F.col("_hi_f")), F.col("_f")).otherwise(0)).alias("n_outliers"),
    )
    return agg.select(
        F.col("g").alias("state"),
        F.col("n").cast("long").alias("n"),
        "q1",
        "median",
        "q3",
        F.least(F.col("_wl"), F.col("q1")).alias("whisker_lo"),
        F.greatest(F.col("_wh"), F.col("q3")).alias("whisker_hi"),
        F.col("n_outliers").cast("long").alias("n_outliers"),
    )


def box_stats(df: DataFrame, group: str, value: str) -> DataFrame:
    """Exact box-plot figures per group: quartiles interpolated at p(n-1),
    whiskers at the farthest values within 1.5 IQR (never inside the box) and
    the outlier count."""
    q, counts = group_quantiles(_value_counts(df, group, value), [0.25, 0.5, 0.75])
    return _whiskers(counts, q.select(F.col("_g").alias("g"), "n", *[F.col("_q")[i].alias(c) for i, c in enumerate(("q1", "median", "q3"))]))


def box_stats_approx(df: DataFrame, group: str, value: str, accuracy: int = 10000) -> DataFrame:
    """Box-plot figures per group from bounded-memory quantile sketches: each
    quartile is a value of the group whose rank is within about n / accuracy
    of the exact position. n, whiskers and outliers follow exactly from them."""
    v = F.col(value).cast("double")
    q = (
        df.where(v.isNotNull())
        .groupBy(F.col(group).alias("g"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias("_q"),
        )
        .select("g", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    )
    return _whiskers(_value_counts(df, group, value), q)


def outlier_rows(df: DataFrame, group: str, value: str) -> DataFrame:
    """Rows of ``df`` whose ``value`` lies beyond 1.5 IQR of its group's exact
    quartiles (as in :func:`box_stats`), all columns kept."""
    v = F.col(value).cast("double")
    q, _ = group_quantiles(_value_counts(df, group, value), [0.25, 0.75])
    q = q.select("_g", F.col("_q")[0].alias("_q1"), F.col("_q")[1].alias("_q3"))
    iqr = F.col("_q3") - F.col("_q1")
    joined = df.join(q, df[group].eqNullSafe(q["_g"]))
    return joined.where((v < F.col("_q1") - 1.5 * iqr) | (v > F.col("_q3") + 1.5 * iqr)).select(*df.columns)


def _pearson(sxy: Column, sxx: Column, syy: Column, n: Column, varies: Column, diagonal: bool) -> Column:
    # A constant column is told by its extremes: its squared deviations can come out slightly
    # above zero when partial sums are merged.
    defined = (n >= 2) & varies & (sxx > 0) & (syy > 0)
    if diagonal:
        return F.when(defined, F.lit(1.0))
    r = sxy / F.sqrt(sxx * syy)
    return F.when(defined, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def _varies(column: str, other: str) -> Column:
    """Whether ``column`` has two different values on the rows where ``other`` is present."""
    x = F.when(F.col(other).isNotNull(), F.col(column))
    return F.min(x) < F.max(x)


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r for every ordered pair of ``columns``, each pair over the rows
    where both are present; NULL when fewer than two such rows or a column is
    constant on them (never an error). One pass: all pairs' co-moments are
    computed in a single partially-aggregated ``agg``."""
    x = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    aggs = []
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    for i, j in pairs:
        a, b = columns[i], columns[j]
        aggs += [
            F.regr_sxy(F.col(b), F.col(a)).alias(f"sxy_{i}_{j}"),
            F.regr_sxx(F.col(b), F.col(a)).alias(f"sxx_{i}_{j}"),
            F.regr_syy(F.col(b), F.col(a)).alias(f"syy_{i}_{j}"),
            F.regr_count(F.col(b), F.col(a)).alias(f"n_{i}_{j}"),
            (_varies(a, b) & _varies(b, a)).alias(f"varies_{i}_{j}"),
        ]
    moments = x.agg(*aggs)
    cells = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            lo, hi = min(i, j), max(i, j)
            r = _pearson(
                F.col(f"sxy_{lo}_{hi}"),
                F.col(f"sxx_{lo}_{hi}"),
                F.col(f"syy_{lo}_{hi}"),
                F.col(f"n_{lo}_{hi}"),
                F.col(f"varies_{lo}_{hi}"),
                diagonal=i == j,
            )
            cells.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), r.cast("double").alias("r")))
    return moments.select(F.explode(F.array(*cells)).alias("c")).select("c.col_a", "c.col_b", "c.r")


def approx_quantiles(df: DataFrame, value: str, probabilities: list[float], accuracy: int = 10000) -> DataFrame:
    """One row per probability p: a value of ``value`` whose rank is within about
    n / accuracy of the exact position p(n-1), from one sketch aggregation."""
    v = F.col(value).cast("double")
    q = df.where(v.isNotNull()).agg(F.percentile_approx(v, probabilities, accuracy).alias("_q"))
    cells = [F.struct(F.lit(float(p)).alias("p"), F.col("_q")[i].alias("value")) for i, p in enumerate(probabilities)]
    return q.select(F.explode(F.array(*cells)).alias("c")).select("c.p", "c.value").where(F.col("value").isNotNull())
