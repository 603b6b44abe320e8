"""Quality rules: fixed limits, then robust outlier detection per language and source.

What is normal differs between languages and sources, so each group gets its
own centre and covariance of four text statistics. They come from the minimum
covariance determinant: the fit looks for the most compact share of the group,
so junk does not stretch the very measure that should expose it. Each
concentration step is one aggregation over all documents; only sums per group
and distance bin leave the tasks.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.tables import broadcast_if_small, stored

MIN_WORDS = 50
CORE = 0.7  # share of a group that the fit must cover
STEPS = 4
CUTOFF = 6.0  # largest accepted Mahalanobis distance
MIN_GROUP = 100  # smaller sources are judged by their whole language

# Each statistic and its least standard deviation, which keeps the covariance
# regular where nearly all documents agree (most have no symbols at all).
FEATURES = {
    "log_word_length": ("ln(word_chars / nullif(n_words, 0))", 0.05),
    "root_symbols": ("sqrt(n_symbols / nullif(n_words, 0))", 0.05),
    "repeated_words": ("n_repeat_words / nullif(n_words, 0)", 0.1),
    "root_repeated_lines": ("sqrt(n_dup_lines / nullif(n_words, 0))", 0.05),
}
SIZE = len(FEATURES)
PAIRS = [(i, j) for i in range(SIZE) for j in range(i + 1)]
ESTIMATE = "group string, rows long, centre array<double>, whiten array<double>"


def base_failed() -> Column:
    """Too short, or over half of the words lie in repeated three-word phrases."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _squared_distance(x: list[Column], fit: Column) -> Column:
    """Squared Mahalanobis distance from fit.centre; fit.whiten is the covariance's inverse Cholesky factor."""
    off = [x[i] - fit["centre"][i] for i in range(SIZE)]
    rows = [reduce(add, [fit["whiten"][i * SIZE + j] * off[j] for j in range(i + 1)]) for i in range(SIZE)]
    return reduce(add, [row * row for row in rows])


def _truncation(core: float) -> float:
    """How much the covariance of the central share of four normal variables falls short."""
    low, high = 0.0, 100.0
    for _ in range(60):
        q = (low + high) / 2
        low, high = (q, high) if 1 - math.exp(-q / 2) * (1 + q / 2) < core else (low, q)
    return (1 - math.exp(-q / 2) * (1 + q / 2 + q * q / 8)) / core


def _concentrate(bins: pd.DataFrame) -> pd.DataFrame:
    """Centre and covariance of the nearest CORE of a group, from its sums by distance bin."""
    bins = bins.sort_values("bin")
    total = bins["rows"].cumsum()
    core = bins[total.shift(fill_value=0) < CORE * total.iloc[-1]].sum(numeric_only=True)
    centre = np.array([core[f"s{i}"] for i in range(SIZE)]) / core["rows"]
    cov = np.zeros((SIZE, SIZE))
    for i, j in PAIRS:
        cov[i, j] = cov[j, i] = core[f"s{i}_{j}"] / core["rows"] - centre[i] * centre[j]
    cov = cov / _truncation(CORE) + np.diag([least**2 for _, least in FEATURES.values()])
    whiten = np.linalg.inv(np.linalg.cholesky(cov)).ravel()
    return pd.DataFrame(
        {"group": [bins["group"].iloc[0]], "rows": [int(total.iloc[-1])], "centre": [centre], "whiten": [whiten]}
    )


def _grouped(counted: DataFrame, by: tuple[str, str]) -> DataFrame:
    """Add both names a document's group can have: its language and source, or its language alone."""
    language, source = (F.col(f"`{c}`").cast("string") for c in by)
    return counted.withColumns(
        {
            "own group": F.to_json(F.struct(language.alias("language"), source.alias("source"), F.lit(True).alias("own"))),
            "language group": F.to_json(F.struct(language.alias("language"))),
        }
    )


def group_estimates(counted: DataFrame, by: tuple[str, str] = ("lang", "source")) -> DataFrame:
    """Robust centre and whitening matrix per language and source, from a table with text counts.

    Languages get an estimate of their own, from all their usable documents, if
    one of their sources has fewer than MIN_GROUP. The table is read once per step, so pass a stored one.
    """
    usable = _grouped(counted.where(~base_failed()), by)
    counts = stored(usable.groupBy("own group", "language group").count(), "quality-groups")
    some_small = F.min("count").over(Window.partitionBy("language group")) < MIN_GROUP
    names = F.array(F.when(F.col("count") >= MIN_GROUP, F.col("own group")), F.when(some_small, F.col("language group")))
    rows = counts.select("own group", F.array_compact(names).alias("groups"))
    x = [F.col(name) for name in FEATURES]
    points = stored(
        usable.join(broadcast_if_small(rows), "own group").select(
            F.explode("groups").alias("group"), *[F.expr(f).alias(n) for n, (f, _) in FEATURES.items()]
        ),
        "quality-points",
    )
    spread = np.diag([1 / least for _, least in FEATURES.values()]).ravel().tolist()
    start = points.groupBy("group").agg(
        F.array(*[F.percentile_approx(c, 0.5, 1000) for c in x]).alias("centre"),
        F.array(*map(F.lit, spread)).alias("whiten"),
    )
    estimate = stored(start, "quality-medians")
    sums = [F.sum(c).alias(f"s{i}") for i, c in enumerate(x)]
    products = [F.sum(x[i] * x[j]).alias(f"s{i}_{j}") for i, j in PAIRS]
    for _ in range(STEPS):
        near = F.floor(8 * F.log2(1 + _squared_distance(x, F.struct("centre", "whiten")))).alias("bin")
        bins = points.join(broadcast_if_small(estimate), "group").groupBy("group", near).agg(F.count("*").alias("rows"), *sums, *products)
        estimate = stored(bins.groupBy("group").applyInPandas(_concentrate, ESTIMATE), "quality-estimates")
    return estimate


def judge(counted: DataFrame, estimates: DataFrame, by: tuple[str, str] = ("lang", "source")) -> DataFrame:
    """Add base_failed and kept to a table with text counts; all rows and columns stay.

    A document is kept if it passes the fixed limits and lies within CUTOFF of
    its group's centre. Documents of a language with fewer than MIN_GROUP usable
    documents are judged by the limits alone.
    Null languages and sources form groups of their own.
    """
    fit = F.struct("centre", "whiten")
    estimates = broadcast_if_small(estimates)
    own = estimates.select(F.col("group").alias("own group"), fit.alias("own fit"))
    shared = estimates.where(F.col("rows") >= MIN_GROUP).select(
        F.col("group").alias("language group"), fit.alias("language fit")
    )
    distance = _squared_distance([F.expr(f) for f, _ in FEATURES.values()], F.coalesce("own fit", "language fit"))
    outlier = F.when(~F.col("base_failed"), F.coalesce(distance > CUTOFF**2, F.lit(False))).otherwise(True)
    return (
        _grouped(counted, by)
        .join(own, "own group", "left")
        .join(shared, "language group", "left")
        .withColumn("base_failed", base_failed())
        .withColumn("kept", ~outlier)
        .select(*[f"`{c}`" for c in counted.columns if c not in ("base_failed", "kept")], "base_failed", "kept")
    )
