"""Quality rules learned from the corpus: robust outliers of text statistics.

Every text gets a few counts. Their transformed vectors are compared with the
minimum-covariance-determinant estimate of the document's language and source:
the mean and covariance of the most concentrated part of the group.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermesh.llm.shared import keep

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks")
#: Transformed statistics, and the spread that a group is given at least in each.
STATISTICS = {
    "ln(greatest(word_chars, 1) / greatest(n_words, 1))": 0.08,
    "ln(1 + 100 * n_symbols / greatest(n_words, 1))": 0.4,
    "n_repeat_words / greatest(n_words, 1)": 0.05,
    "ln(1 + 100 * n_capitals / greatest(word_chars, 1))": 0.4,
    "ln(1 + 100 * n_marks / greatest(n_words, 1))": 0.5,
}
#: Share of a group that the estimate rests on.
CORE = 0.75
_REPEAT = 8
_SYMBOLS = b"#*$%&|<>"


def text_counts(text: str | None) -> tuple[int, ...]:
    """The counts named in ``COUNTS``; all zero for null."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    if not words:
        return (0, 0, sum(map(data.count, (bytes([x]) for x in _SYMBOLS))), 0, 0, 0, 0)
    joined = b"".join(words)
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        len(joined.decode("utf-8", "replace")),
        len(joined) - len(joined.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _repeated(words),
        len(joined) - len(joined.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
        len(joined) - len(joined.translate(None, b"!?")),
    )


def _repeated(words: list[bytes]) -> int:
    """Words that lie in a window of eight words which the text has twice or more."""
    count = len(words) - _REPEAT + 1
    if count < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(count, np.uint64)
    for offset in range(_REPEAT):
        windows *= np.uint64(0x9E3779B97F4A7C15)
        windows += hashes[offset : offset + count]
        windows ^= windows >> np.uint64(29)
    order = np.argsort(windows, kind="stable")
    equal = windows[order[1:]] == windows[order[:-1]]
    if not equal.any():
        return 0
    starts = np.zeros(len(words) + 1, np.int64)
    starts[order[1:][equal]] = 1
    starts[order[:-1][equal]] = 1
    places = np.flatnonzero(starts)
    change = np.zeros(len(words) + 1, np.int64)
    change[places] += 1
    np.subtract.at(change, places + _REPEAT, 1)
    return int((np.cumsum(change)[: len(words)] > 0).sum())


def counted(text: Column) -> Column:
    """Struct column of the counts in ``COUNTS``."""

    @F.pandas_udf(", ".join(f"{name} long" for name in COUNTS))
    def of_texts(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_counts(text) for text in texts], columns=list(COUNTS), dtype="int64")

    return of_texts(text)


def _distance() -> Column:
    """Squared Mahalanobis distance of ``x`` from ``center`` under ``precision``."""
    size = len(STATISTICS)
    offset = [F.col("x")[i] - F.col("center")[i] for i in range(size)]
    terms = [F.col("precision")[i * size + j] * offset[i] * offset[j] for i in range(size) for j in range(size)]
    return sum(terms[1:], terms[0])


def _estimate(group: pd.DataFrame) -> pd.DataFrame:
    """Mean and precision of the bins nearest to the last estimate, up to the core share."""
    group = group.sort_values("bin")
    before = group["size"].cumsum() - group["size"]
    core = group[before < CORE * group["size"].sum()]
    size, floors = core["size"].sum(), np.array(list(STATISTICS.values()))
    center = np.sum(core["sums"].tolist(), axis=0) / size
    squares = np.sum(core["products"].tolist(), axis=0).reshape(len(floors), -1) / size
    # The core of a normal sample is narrower than the sample; 1.6 undoes that for five statistics.
    spread = 1.6 * (squares - np.outer(center, center)) + np.diag(floors**2)
    return pd.DataFrame(
        {"cohort": group["cohort"].iloc[:1], "center": [center], "precision": [np.linalg.inv(spread).reshape(-1)]}
    )


def _cohorts(rows: DataFrame, least: int) -> DataFrame:
    """Group that judges each language and source (``cohort``), wider where it is small.

    ``around`` lists all such groups that hold its documents, so that a wide
    group is estimated from everything in it and not from small sources alone.
    """
    # The first word keeps a null source apart from its whole language.
    fine = F.concat(F.lit("source "), F.to_json(F.struct("lang", "source")))
    language = F.concat(F.lit("language "), F.to_json(F.struct("lang")))
    corpus = F.lit("corpus")
    sizes = rows.groupBy("lang", "source").agg(F.count_if(~F.col("base_failed")).alias("size"))
    wide = sizes.groupBy("lang").agg(F.sum("size").alias("lang_size")).withColumnRenamed("lang", "its_lang")
    named = keep(
        sizes.join(wide, F.col("lang").eqNullSafe(F.col("its_lang"))).select(
            F.col("lang").alias("of_lang"),
            F.col("source").alias("of_source"),
            F.when(F.col("size") >= least, fine)
            .when(F.col("lang_size") >= least, language)
            .otherwise(corpus)
            .alias("cohort"),
            F.array(fine, language, corpus).alias("names"),
        )
    )
    used = named.select(F.col("cohort").alias("name")).distinct()
    return (
        named.select("of_lang", "of_source", "cohort", F.explode("names").alias("name"))
        .join(used, "name", "left_semi")
        .groupBy("of_lang", "of_source", "cohort")
        .agg(F.collect_list("name").alias("around"))
    )


def robust_outliers(
    documents: DataFrame, cutoff: float = 30.0, least_rows: int = 200, steps: int = 4
) -> DataFrame:
    """Counts of every document, and whether it is kept.

    Needs ``doc_id``, ``text``, ``lang`` and ``source``. A document fails at
    once (``base_failed``) with fewer than 20 words or with over 30 % of its
    words in repeated passages. The others are kept while the squared
    Mahalanobis distance of their statistics is at most ``cutoff``. A language
    and source with fewer than ``least_rows`` such documents uses the estimate
    of its whole language, or of the whole corpus where the language is small,
    too. A null language or source is a group like others; null texts count as
    empty.
    """
    failed = F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")
    rows = documents.select("doc_id", "lang", "source", counted(F.col("text")).alias("counts"))
    rows = keep(
        rows.select("doc_id", "lang", "source", "counts.*")
        .withColumn("base_failed", failed)
        .withColumn("x", F.array(*[F.expr(x).cast("double") for x in STATISTICS]))
    )
    cohorts = keep(_cohorts(rows, least_rows))
    rows = rows.join(
        cohorts, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")), "left"
    ).drop("of_lang", "of_source", "lang", "source")
    members = rows.where("not base_failed").select(F.explode("around").alias("cohort"), "x")
    estimates = _concentrated(members, steps)
    near = F.coalesce(_distance() <= cutoff, F.lit(True))
    return rows.join(estimates, "cohort", "left").select(
        "doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & near).alias("kept"), _distance().alias("distance")
    )


def _concentrated(rows: DataFrame, steps: int) -> DataFrame:
    """Estimate of each cohort after ``steps`` concentration steps.

    The first estimate takes the median and the interquartile range of each
    statistic. A step sums moments in narrow bins of distance, so each cohort
    passes on a few hundred rows however many documents it holds.
    """
    size = len(STATISTICS)
    quartiles = [F.percentile_approx(F.col("x")[i], [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in range(size)]
    floors = list(STATISTICS.values())
    widths = [F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.35, 2) + floors[i] ** 2 for i in range(size)]
    estimates = keep(
        rows.groupBy("cohort")
        .agg(*quartiles)
        .select(
            "cohort",
            F.array(*[F.col(f"q{i}")[1] for i in range(size)]).alias("center"),
            F.array(*[1 / widths[i] if i == j else F.lit(0.0) for i in range(size) for j in range(size)]).alias(
                "precision"
            ),
        )
    )
    sums = [F.sum(F.col("x")[i]) for i in range(size)]
    products = [F.sum(F.col("x")[i] * F.col("x")[j]) for i in range(size) for j in range(i, size)]
    place = {pair: k for k, pair in enumerate((i, j) for i in range(size) for j in range(i, size))}
    whole = F.array(*[products[place[min(i, j), max(i, j)]] for i in range(size) for j in range(size)])
    for _ in range(steps):
        bins = F.least(F.greatest(F.floor(16 * F.log2(_distance() + 1e-6)), F.lit(-200)), F.lit(400))
        estimates = keep(
            rows.join(estimates, "cohort")
            .withColumn("bin", bins)
            .groupBy("cohort", "bin")
            .agg(F.count("*").alias("size"), F.array(*sums).alias("sums"), whole.alias("products"))
            .groupBy("cohort")
            .applyInPandas(_estimate, "cohort string, center array<double>, precision array<double>")
        )
    return estimates
