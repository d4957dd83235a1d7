"""Rejecting documents whose text statistics are outliers among their peers.

Every document gets counts over its whole text. The counts become a vector of
five transformed rates. For each language and source a minimum-covariance-
determinant estimate describes the ordinary documents: starting from medians
and spreads, concentration steps refit the mean and covariance to the three
quarters of the documents nearest to the last fit. A document is rejected when
its Mahalanobis distance from that estimate is too large. Where a source is too
small for an estimate, that of the language or of all documents takes its place.

All documents take part in every fit. Only sums per group are moved, so a
source that holds most of the corpus costs no more than any other.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrank.llm.tables import stored
from linkrank.llm.words import window_hashes, word_hashes, word_list

WINDOW_WORDS = 5
SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: Smallest spread of each entry of the vector that counts as ordinary, so that
#: a group of near-identical documents does not reject slight differences. Six
#: times a spread is out of bounds: 36 percent repeated lines or 15 percent
#: repeated words, where the peers have none.
LEAST_SPREAD = [0.5, 0.1, 0.04, 0.1, 0.025]
FEATURES = len(LEAST_SPREAD)
CORE_SHARE = 0.75
CONCENTRATION_STEPS = 3
#: Groups with fewer documents get no estimate of their own.
LEAST_GROUP = 50
#: Squared distance that one in a million ordinary documents exceeds (chi-squared, 5 degrees of freedom).
CUTOFF = 35.9
#: Variance of the whole over that of its nearest three quarters, for normal data in 5 dimensions.
CORE_CORRECTION = 1.6


def repeated_words(words: list[bytes], size: int = WINDOW_WORDS) -> int:
    """Words inside windows of `size` words that occur at least twice in the text."""
    if len(words) < size:
        return 0
    windows = window_hashes(word_hashes(words), size)
    _, index, counts = np.unique(windows, return_inverse=True, return_counts=True)
    if len(counts) == len(windows):
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    at = np.flatnonzero(counts[index] > 1)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + size, -1)
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """The values of COUNTS for one text; all 0 for a null or empty one."""
    words = word_list(text)
    data = (text or "").encode("utf-8", "surrogatepass")
    lines = [line for line in data.split(b"\n") if line.strip(b" \t\v\f\r")]
    chars = len(text or "") - (len(data) - len(data.translate(None, b" \t\n\v\f\r")))
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    return len(words), chars, symbols, len(lines) - len(set(lines)), repeated_words(words)


@F.pandas_udf(T.StructType([T.StructField(name, T.LongType()) for name in [*COUNTS, "n_lines"]]))
def _counts(texts: pd.Series) -> pd.DataFrame:
    rows = [(*text_counts(text), (text or "").count("\n") + 1) for text in texts]
    return pd.DataFrame(rows, columns=[*COUNTS, "n_lines"])


def _vector() -> Column:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return F.array(
        F.log1p(F.col("n_words").cast("double")),
        F.log1p(F.col("word_chars") / words),
        F.sqrt(F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1))),
        F.sqrt(F.col("n_dup_lines") / F.col("n_lines")),
        F.col("n_repeat_words") / words,
    )


def _peers() -> list[Column]:
    """The groups a document belongs to, from the narrowest to all documents."""
    none = F.lit(None).cast("string")
    lang, source = F.col("lang").cast("string"), F.col("source").cast("string")
    groups = [(lang, source), (lang, none), (none, none)]
    return [F.struct(F.lit(i).alias("level"), a.alias("lang"), b.alias("source")) for i, (a, b) in enumerate(groups)]


def _distance(vector: Column, mean: Column, precision: Column) -> Column:
    """Squared Mahalanobis distance; `precision` is the inverse covariance, row by row."""
    off = [vector[i] - mean[i] for i in range(FEATURES)]
    terms = [off[i] * off[j] * precision[i * FEATURES + j] for i in range(FEATURES) for j in range(FEATURES)]
    return sum(terms[1:], terms[0])


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _precision(n: pd.Series, sums: pd.Series, products: pd.Series) -> pd.Series:
    floor = np.diag(np.square(LEAST_SPREAD))

    def one(count: int, total: np.ndarray, product: np.ndarray) -> list[float]:
        mean = np.array(total) / count
        covariance = np.reshape(product, (FEATURES, FEATURES)) / count - np.outer(mean, mean)
        return np.linalg.inv(CORE_CORRECTION * covariance + floor).ravel().tolist()

    return pd.Series([one(*row) for row in zip(n, sums, products)], dtype=object)


def _first_fit(rows: DataFrame) -> DataFrame:
    """(peers, mean, precision) from medians and half the middle ranges."""
    parts = [F.percentile_approx(F.col("vector")[i], [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in range(FEATURES)]
    fits = rows.groupBy("peers").agg(F.count(F.lit(1)).alias("n"), *parts).filter(F.col("n") >= LEAST_GROUP)
    spread = [F.greatest((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.35, F.lit(LEAST_SPREAD[i])) for i in range(FEATURES)]
    inverse = [F.lit(0.0) if i != j else 1 / (spread[i] * spread[i]) for i in range(FEATURES) for j in range(FEATURES)]
    return fits.select("peers", F.array(*(F.col(f"q{i}")[1] for i in range(FEATURES))).alias("mean"), F.array(*inverse).alias("precision"))


def _with_distance(rows: DataFrame, fits: DataFrame) -> DataFrame:
    joined = rows.join(fits.select("peers", "mean", "precision"), "peers", "left")
    return joined.withColumn("distance", _distance(F.col("vector"), F.col("mean"), F.col("precision"))).drop("mean", "precision")


def _concentrated(rows: DataFrame, fits: DataFrame) -> DataFrame:
    """One concentration step: refit to the documents nearest to the last fit."""
    near = _with_distance(rows, fits).filter(F.col("distance").isNotNull())
    limits = near.groupBy("peers").agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("limit"))
    fits = stored(fits.join(limits, "peers"), "core")
    core = rows.join(fits, "peers").filter(_distance(F.col("vector"), F.col("mean"), F.col("precision")) <= F.col("limit"))
    x = F.col("vector")
    sums = core.groupBy("peers").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*(F.sum(x[i]) for i in range(FEATURES))).alias("sums"),
        F.array(*(F.sum(x[i] * x[j]) for i in range(FEATURES) for j in range(FEATURES))).alias("products"),
    )
    return stored(sums.select(
        "peers", F.transform("sums", lambda s: s / F.col("n")).alias("mean"),
        _precision("n", "sums", "products").alias("precision"),
    ), "fit")


def judged_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, counts, base_failed, kept, distance) of every document.

    base_failed: fewer than 10 words, or more than a fifth of the words lie in
    repeated five-word windows. Other documents are kept unless their squared
    distance from the estimate of their language and source exceeds CUTOFF.
    Where fewer than LEAST_GROUP such documents share both, the estimate of the
    language is used, and then that of all documents. distance is null only if
    these are fewer too, and then none is rejected for it.

    A null text has no words and fails. Null languages and sources form groups
    of their own. Repeated rows count as documents of their own, other columns
    are ignored, and an empty table gives no rows.
    """
    rows = stored(
        docs.select("doc_id", "lang", "source", _counts(F.col("text").cast("string")).alias("c"))
        .select("doc_id", "lang", "source", "c.*").withColumn("vector", _vector()),
        "text-counts",
    )
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rows = rows.withColumn("base_failed", failed)
    fitted = stored(rows.filter(~F.col("base_failed")).select(F.explode(F.array(*_peers())).alias("peers"), "vector"), "peers")
    fits = stored(_first_fit(fitted), "fit")
    for _ in range(CONCENTRATION_STEPS):
        fits = _concentrated(fitted, fits)
    for i, peers in enumerate(_peers()):
        rows = _with_distance(rows.withColumn("peers", peers), fits).withColumnRenamed("distance", f"distance{i}")
    rows = rows.withColumn("distance", F.coalesce("distance0", "distance1", "distance2"))
    ordinary = F.coalesce(F.col("distance") <= CUTOFF, F.lit(True))
    return rows.select(
        "doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & ordinary).alias("kept"), "distance"
    )
